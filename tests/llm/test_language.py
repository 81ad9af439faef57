"""Automata accept exactly the substrings; held-out texts get their language."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tidewell.llm.language import CrossParser, fit_languages, letters_only, predict_language, suffix_automaton


def test_automaton_accepts_exactly_the_substrings():
    data = b"abcbcabca"
    moves = suffix_automaton(data)

    def accepts(word):
        state = 0
        for c in word:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True
    subs = {data[i:j] for i in range(10) for j in range(i, 10)}
    words = [bytes(w) for n in range(5) for w in np.ndindex(*[3] * n)]
    assert all(accepts(bytes(97 + c for c in w)) == (bytes(97 + c for c in w) in subs) for w in words)


def test_phrases_are_longest_matches():
    parser = CrossParser({"x": b"abcab", "y": b"zz"})
    text = np.frombuffer(b"abcabqca", np.uint8)
    assert parser.phrases([text, text[:1]]).tolist() == [[3, 8], [1, 1]]  # abcab|q|ca


def test_held_out_accuracy_and_odd_texts(spark):
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet")).withColumn("score", F.lit("clash"))
    parser = fit_languages(docs.where("crc32(string(doc_id)) % 4 != 2"))
    got = predict_language(docs.where("crc32(string(doc_id)) % 4 = 2"), parser)
    assert got.where("lang = lang_pred").count() / got.count() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é"), (5, "中文" * 40_000)], "doc_id long, text string")
    rows = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(odd, parser).collect()}
    assert [rows[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert all(rows[i][0] in parser.languages and 0 <= rows[i][1] <= 1 for i in (4, 5))


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert predict_language(docs, fit_languages(docs)).first().lang_pred == "und"
    assert letters_only("A1  bÉ").tobytes() == "a bé".encode()
