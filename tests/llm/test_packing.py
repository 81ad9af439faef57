"""Packing keeps every token once, without gaps, in close to the fewest sequences."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import scale_dir
from tidewell.llm.packing import WordTokenizer, best_fit, pack_pieces, tokenize_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up odd texts: control strings, unusual white space, combining characters.
ODD = [None, "", " \n", "<|endoftext|>a b", "a\x1cb\x85c d E", "é ́x", "I'LL don't 123 ΣΑΣ", "wörd " * 3000, "x" * 20_000]


def test_pieces_hold_the_tokenizer_ids(spark):
    docs = spark.read.parquet(os.path.join(scale_dir(), "documents.parquet")).select("doc_id", "text", F.lit(1).alias("length"))
    docs = docs.union(spark.createDataFrame([(-1 - i, t, 1) for i, t in enumerate(ODD)], docs.schema))
    tokenizer, got = Tokenizer.from_file(PATH), {}
    for r in tokenize_pieces(docs, PATH).orderBy("doc_id", "piece").collect():
        ids = got.setdefault(r.doc_id, [])
        assert r.start == len(ids) == 2048 * r.piece and r.length == len(r.ids) // 4 <= 2048
        ids += np.frombuffer(r.ids, "<u4").tolist()
    for doc_id, text, _ in docs.collect():
        assert got.pop(doc_id) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], doc_id
    assert not got


def test_new_words_with_marks_are_encoded_together():
    words, sent = WordTokenizer(PATH), []
    tokenizer, encode = words.tokenizer, words._coded
    words._coded = lambda texts: sent.extend(texts) or encode(texts)
    # Made-up words, each with marks at its end.
    text = " ".join(f"q{chr(97 + i % 26)}{chr(97 + i // 26)}ö{mark}" for i in range(600) for mark in ("$$$", ".&&&", "'", ""))
    assert np.frombuffer(words.encode([text.encode()])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(sent) < 10


def test_sequences_are_gapless_and_full(spark):
    rng = random.Random(5)
    rows = [(i % 900, i, min(2048, int(rng.expovariate(1 / 700)) + 1)) for i in range(3000)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long")).toPandas()
    assert sorted(zip(packed.doc_id, packed.piece, packed.length)) == sorted(rows)
    for _, part in packed.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 2048
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2048 + 2


def test_full_packer_wastes_little(spark):
    rng = random.Random(6)
    rows = [(i, 0, min(2048, int(rng.expovariate(1 / 700)) + 1)) for i in range(25_000)]  # about PACKER_TOKENS in all
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long")).toPandas()
    assert len(packed) == len(rows) and packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 2048


def test_fullest_bin_closes_first():
    bins, offsets = best_fit([6, 5, 7, 5, 4], 10, 2)
    assert bins.tolist() == [0, 1, 2, 1, 3] and offsets.tolist() == [0, 0, 0, 5, 0]


def test_empty(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0
