"""Removed words equal those of a direct search over small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import substring_dedup
from tidewell.llm.substring_dedup import _least, drop_repeated_passages

SCHEMA = "doc_id long, text string, spans string, order_id int"


def direct(rows, size):
    first, out = {}, []
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc_id for j in range(i, i + size)}
        out.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("group, bucket", [(8 << 20, 2_000_000), (2000, 2_000_000), (2000, 400)])
def test_equals_direct_search(spark, monkeypatch, group, bucket):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", group)
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", bucket)  # with small ones, frequent anchors are split
    rng = random.Random(6)
    words = ["w%d" % i for i in range(50)] + ["é", "W1"]
    passages = [rng.choices(words, k=rng.randrange(10, 60)) for _ in range(12)]
    rows = []
    for i in range(150):
        text = rng.choices(words, k=rng.randrange(0, 40))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            at, a = rng.randrange(len(text) + 1), rng.randrange(len(p))
            text[at:at] = p[a:] if rng.random() < 0.5 else p
        rows.append((i * 37 % 1000 - 300, " ".join(text) + "\n"))
    rows += [(2000, None), (2001, ""), (2002, "a " * 30_000), (2003, "a " * 15), (rows[5][0], rows[5][1]), (rows[9][0], rows[8][1])]
    got = drop_repeated_passages(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect())) == direct(rows, 13)


def test_phrase_in_many_documents_is_hot(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", 4000)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 3000)
    rows = [(" ".join([*(f"{i}.{j}" for j in range(20)), "one two three four five six seven eight nine ten", *(f"{i}:{j}" for j in range(20))]),) for i in range(2000)]
    docs = spark.createDataFrame(rows, "text string").select(F.col("text").cast("binary").alias("data"))
    total = sum(len(text) for text, in rows)
    assert 1 <= len(substring_dedup.hot_anchors(docs, 13, total)) <= 6  # only runs of the phrase itself


def test_least_and_empty(spark):
    x = np.random.default_rng(0).integers(0, 99, 40)
    for size in range(1, 12):
        assert _least(x, size).tolist() == [x[i:i + size].min() for i in range(len(x) - size + 1)]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
