"""Ranked search equals scores worked out term by term for every item and document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewell.llm import ranked_search as rs
from tidewell.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def direct(docs, items, k=10):
    """Every item's best documents, found by scoring all of them."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, found) for doc_id, found in held if found and doc_id is not None]
    total = sum(found.total() for _, found in held)
    share = Counter(term for _, found in held for term in found)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            m = 100 - 90 + 90 * found.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * share[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                        for t in set(terms(text)) if found[t])
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*row, 7) for row in docs], "doc_id long, text string, terms int").repartition(3)
    items = spark.createDataFrame([(*row, 7) for row in items], "item_id long, text string, score int")
    return sorted(map(tuple, rs.search_documents(docs, items, **options).collect()), key=repr)


@pytest.mark.parametrize("options", [{}, {"k": 3, "block_terms": 40}])
def test_made_up_rows(spark, options):
    rng = random.Random(3)
    words = ["The", "of", "ÉTÉ", "été", "x1", "don't", "a-b", "漢字", *(f"w{i}" for i in range(80))]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, " .,;"), (703, "the " * 20_000), (None, "the of x1"), (5, "w1 w2"), (5, "w1 w2")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(30)]
    items += [(30, None), (31, "..."), (32, "unheard"), (None, "w3 of"), (1, "w1 w2 THE"), (1, "w1 w2 THE")]
    assert found(spark, docs, items, **options) == direct(docs, items, options.get("k", 10))


def test_benchmark(spark):
    from tests.conftest import scale_dir
    docs, items = (read_table(spark, scale_dir(), name) for name in ("documents", "benchmark"))
    got = sorted(map(tuple, rs.search_documents(docs, items).collect()), key=repr)
    assert got == direct(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == []


def test_pair_bounds_set_more_terms_aside():
    """Two terms that never peak together are bounded by less than the sum of their maxima."""
    block = rs.Block(np.arange(4), np.array([0, 1, 1, 2, 3]), np.array([0, 0, 1, 1, 2]), np.array([90, 10, 20, 80, 100]))
    assert block.bound((0, 1)) == 90 < block.bound((0,)) + block.bound((1,))
    docs, scores = block.search([(0, 1), (2,)], 95)
    assert (docs.tolist(), scores.tolist()) == ([3], [100])
