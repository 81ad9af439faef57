"""Contaminated documents are found whole, altered or reordered; all texts here are made up."""

import random

from tidewell.llm import decontaminate
from tidewell.llm.decontaminate import drop_contaminated, find_contamination, greedy_tiles, plain_words

RNG = random.Random(1)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(4000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_planted_passages_are_found_and_clean_documents_stay(spark, monkeypatch):
    items = [(i, prose(40)) for i in range(12)] + [(20, None), (21, "too short"), (22, "")]
    moved = items[1][1].split()
    docs = [(0, f"{prose(300)} {items[0][1]} {prose(3000)}", 1), (1, " ".join(moved[20:] + ["and"] + moved[:20]), 1),
            (2, items[2][1].upper().replace(" ", " , "), 1), (3, " ".join(items[3][1].split()[:12]), 1), (4, None, 1), (5, "", 1),
            (6, prose(20_000), 1), (7, items[7][1], 1), (7, items[7][1], 1), (8, f"{items[8][1]} {items[9][1]}", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    want = [(0, 0), (1, 1), (2, 2), (7, 7), (7, 7), (8, 8), (8, 9)]
    assert sorted((r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()) == want
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 100)  # the same through several blocks
    assert sorted((r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()) == want
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert find_contamination(docs, items.limit(0)).count() == 0 == find_contamination(docs.limit(0), items).count()


def test_tiles_are_longest_first_and_do_not_overlap():
    tiles = greedy_tiles(plain_words("a b c d x a b c d e f a b c"), plain_words("a b c d e f g a b c"), 3)
    assert tiles == [(5, 0, 6), (0, 7, 3)]
