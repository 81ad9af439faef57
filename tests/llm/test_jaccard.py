"""Groups equal those of all pairs over small made-up texts with near copies, chains and odd rows."""

import random
import re

import numpy as np
import pytest

from tidewell.llm import jaccard
from tidewell.llm.components import connected_components
from tidewell.llm.jaccard import CountTree, keep_one_per_group, similar_groups

SCHEMA = "doc_id long, text string, component_id string, node int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(s), low[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def made_up_rows():
    rng = random.Random(9)
    words = ["w%d" % i for i in range(900)]
    rows = []
    for _ in range(40):
        text = rng.choices(words, k=rng.choice([3, 5, 8, 30, 120, 600]))
        for _ in range(rng.choice([1, 1, 2, 12])):  # a chain of edits, so ends may be far apart
            rows.append((len(rows) * 7 % 1009, " ".join(text).replace("w1", "W1")))
            for _ in range(len(text) // 40 + 1):
                text[rng.randrange(len(text))] = rng.choice(words)
    passage = " ".join(rng.choices(words, k=60))
    rows += [(2000 + i, passage + " " + " ".join(rng.choices(words, k=rng.choice([6, 10, 30, 60])))) for i in range(60)]
    return rows + [(3000, None), (3001, ""), (3002, " \n"), (3003, "a"), (3004, "A"), (3005, "é x " * 20_000), (3006, rows[0][1])]


@pytest.mark.parametrize("block", [2000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, similar_groups(docs).collect())) == all_pairs(rows)


def test_keeps_one_of_each_group_and_odd_rows(spark):
    same = "one two three four five six"
    rows = [(4, same), (2, same), (9, same + "!"), (5, None), (None, "x"), (2, same), (7, "")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted((r.doc_id or 0) for r in keep_one_per_group(docs).collect()) == [0, 2, 5, 7, 9]
    assert similar_groups(docs.limit(0)).count() == 0


def test_keeps_one_of_repeated_rows_and_null_ids(spark):
    same, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(None, same), (3, same), (3, same), (None, other), (None, other), (3, "a text of its own with id three"), (8, None), (8, None)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = [(r[0], r[1]) for r in keep_one_per_group(docs).collect()]
    assert sorted(got, key=repr) == sorted([rows[1], rows[3], *rows[5:]], key=repr)


def test_tree_finds_every_point_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (300, jaccard.GROUPS))
    tree = CountTree(points)
    for q in points[:20]:
        shared = np.minimum(points, q).sum(axis=1)
        assert set(tree.search(q, 75)) == set(np.flatnonzero(shared * 175 >= 75 * (q.sum() + points.sum(axis=1))))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 71), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 70: 70, 71: 70}
