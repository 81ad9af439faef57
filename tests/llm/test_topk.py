"""Top-k search equals brute force over small made-up vectors with ties, copies and odd rows."""

import math

import numpy as np

from tidewell.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    good = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in good:
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)], "x") for i in range(150)]
    rows += [(i, [0.5, -0.25, 1.0, 0.0, 0.0, 2.0], "copy") for i in range(150, 260)]
    rows += [(300, None, "x"), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (305, [float("nan")] * 6, "x"), (310, [1.0, 2.0], "short"),
             (311, [3.0, 1.0], "short"), (315, [float("inf")] * 6, "x"), (320, [], "x"), (325, [1e6] * 6, "large")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_k(df, df.where("vec_id % 5 = 0"), k=7)
    assert {tuple(r) for r in got.collect()} == brute(rows, 7)


def test_empty_and_single(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_k(none, none).count() == 0
    one = spark.createDataFrame([(0, [1.0], "x")], SCHEMA)
    assert top_k(one, one).count() == 0
