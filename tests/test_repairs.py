"""Repairs, new keys, snapshots and sessions, against plain Python versions and small made-up inputs."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, scale_dir
from tidewell.functions.placement import key_partition, murmur2
from tidewell.operators.offsets import latest_per_key
from tidewell.operators.repairs import repair_rejects
from tidewell.operators.sessions import key_sessions
from tidewell.plans import repair_queries as rq
from tidewell.plans import topic_queries as tq


def test_keys_go_where_producers_put_them(spark):
    rng = random.Random(3)
    long_key = bytes(rng.randrange(256) for _ in range(5003))
    known = {b"abc": 479470107, b"foobar": -790332482, b"": 275646681, b"a-little-bit-long-string": -985981536,
             b"a-little-bit-longer-string": -1486304829}
    df = spark.createDataFrame([(bytearray(k),) for k in [*known, long_key]] + [(None,)], "key binary")
    got = {None if r.key is None else bytes(r.key): (r.h, r.p) for r in df.select(
        "key", murmur2(F.col("key")).alias("h"), key_partition(F.col("key"), 8).alias("p")).collect()}
    assert {k: (got[k][0] + 2**31) % 2**32 - 2**31 for k in known} == known
    assert got[None] == (None, None) and 0 <= got[long_key][0] < 2**32
    assert all(p == (h & 0x7FFFFFFF) % 8 for h, p in got.values() if h is not None)


# Lines made up for the test, each with the record it stands for, if any.
LINES = {
    '{"word":"a,b","ts":5,"count":6}': ("a,b", 5, 6),
    ' {"count":-6,"word":"","ts":5} ': ("", 5, -6),
    '{"word":"a","ts":5,"count":6,"x":1}': None,
    '{"word":"a","ts":"5","count":6}': None,
    '{"word":"a","ts":5,"count":6} x': None,
    '{"word":"a","ts":5,"count":6}}': None,
    '{"word":"a","ts":5,"count":3000000000}': None,
    '"a,""b""",5,6,more': ('a,"b"', 5, 6),
    '"a,b"c,5,6': None,
    '"ab", 5 ,6': ('"ab"', 5, 6),
    '"' + 'x""' * 20_000 + ',",7,8': ('x"' * 20_000 + ",", 7, 8),
    " a , 5,6 ": (" a ", 5, 6),
    "a,\t5,6": None,
    "a,٥,６": ("a", 5, 6),
    "a,𝟓,१२.००": ("a", 5, 12),
    "a,5.0,6": None,
    "a,5,6.": None,
    "a,5,6.01": None,
    "a,2026-01-01T00:00:05Z,6.0": ("a", 1767225605000, 6),
    "a,2026-02-30T00:00:05Z,6": None,
    "a,2026-01-01 00:00:05,6": None,
    "a,5": None,
    "a,,6": None,
    "": None,
}


def test_plain_meanings_are_mended(spark):
    rejects = spark.createDataFrame([(i, line, "") for i, line in enumerate(LINES)], "seq long, line string, reason string")
    got = {r.line: (r.word, r.ts_ms, r.cnt) if r.repaired else None for r in repair_rejects(rejects).collect()}
    assert got == LINES


def test_repeated_repair_adds_no_record_twice(spark, scratch):
    store = os.path.join(scratch, "repairs")
    first = rq.reject_repair_job(spark, scale_dir("sf0.01"), store)
    repaired = first.filter("repaired").count()
    assert repaired and first.count() > repaired
    assert rq.reject_repair_job(spark, scale_dir("sf0.01"), store).exceptAll(first).count() == 0
    assert rq.repaired_records(spark, store).count() == repaired
    assert spark.read.parquet(os.path.join(store, "rejects=2")).count() == first.count() - repaired


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_group_totals_equal_a_count_per_commit(spark, scratch, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    commits = defaultdict(list)
    for c in sorted(tq.table(spark, root, "offset_commits").filter("topic = 'test1'").collect(), key=lambda c: (c.committed_at, c.commit_id)):
        commits[c.group_id, c.partition].append(c.next_offset)
    want = defaultdict(lambda: [0, 0, 0])
    records = tq.typed_records(spark, root).collect()
    for (group, partition), ends in commits.items():
        ranges = [*zip([0, *ends], ends)]
        for r in records:
            times = sum(a <= r.offset < b for a, b in ranges) if r.partition == partition else 0
            if times:
                total = want[group, r.word]
                total[0] += times * r.cnt
                total[1] += r.cnt
                total[2] += times > 1
    got = {(r.group_id, r.word): [r.group_total, r.correct_total, r.repeated_records]
           for r in rq.group_totals_repair(spark, root, store=os.path.join(scratch, "totals")).collect()}
    assert got == dict(want)
    assert spark.read.parquet(os.path.join(scratch, "totals", "totals")).count() == len(want)


def test_topic_keyed_by_word(spark, scratch):
    store = os.path.join(scratch, "rekeyed")
    rows = tq.topic_rekey_job(spark, scale_dir(), store=store)
    typed = tq.typed_records(spark, scale_dir()).select("partition", "offset", "word")
    assert rows.drop("new_partition").exceptAll(typed).count() == 0 and rows.count() == typed.count()
    assert rows.groupBy("word").agg(F.count_distinct("new_partition").alias("n")).filter("n > 1").count() == 0
    written = spark.read.parquet(os.path.join(store, "records")).collect()
    last, offsets = {}, defaultdict(list)
    for r in sorted(written, key=lambda r: (r.partition, r.offset)):
        offsets[r.partition].append(r.offset)
        assert last.get((r.partition, r.old_partition), -1) < r.old_offset
        last[r.partition, r.old_partition] = r.old_offset
    assert all(found == list(range(len(found))) for found in offsets.values())
    rejects = spark.read.parquet(os.path.join(store, "rejects"))
    assert rejects.count() == tq.topic_parse_rejects(spark, scale_dir()).count()


def test_snapshot_of_small_topic(spark):
    rows = [("t", 0, 1, b"k", b"a"), ("t", 0, 3, b"k", b""), ("t", 0, 3, b"k", b""), ("t", 1, 2, b"k", b"c"), ("t", 0, 2, b"k", None),
            ("t", 0, 4, b"gone", b"x"), ("t", 0, 5, b"gone", None), ("t", 0, 6, None, b"y"), ("t", 0, 7, b"", b"z")]
    df = spark.createDataFrame([(t, p, o, k and bytearray(k) if k != b"" else bytearray(), v if v is None else bytearray(v))
                                for t, p, o, k, v in rows], "topic string, partition int, offset long, key binary, value binary")
    got = {(r.partition, bytes(r.key), r.offset, bytes(r.value), r.superseded) for r in latest_per_key(df).collect()}
    assert got == {(0, b"k", 3, b"", 2), (1, b"k", 2, b"c", 0), (0, b"", 7, b"z", 0)}


def test_sessions_end_after_a_longer_silence(spark):
    low, high = -2**63, 2**63 - 1
    rows = [("a", 0), ("a", 10), ("a", 21), ("a", -10), ("a", -21), ("b", low), ("b", low + 10), ("b", high), ("", 5), ("", 5)]
    df = spark.createDataFrame([(i, w, t, 2**31 - 1) for i, (w, t) in enumerate(rows)], "seq long, word string, ts_ms long, cnt int")
    got = {(r.word, r.start_ms, r.end_ms, r.records, r.total // (2**31 - 1)) for r in key_sessions(df, 10).collect()}
    assert got == {("a", -21, -21, 1, 1), ("a", -10, 10, 3, 3), ("a", 21, 21, 1, 1), ("b", low, low + 10, 2, 2), ("b", high, high, 1, 1),
                   ("", 5, 5, 2, 2)}
