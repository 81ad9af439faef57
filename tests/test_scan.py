"""Ordered scans over order values that lie unevenly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewell.operators import lateness as lt
from tidewell.operators import running as rn
from tidewell.operators.scan import RANKS, bucket_sizing, plan_buckets

ROWS = 100_000
NOW = 1_700_000_000_000_000


def uneven(spark):
    """Most records arrive in one hour; one is stamped 1970 and one far ahead."""
    rows = spark.range(ROWS).select((F.lit(NOW) + F.col("id") * 70_000).alias("seq"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("word"))
    odd = spark.createDataFrame([(0, "a"), (4 * NOW, "a")], "seq long, word string")
    return rows.union(odd).withColumns({"cnt": F.lit(1), "ts_ms": F.expr("seq div 1000")})


@pytest.mark.parametrize("target_rows", [2_000_000, 10])
def test_one_stray_record_does_not_crowd_the_others(spark, target_rows):
    records = uneven(spark)
    plan = plan_buckets(records, "seq", target_rows=target_rows)
    buckets = plan.assign(records, F.col("seq"), "b").groupBy("b").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("b").collect()
    assert max(r.n for r in buckets) < (2.5 * ROWS / 64 if target_rows > 10 else 1.2 * ROWS / RANKS)
    assert sorted(r.n for r in buckets)[-3] < (2.5 * ROWS / 64 if target_rows > 10 else 2.5 * target_rows)
    assert all(x.hi < y.lo for x, y in zip(buckets, buckets[1:]))


def test_even_values_get_equally_wide_buckets():
    ranks = [i * 1000 for i in range(1, 1024)]
    assert not bucket_sizing(0, 1_024_000, 5_000_000, ranks).edges
    assert bucket_sizing(0, 10**12, 5_000_000, ranks).edges
    assert not bucket_sizing(0, 10**12, 0, None).edges


def test_totals_and_watermarks_over_uneven_arrival(spark):
    records = uneven(spark)
    totals = rn.running_sum(records)
    expected = records.selectExpr("seq", "sum(cnt) over (partition by word order by seq) as total", "max(ts_ms) over (order by seq rows between unbounded preceding and 1 preceding) as wm")
    assert totals.select("seq", "total").exceptAll(expected.select("seq", "total")).isEmpty()
    marked = lt.track_watermark(records).select("seq", F.col("watermark_ms").alias("wm"))
    assert marked.exceptAll(expected.select("seq", "wm")).isEmpty()


def test_windows_of_event_times_beyond_double_precision(spark):
    """Event times above 2**53 ms fall into their own windows."""
    start = (2**60 // 3000) * 3000
    rows = [(i, "a", start + 3000 * i + 2999, 1) for i in range(4)]
    emitted = lt.window_updates(spark.createDataFrame(rows, "seq long, word string, ts_ms long, cnt int"))
    assert {(r.window_start_ms, r.total, r.emit_seq) for r in emitted.collect()} == {
        (start, 1, 0), (start + 3000, 1, 1), (start + 6000, 1, 2), (start + 9000, 1, 3)}


def test_many_rows_are_spread_over_enough_tasks(spark):
    plan = bucket_sizing(0, 10**12, 360_000_000)
    assert plan.rows <= 500_000 and plan.tasks * 500_000 >= 360_000_000
    assert plan.spread(spark.range(10), "id").rdd.getNumPartitions() == plan.tasks
