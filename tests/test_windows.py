"""Time windows, lateness, running totals and count windows on the keyed fixture."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.fixtures import EMISSIONS, KEYED, feed, lines
from tidewell.operators import count_windows as cw
from tidewell.operators import lateness as lt
from tidewell.operators import records as rc
from tidewell.operators import running as rn
from tidewell.operators import windows as wn
from tidewell.operators.scan import BucketPlan
from tidewell.plans.feed_queries import render_emissions


def records(spark, rows=KEYED):
    return rc.parse_records(rc.read_lines(feed(spark, rows)))


def test_watermark_and_status(spark):
    got = {r["seq"]: (r["watermark_ms"], r["status"]) for r in lt.classify_lateness(records(spark)).collect()}
    assert got == {seq: (wm, status) for seq, _, wm, status, _ in KEYED}


def test_watermark_across_many_buckets(spark):
    # Bucket width 1: every record is its own bucket, so the prefix comes from the bucket table.
    got = {r["seq"]: r["watermark_ms"] for r in lt.track_watermark(records(spark), plan=BucketPlan(0, 1)).collect()}
    assert got == {seq: wm for seq, _, wm, _, _ in KEYED}


def test_window_updates(spark):
    got = {tuple(r) for r in lt.window_updates(records(spark)).collect()}
    assert got == set(EMISSIONS)


def test_window_sum_counts_every_record(spark):
    got = {(r["word"], r["window_start_ms"]): (r["total"], r["first_ts_ms"]) for r in wn.window_sum(records(spark)).collect()}
    assert got == {("a", 0): (47, 1000), ("b", 0): (40, 1500), ("c", 0): (5, 100),
                   ("a", 3000): (80, 3999), ("b", 3000): (20, 3998), ("b", 6000): (1, 6000)}


def test_final_totals_equal_last_emission(spark):
    finals = {(r["word"], r["window_start_ms"]): (r["total"], r["first_ts_ms"], r["emissions"])
              for r in lt.window_final_totals(lt.classify_lateness(records(spark))).collect()}
    assert finals == {("a", 0): (15, 1000, 2), ("b", 0): (40, 1500, 2), ("c", 0): (5, 100, 1),
                      ("a", 3000): (80, 3999, 1), ("b", 3000): (20, 3998, 1), ("b", 6000): (1, 6000, 1)}


def test_reconciliation_law(spark):
    for r in lt.key_reconciliation(lt.classify_lateness(records(spark))).collect():
        assert r["input_total"] == r["accepted_total"] + r["dropped_total"]
    dropped = lt.dropped_records(lt.classify_lateness(records(spark))).collect()
    assert [(r["seq"], r["watermark_ms"]) for r in dropped] == [(9, 3999)]


def test_running_totals(spark):
    got = {r["seq"]: r["total"] for r in rn.running_sum(records(spark)).collect()}
    assert got == {seq: total for seq, _, _, _, total in KEYED}
    split = {r["seq"]: r["total"] for r in rn.running_sum(records(spark), plan=BucketPlan(0, 2)).collect()}
    assert split == got


def test_running_totals_from_saved_state(spark):
    saved = spark.createDataFrame([("a", 100), ("z", 5)], "word string, total long")
    got = {r["seq"]: r["total"] for r in rn.running_sum(records(spark), saved=saved).collect()}
    assert got[0] == 101 and got[10] == 227 and got[1] == 10


def test_wrapped_totals(spark):
    big = rc.parse_records(rc.read_lines(lines(spark, ["k,1,2147483647", "k,2,1"])))
    assert [r["total"] for r in rn.running_sum(big).orderBy("seq").collect()] == [2147483647, 2147483648]
    assert [r["total"] for r in rn.running_sum(big, wrap=True).orderBy("seq").collect()] == [2147483647, -2147483648]
    assert wn.window_sum(big, wrap=True).first()["total"] == -2147483648


def test_count_windows(spark):
    got = {(r["word"], r["chunk"]): (r["total"], r["first_ts_ms"]) for r in cw.count_window_sum(records(spark)).collect()}
    assert got == {("a", 0): (7, 1000), ("a", 1): (56, 2000), ("b", 0): (60, 1500)}
    pending = {r["word"]: (r["pending_records"], r["pending_total"], r["first_pending_seq"])
               for r in cw.pending_count_windows(records(spark)).collect()}
    assert pending == {"a": (1, 64, 10), "b": (1, 1, 11), "c": (1, 5, 5)}


def test_field_sums_keep_the_record_shape(spark):
    got = {(r["word"], r["window_start_ms"]): (r["cnt"], r["ts_ms"]) for r in wn.field_sum(records(spark)).collect()}
    assert got[("a", 0)] == (47, 1000)
    chunks = {(r["word"], r["chunk"]): (r["cnt"], r["ts_ms"]) for r in cw.field_sum_count(records(spark)).collect()}
    assert chunks == {("a", 0): (7, 1000), ("a", 1): (56, 2000), ("b", 0): (60, 1500)}


def test_rendering(spark):
    running = {r["seq"]: r["text"] for r in rn.render_running(rn.running_sum(records(spark))).collect()}
    assert running[2] == "WordWithCount{word='a', count=2,sum=3,timestamp=500}"
    rendered = render_emissions(lt.window_updates(records(spark))).filter(F.col("emit_seq") == 3).orderBy("word").collect()
    assert rendered[0]["text"] == "WordWithCount{word='a', count=7,sum=null,timestamp=1000}"
    assert (rendered[0]["start_text"], rendered[0]["end_text"]) == ("1970-01-01 00:00:00.000", "1970-01-01 00:00:03.000")


def test_tumbling_windows_round_down(spark):
    neg = rc.parse_records(rc.read_lines(lines(spark, ["a,-1,1", "a,2999,1", "a,3000,1"])))
    got = [(r["window_start_ms"], r["window_end_ms"], r["start_text"]) for r in wn.tumbling_windows(neg).orderBy("seq").collect()]
    assert got == [(-3000, 0, "1969-12-31 23:59:57.000"), (0, 3000, "1970-01-01 00:00:00.000"),
                   (3000, 6000, "1970-01-01 00:00:03.000")]


def test_window_sums_are_spread_over_enough_tasks(spark):
    plans = lt.LatenessPlans(BucketPlan(0, 1, tasks=50), BucketPlan(0, 1))
    emitted = lt.window_updates(records(spark), plans=plans)
    plan = emitted._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(window_start_ms#\d+L?, 50\)", plan)
