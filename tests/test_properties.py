"""Laws that hold for any feed: checked on generated feeds (made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import lines
from tidewell.operators import lateness as lt
from tidewell.operators import records as rc
from tidewell.operators import running as rn
from tidewell.operators.scan import BucketPlan

WORDS = st.sampled_from(["a", "A", "a ", "", "词", "b"])
LINE = st.tuples(WORDS, st.integers(-5000, 20000), st.integers(-2 ** 31, 2 ** 31 - 1)).map(
    lambda t: f"{t[0]},{t[1]},{t[2]}")
FEEDS = st.lists(st.one_of(LINE, st.sampled_from(["bad", "a,1", "a,1,1.5"])), min_size=1, max_size=40)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(FEEDS, st.integers(1, 7))
def test_results_do_not_depend_on_buckets(spark, values, width):
    records = rc.parse_records(rc.read_lines(lines(spark, values)))
    fine = BucketPlan(0, width)
    assert (sorted(map(tuple, lt.track_watermark(records, plan=fine).collect()))
            == sorted(map(tuple, lt.track_watermark(records).collect())))
    assert (sorted(map(tuple, rn.running_sum(records, plan=fine).collect()))
            == sorted(map(tuple, rn.running_sum(records).collect())))


@SLOW
@given(FEEDS)
def test_last_running_total_is_the_key_total(spark, values):
    records = rc.parse_records(rc.read_lines(lines(spark, values)))
    last = {}
    for r in rn.running_sum(records).orderBy("seq").collect():
        last[r["word"]] = r["total"]
    totals = {r["word"]: r["total"] for r in rc.key_totals(records).collect()}
    assert last == totals


@SLOW
@given(FEEDS)
def test_final_window_totals_plus_dropped_equal_input(spark, values):
    records = rc.parse_records(rc.read_lines(lines(spark, values)))
    classified = lt.classify_lateness(records)
    final = sum(r["total"] for r in lt.window_final_totals(classified).collect())
    dropped = classified.filter(F.col("status") == "dropped").agg(F.sum("cnt")).first()[0] or 0
    total = records.agg(F.sum(F.col("cnt").cast("bigint"))).first()[0] or 0
    assert final + dropped == total
    last = {}
    for r in lt.window_updates(records).collect():
        key = (r["word"], r["window_start_ms"])
        order = -1 if r["emit_seq"] is None else r["emit_seq"]
        if key not in last or order >= last[key][0]:
            last[key] = (order, r["total"])
    assert sum(v for _, v in last.values()) == final
