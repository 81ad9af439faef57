"""Line parsing, rejects, rendering and event time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tests.fixtures import lines
from tidewell.operators import records as rc
from tidewell.plans import feed_queries as fq


# Lines made up for the tests: each well-formed one with its expected record, then malformed ones.
GOOD = [
    ("a,1000,2", ("a", 1000, 2)),
    ("a,1000,2,x", ("a", 1000, 2)),
    (",1000,2", ("", 1000, 2)),
    ("A ,1000,-2", ("A ", 1000, -2)),
    ("词,+1000,007", ("词", 1000, 7)),
    ("a,1000,2\r", ("a", 1000, 2)),
    ("a,-9223372036854775808,-2147483648", ("a", -9223372036854775808, -2147483648)),
]
BAD = ["a,1000", "a,1000,", "a,1000, 2", "a,1000,2.0", "a,1000,2147483648", '"a,b",1000,2', "",
       "a,1000,2\r\r", "a, 1000,2", "a,1e3,2", "a,١٢,2", '{"word":"a","ts":1,"count":2}',
       "a,2026-01-01T00:00:00Z,1", "a,9223372036854775808,1"]


def test_well_formed_lines(spark):
    parsed = rc.parse_records(rc.read_lines(lines(spark, [g for g, _ in GOOD])))
    got = {r["seq"]: (r["word"], r["ts_ms"], r["cnt"]) for r in parsed.collect()}
    assert got == {i: want for i, (_, want) in enumerate(GOOD)}


def test_malformed_lines_are_rejected(spark):
    feed = rc.read_lines(lines(spark, BAD))
    assert rc.parse_records(feed).count() == 0
    rejects = rc.parse_rejects(feed).collect()
    assert sorted(r["seq"] for r in rejects) == list(range(len(BAD)))
    assert all(r["reason"] for r in rejects)


def test_strict_mode_fails_on_a_malformed_line(spark):
    feed = rc.read_lines(lines(spark, ["a,1,2", "a,1"]))
    with pytest.raises(Exception):
        rc.parse_records(feed, strict=True).collect()


def test_only_one_trailing_cr_is_removed(spark):
    got = rc.read_lines(lines(spark, ["x\r\r", "y\r", "\r", ""])).orderBy("seq").collect()
    assert [r["line"] for r in got] == ["x\r", "y", "", ""]


def test_every_line_is_a_record_or_a_reject(spark):
    feed = fq.feed_lines(spark, scale_dir())
    total = feed.count()
    records = rc.parse_records(feed).select("seq")
    rejects = rc.parse_rejects(feed).select("seq")
    assert records.count() + rejects.count() == total
    assert records.union(rejects).distinct().count() == total


def test_record_text(spark):
    records = rc.parse_records(rc.read_lines(lines(spark, ["a,1000,7"])))
    assert rc.format_records(records).first()["text"] == "WordWithCount{word='a', count=7,sum=null,timestamp=1000}"
    assert rc.log_records(records).first()["line"] == (
        "================value=WordWithCount{word='a', count=7,sum=null,timestamp=1000}")


def test_event_time_is_the_utc_instant(spark):
    records = rc.parse_records(rc.read_lines(lines(spark, ["a,-1,1", "a,1000,1"])))
    got = rc.with_event_time(records).orderBy("seq").select(F.unix_millis("event_time").alias("ms")).collect()
    assert [r["ms"] for r in got] == [-1, 1000]
