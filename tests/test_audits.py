"""Audit queries against their DuckDB statements and against small inputs made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir, scale_dir
from tidewell.operators import keys
from tidewell.operators import repeated_reads as rr
from tidewell.plans import audit_queries as aq
from tidewell.plans import audit_sql as qs

PAIRS = {
    "word_case_variants": (aq.word_case_variants, qs.WORD_CASE_VARIANTS_SQL),
    "resent_records": (aq.resent_records, qs.RESENT_RECORDS_SQL),
    "trending_words": (aq.trending_words, qs.TRENDING_WORDS_SQL),
    "window_lateness_by_seq_range": (aq.window_lateness_by_seq_range, qs.WINDOW_LATENESS_BY_SEQ_RANGE_SQL),
    "lateness_tradeoff": (aq.lateness_tradeoff, qs.LATENESS_TRADEOFF_SQL),
    "savepoint_job": (aq.savepoint_job, qs.SAVEPOINT_JOB_SQL),
    "consumer_reset_audit": (aq.consumer_reset_audit, qs.CONSUMER_RESET_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_duckdb(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, root), duck(root), sql)


def records(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, word string, ts_ms long, cnt int")


def test_spellings_repeats_and_trends(spark):
    df = records(spark, [("Lumo", 1, 5), ("lumo ", 2, 1), ("", 3, 1), ("  ", 4, 2), ("x", -1, 7), ("x", -1, 7), ("x", -1, 8)])
    assert {(r.form, r.word, r.variants, r.total) for r in keys.case_variants(df).collect()} == {
        ("lumo", "Lumo", 2, 5), ("lumo", "lumo ", 2, 1), ("", "", 2, 1), ("", "  ", 2, 2)}
    assert [tuple(r) for r in keys.resent_records(df).collect()] == [("x", 3, 1, 22, 15)]
    assert sorted(map(tuple, keys.trending_keys(df, n=1).collect())) == [(-60_000, 1, "x", 22, 3), (0, 1, "lumo", 6, 2)]
    by_length = keys.trending_keys(df, F.length("word").cast("string"), n=1)
    assert sorted(map(tuple, by_length.collect())) == [(-60_000, 1, "1", 22, 3), (0, 1, "4", 5, 1)]


def test_records_read_again_after_a_reset(spark):
    at = "timestamp'2024-01-01 00:00:00'"
    commits = spark.createDataFrame([("g", "t", 0, i, n) for i, n in enumerate([5, 2, 6, 6, 0, 3])] + [("h", "t", 0, 9, 9)],
                                    "group_id string, topic string, partition int, commit_id long, next_offset long")
    topic = spark.createDataFrame([("t", 0, o) for o in (0, 1, 2, 2, 4, 5, 7)], "topic string, partition int, offset long")
    ranges = rr.commit_ranges(commits.withColumn("committed_at", F.expr(at)))
    repeated = rr.repeated_records(ranges, topic)
    assert sorted((r.offset, r.times) for r in repeated.collect()) == [(0, 2), (1, 2), (2, 3), (4, 2)]
    assert sorted(map(tuple, rr.reset_audit(ranges, repeated).collect())) == [("g", "t", 0, 6, 2, 4, 5), ("h", "t", 0, 1, 0, 0, 0)]


def test_savepoints_follow_each_other(spark, scratch):
    """A run starts from the newest savepoint only if asked to."""
    store = os.path.join(scratch, "savepoints")
    first = {r.word: r for r in aq.savepoint_job(spark, scale_dir(), store).collect()}
    again = {r.word: r.total for r in aq.savepoint_job(spark, scale_dir(), store).collect()}
    assert again == {word: r.total for word, r in first.items()}
    os.mkdir(os.path.join(store, "savepoint=9"))  # one that was never finished
    after = {r.word: r for r in aq.savepoint_job(spark, scale_dir(), store, go_on=True).collect()}
    assert all(r.restored_total == first[word].total and r.total == first[word].total + r.feed_total for word, r in after.items())
