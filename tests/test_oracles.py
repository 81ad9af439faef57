"""Each table query against its DuckDB statement, on the smallest and the irregular tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tidewell.plans import events_queries as eq
from tidewell.plans import feed_queries as fq
from tidewell.plans import feed_sql as fs
from tidewell.plans import topic_queries as tq
from tidewell.plans import topic_sql as ts

PAIRS = {
    "read_lines": (fq.read_lines, fs.READ_LINES_SQL),
    "parse_records": (fq.parse_records, fs.PARSE_RECORDS_SQL),
    "parse_rejects": (fq.parse_rejects, fs.PARSE_REJECTS_SQL),
    "track_watermark": (fq.track_watermark, fs.TRACK_WATERMARK_SQL),
    "tumbling_windows": (fq.tumbling_windows, fs.TUMBLING_WINDOWS_SQL),
    "classify_lateness": (fq.classify_lateness, fs.CLASSIFY_LATENESS_SQL),
    "window_sum": (fq.window_sum, fs.WINDOW_SUM_SQL),
    "window_updates": (fq.window_updates, fs.WINDOW_UPDATES_SQL),
    "window_final_totals": (fq.window_final_totals, fs.WINDOW_FINAL_TOTALS_SQL),
    "key_reconciliation": (fq.key_reconciliation, fs.KEY_RECONCILIATION_SQL),
    "running_sum": (fq.running_sum, fs.RUNNING_SUM_SQL),
    "resume_totals": (fq.resume_totals, fs.RESUME_TOTALS_SQL),
    "count_window_sum": (fq.count_window_sum, fs.COUNT_WINDOW_SUM_SQL),
    "pending_count_windows": (fq.pending_count_windows, fs.PENDING_COUNT_WINDOWS_SQL),
    "events_window_updates": (eq.events_window_updates, fs.EVENTS_WINDOW_UPDATES_SQL),
    "events_lateness_summary": (eq.events_lateness_summary, fs.EVENTS_LATENESS_SUMMARY_SQL),
    "totals_as_of": (fq.totals_as_of, fs.TOTALS_AS_OF_SQL),
    "lateness_summary": (fq.lateness_summary, fs.LATENESS_SUMMARY_SQL),
    "render_window_results": (fq.render_window_results, fs.RENDER_WINDOW_RESULTS_SQL),
    "word_sessions": (fq.word_sessions, fs.WORD_SESSIONS_SQL),
    "topic_snapshot": (tq.topic_snapshot, ts.TOPIC_SNAPSHOT_SQL),
    "arrival_lateness": (fq.arrival_lateness, fs.ARRIVAL_LATENESS_SQL),
    "start_positions": (tq.start_positions, ts.START_POSITIONS_SQL),
    "topic_lag": (tq.topic_lag, ts.TOPIC_LAG_SQL),
    "commit_offsets": (tq.commit_offsets, ts.COMMIT_OFFSETS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_duckdb(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, root), duck(root), sql)


def test_events_counts_by_status(spark):
    root = os.path.join(data_dir(), "sf0.001")
    got = {r["status"]: r["records"] for r in eq.events_lateness_summary(spark, root).collect()}
    assert got == {"on_time": 904, "late": 29, "dropped": 67}
    assert eq.events_window_sum(spark, root).count() == 168
    assert eq.events_window_updates(spark, root).count() == 196
    assert eq.events_count_window_sum(spark, root).count() == 332
