"""Streams equal their tables, across micro-batch cuts and restarts."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from tests.fixtures import EMISSIONS, KEYED, feed
from tidewell.operators import records as rc
from tidewell.operators import running as rn
from tidewell.streaming import count_windows as cws
from tidewell.streaming import running as rs
from tidewell.streaming import windows as ws


def arrive(spark, folder, rows):
    """Each group of fixture rows lands in the feed folder as one new file."""
    feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_window_stream_one_record_per_batch(spark, scratch):
    source = os.path.join(scratch, "feed")
    for row in KEYED:
        arrive(spark, source, [row])
    paths = ws.run_window_job(spark, source, os.path.join(scratch, "work"), max_files_per_trigger=1)
    ws.flush_windows(spark, paths)
    got = {tuple(r) for r in ws.emissions(spark, paths).select(
        "word", "window_start_ms", "window_end_ms", "total", "first_ts_ms", "status", "emit_seq").collect()}
    assert got == set(EMISSIONS)


def test_window_stream_restart_keeps_open_windows(spark, scratch):
    source = os.path.join(scratch, "feed")
    work = os.path.join(scratch, "work")
    arrive(spark, source, KEYED[:5])
    ws.run_window_job(spark, source, work)
    arrive(spark, source, KEYED[5:9])
    arrive(spark, source, KEYED[9:])
    paths = ws.run_window_job(spark, source, work, max_files_per_trigger=1)
    ws.flush_windows(spark, paths)
    got = [tuple(r) for r in ws.emissions(spark, paths).select(
        "word", "window_start_ms", "window_end_ms", "total", "first_ts_ms", "status", "emit_seq").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, EMISSIONS))


def test_running_stream_with_restart_and_replayed_batch(spark, scratch):
    source = os.path.join(scratch, "feed")
    work = os.path.join(scratch, "work")
    arrive(spark, source, KEYED[:3])
    arrive(spark, source, KEYED[3:6])
    paths = rs.run_running_job(spark, source, work, max_files_per_trigger=1)
    # Forget that the last batch committed: the restart must replay it without duplicating rows.
    commits = sorted(glob.glob(os.path.join(paths.checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    arrive(spark, source, KEYED[6:])
    rs.run_running_job(spark, source, work, max_files_per_trigger=1)
    history = rs.history(spark, paths).collect()
    assert sorted(r["seq"] for r in history) == list(range(12))
    assert {r["seq"]: r["total"] for r in history} == {seq: total for seq, _, _, _, total in KEYED}
    state = {r["word"]: r["total"] for r in rs.stored_totals(spark, paths).collect()}
    assert state == {"a": 127, "b": 61, "c": 5}


def test_running_stream_equals_table_on_real_feed(spark, scratch):
    from tests.conftest import scale_dir
    from tidewell.plans import feed_queries as fq
    paths = rs.run_running_job(spark, scale_dir(), os.path.join(scratch, "work"), pattern="feed_lines.parque[t]")
    stream = rs.history(spark, paths).select(*rn.RUNNING_COLUMNS)
    table = fq.running_sum(spark, scale_dir())
    assert stream.exceptAll(table).count() == 0 and table.exceptAll(stream).count() == 0


def test_copies_and_old_versions_go(spark, scratch):
    """Copies of batches and old windows are removed; every batch's results stay."""
    source, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    for i in range(3):
        arrive(spark, source, [(i, f"a,{i * 500},1")])
    totals = rs.run_running_job(spark, source, os.path.join(work, "running"), max_files_per_trigger=1, with_log=False)
    windows = ws.run_window_job(spark, source, os.path.join(work, "windows"), max_files_per_trigger=1)
    for folder, left in ((totals.batches, 0), (totals.history, 3), (windows.state, 3), (windows.batches, 0), (windows.classified, 0), (windows.emissions, 3)):
        assert len([f for f in os.listdir(folder) if "=" in f]) == left, folder


def test_hot_word_of_a_batch_is_spread_and_no_python_runs(spark, scratch):
    """A word with a third of a micro-batch is scanned in several buckets, on from its earlier total."""
    rows = spark.range(30_000).selectExpr("id as seq", "if(id % 3 = 0, 'hot', 'w' || id % 100) as word", "id as ts_ms", "1 as cnt")
    before = spark.createDataFrame([("hot", 5)], "word string, total long")
    totals = rn.running_sum(rows, saved=before)
    plan = totals._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Python" not in plan
    assert totals.where("word = 'hot'").agg({"total": "max"}).first()[0] == 10_005


def test_count_window_stream_across_batches(spark, scratch):
    source = os.path.join(scratch, "feed")
    for i in range(0, len(KEYED), 2):
        arrive(spark, source, KEYED[i:i + 2])
    chunks = cws.run_count_windows(spark, source, os.path.join(scratch, "work"), max_files_per_trigger=1)
    got = {(r["word"], r["chunk"]): (r["total"], r["first_ts_ms"], r["last_seq"]) for r in chunks.collect()}
    assert got == {("a", 0): (7, 1000, 3), ("a", 1): (56, 2000, 9), ("b", 0): (60, 1500, 7)}


def test_history_is_merged_while_the_job_goes_on(spark, scratch):
    source, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    for part in (KEYED[:3], KEYED[3:6]):
        arrive(spark, source, part)
    paths = rs.run_running_job(spark, source, work, max_files_per_trigger=1, with_log=False)
    whole = rs.history(spark, paths).collect()
    os.makedirs(os.path.join(paths.merged, "rows=1"))  # left by a merge that broke off
    assert sorted(rs.merge_history(spark, paths).collect()) == sorted(whole)
    assert not [f for f in os.listdir(paths.history) if "=" in f]
    arrive(spark, source, KEYED[6:])
    rs.run_running_job(spark, source, work, with_log=False)
    assert {r.seq: r.total for r in rs.history(spark, paths).collect()} == {seq: total for seq, *_, total in KEYED}
    for _ in range(2):  # the second time there is nothing more to remove
        left = {r.seq: r.total for r in rs.merge_history(spark, paths, cut=6).collect()}
        assert left == {seq: total for seq, *_, total in KEYED if seq in (4, 5, 6) or seq > 6}
