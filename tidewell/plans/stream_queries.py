"""The window, running and topic jobs end to end, as tables and as streams.

The stream forms read the feed table's file as a file stream (each new file
in the folder is a new micro-batch), keep their state in checkpoints under
the shared folder and return what they wrote.  Each call uses a new working
folder, so runs never share checkpoints.
"""

from __future__ import annotations

import unicodedata
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import lateness as lt
from tidewell.operators import records as rc
from tidewell.operators import running as rn
from tidewell.operators import user_functions as uf
from tidewell.plans import feed_queries as fq
from tidewell.session import fresh_dir, join_path
from tidewell.sinks.files import stage_table, write_log, write_table
from tidewell.sources.feed import stream_feed, stream_text_lines
from tidewell.streaming import count_windows as cws
from tidewell.streaming import running as rs
from tidewell.streaming import user_functions as us
from tidewell.streaming import windows as ws

# A glob, because a file stream takes a single file only through one.
FEED_FILE = "feed_lines.parque[t]"
SPEC = lt.LatenessSpec()


def window_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Parse the feed, emit window results with late re-emission, log every emission.

    Rejected lines go to a rejects table; with ``strict`` a malformed line fails
    the job instead.
    """
    work = fresh_dir(spark, "window-job")
    lines = fq.feed_lines(spark, root)
    write_table(rc.parse_rejects(lines), join_path(work, "rejects"))
    staged = stage_table(rc.parse_records(lines, strict=strict), "records")
    plans = lt.plan_lateness(staged, SPEC)
    classified = stage_table(lt.classify_lateness(staged, SPEC, plan=plans.seq), "classified")
    emissions = lt.window_updates(None, SPEC, classified=classified, plans=plans)
    write_table(fq.emission_log(emissions), join_path(work, "output"))
    out = spark.read.parquet(join_path(work, "output"))
    write_log(out, join_path(work, "log"))
    return out


def window_job_stream(spark: SparkSession, root: str) -> DataFrame:
    """The window job over the feed read as a stream, flushed at end of input."""
    paths = ws.run_window_job(spark, root, fresh_dir(spark, "window-stream"), pattern=FEED_FILE, spec=SPEC)
    ws.flush_windows(spark, paths, SPEC)
    return fq.emission_log(ws.emissions(spark, paths))


def running_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Running totals per record, with rejects, history, final per-word state and log lines written."""
    work = fresh_dir(spark, "running-job")
    lines = fq.feed_lines(spark, root)
    write_table(rc.parse_rejects(lines), join_path(work, "rejects"))
    records = stage_table(rc.parse_records(lines, strict=strict), "records")
    write_table(rn.with_log_line(rn.running_sum(records)), join_path(work, "history"))
    history = spark.read.parquet(join_path(work, "history"))
    write_table(rn.final_totals(records), join_path(work, "state"))
    write_log(history, join_path(work, "log"))
    return history


def running_job_stream(spark: SparkSession, root: str) -> DataFrame:
    """The running job over the feed read as a stream."""
    paths = rs.run_running_job(spark, root, fresh_dir(spark, "running-stream"), pattern=FEED_FILE)
    return rn.with_log_line(rs.history(spark, paths)).select("seq", "word", "cnt", "total", "ts_ms", "line")


def text_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs as streams over a folder of text files whose lines carry their arrival number as fourth field.

    Returns every log line with its job (``window`` or ``running``) and ``seq``.
    """
    work = fresh_dir(spark, "text-feed-job")
    lines = stream_text_lines(spark, folder)
    windows = ws.run_window_job(spark, lines, join_path(work, "windows"), spec=SPEC)
    ws.flush_windows(spark, windows, SPEC)
    totals = rs.run_running_job(spark, lines, join_path(work, "running"))
    emitted = fq.emission_log(ws.emissions(spark, windows)).select(F.lit("window").alias("job"), F.col("emit_seq").alias("seq"), "line")
    return emitted.unionByName(rn.with_log_line(rs.history(spark, totals)).select(F.lit("running").alias("job"), "seq", "line"))


def running_sum_stream(spark: SparkSession, root: str) -> DataFrame:
    paths = rs.run_running_job(spark, root, fresh_dir(spark, "running-sum-stream"), pattern=FEED_FILE,
                               with_log=False)
    return rs.history(spark, paths).select(*rn.RUNNING_COLUMNS)


def emitted_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table the running stream appends to, read back as a table."""
    return running_sum_stream(spark, root)


def history_retention_job(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """The running job's history, merged into few files, with only each word's last row up to ``cut``.

    By default ``cut`` is half the greatest ``seq`` of the feed.
    """
    paths = rs.run_running_job(spark, root, fresh_dir(spark, "history-retention"), pattern=FEED_FILE, with_log=False)
    if cut is None:
        cut = (fq.feed_lines(spark, root).agg(F.max("seq")).first()[0] or 0) // 2
    return rs.merge_history(spark, paths, cut)


def final_key_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-word totals read from the running stream's state store after the whole feed."""
    paths = rs.run_running_job(spark, root, fresh_dir(spark, "running-state"), pattern=FEED_FILE, with_log=False)
    return rs.stored_totals(spark, paths)


def count_window_sum_stream(spark: SparkSession, root: str) -> DataFrame:
    return cws.run_count_windows(spark, root, fresh_dir(spark, "count-stream"), pattern=FEED_FILE).drop("batch_id")


def window_sum_stream_native(spark: SparkSession, root: str) -> DataFrame:
    """Window sums with Spark's own watermark, as they stand at the end of the feed."""
    return ws.run_native_window_sum(spark, root, fresh_dir(spark, "native-windows"), pattern=FEED_FILE)


def _normalised_key(batch: pd.DataFrame) -> pd.DataFrame:
    """Example transform: the word folded for matching (NFKC, case-folded, trimmed)."""
    keys = batch["word"].map(lambda w: unicodedata.normalize("NFKC", w).casefold().strip())
    return batch.assign(word_key=keys)[["seq", "word", "word_key", "ts_ms", "cnt"]]


def map_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record with a user-computed matching key for its word."""
    return uf.map_records(fq.feed_records(spark, root), _normalised_key,
                          "seq long, word string, word_key string, ts_ms long, cnt int")


@uf.plain_rows
def _window_summary(key: tuple, rows: list) -> Iterator[tuple]:
    """Example window function: total, first-arrived timestamp and record count of a window."""
    yield (*key, sum(r.cnt for r in rows), rows[0].ts_ms, len(rows))


def apply_window(spark: SparkSession, root: str) -> DataFrame:
    """A user window function over every word and 3 s window; it reproduces ``window_sum``."""
    return uf.apply_window(fq.feed_records(spark, root), _window_summary,
                           "word string, window_start_ms long, total long, first_ts_ms long, records long")


def _new_highs(key: tuple, rows: pd.DataFrame, state):
    """Example stateful function: emit the records that beat their word's highest count so far."""
    best = state[0] if state is not None else None
    counts = rows["cnt"].astype("int64")
    prior = counts.cummax().shift(1)
    if best is not None:
        prior = prior.fillna(best).clip(lower=best)
    beats = counts > prior if best is not None else counts > prior.fillna(counts.min() - 1)
    out = rows.loc[beats, ["seq", "cnt", "ts_ms"]].assign(word=key[0])
    top = int(max(counts.max(), best)) if best is not None else int(counts.max())
    return out[["seq", "word", "cnt", "ts_ms"]], (top,)


def stateful_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """A user stateful function over the feed stream: each word's new highest counts."""
    records = rc.parse_records(rc.read_lines(stream_feed(spark, root, FEED_FILE)))
    return us.run_stateful_map(records, _new_highs, "seq long, word string, cnt int, ts_ms long", "best long", fresh_dir(spark, "stateful-map"))


@uf.plain_rows
def count_outliers(key: tuple, rows: list, least: int = 10, spread: int = 20) -> Iterator[tuple]:
    """Records whose count lies more than ``spread`` times the usual distance from their window's median."""
    if len(rows) < least:
        return
    middle = (len(rows) - 1) // 2
    median = sorted(r.cnt for r in rows)[middle]
    usual = sorted(abs(r.cnt - median) for r in rows)[middle]
    for r in rows:
        if abs(r.cnt - median) > spread * usual:
            yield r.seq, *key, r.cnt, median, len(rows)


def count_outlier_job(spark: SparkSession, root: str, function=count_outliers,
                      schema: str = "seq long, word string, window_start_ms long, cnt int, median_cnt int, records long") -> DataFrame:
    """Counts far from their minute's usual, reported by user code for each word and window that closes on the feed."""
    records = rc.parse_records(rc.read_lines(stream_feed(spark, root, FEED_FILE)))
    return us.run_window_function(records, function, schema, fresh_dir(spark, "count-outliers"), lt.LatenessSpec(size_ms=60_000))


def run_with_output(spark: SparkSession, root: str, work: str, output, max_files_per_trigger: int | None = None,
                    pattern: str | None = FEED_FILE) -> None:
    """Run the window job and hand ``output`` each batch's emissions, then the final flush as batch -1."""
    paths = ws.run_window_job(spark, root, work, pattern=pattern, spec=SPEC, output=output,
                              max_files_per_trigger=max_files_per_trigger)
    output(ws.flush_windows(spark, paths, SPEC), -1)


def custom_sink(spark: SparkSession, root: str) -> DataFrame:
    """Window emissions of the feed handed to user output code (here: JSON files per batch)."""
    work = fresh_dir(spark, "custom-sink")
    out = join_path(work, "json")

    def handler(emissions: DataFrame, batch_id: int) -> None:
        emissions.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").json(join_path(out, f"batch={batch_id}"), compression="gzip")

    run_with_output(spark, root, work, handler)
    return spark.read.schema(ws.EMISSION_SCHEMA + ", batch_id long").json(join_path(out, "batch=*"))
