"""Table queries over the feed: parse, window, lateness and running totals.

Every function takes a session and the folder holding ``feed_lines.parquet``
(and, for :func:`resume_totals`, ``saved_totals.parquet``) and returns a
DataFrame.  Records are the well-formed lines; malformed ones are left out
here and listed by :func:`parse_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.parsing import strip_one_cr
from tidewell.functions.render import log_line, record_text
from tidewell.functions.timefmt import format_epoch_ms
from tidewell.operators import count_windows as cw
from tidewell.operators import lateness as lt
from tidewell.operators import records as rc
from tidewell.operators import running as rn
from tidewell.operators import sessions as se
from tidewell.operators import windows as wn
from tidewell.session import fresh_dir
from tidewell.sinks.files import stage_table, write_log
from tidewell.sources.tables import table

SPEC = lt.LatenessSpec()


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(seq, line)`` of the feed with one trailing CR removed."""
    return rc.read_lines(table(spark, root, "feed_lines"))


def feed_records(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return rc.parse_records(feed_lines(spark, root), strict=strict)


def staged_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records written once to the shared folder, for plans that read them several times."""
    return stage_table(feed_records(spark, root), "records")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed_lines(spark, root)


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    return feed_records(spark, root)


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rc.parse_rejects(feed_lines(spark, root))


def format_records(spark: SparkSession, root: str) -> DataFrame:
    return rc.format_records(feed_records(spark, root))


def log_sink(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per record; also written to a text sink under the shared folder."""
    lines = rc.log_records(feed_records(spark, root))
    write_log(lines, fresh_dir(spark, "record-log"))
    return lines


def with_event_time(spark: SparkSession, root: str) -> DataFrame:
    return rc.with_event_time(feed_records(spark, root))


def track_watermark(spark: SparkSession, root: str) -> DataFrame:
    return lt.track_watermark(staged_records(spark, root)).select("seq", "word", "ts_ms", "watermark_ms")


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    return wn.tumbling_windows(feed_records(spark, root)).select(
        "seq", "word", "ts_ms", "window_start_ms", "window_end_ms", "start_text", "end_text")


def classified(spark: SparkSession, root: str, with_plans: bool = False):
    """Records with window, watermark and lateness status, staged for the lateness queries.

    With ``with_plans`` also returns the bucket plans, computed once from the staged records.
    """
    records = staged_records(spark, root)
    plans = lt.plan_lateness(records, SPEC)
    staged = stage_table(lt.classify_lateness(records, SPEC, plan=plans.seq), "classified")
    return (staged, plans) if with_plans else staged


def classify_lateness(spark: SparkSession, root: str) -> DataFrame:
    return classified(spark, root).select("seq", "word", "ts_ms", "cnt", "window_start_ms", "watermark_ms", "status")


def dropped_records(spark: SparkSession, root: str) -> DataFrame:
    return lt.dropped_records(classified(spark, root))


def key_totals(spark: SparkSession, root: str) -> DataFrame:
    return rc.key_totals(feed_records(spark, root))


def window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per word and 3 s window: total and the event time of the first record to arrive."""
    return wn.window_sum(feed_records(spark, root))


def window_sum_wrapped(spark: SparkSession, root: str) -> DataFrame:
    return wn.window_sum(feed_records(spark, root), wrap=True)


def field_sum(spark: SparkSession, root: str) -> DataFrame:
    return wn.field_sum(feed_records(spark, root), field="cnt")


def field_sum_count(spark: SparkSession, root: str) -> DataFrame:
    return cw.field_sum_count(staged_records(spark, root), field="cnt")


def count_window_sum(spark: SparkSession, root: str) -> DataFrame:
    return cw.count_window_sum(staged_records(spark, root))


def pending_count_windows(spark: SparkSession, root: str) -> DataFrame:
    return cw.pending_count_windows(staged_records(spark, root))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    return rn.running_sum(staged_records(spark, root))


def running_sum_wrapped(spark: SparkSession, root: str) -> DataFrame:
    return rn.running_sum(staged_records(spark, root), wrap=True)


def render_running_results(spark: SparkSession, root: str) -> DataFrame:
    return rn.render_running(running_sum(spark, root))


def resume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals that start from the per-word totals an earlier run saved."""
    saved = table(spark, root, "saved_totals").select("word", "total")
    return rn.running_sum(staged_records(spark, root), saved=saved)


def totals_as_of(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    """Per-word totals up to ``as_of_seq``; by default the middle of the feed's seq range."""
    if as_of_seq is None:
        feed = table(spark, root, "feed_lines")
        middle = feed.agg(F.floor((F.min("seq") + F.max("seq")) / 2).cast("bigint")).scalar()
        return rn.totals_as_of(feed_records(spark, root), middle)
    return rn.totals_as_of(feed_records(spark, root), as_of_seq)


def window_updates(spark: SparkSession, root: str) -> DataFrame:
    staged, plans = classified(spark, root, with_plans=True)
    return lt.window_updates(None, SPEC, classified=staged, plans=plans)


def window_final_totals(spark: SparkSession, root: str) -> DataFrame:
    return lt.window_final_totals(classified(spark, root), SPEC)


def lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    return lt.lateness_summary(classified(spark, root))


def key_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return lt.key_reconciliation(classified(spark, root))


def render_window_results(spark: SparkSession, root: str) -> DataFrame:
    return render_emissions(window_updates(spark, root))


def render_emissions(emissions: DataFrame) -> DataFrame:
    """Each window emission in the record's text form, with the window bounds as UTC text."""
    text = record_text(F.col("word"), F.col("total"), None, F.col("first_ts_ms"))
    return emissions.select("word", "window_start_ms", "emit_seq", text.alias("text"),
                            format_epoch_ms(F.col("window_start_ms")).alias("start_text"),
                            format_epoch_ms(F.col("window_end_ms")).alias("end_text"))


def emission_log(emissions: DataFrame) -> DataFrame:
    """Window emissions as job output rows with the sink's log line."""
    text = record_text(F.col("word"), F.col("total"), None, F.col("first_ts_ms"))
    return emissions.select("word", "window_start_ms", "emit_seq", "status", log_line(text).alias("line"))


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival: on-time, late and dropped counts and the worst lag behind the watermark."""
    feed = table(spark, root, "feed_lines").select("seq", "received_at", strip_one_cr(F.col("value")).alias("line"))
    return lt.arrival_lateness(lt.classify_lateness(rc.parse_records(feed, keep=("received_at",)), SPEC))


def word_sessions(spark: SparkSession, root: str, gap_ms: int = 30_000) -> DataFrame:
    """When each word was in use: its stretches of event time without a silence longer than ``gap_ms``."""
    return se.key_sessions(feed_records(spark, root), gap_ms)
