"""The window, running and count-window queries over records derived from ``events``.

See :mod:`tidewell.sources.events` for how the events table becomes a record
stream.  Its arrival order is ``(seq, word, cnt)``, since ids may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import count_windows as cw
from tidewell.operators import lateness as lt
from tidewell.operators import running as rn
from tidewell.operators import windows as wn
from tidewell.sinks.files import stage_table
from tidewell.sources.events import EVENTS_ORDER, events_records
from tidewell.sources.tables import table

SPEC = lt.LatenessSpec()


def records(spark: SparkSession, root: str) -> DataFrame:
    return events_records(table(spark, root, "events"))


def staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_table(records(spark, root), "events-records")


def classified(spark: SparkSession, root: str):
    """Staged classified records and the bucket plans computed once from the staged records."""
    records = staged(spark, root)
    plans = lt.plan_lateness(records, SPEC, order=EVENTS_ORDER)
    out = stage_table(lt.classify_lateness(records, SPEC, order=EVENTS_ORDER, plan=plans.seq), "events-classified")
    return out, plans


def events_window_sum(spark: SparkSession, root: str) -> DataFrame:
    return wn.window_sum(records(spark, root), order=EVENTS_ORDER)


def events_window_updates(spark: SparkSession, root: str) -> DataFrame:
    out, plans = classified(spark, root)
    return lt.window_updates(None, SPEC, order=EVENTS_ORDER, classified=out, plans=plans)


def events_running_sum(spark: SparkSession, root: str) -> DataFrame:
    return rn.running_sum(staged(spark, root), order=EVENTS_ORDER).select("seq", "word", "cnt", "total", "ts_ms")


def events_count_window_sum(spark: SparkSession, root: str) -> DataFrame:
    return cw.count_window_sum(staged(spark, root), order=EVENTS_ORDER)


def events_lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    return lt.status_summary(lt.classify_lateness(staged(spark, root), SPEC, order=EVENTS_ORDER))
