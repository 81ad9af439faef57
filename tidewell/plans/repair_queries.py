"""Jobs that win back what bad input or reset offsets spoiled, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import repeated_reads as rr
from tidewell.operators.records import RECORD_COLUMNS, parse_rejects
from tidewell.operators.repairs import repair_rejects
from tidewell.plans.feed_queries import feed_lines
from tidewell.plans.topic_queries import TOPIC, typed_records
from tidewell.session import fresh_dir, join_path
from tidewell.sinks.files import stage_table
from tidewell.sinks.folders import next_version, numbered
from tidewell.sources.tables import table


def repaired_records(spark: SparkSession, store: str) -> DataFrame | None:
    """All records that runs of :func:`reject_repair_job` have added to ``store``, if there are any runs."""
    runs = numbered(spark, store, "repaired")
    return spark.read.parquet(*[join_path(store, f"repaired={n}") for n in runs]) if runs else None


def reject_repair_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Mend rejected feed lines whose meaning is plain, so that their counts aren't lost.

    Every run adds a table ``repaired=<n>`` of records to ``store``, without those that an
    earlier run added, and a table ``rejects=<n>`` of all lines that stay rejected.
    Returns every rejected line's outcome.
    """
    store = store or fresh_dir(spark, "repaired-lines")
    outcome = stage_table(repair_rejects(parse_rejects(feed_lines(spark, root))), "repairs")
    new, earlier = outcome.filter("repaired").select(RECORD_COLUMNS), repaired_records(spark, store)
    if earlier is not None:
        new = new.join(earlier, "seq", "left_anti")
    new.write.parquet(next_version(spark, store, "repaired"))
    outcome.filter(~F.col("repaired")).select("seq", "line", "reason").write.parquet(next_version(spark, store, "rejects"))
    return outcome.select("seq", "repaired", "word", "ts_ms", "cnt")


def group_totals_repair(spark: SparkSession, root: str, topic: str = TOPIC, store: str | None = None) -> DataFrame:
    """Per consumer group and word, the total inflated by records read again and the correct one.

    The correct totals go to the table ``totals`` under ``store``: ``word, total, saved_at``, as
    a restart of running totals takes them, beside the group they are for.
    """
    store = store or fresh_dir(spark, "group-totals")
    commits = table(spark, root, "offset_commits").filter(F.col("topic") == F.lit(topic))
    ranges = stage_table(rr.commit_ranges(commits), "commit-ranges")
    records = stage_table(typed_records(spark, root, topic), "typed-records")
    totals = stage_table(rr.group_totals(ranges, rr.repeated_records(ranges, records), records), "group-totals-compared")
    totals.select("group_id", "word", F.col("correct_total").alias("total"), F.current_timestamp().alias("saved_at")).write.parquet(
        join_path(store, "totals"))
    return totals
