"""Queries that audit a feed and its consumers, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import keys
from tidewell.operators import lateness_reports as lr
from tidewell.operators import repeated_reads as rr
from tidewell.operators.records import key_totals
from tidewell.plans.feed_queries import SPEC, classified, feed_records
from tidewell.session import fresh_dir, join_path
from tidewell.sinks.files import stage_table, write_table
from tidewell.sinks.folders import numbered
from tidewell.sources.tables import table


def word_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words that differ only by case or surrounding spaces, to audit key hygiene."""
    return keys.case_variants(feed_records(spark, root))


def resent_records(spark: SparkSession, root: str) -> DataFrame:
    """Per word, how far records that were sent again inflate its total."""
    return keys.resent_records(feed_records(spark, root))


def trending_words(spark: SparkSession, root: str, key: Column | None = None, interval_ms: int = 60_000, n: int = 10) -> DataFrame:
    """The words with the highest totals in every minute of event time; ``key`` selects another key."""
    return keys.trending_keys(feed_records(spark, root), key, interval_ms, n)


def window_lateness_by_seq_range(spark: SparkSession, root: str, width: int = 100_000) -> DataFrame:
    """Where in the feed lateness builds up: records by status per range of arrival numbers."""
    return lr.lateness_by_range(classified(spark, root), width, SPEC.delay_ms)


def lateness_tradeoff(spark: SparkSession, root: str, settings: Sequence[int] = (0, 1000, 5000, 60_000, 900_000)) -> DataFrame:
    """Records lost and emissions made under several settings of the allowed lateness."""
    return lr.lateness_tradeoff(classified(spark, root), SPEC, settings)


def latest_savepoint(spark: SparkSession, store: str) -> DataFrame | None:
    """The totals of the newest complete savepoint in ``store``, if there is one."""
    found = numbered(spark, store, "savepoint")
    return spark.read.parquet(join_path(store, f"savepoint={found[-1]}")) if found else None


def savepoint_job(spark: SparkSession, root: str, store: str | None = None, go_on: bool = False) -> DataFrame:
    """Add the whole feed to the totals an earlier run saved, and save the new ones for the next run.

    The new totals become the next savepoint in the folder ``store``, in the form of
    ``saved_totals``; an unfinished one doesn't count.  By default every run starts from
    the table ``saved_totals``, so a repeated one doesn't add the feed twice.  With
    ``go_on`` it starts from the newest savepoint instead, for a feed that came after it.
    """
    store = store or fresh_dir(spark, "savepoints")
    start = latest_savepoint(spark, store) if go_on else None
    saved = (table(spark, root, "saved_totals") if start is None else start).select("word", F.col("total").alias("restored"))
    fed = key_totals(feed_records(spark, root)).withColumnRenamed("total", "fed")
    restored, feed_total = F.coalesce("restored", F.lit(0)), F.coalesce("fed", F.lit(0))
    totals = stage_table(saved.join(fed, "word", "full").select(
        "word", restored.alias("restored_total"), feed_total.alias("feed_total"), (restored + feed_total).alias("total"),
        F.coalesce("records", F.lit(0)).alias("records")), "new-totals")
    write_table(totals.select("word", "total", F.current_timestamp().alias("saved_at")),
                join_path(store, f"savepoint={max([0, *numbered(spark, store, 'savepoint')]) + 1}"))
    return totals


def consumer_reset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and partition, how many records were processed again after its offset was set back.

    The records themselves are written to a table under the shared folder.
    """
    ranges = stage_table(rr.commit_ranges(table(spark, root, "offset_commits")), "commit-ranges")
    repeated = stage_table(rr.repeated_records(ranges, table(spark, root, "topic_records")), "repeated-records")
    return rr.reset_audit(ranges, repeated)
