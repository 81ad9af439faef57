"""Stretches of activity per key in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_sessions(records: DataFrame, gap_ms: int = 30_000, key: str = "word") -> DataFrame:
    """``key, start_ms, end_ms, records, total``: records no more than ``gap_ms`` after the one before share a session.

    Records of one stretch of ``gap_ms + 1`` milliseconds always share a session, so
    each stretch is summed up before the shuffle.  What is then put in order per key is
    one row per stretch in use: a hot key costs no more rows than its time span has stretches.
    """
    ts, width = F.col("ts_ms"), F.lit(gap_ms + 1).cast("bigint")
    # Truncated division, one lower where a negative time leaves a remainder; never leaves 64 bits.
    stretch = F.call_function("div", ts, width) - F.when(ts % width < 0, F.lit(1)).otherwise(F.lit(0))
    parts = records.groupBy(key, stretch.alias("_stretch")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("records"),
        F.sum(F.col("cnt").cast("bigint")).alias("total"))
    in_time = Window.partitionBy(key).orderBy("_stretch")
    # NULL for the key's first stretch and for a silence too long for 64 bits: both start a session.
    silence = F.try_subtract(F.col("start_ms"), F.lag("end_ms").over(in_time))
    starts = F.when(silence <= gap_ms, F.lit(0)).otherwise(F.lit(1))
    numbered = parts.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_time))
    return numbered.groupBy(key, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("records").alias("records"), F.sum("total").alias("total")).drop("_session")
