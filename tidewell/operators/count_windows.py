"""Count windows: each key's records cut into runs of ``n`` in arrival order.

A record's position within its key comes from a distributed prefix count
(:func:`ordered_scan`), so a hot key does not land in one task; the runs are
then ordinary grouped aggregates.  Only complete runs produce a row; the
incomplete tail is reported by :func:`pending_count_windows`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arithmetic import floor_div
from tidewell.operators.scan import Agg, BucketPlan, ordered_scan
from tidewell.operators.windows import order_key

COUNT_WINDOW = 3


def number_records(records: DataFrame, key: str = "word", order: Sequence[str] = ("seq",),
                   plan: BucketPlan | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... per key in arrival order.

    ``seen`` has ``key`` and ``records``: how many records of a key came before these.
    """
    initial = None if seen is None else seen.select(key, F.col("records").alias("_pos"))
    out = ordered_scan(records, [Agg("_pos", "sum", F.lit(1).cast("bigint"))], order=list(order),
                       partition_by=[key], inclusive=True, plan=plan, initial=initial)
    return out.withColumn("position", F.col("_pos") - 1).drop("_pos")


def count_window_sum(records: DataFrame, n: int = COUNT_WINDOW, key: str = "word",
                     order: Sequence[str] = ("seq",), field: str = "cnt",
                     plan: BucketPlan | None = None) -> DataFrame:
    """Per key and complete run of ``n``: ``chunk``, 64-bit ``total``, ``first_ts_ms``, ``last_seq``."""
    numbered = number_records(records, key, order, plan).withColumn("chunk", floor_div(F.col("position"), n))
    return (numbered.groupBy(key, "chunk")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col(field).cast("bigint")).alias("total"),
                 F.min_by(F.col("ts_ms"), order_key(order)).alias("first_ts_ms"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("_n") == n)
            .drop("_n"))


def field_sum_count(records: DataFrame, field: str = "cnt", n: int = COUNT_WINDOW, key: str = "word",
                    order: Sequence[str] = ("seq",)) -> DataFrame:
    """Count-window sums in the record's own shape: ``field`` holds the sum, ``ts_ms`` the first."""
    sums = count_window_sum(records, n, key, order, field)
    return sums.select(key, "chunk", F.col("total").alias(field), F.col("first_ts_ms").alias("ts_ms"))


def pending_count_windows(records: DataFrame, n: int = COUNT_WINDOW, key: str = "word",
                          order: Sequence[str] = ("seq",), plan: BucketPlan | None = None) -> DataFrame:
    """Per key whose record count is not a multiple of ``n``: the waiting run's size, sum and first seq.

    Only a key's last run can hold fewer than ``n`` records, so the waiting run
    is the one chunk per key whose size is below ``n``: a grouped aggregate over
    the numbered records, with no join back to per-key counts.
    """
    numbered = number_records(records, key, order, plan).withColumn("chunk", floor_div(F.col("position"), n))
    return (numbered.groupBy(key, "chunk")
            .agg(F.count(F.lit(1)).alias("pending_records"),
                 F.sum(F.col("cnt").cast("bigint")).alias("pending_total"),
                 F.min("seq").alias("first_pending_seq"))
            .filter(F.col("pending_records") < n)
            .drop("chunk"))
