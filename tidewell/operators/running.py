"""Running per-key totals in arrival order.

``total`` is the sum of ``cnt`` over the key's records up to and including the
current one.  It is computed with :func:`ordered_scan`, so a key holding a large
share of the rows is spread over many tasks instead of one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arithmetic import wrap_int32
from tidewell.functions.render import log_line, record_text
from tidewell.operators.scan import Agg, BucketPlan, ordered_scan

RUNNING_COLUMNS = ["seq", "word", "cnt", "total", "ts_ms"]


def running_sum(records: DataFrame, key: str = "word", order: Sequence[str] = ("seq",),
                saved: DataFrame | None = None, wrap: bool = False,
                plan: BucketPlan | None = None) -> DataFrame:
    """Each record with its key's running ``total``.

    ``saved`` holds starting totals per key (columns ``key`` and ``total``), as a
    run resumed from stored totals needs; keys missing from it start at 0.
    """
    initial = None
    if saved is not None:
        initial = saved.select(F.col(key), F.col("total").cast("bigint").alias("total"))
    out = ordered_scan(records, [Agg("total", "sum", F.col("cnt").cast("bigint"))],
                       order=list(order), partition_by=[key], inclusive=True, plan=plan, initial=initial)
    total = wrap_int32(F.col("total")) if wrap else F.col("total")
    return out.select("seq", key, "cnt", total.alias("total"), "ts_ms", *[c for c in order if c not in ("seq", key, "cnt")])


def render_running(rows: DataFrame) -> DataFrame:
    """``(seq, text)`` with count, running sum and timestamp in the record's text form."""
    return rows.select("seq", record_text(F.col("word"), F.col("cnt"), F.col("total"), F.col("ts_ms")).alias("text"))


def with_log_line(rows: DataFrame) -> DataFrame:
    """Add the sink's log line for each running-total row."""
    text = record_text(F.col("word"), F.col("cnt"), F.col("total"), F.col("ts_ms"))
    return rows.withColumn("line", log_line(text))


def totals_as_of(records: DataFrame, as_of_seq: int | Column, key: str = "word") -> DataFrame:
    """Per key, the total, record count and last ``seq`` over records with ``seq <= as_of_seq``."""
    bound = as_of_seq if isinstance(as_of_seq, Column) else F.lit(as_of_seq)
    return (records.filter(F.col("seq") <= bound)
            .groupBy(key)
            .agg(F.sum(F.col("cnt").cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("records"),
                 F.max("seq").alias("last_seq")))


def final_totals(records: DataFrame, key: str = "word") -> DataFrame:
    """Per key, the total after all records and the last ``seq`` that touched it."""
    return records.groupBy(key).agg(F.sum(F.col("cnt").cast("bigint")).alias("total"),
                                    F.max("seq").alias("last_seq"))
