"""Tumbling event-time windows and their per-key sums.

A record's window starts at the largest multiple of ``size_ms`` not above its
``ts_ms`` and ends ``size_ms`` later (exclusive).  The sums are plain grouped
aggregates, so Spark plans a partial aggregate before the shuffle: a hot key or
a hot window costs one partial row per map task, not one row per record.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arithmetic import wrap_int32
from tidewell.functions.timefmt import format_epoch_ms, window_start

WINDOW_MS = 3000


def order_key(order: Sequence[str]):
    """A column (or struct of columns) that sorts records in arrival order, for ``min_by``."""
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def tumbling_windows(records: DataFrame, size_ms: int = WINDOW_MS, labels: bool = True) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` and, with ``labels``, their UTC text."""
    out = (records.withColumn("window_start_ms", window_start(F.col("ts_ms"), size_ms))
           .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))
    if labels:
        out = (out.withColumn("start_text", format_epoch_ms(F.col("window_start_ms")))
               .withColumn("end_text", format_epoch_ms(F.col("window_end_ms"))))
    return out


def window_sum(records: DataFrame, size_ms: int = WINDOW_MS, key: str = "word",
               order: Sequence[str] = ("seq",), wrap: bool = False) -> DataFrame:
    """Per key and window: 64-bit ``total`` of ``cnt`` and the first-arrived ``first_ts_ms``.

    ``first_ts_ms`` is the event time of the record earliest in ``order``, not the
    smallest event time.  ``wrap`` reduces totals to 32-bit ints with two's-complement
    wrapping, for consumers that store totals as int.
    """
    windowed = tumbling_windows(records, size_ms, labels=False)
    out = (windowed.groupBy(key, "window_start_ms")
           .agg(F.sum(F.col("cnt").cast("bigint")).alias("total"),
                F.min_by(F.col("ts_ms"), order_key(order)).alias("first_ts_ms"))
           .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))
    total = wrap_int32(F.col("total")) if wrap else F.col("total")
    return out.select(key, "window_start_ms", "window_end_ms", total.alias("total"), "first_ts_ms")


def field_sum(records: DataFrame, field: str = "cnt", size_ms: int = WINDOW_MS, key: str = "word",
              order: Sequence[str] = ("seq",), keep: Sequence[str] = ("ts_ms",)) -> DataFrame:
    """Sum ``field`` per key and window; the other ``keep`` fields come from the first record.

    The result has the record's own shape: ``field`` holds the 64-bit sum.
    """
    windowed = tumbling_windows(records, size_ms, labels=False)
    first = [F.min_by(c, order_key(order)).alias(c) for c in keep]
    return windowed.groupBy(key, "window_start_ms").agg(F.sum(F.col(field).cast("bigint")).alias(field), *first)
