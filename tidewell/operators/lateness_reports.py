"""Reports on records judged by :func:`tidewell.operators.lateness.classify_lateness`."""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.timefmt import window_start
from tidewell.operators.lateness import LatenessSpec, status_of
from tidewell.operators.scan import Agg, ordered_scan

STATUSES = ("on_time", "late", "dropped")


def lateness_by_range(classified: DataFrame, width: int = 100_000, delay_ms: int = 0) -> DataFrame:
    """Per range of ``width`` arrival numbers: records by status and the watermark at the range's end."""
    ranges = classified.groupBy(window_start(F.col("seq"), width).alias("range_start")).agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_records") for s in STATUSES], F.max("ts_ms").alias("highest"))
    reached = ordered_scan(ranges, [Agg("reached", "max", F.col("highest"))], order=["range_start"])
    return reached.select("range_start", *[f"{s}_records" for s in STATUSES],
                          (F.col("reached") - delay_ms).alias("end_watermark_ms"))


def lateness_tradeoff(classified: DataFrame, spec: LatenessSpec, settings: Sequence[int]) -> DataFrame:
    """For each allowed lateness in ``settings``: records by status, the sum lost and the emissions made.

    Watermarks don't depend on the allowed lateness, so one pass judges the
    records under all settings: first per window, then over all.
    """
    cnt = F.col("cnt").cast("bigint")
    status = {ms: status_of(F.col("watermark_ms"), F.col("window_start_ms"), replace(spec, lateness_ms=ms)) for ms in settings}
    per_window = classified.groupBy("word", "window_start_ms").agg(
        F.count_if(F.col("status") == "on_time").alias("on_time"),
        *[F.count_if(s == "late").alias(f"late_{ms}") for ms, s in status.items()],
        *[F.count_if(s == "dropped").alias(f"dropped_{ms}") for ms, s in status.items()],
        *[F.sum(F.when(s == "dropped", cnt)).alias(f"lost_{ms}") for ms, s in status.items()])

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))
    rows = [F.struct(F.lit(ms).cast("bigint").alias("lateness_ms"), total("on_time").alias("on_time_records"),
                     total(f"late_{ms}").alias("late_records"), total(f"dropped_{ms}").alias("dropped_records"),
                     total(f"lost_{ms}").alias("dropped_total"),
                     (F.count_if(F.col("on_time") > 0) + total(f"late_{ms}")).alias("emissions")) for ms in status]
    return per_window.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
