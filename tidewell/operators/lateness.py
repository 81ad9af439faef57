"""Watermarks, lateness and window emissions with late re-emission.

The rules, in milliseconds, for window size ``size``, allowed lateness
``lateness`` and watermark delay ``delay``:

* A record's watermark is the highest ``ts_ms`` among records earlier in
  arrival order, of any key, minus ``delay`` (NULL for the first record).
* With ``last = window_start + size - 1``, a record is ``on_time`` if the
  watermark is NULL or below ``last``, ``late`` if ``last <= watermark <
  last + lateness`` and ``dropped`` otherwise.  Lateness is judged per window,
  so a record behind the watermark is on time while its window is open.
* A window's on-time records are emitted once, right after the first record
  (of any key) that lifts the watermark to ``last``; with no such record they
  are emitted at end of input with a NULL ``emit_seq``.  Each late record then
  emits the window's new full total.  Emissions replace one another.

Everything is computed from distributed prefix scans (:mod:`tidewell.operators.scan`):
no step orders the whole input in one task.  :func:`advance_windows` takes the
watermark and open windows carried from earlier input, so a stream that calls
it once per micro-batch emits exactly what one call over the whole table does.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arithmetic import floor_div
from tidewell.functions.timefmt import window_start
from tidewell.operators.scan import Agg, BucketPlan, bucket_range, bucket_sizing, ordered_scan, plan_buckets
from tidewell.operators.windows import WINDOW_MS, order_key

LATENESS_MS = 1000
DELAY_MS = 0

EMISSION_COLUMNS = ["word", "window_start_ms", "window_end_ms", "total", "first_ts_ms", "status", "emit_seq"]
OPEN_WINDOW_COLUMNS = ["word", "window_start_ms", "total", "first", "closed"]


WINDOWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class LatenessSpec:
    """Window size, allowed lateness and watermark delay, in milliseconds."""

    size_ms: int = WINDOW_MS
    lateness_ms: int = LATENESS_MS
    delay_ms: int = DELAY_MS


@dataclass(frozen=True)
class LatenessPlans:
    """Bucket edges for the arrival-order scans and the window-index scan, and the highest event time."""

    seq: BucketPlan
    reach: BucketPlan  # distinct window indexes, so the width bounds a bucket whatever the outliers
    max_ts: int | None = None


def plan_lateness(records: DataFrame, spec: LatenessSpec = LatenessSpec(), order: Sequence[str] = ("seq",),
                  windows: tuple[int | None, int | None] = (None, None)) -> LatenessPlans:
    """Both bucket plans from one aggregate over the records (a single small action).

    ``windows`` widens the window-index range to cover windows carried from
    earlier input (their lowest and highest start).
    """
    row = records.agg(*bucket_range(F.col(order[0])), F.min("ts_ms").alias("t0"), F.max("ts_ms").alias("t1")).first()
    seq = bucket_sizing(row["lo"], row["hi"], row["n"], row["ranks"])
    size = spec.size_ms
    lows, highs = [], []
    if row["n"]:
        lows.append((row["t0"] - (size - 1) - spec.delay_ms) // size)
        highs.append(row["t1"] // size)
    if windows[0] is not None:
        lows.append(windows[0] // size)
        highs.append(windows[1] // size)
    reach = BucketPlan(-max(highs), WINDOWS_PER_BUCKET) if lows else BucketPlan(0, 1)
    return LatenessPlans(seq, reach, row["t1"])


def track_watermark(records: DataFrame, delay_ms: int = DELAY_MS, order: Sequence[str] = ("seq",),
                    carried_max_ts: Column | None = None, plan: BucketPlan | None = None) -> DataFrame:
    """Add ``watermark_ms``: the highest earlier ``ts_ms`` of any key, minus ``delay_ms``.

    ``carried_max_ts`` is the highest event time seen before these records.
    """
    initial = {"_max_before": carried_max_ts} if carried_max_ts is not None else None
    out = ordered_scan(records, [Agg("_max_before", "max", F.col("ts_ms"))], order=list(order),
                       inclusive=False, plan=plan, initial=initial)
    return out.withColumn("watermark_ms", F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def status_of(watermark: Column, start: Column, spec: LatenessSpec) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a record of the window at ``start``."""
    last = start + F.lit(spec.size_ms - 1)
    return (F.when(watermark.isNull() | (watermark < last), F.lit("on_time"))
            .when(watermark < last + F.lit(spec.lateness_ms), F.lit("late"))
            .otherwise(F.lit("dropped")))


def classify_lateness(records: DataFrame, spec: LatenessSpec = LatenessSpec(), order: Sequence[str] = ("seq",),
                      carried_max_ts: Column | None = None, plan: BucketPlan | None = None) -> DataFrame:
    """Each record with ``window_start_ms``, ``watermark_ms`` and ``status``."""
    marked = track_watermark(records, spec.delay_ms, order, carried_max_ts, plan)
    start = window_start(F.col("ts_ms"), spec.size_ms)
    return (marked.withColumn("window_start_ms", start)
            .withColumn("status", status_of(F.col("watermark_ms"), F.col("window_start_ms"), spec)))


def dropped_records(classified: DataFrame) -> DataFrame:
    """Records discarded because their window's allowed lateness had expired."""
    return (classified.filter(F.col("status") == "dropped")
            .select("seq", "word", "ts_ms", "cnt", "window_start_ms", "watermark_ms"))


def _first_key(order: Sequence[str]) -> Column:
    """Struct that sorts in arrival order and carries the record's event time."""
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col("ts_ms").alias("ts"))


def _first_record(order: Sequence[str]) -> Column:
    """The smallest :func:`_first_key` of a group; a single order column needs no struct buffer, so Spark can hash."""
    if len(order) > 1:
        return F.min(_first_key(order))
    return F.struct(F.min(order[0]).alias("o0"), F.min_by("ts_ms", order[0]).alias("ts"))


def closing_seq(records: DataFrame, windows: DataFrame, spec: LatenessSpec,
                order: Sequence[str] = ("seq",), plan: BucketPlan | None = None) -> DataFrame:
    """For each ``window_start_ms`` in ``windows``: ``emit_seq``, the first record that closes it.

    A record with event time ``t`` lifts the watermark to ``t - delay``, which
    closes every window whose last millisecond is at most that; its reach is
    the highest such window index.  The closer of window ``j`` is the earliest
    record whose reach is at least ``j``: a suffix minimum of ``seq`` over the
    reach axis, computed with the same two-pass scan.  Windows no record closes
    get a NULL ``emit_seq``.
    """
    size = spec.size_ms
    reach = floor_div(F.col("ts_ms") - F.lit(size - 1 + spec.delay_ms), size)
    closers = (records.groupBy(reach.alias("idx")).agg(F.min("seq").alias("m"))
               .withColumn("q", F.lit(0)))
    queries = (windows.select(floor_div(F.col("window_start_ms"), size).alias("idx")).distinct()
               .withColumn("m", F.lit(None).cast("bigint")).withColumn("q", F.lit(1)))
    points = closers.unionByName(queries).withColumn("neg", -F.col("idx"))
    scanned = ordered_scan(points, [Agg("emit_seq", "min", F.col("m"))], order=["neg", "q"], inclusive=True,
                           plan=plan or plan_buckets(points, "neg"))
    return (scanned.filter(F.col("q") == 1)
            .select((F.col("idx") * F.lit(size)).alias("window_start_ms"), "emit_seq"))


def advance_windows(records: DataFrame, spec: LatenessSpec = LatenessSpec(), order: Sequence[str] = ("seq",),
                    carried: DataFrame | None = None, carried_max_ts: Column | None = None,
                    final: bool = True, classified: DataFrame | None = None,
                    plans: LatenessPlans | None = None):
    """Emissions for ``records`` given the state left by earlier input.

    ``carried`` holds the open windows (``OPEN_WINDOW_COLUMNS``) and
    ``carried_max_ts`` the highest event time so far; ``plans`` (from
    :func:`plan_lateness`) saves the bucket-edge actions.  Returns
    ``(emissions, open_windows)``; with ``final`` the windows still waiting
    for their on-time emission are flushed with a NULL ``emit_seq`` and no
    open windows are returned.
    """
    size = spec.size_ms
    cls = classified if classified is not None else classify_lateness(
        records, spec, order, carried_max_ts, plan=plans.seq if plans else None)
    accepted = cls.filter(F.col("status") != "dropped")

    # One shuffle by window serves the sums, the join with the closing records and the late emissions.
    places = [f"o{i}" for i in range(len(order))]
    parts = accepted.select("word", "window_start_ms", F.col("cnt").cast("bigint").alias("n"), *[F.col(c).alias(o) for c, o in zip(order, places)],
                            F.col("ts_ms").alias("ts"), (F.col("status") == "late").alias("late"))
    if carried is not None:
        parts = parts.unionByName(carried.filter(~F.col("closed")).select(
            "word", "window_start_ms", F.col("total").alias("n"), "first.*", F.lit(False).alias("late")))
    if not final:
        # Implied by the test for a closing record below; said here, it holds for both uses of ``summed``.
        parts = parts.filter(F.col("window_start_ms").isNotNull())
    spread = plans.seq.spread(parts, "window_start_ms") if plans else parts.repartition("window_start_ms")
    summed = spread.groupBy("word", "window_start_ms").agg(
        F.sum(F.when(~F.col("late"), F.col("n"))).alias("total"), F.min_by("ts", F.when(~F.col("late"), order_key(places))).alias("first_ts_ms"),
        F.min("late").alias("only_late"), F.max("late").alias("any_late"))
    pending = summed.filter(~F.col("only_late")).select("word", "window_start_ms", "total", "first_ts_ms")
    closers = closing_seq(cls, parts.select("window_start_ms"), spec, order, plan=plans.reach if plans else None)
    closed_now = pending.join(closers, on="window_start_ms", how="left")
    on_time_emits = closed_now if final else closed_now.filter(F.col("emit_seq").isNotNull())
    on_time_emits = on_time_emits.select(
        "word", "window_start_ms", (F.col("window_start_ms") + F.lit(size)).alias("window_end_ms"),
        "total", "first_ts_ms", F.lit("on_time").alias("status"), "emit_seq")

    # A window's on-time records all arrive before its first late one, so a late
    # emission is the window's on-time total plus a running sum over late
    # records only: the scan touches the few late rows, not every accepted row.
    late = accepted.filter(F.col("status") == "late")
    running = ordered_scan(late, [Agg("_run", "sum", F.col("cnt").cast("bigint")), Agg("_fst", "min", _first_key(order))],
                           order=list(order), partition_by=["word", "window_start_ms"], inclusive=True,
                           plan=plans.seq if plans else None)
    # Word and window as one column, as a word may be NULL.
    window = F.struct("word", "window_start_ms").alias("window")
    bases = summed.filter(F.col("any_late")).select(window, "total", "first_ts_ms")
    running = running.withColumn("window", window).join(bases, on="window", how="left")
    totals, firsts = [F.col("total")], [F.col("first_ts_ms")]
    if carried is not None:
        closed_before = carried.filter(F.col("closed")).select(
            window, F.col("total").alias("_closed_total"), F.col("first.ts").alias("_closed_first"))
        running = running.join(closed_before, on="window", how="left")
        totals.append(F.col("_closed_total"))
        firsts.append(F.col("_closed_first"))
    late_emits = running.select(
        "word", "window_start_ms", (F.col("window_start_ms") + F.lit(size)).alias("window_end_ms"),
        (F.coalesce(*totals, F.lit(0)) + F.col("_run")).alias("total"),
        F.coalesce(*firsts, F.col("_fst.ts")).alias("first_ts_ms"),
        F.lit("late").alias("status"), F.col("seq").alias("emit_seq"))
    emissions = on_time_emits.unionByName(late_emits)
    if final:
        return emissions, None

    if plans is not None:
        max_ts = F.lit(plans.max_ts).cast("bigint")
    else:
        max_ts = cls.agg(F.max("ts_ms")).scalar()
    if carried_max_ts is not None:
        max_ts = F.greatest(max_ts, carried_max_ts)
    watermark = max_ts - F.lit(spec.delay_ms)
    last = F.col("window_start_ms") + F.lit(size - 1)
    # Only windows that a later record can still reach are summed up again.
    unexpired = watermark.isNull() | (watermark < last + F.lit(spec.lateness_ms))
    merged = (accepted.filter(unexpired).groupBy("word", "window_start_ms")
              .agg(F.sum(F.col("cnt").cast("bigint")).alias("b_total"), _first_record(order).alias("b_first")))
    if carried is not None:
        merged = merged.join(carried.filter(unexpired), on=["word", "window_start_ms"], how="full")
    else:
        merged = (merged.withColumn("total", F.lit(None).cast("bigint"))
                  .withColumn("first", F.lit(None).cast(merged.schema["b_first"].dataType)))
    open_windows = merged.select(
        "word", "window_start_ms",
        (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("b_total"), F.lit(0))).alias("total"),
        F.least(F.col("first"), F.col("b_first")).alias("first"),
        F.coalesce(watermark >= last, F.lit(False)).alias("closed"))
    return emissions, open_windows


def window_updates(records: DataFrame | None, spec: LatenessSpec = LatenessSpec(), order: Sequence[str] = ("seq",),
                   classified: DataFrame | None = None, plans: LatenessPlans | None = None) -> DataFrame:
    """Every window emission over the whole input, end-of-input flush included."""
    emissions, _ = advance_windows(records, spec, order, final=True, classified=classified, plans=plans)
    return emissions.select(*EMISSION_COLUMNS)


def window_final_totals(classified: DataFrame, spec: LatenessSpec = LatenessSpec(),
                        order: Sequence[str] = ("seq",)) -> DataFrame:
    """Per window with accepted records: final total, first event time and emission count."""
    accepted = classified.filter(F.col("status") != "dropped")
    return (accepted.groupBy("word", "window_start_ms")
            .agg(F.sum(F.col("cnt").cast("bigint")).alias("total"),
                 _first_record(order).getField("ts").alias("first_ts_ms"),
                 (F.max((F.col("status") == "on_time").cast("bigint"))
                  + F.sum((F.col("status") == "late").cast("bigint"))).alias("emissions"))
            .select("word", "window_start_ms", (F.col("window_start_ms") + F.lit(spec.size_ms)).alias("window_end_ms"),
                    "total", "first_ts_ms", "emissions"))


def lateness_summary(classified: DataFrame) -> DataFrame:
    """Per window: record counts by status and the count dropped."""
    status = F.col("status")
    cnt = F.col("cnt").cast("bigint")
    return (classified.groupBy("word", "window_start_ms")
            .agg(F.sum((status == "on_time").cast("bigint")).alias("on_time_records"),
                 F.sum((status == "late").cast("bigint")).alias("late_records"),
                 F.sum((status == "dropped").cast("bigint")).alias("dropped_records"),
                 F.coalesce(F.sum(F.when(status == "dropped", cnt)), F.lit(0).cast("bigint")).alias("dropped_total")))


def status_summary(classified: DataFrame) -> DataFrame:
    """One row per status that occurs: record count and 64-bit total."""
    return (classified.groupBy("status")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("cnt").cast("bigint")).alias("total")))


def key_reconciliation(classified: DataFrame) -> DataFrame:
    """Per key: input total, accepted total, dropped total and windows with accepted records.

    Sums go first per window, then per key, so each stage is a partial aggregate.
    """
    status = F.col("status")
    cnt = F.col("cnt").cast("bigint")
    per_window = (classified.groupBy("word", "window_start_ms")
                  .agg(F.sum(cnt).alias("i"),
                       F.sum(F.when(status != "dropped", cnt)).alias("a"),
                       F.sum(F.when(status == "dropped", cnt)).alias("d"),
                       F.max((status != "dropped").cast("int")).alias("w")))
    zero = F.lit(0).cast("bigint")
    return (per_window.groupBy("word")
            .agg(F.sum("i").alias("input_total"),
                 F.coalesce(F.sum("a"), zero).alias("accepted_total"),
                 F.coalesce(F.sum("d"), zero).alias("dropped_total"),
                 F.sum("w").cast("bigint").alias("windows")))


def arrival_lateness(classified: DataFrame, unit: str = "hour") -> DataFrame:
    """Per wall-clock arrival period: record counts by status and how far records trailed the watermark.

    ``classified`` also has ``received_at``.  ``max_behind_ms`` is the
    largest ``watermark - ts_ms`` among the period's records (NULL when none
    was behind).
    """
    status = F.col("status")
    behind = F.col("watermark_ms") - F.col("ts_ms")
    return (classified.groupBy(F.date_trunc(unit, F.col("received_at")).alias("arrival_period"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum((status == "on_time").cast("bigint")).alias("on_time"),
                 F.sum((status == "late").cast("bigint")).alias("late"),
                 F.sum((status == "dropped").cast("bigint")).alias("dropped"),
                 F.max(F.when(behind > 0, behind)).alias("max_behind_ms")))
