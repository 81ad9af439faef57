"""Prefix aggregates in arrival order without a single-partition window.

``max(ts).over(Window.orderBy("seq"))`` moves every row into one task, and
``Window.partitionBy("word")`` does the same for a hot word.  :func:`ordered_scan`
computes the same prefix sums, minima and maxima in two distributed passes:

1. Rows are cut into contiguous buckets of the order column and each bucket
   is scanned on its own (one window partition per key and bucket).
2. Each bucket's total goes into a small table; an exclusive prefix over the
   buckets of a key gives what came before the bucket, which is joined back
   and combined with the in-bucket prefix.

With a key, only keys holding more rows than one bucket's width are cut into
buckets; the rest stay whole, so the per-bucket table has about one row per
key plus the hot keys' buckets, not one row per (key, bucket) pair.

Bucket edges come from one aggregate over the order column (a single small
action) and enter the plan as literals.  They follow the values' ranks where these are
spread unevenly, as times of arrival are, so that buckets hold similar numbers of rows.
The bucket count is capped, so the per-bucket table has a proven bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.arithmetic import floor_div

# Default sizing: aim for this many rows per bucket, within these bucket counts.
TARGET_ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 64
MAX_BUCKETS = 1_000_000
# A task sorts about this many rows, so that they fit its memory and nothing is spilled.
ROWS_PER_TASK = 500_000
# Values are looked up at this many even ranks to see how they are spread.
RANKS = 1024


@dataclass(frozen=True)
class BucketPlan:
    """Contiguous buckets over one integer column.

    Without ``edges`` they are equally wide: ``(value - lo) div width``.  With them, a
    value's bucket is the number of edges up to it, and each stretch between edges
    is cut into ``parts`` equally wide ones, the last stretch ending at ``hi``.
    ``rows`` is how many rows a bucket holds on average; a key with more is split.
    ``tasks`` is how many tasks the rows need, as far as it is known.
    """

    lo: int
    width: int
    rows: int = 1
    edges: tuple[int, ...] = ()
    parts: int = 1
    hi: int = 0
    tasks: int = 0

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """``df`` partitioned by ``columns``, over at least ``tasks`` tasks.

        Left to itself, Spark merges partitions by their compressed size, and rows that
        compress well then outgrow a task's memory.
        """
        enough = self.tasks <= df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(*columns) if enough else df.repartition(self.tasks, *columns)

    def assign(self, df: DataFrame, value: Column, out: str) -> DataFrame:
        """``df`` with the bucket of ``value`` as column ``out``."""
        if not self.edges:
            return df.withColumn(out, floor_div(value - F.lit(self.lo), self.width))

        def numbers(values: Sequence[int]) -> Column:
            return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
        # A binary search, one projection a step, so that each is compiled once.
        edges, df = numbers(self.edges), df.withColumn(out, F.lit(0).cast("bigint"))
        for step in (1 << i for i in reversed(range(len(self.edges).bit_length()))):
            reached = F.get(edges, (F.col(out) + F.lit(step - 1)).cast("int")) <= value
            df = df.withColumn(out, F.col(out) + F.when(reached, F.lit(step)).otherwise(F.lit(0)))
        if self.parts == 1:
            return df
        starts, ends = [self.lo, *self.edges], [*self.edges, self.hi + 1]
        widths = [max(1, -(-(end - start) // self.parts)) for start, end in zip(starts, ends)]
        place = F.col(out).cast("int")
        part = F.call_function("div", value - F.get(numbers(starts), place), F.get(numbers(widths), place))
        return df.withColumn(out, F.col(out) * F.lit(self.parts) + F.least(part, F.lit(self.parts - 1)))


def bucket_range(value: Column) -> list[Column]:
    """Aggregates that :func:`bucket_sizing` needs: ``lo``, ``hi``, ``n`` and ``ranks``, the values at even ranks."""
    shares = F.split(F.lit(",".join(str(i / RANKS) for i in range(1, RANKS))), ",").cast("array<double>")
    value = value.cast("bigint")
    return [F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n"),
            F.percentile_approx(value, shares, 10 * RANKS).alias("ranks")]


def bucket_sizing(lo: int | None, hi: int | None, n: int, ranks: Sequence[int] | None = None,
                  target_rows: int = TARGET_ROWS_PER_BUCKET, min_buckets: int = MIN_BUCKETS, max_buckets: int = MAX_BUCKETS) -> BucketPlan:
    """Buckets for ``n`` values between ``lo`` and ``hi``.

    Values that lie evenly get equally wide buckets.  Otherwise the edges are taken
    by rank, so that a few values far from the rest don't crowd these into one bucket:
    at most one in ``RANKS`` of the rows share the stretch of such a value.
    """
    if not n or lo is None or hi is None:
        return BucketPlan(0, 1)
    buckets = max(min_buckets, min(max_buckets, -(-n // target_rows)))
    width = max(1, -(-(hi - lo + 1) // buckets))
    rows, tasks = -(-n // buckets), -(-n // ROWS_PER_TASK)
    step = max(1, RANKS // buckets)
    edges = [lo, *(ranks or [])[step - 1::step], hi]
    few = n <= RANKS * min_buckets  # one task scans so many rows at once
    if not ranks or few or 2 * len(edges) * min(b - a for a, b in zip(edges[:-2], edges[1:-1])) >= hi - lo:
        return BucketPlan(int(lo), int(width), rows, tasks=tasks)
    return BucketPlan(int(lo), int(width), rows, tuple(sorted({*edges[1:-1]})), -(-buckets // RANKS), int(hi), tasks)


def plan_buckets(df: DataFrame, column: Column | str, target_rows: int = TARGET_ROWS_PER_BUCKET,
                 min_buckets: int = MIN_BUCKETS, max_buckets: int = MAX_BUCKETS) -> BucketPlan:
    """Buckets over ``column`` of ``df`` from one aggregate (a single small action).

    The edges become literals, so every branch of a plan that buckets the same
    rows shares one canonical plan and Spark reuses its shuffle.
    """
    row = df.agg(*bucket_range(F.col(column) if isinstance(column, str) else column)).first()
    return bucket_sizing(*row, target_rows, min_buckets, max_buckets)


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, inner: Column, prior: Column) -> Column:
    if how == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(prior, F.lit(0))
    if how == "max":
        return F.greatest(inner, prior)
    return F.least(inner, prior)


@dataclass(frozen=True)
class Agg:
    """One prefix aggregate: output column, ``sum``/``max``/``min`` and its input."""

    out: str
    how: str
    value: Column


def ordered_scan(df: DataFrame, aggs: Sequence[Agg], order: Sequence[str],
                 partition_by: Sequence[str] = (), inclusive: bool = True,
                 plan: BucketPlan | None = None,
                 initial: DataFrame | dict[str, Column] | None = None) -> DataFrame:
    """Add prefix aggregates over rows ordered by ``order`` within ``partition_by``.

    ``inclusive`` counts the current row.  ``initial`` gives a starting value per
    aggregate: a DataFrame keyed by ``partition_by`` with one column per output,
    or (without ``partition_by``) a dict of scalar Columns.  Empty prefixes give
    0 for sums and NULL for minima and maxima.
    """
    keys = list(partition_by)
    plan = plan or plan_buckets(df, order[0])
    temp = [f"_v{i}" for i in range(len(aggs))]
    df = plan.assign(df, F.col(order[0]), "_b")
    if keys:
        # Only keys with more rows than an average bucket are split into seq
        # buckets; every other key fits one window partition as it is.  There
        # are fewer such keys than buckets, so the list of their 64-bit
        # hashes is broadcast; a hash collision only splits a key that did not
        # need it, which gives the same result.
        key_hash = F.xxhash64(*[F.col(k) for k in keys])
        hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > F.lit(plan.rows))
               .select(key_hash.alias("_kh")).dropDuplicates(["_kh"]).withColumn("_hot", F.lit(True)))
        df = df.withColumn("_kh", key_hash).join(F.broadcast(hot), on="_kh", how="left").drop("_kh")
        df = df.withColumn("_b", F.when(F.col("_hot"), F.col("_b")).otherwise(F.lit(0).cast("bigint"))).drop("_hot")
    staged = plan.spread(df, *keys, "_b")
    for name, agg in zip(temp, aggs):
        staged = staged.withColumn(name, agg.value)

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = staged
    for name, agg in zip(temp, aggs):
        scanned = scanned.withColumn(f"{name}_in", _AGGS[agg.how](name).over(within))

    # Taken before the shuffle, so that each task sends one row per bucket on, not all rows a second time.
    summary = df.groupBy(*keys, "_b").agg(*[_AGGS[a.how](a.value).alias(f"{n}_b") for n, a in zip(temp, aggs)])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*keys, "_b", *[_AGGS[a.how](f"{n}_b").over(before).alias(f"{n}_p")
                                          for n, a in zip(temp, aggs)])
    if isinstance(initial, DataFrame):
        init = initial.select(*keys, *[F.col(a.out).alias(f"{n}_i") for n, a in zip(temp, aggs)])
        prior = prior.join(init, on=keys, how="left").select(
            *keys, "_b", *[_combine(a.how, F.col(f"{n}_p"), F.col(f"{n}_i")).alias(f"{n}_p")
                           for n, a in zip(temp, aggs)])
    elif isinstance(initial, dict):
        prior = prior.select(*keys, "_b", *[
            (_combine(a.how, F.col(f"{n}_p"), initial[a.out]) if a.out in initial else F.col(f"{n}_p")).alias(f"{n}_p")
            for n, a in zip(temp, aggs)])
    if not keys:
        prior = F.broadcast(prior)

    joined = scanned.join(prior, on=[*keys, "_b"], how="inner")
    for name, agg in zip(temp, aggs):
        joined = joined.withColumn(agg.out, _combine(agg.how, F.col(f"{name}_in"), F.col(f"{name}_p")))
    drop = ["_b", *temp, *[f"{n}_in" for n in temp], *[f"{n}_p" for n in temp]]
    return joined.drop(*drop)
