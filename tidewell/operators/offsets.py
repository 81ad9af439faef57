"""Consumer-group offsets: current commits, start positions, lag and new commits.

An offset names the next record to read.  A partition starts at an explicit
offset if one is given, else at the group's committed offset, else at the
reset policy's position: the log end for ``latest`` (nothing old is read) or
the first record for ``earliest``.  The group's current commit is its latest
commit row (greatest ``committed_at``, ties by greater ``commit_id``), so a
rewind to a lower offset counts.

Per-partition tables have one row per topic partition, a count bounded by the
topic's configuration rather than by its data, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.scan import Agg, ordered_scan
from tidewell.sources.topics import distinct_records

POLICIES = ("latest", "earliest")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the winning commit's id, offset and time."""
    latest = F.max_by(F.struct("commit_id", "next_offset", "committed_at"), F.struct("committed_at", "commit_id"))
    return (commits.groupBy("group_id", "topic", "partition").agg(latest.alias("c"))
            .select("group_id", "topic", "partition", "c.commit_id", "c.next_offset", "c.committed_at"))


def committed_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``(partition, committed)`` for one group and topic.

    ``commits`` is either a commit log (with ``commit_id`` and ``committed_at``)
    or an offsets table holding one current row per partition.
    """
    mine = commits.filter((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
    if "commit_id" in commits.columns:
        mine = latest_commits(mine)
    return mine.select("partition", F.col("next_offset").alias("committed"))


def log_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset present and log end (greatest offset + 1)."""
    return records.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                     (F.max("offset") + 1).alias("log_end"))


def start_positions(records: DataFrame, commits: DataFrame, topic: str, group: str,
                    policy: str = "latest", explicit: DataFrame | None = None) -> DataFrame:
    """Per partition of ``topic`` in ``records``: ``start_offset`` and its ``source``."""
    if policy not in POLICIES:
        raise ValueError(f"reset policy must be one of {POLICIES}")
    bounds = log_bounds(records.filter(F.col("topic") == F.lit(topic))).drop("topic")
    positions = bounds.join(F.broadcast(committed_offsets(commits, group, topic)), on="partition", how="left")
    if explicit is not None:
        seek = (explicit.filter(F.col("topic") == F.lit(topic))
                .groupBy("partition").agg(F.max("start_offset").alias("explicit")))
        positions = positions.join(F.broadcast(seek), on="partition", how="left")
    else:
        positions = positions.withColumn("explicit", F.lit(None).cast("bigint"))
    reset = F.col("log_end") if policy == "latest" else F.col("first_offset")
    return positions.select(
        "partition",
        F.coalesce(F.col("explicit"), F.col("committed"), reset).alias("start_offset"),
        F.when(F.col("explicit").isNotNull(), F.lit("explicit"))
        .when(F.col("committed").isNotNull(), F.lit("committed"))
        .otherwise(F.lit("reset")).alias("source"))


def read_from(records: DataFrame, topic: str, positions: DataFrame) -> DataFrame:
    """Distinct records of ``topic`` at or after each partition's ``start_offset``."""
    starts = F.broadcast(positions.select("partition", "start_offset"))
    wanted = records.join(starts, on="partition").filter(F.col("offset") >= F.col("start_offset"))
    return distinct_records(wanted.select(records.columns), topic)


def new_commits(read: DataFrame, group: str) -> DataFrame:
    """Per partition read: the group's next offset, one past the greatest offset read."""
    return (read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset"))


def merge_commits(commits: DataFrame, progress: DataFrame) -> DataFrame:
    """The offsets table after an upsert of ``progress`` over the current commits."""
    current = (latest_commits(commits) if "commit_id" in commits.columns else commits).select("group_id", "topic", "partition", F.col("next_offset").alias("old"))
    keys = ["group_id", "topic", "partition"]
    return (current.join(progress.select(*keys, F.col("next_offset").alias("new")), on=keys, how="full")
            .select(*keys, F.coalesce(F.col("new"), F.col("old")).alias("next_offset")))


def topic_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): committed offset, log end and lag."""
    current = latest_commits(commits).select("group_id", "topic", "partition",
                                             F.col("next_offset").alias("committed_offset"))
    ends = log_bounds(records).select("topic", "partition", F.col("log_end").alias("log_end_offset"))
    return (current.join(ends, on=["topic", "partition"], how="left")
            .select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))


def number_in_log_order(records: DataFrame) -> DataFrame:
    """Add ``message_no`` (1, 2, ...) in (partition, offset) order across one topic.

    Positions within each partition come from a distributed scan over offsets;
    the partitions before it add their record counts from a per-partition table.
    """
    within = ordered_scan(records, [Agg("_pos", "sum", F.lit(1).cast("bigint"))], order=["offset"],
                          partition_by=["partition"], inclusive=True)
    sizes = records.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("partition", F.coalesce(
        F.sum("_n").over(Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    return (within.join(F.broadcast(before), on="partition")
            .withColumn("message_no", F.col("_before") + F.col("_pos")).drop("_before", "_pos"))


def first_n(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records in (partition, offset) order, numbered from 1.

    ``orderBy(...).limit(n)`` plans a distributed top-n: each task keeps at most
    ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    head = records.orderBy("partition", "offset").limit(n)
    return head.withColumn("message_no", F.row_number().over(Window.orderBy("partition", "offset")).cast("int"))


def every_nth(records: DataFrame, n: int) -> DataFrame:
    """Records numbered in log order whose ``message_no`` is divisible by ``n``."""
    return number_in_log_order(records).filter(F.pmod(F.col("message_no"), F.lit(n)) == 0)


def latest_per_key(records: DataFrame) -> DataFrame:
    """The latest record of every key in each partition, as log compaction leaves it.

    Keys compare byte for byte.  A latest record without a value deletes its key, and
    records without a key belong to none.  ``superseded`` counts the key's earlier
    records; copies of one offset are one record.
    """
    latest = records.filter(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(
        F.max("offset").alias("offset"), F.max_by("value", "offset").alias("value"),
        (F.count_distinct("offset") - 1).alias("superseded"))
    return latest.filter(F.col("value").isNotNull())
