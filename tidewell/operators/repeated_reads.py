"""Topic records that a consumer group processed more than once because its offset was set back.

A commit above the one before it processed the offsets in between; the first
commit processed all below its own.  How many commits processed a record is the
number of such ranges around its offset: a running sum over range edges and
records in offset order, computed with the distributed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.scan import Agg, ordered_scan

CONSUMER = ["group_id", "topic", "partition"]


def commit_ranges(commits: DataFrame) -> DataFrame:
    """Every commit with the range of offsets ``[begin, next_offset)`` it processed, and whether it was a reset."""
    before = F.lag("next_offset").over(Window.partitionBy(*CONSUMER).orderBy("committed_at", "commit_id"))
    return commits.select(*CONSUMER, "next_offset", F.coalesce(before, F.lit(0)).alias("begin")).withColumn(
        "reset", F.col("next_offset") < F.col("begin"))


def repeated_records(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """``group_id, topic, partition, offset, times`` for each record processed by more than one commit."""
    rewound = ranges.filter("reset").select(*CONSUMER).distinct()
    edges = ranges.filter(F.col("begin") < F.col("next_offset")).join(rewound, CONSUMER, "left_semi").select(
        *CONSUMER, F.inline(F.array(F.struct(F.col("begin").alias("offset"), F.lit(1).alias("step")),
                                    F.struct(F.col("next_offset").alias("offset"), F.lit(-1).alias("step")))))
    read = records.select("topic", "partition", "offset").distinct().join(rewound, ["topic", "partition"]).select(
        *CONSUMER, "offset", F.lit(0).alias("step"))
    points = edges.withColumn("is_record", F.lit(False)).union(read.withColumn("is_record", F.lit(True)))
    counted = ordered_scan(points, [Agg("times", "sum", F.col("step").cast("bigint"))], order=["offset", "is_record"],
                           partition_by=CONSUMER)
    return counted.filter(F.col("is_record") & (F.col("times") > 1)).select(*CONSUMER, "offset", "times")


def reset_audit(ranges: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per consumer group and partition: commits, resets, records read repeatedly and reads beyond the first."""
    commits = ranges.groupBy(*CONSUMER).agg(F.count(F.lit(1)).alias("commits"), F.count_if("reset").alias("resets"))
    again = repeated.groupBy(*CONSUMER).agg(F.count(F.lit(1)).alias("repeated_records"), F.sum(F.col("times") - 1).alias("extra_reads"))
    return commits.join(again, CONSUMER, "left").fillna(0, ["repeated_records", "extra_reads"])


def group_totals(ranges: DataFrame, repeated: DataFrame, records: DataFrame) -> DataFrame:
    """Per consumer group and word: the total it arrived at, the correct one, and the records it read repeatedly.

    ``records`` are parsed ones with their position.  A group has read every record below
    its highest commit at least once; only records read again meet the list of ``repeated`` ones.
    """
    place, cnt, none = ["topic", "partition"], F.col("cnt").cast("bigint"), F.lit(0).cast("bigint")
    reached = ranges.groupBy(*CONSUMER).agg(F.max("next_offset").alias("reached"))
    once = records.join(reached, place).filter(F.col("offset") < F.col("reached")).select(
        "group_id", "word", cnt.alias("once"), none.alias("again"), none.alias("n"))
    again = records.join(repeated, [*place, "offset"]).select(
        "group_id", "word", none.alias("once"), (cnt * (F.col("times") - 1)).alias("again"), F.lit(1).cast("bigint").alias("n"))
    return once.union(again).groupBy("group_id", "word").agg(
        (F.sum("once") + F.sum("again")).alias("group_total"), F.sum("once").alias("correct_total"), F.sum("n").alias("repeated_records"))
