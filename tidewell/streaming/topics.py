"""The topic job as a stream: log each record's value, then commit the group's offsets.

Records arrive as a streaming DataFrame in Spark's Kafka row schema, from a
broker (:func:`tidewell.sources.topics.read_kafka` with ``stream=True``) or
from files of stored records.  Each micro-batch is read from the offsets the
group holds after the previous batch; the batch's rows and log lines are
written first and only then its new offsets, all under its batch id with
overwrite, so a retried batch neither loses nor repeats a commit.  A partition
first seen under the ``latest`` policy is positioned at the end of what it
has shown so far, as a consumer that joins a topic is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.render import log_line
from tidewell.operators import offsets as of
from tidewell.session import join_path
from tidewell.sinks.files import batch_path, read_batches, write_batch, write_table
from tidewell.sinks.folders import exists
from tidewell.sources.topics import decoded, distinct_records

OFFSETS_SCHEMA = "group_id string, topic string, partition int, next_offset long"
OUTPUT_SCHEMA = "topic string, partition int, offset long, value_text string, line string"
RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                 "timestamp timestamp, timestampType int")
RECORD_SCHEMA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


@dataclass(frozen=True)
class TopicJobPaths:
    work: str

    output = property(lambda self: join_path(self.work, "output"))
    log = property(lambda self: join_path(self.work, "log"))
    offsets = property(lambda self: join_path(self.work, "offsets"))
    checkpoint = property(lambda self: join_path(self.work, "checkpoints", "topic"))


def current_offsets(spark: SparkSession, paths: TopicJobPaths) -> DataFrame:
    """The offsets table after the last committed batch."""
    versions = spark.read.option("basePath", paths.offsets).schema(OFFSETS_SCHEMA + ", batch_id long") \
        .parquet(join_path(paths.offsets, "batch_id=*"))
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def run_topic_stream(spark: SparkSession, records: DataFrame, commits: DataFrame, topic: str, group: str,
                     work: str, policy: str = "latest") -> TopicJobPaths:
    """Process all records now available on the stream and stop; a later call resumes."""
    paths = TopicJobPaths(work)
    start = batch_path(paths.offsets, -1)
    if not exists(spark, join_path(start, "_SUCCESS")):
        current = commits if "commit_id" not in commits.columns else of.latest_commits(commits)
        write_table(current.select("group_id", "topic", "partition", "next_offset"), start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = spark.read.schema(OFFSETS_SCHEMA).parquet(batch_path(paths.offsets, batch_id - 1))
        mine = distinct_records(batch, topic)
        positions = of.start_positions(mine, held, topic, group, policy)
        read = decoded(of.read_from(mine, topic, positions))
        rows = read.select("topic", "partition", "offset", "value_text", log_line(F.col("value_text")).alias("line"))
        write_batch(rows, paths.output, batch_id)
        written = spark.read.parquet(batch_path(paths.output, batch_id))
        write_batch(written, paths.log, batch_id, fmt="text", column="line")
        seen = positions.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                                F.col("start_offset").alias("next_offset"))
        progress = of.new_commits(written, group)
        positioned = seen.join(progress.select("partition"), on="partition", how="left_anti").unionByName(progress)
        write_batch(of.merge_commits(held, positioned), paths.offsets, batch_id)

    query = (records.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def topic_output(spark: SparkSession, paths: TopicJobPaths) -> DataFrame:
    """Every row the job has logged, each batch once."""
    return read_batches(spark, paths.output, schema=OUTPUT_SCHEMA + ", batch_id long")


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored topic records in a folder, read as a stream; each new file is a new batch."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(folder)
