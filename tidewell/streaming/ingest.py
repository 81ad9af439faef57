"""Topic ingest: a stream of topic records into tables of typed records and rejects.

The stream starts at given positions.  Each micro-batch writes its typed records
and its rejects and only then the group's new offsets, all under its batch id
with overwrite, so a replayed batch adds nothing twice.  Each partition's next offset
is carried from batch to batch: whatever lies below it has been read, so copies of a
record are dropped whenever they arrive, and one row per partition is all that is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.functions.parsing import parsed_line, strip_one_cr
from tidewell.operators import offsets as of
from tidewell.session import join_path
from tidewell.sinks.files import read_batches, write_batch
from tidewell.sinks.folders import OwnFolders
from tidewell.sources.topics import decoded, kafka_reader_options, read_kafka, starting_offsets_json
from tidewell.streaming.state import CarriedTable

TYPED_SCHEMA = "partition int, offset long, word string, ts_ms long, cnt int"
MARKS = T.StructType().add("partition", "integer").add("next_offset", "long")
REJECT_SCHEMA = "partition int, offset long, value_text string"


@dataclass(frozen=True)
class IngestPaths:
    work: str

    records = property(lambda self: join_path(self.work, "records"))
    rejects = property(lambda self: join_path(self.work, "rejects"))
    offsets = property(lambda self: join_path(self.work, "offsets"))
    checkpoint = property(lambda self: join_path(self.work, "checkpoints", "ingest"))


def live_records(spark: SparkSession, servers: str, topic: str, positions: DataFrame) -> DataFrame:
    """The topic on a broker as a stream that starts at ``positions``; needs the Kafka connector."""
    return read_kafka(spark, kafka_reader_options(servers, topic, starting_offsets_json(topic, positions)), stream=True)


def run_topic_ingest(stream: DataFrame, positions: DataFrame, topic: str, group: str, work: str) -> IngestPaths:
    """Ingest all records now available from ``positions`` on and stop; a later call resumes.

    A partition's records must arrive in the order of their offsets, as a topic delivers them.
    """
    paths, spark = IngestPaths(work), stream.sparkSession
    marks = CarriedTable(spark, join_path(work, "marks"), MARKS, ["partition"], OwnFolders(spark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = marks.after(batch_id - 1).withColumnRenamed("next_offset", "held")
        starts = positions.join(held, "partition", "left").select("partition", F.coalesce("held", "start_offset").alias("start_offset"))
        batch = of.read_from(batch, topic, starts).persist()
        line = F.col("value_text")
        rows = decoded(batch).select("partition", "offset", "value_text", parsed_line(strip_one_cr(line)).alias("p"))
        good = line.isNotNull() & F.coalesce(F.col("p.ok"), F.lit(False))
        write_batch(rows.where(good).select("partition", "offset", "p.word", "p.ts_ms", "p.cnt"), paths.records, batch_id)
        write_batch(rows.where(~good).select("partition", "offset", "value_text"), paths.rejects, batch_id)
        write_batch(of.new_commits(batch, group), paths.offsets, batch_id)
        marks.store(batch_id, batch.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))
        batch.unpersist()

    query = (stream.where(F.col("topic") == F.lit(topic)).writeStream.option("checkpointLocation", paths.checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def ingest_progress(spark: SparkSession, paths: IngestPaths, positions: DataFrame, committed: DataFrame) -> DataFrame:
    """Per partition of ``positions``: its start, how many records were read, parsed and rejected, and the next offset.

    A partition without new records keeps its offset in ``committed`` (``partition, committed``).
    """
    typed = read_batches(spark, paths.records, schema=TYPED_SCHEMA + ", batch_id long").select("partition", "offset", F.lit(1).alias("good"))
    rejects = read_batches(spark, paths.rejects, schema=REJECT_SCHEMA + ", batch_id long").select("partition", "offset", F.lit(0).alias("good"))
    read = typed.union(rejects).groupBy("partition").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), (F.max("offset") + 1).alias("next"))

    def number(value):
        return F.coalesce(value, F.lit(0)).cast("bigint")
    return positions.join(read, "partition", "left").join(committed, "partition", "left").select(
        "partition", "start_offset", "source", number(F.col("n")).alias("records_read"), number(F.col("good")).alias("parsed_records"),
        number(F.col("n") - F.col("good")).alias("rejected_records"), F.coalesce("next", "committed").alias("next_offset"))
