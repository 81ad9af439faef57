"""Count windows of ``n`` records per word on a stream.

Each micro-batch numbers its records on from what their words had before and sums
them by window, as the table form does; a word's last window, with its size, sum and
first record, is carried to the next batch.  So a window that straddles batches is
complete in the batch that brings its ``n``-th record.  Complete windows are emitted
once; incomplete ones never are, even at end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.functions.arithmetic import floor_div
from tidewell.operators.count_windows import COUNT_WINDOW, number_records
from tidewell.operators.records import parse_records, read_lines
from tidewell.session import join_path
from tidewell.sinks.files import batch_path, read_batches, write_batch
from tidewell.sinks.folders import OwnFolders
from tidewell.sources.feed import stream_feed
from tidewell.streaming.state import CarriedTable

CHUNK_SCHEMA = "word string, chunk long, total long, first_ts_ms long, last_seq long"
LAST_CHUNK = (T.StructType().add("word", "string").add("chunk", "long").add("size", "long").add("total", "long")
              .add("first_ts_ms", "long").add("last_seq", "long"))


def continue_chunks(records: DataFrame, before: DataFrame, n: int) -> DataFrame:
    """Windows that ``records`` add to, as they stand now; ``before`` has each word's last window so far."""
    seen = before.select("word", (F.col("chunk") * n + F.col("size")).alias("records"))
    added = (number_records(records, seen=seen).groupBy("word", floor_div(F.col("position"), n).alias("chunk"))
             .agg(F.count(F.lit(1)).alias("size"), F.sum(F.col("cnt").cast("bigint")).alias("total"),
                  F.min_by("ts_ms", "seq").alias("first_ts_ms"), F.max("seq").alias("last_seq")))
    held = before.select("word", "chunk", *(F.col(c).alias(f"_{c}") for c in ("size", "total", "first_ts_ms")))
    return added.join(held, ["word", "chunk"], "left").select(
        "word", "chunk", *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("size", "total")),
        F.coalesce("_first_ts_ms", "first_ts_ms").alias("first_ts_ms"), "last_seq")


def run_count_windows(spark: SparkSession, source: str, work: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None, n: int = COUNT_WINDOW) -> DataFrame:
    """Process the feed files now in ``source``; returns every complete run emitted so far."""
    lines = read_lines(stream_feed(spark, source, pattern, max_files_per_trigger))
    out, own = join_path(work, "chunks"), OwnFolders(spark)
    last = CarriedTable(spark, join_path(work, "last_chunks"), LAST_CHUNK, ["word"], own)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = join_path(work, "batches")
        records, merged = own.add(batch_path(parts, batch_id)), own.add(batch_path(join_path(work, "merged"), batch_id))
        parse_records(batch).write.mode("overwrite").parquet(records)
        continue_chunks(spark.read.parquet(records), last.after(batch_id - 1), n).write.mode("overwrite").parquet(merged)
        chunks = spark.read.parquet(merged)
        write_batch(chunks.where(F.col("size") == n).drop("size"), out, batch_id)
        newest = chunks.groupBy("word").agg(F.max_by(F.struct(*LAST_CHUNK.names[1:]), "chunk").alias("v"))
        last.store(batch_id, newest.select("word", "v.*"))
        own.remove(records)
        own.remove(merged)

    query = (lines.writeStream.option("checkpointLocation", join_path(work, "checkpoints", "chunks")).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, out, schema=CHUNK_SCHEMA + ", batch_id long")
