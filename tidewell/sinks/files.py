"""File sinks with idempotent per-batch output.

Streaming jobs write each micro-batch under ``<root>/batch_id=<n>`` with
overwrite, so a batch that is retried after a failure replaces its own files
instead of adding a second copy.  Reading ``<root>`` back yields each batch
once; the ``batch_id`` partition column is kept or dropped as needed.

Tables are compressed with Zstandard and text with gzip, as log lines are mostly the
same words over and over; Spark's readers unpack both by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import fresh_dir, join_path


TABLE_CODEC, TEXT_CODEC = "zstd", "gzip"


def write_log(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of ``column``."""
    df.select(column).write.mode("overwrite").text(path, compression=TEXT_CODEC)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing an earlier attempt at the same path."""
    df.write.mode("overwrite").parquet(path, compression=TABLE_CODEC)


def batch_path(root: str, batch_id: int) -> str:
    return join_path(root, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", column: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a retried attempt."""
    out = df.select(column) if column else df
    codec = TABLE_CODEC if fmt == "parquet" else TEXT_CODEC
    out.write.mode("overwrite").format(fmt).option("compression", codec).save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None, keep_batch_id: bool = False) -> DataFrame:
    """All batches written under ``root`` as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", root).parquet(join_path(root, "batch_id=*"))
    return df if keep_batch_id else df.drop("batch_id")


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    Jobs whose plans read the same derived rows in several branches stage them
    first: the rows are computed once, lineage is cut (a lost executor re-reads
    the table instead of recomputing from the raw input), and the written
    files split into parallel read tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=TABLE_CODEC)
    return spark.read.parquet(path)
