"""The corpus tables under one folder, as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import join_path

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def bound_batches(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of a few megabytes instead of 10,000 rows, however long they are.

    The session keeps this setting, because Spark reads it when a result is written.
    A limit that the session already has stays.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
