"""Named Parquet tables under one folder, read with Spark's columnar reader.

Only the columns and rows a query uses are read: Catalyst prunes the columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import join_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(join_path(root, f"{name}.parquet"))
