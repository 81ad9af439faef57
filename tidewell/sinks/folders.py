"""Folders on whatever file system Spark writes to: which exist, which are complete, and removal of one's own."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewell.session import join_path


def _at(spark: SparkSession, path: str):
    """The path's file system and the path itself, as Hadoop objects."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _at(spark, path)
    return system.exists(place)


def numbered(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers ``n`` of the complete tables ``<root>/<name>=<n>``, in ascending order.

    Spark adds a table's success mark last, so one that is still being written isn't among them.
    """
    system, place = _at(spark, root)
    if not system.exists(place):
        return []
    names = [status.getPath().getName() for status in system.listStatus(place)]
    found = [int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=")]
    return sorted(n for n in found if exists(spark, join_path(root, f"{name}={n}", "_SUCCESS")))


def next_version(spark: SparkSession, root: str, name: str) -> str:
    """The folder for the next table ``<root>/<name>=<n>``, after all that exist, unfinished ones included."""
    n = max([0, *numbered(spark, root, name)]) + 1
    while exists(spark, join_path(root, f"{name}={n}")):
        n += 1
    return join_path(root, f"{name}={n}")


class OwnFolders:
    """Folders that this run has written, so that it can remove them, and only them, once nothing needs them."""

    paths: set[str] = set()  # shared by all jobs of this process

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def add(self, path: str) -> str:
        self.paths.add(path)
        return path

    def remove(self, path: str) -> None:
        """Remove a folder of this run; others stay."""
        if path in self.paths:
            system, place = _at(self.spark, path)
            system.delete(place, True)
            self.paths.discard(path)
