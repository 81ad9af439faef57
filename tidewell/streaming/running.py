"""Durable per-word running totals on a stream, with an append-only history.

Every micro-batch runs the table operator :func:`tidewell.operators.running.running_sum`
inside ``foreachBatch``, starting from the totals that the batch before it left.  So a
word that holds a large share of a batch is spread over many tasks, and nothing runs
in Python.  The totals are a carried table (:mod:`tidewell.streaming.state`) to which a
batch adds the words it touched.

History rows, log lines and totals are written per batch id with overwrite, so a
batch replayed after a failure starts from the same totals and replaces its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.operators.records import parse_records, parse_rejects, read_lines
from tidewell.operators.running import RUNNING_COLUMNS, final_totals, running_sum, with_log_line
from tidewell.session import join_path
from tidewell.sinks.files import batch_path, write_batch, write_table
from tidewell.sinks.folders import OwnFolders, numbered
from tidewell.sources.feed import stream_feed
from tidewell.streaming.state import CarriedTable

RUNNING_SCHEMA = "seq long, word string, cnt int, total long, ts_ms long"
TOTALS_SCHEMA = T.StructType().add("word", "string").add("total", "long").add("last_seq", "long")


@dataclass(frozen=True)
class RunningJobPaths:
    """Folders of one running job under its working folder."""

    work: str

    @property
    def history(self) -> str:
        return join_path(self.work, "history")

    @property
    def merged(self) -> str:
        return join_path(self.work, "merged")

    @property
    def log(self) -> str:
        return join_path(self.work, "log")

    @property
    def rejects(self) -> str:
        return join_path(self.work, "rejects")

    @property
    def checkpoint(self) -> str:
        return join_path(self.work, "checkpoints", "running")

    @property
    def totals(self) -> str:
        return join_path(self.work, "totals")

    @property
    def batches(self) -> str:
        return join_path(self.work, "batches")


def run_running_job(spark: SparkSession, source: str | DataFrame, work: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None, with_log: bool = True) -> RunningJobPaths:
    """Process every feed file now in folder ``source`` and stop; a later call resumes from the checkpoint.

    ``source`` may also be a stream of ``(seq, line)``.
    Writes the history (running-total rows), the log lines and the rejected
    lines under ``work``.
    """
    paths, own = RunningJobPaths(work), OwnFolders(spark)
    totals = CarriedTable(spark, paths.totals, TOTALS_SCHEMA, ["word"], own)
    lines = source if isinstance(source, DataFrame) else read_lines(stream_feed(spark, source, pattern, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = own.add(batch_path(paths.batches, batch_id))
        write_batch(parse_rejects(batch), paths.rejects, batch_id)
        parsed = parse_records(batch)
        write_batch(parsed, paths.batches, batch_id)
        records, before = spark.read.schema(parsed.schema).parquet(staged), totals.after(batch_id - 1)
        own.add(batch_path(paths.history, batch_id))
        write_batch(running_sum(records, saved=before).select(*RUNNING_COLUMNS), paths.history, batch_id)
        if with_log:
            written = spark.read.schema(RUNNING_SCHEMA).parquet(batch_path(paths.history, batch_id))
            write_batch(with_log_line(written), paths.log, batch_id, fmt="text", column="line")
        added = final_totals(records).withColumnRenamed("total", "added")
        totals.store(batch_id, added.join(before.select("word", "total"), "word", "left").select(
            "word", (F.coalesce("total", F.lit(0)) + F.col("added")).alias("total"), "last_seq"))
        own.remove(staged)

    query = (lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def _merges(spark: SparkSession, paths: RunningJobPaths) -> tuple[int, int]:
    """Number of the newest complete merge of the history, 0 if none, and the last batch in it."""
    found = numbered(spark, paths.merged, "until")
    return (found[-1], spark.read.parquet(join_path(paths.merged, f"until={found[-1]}")).first()[0]) if found else (0, -1)


def _stored(spark: SparkSession, paths: RunningJobPaths, merge: tuple[int, int], batches: list[int]) -> DataFrame:
    number, until = merge
    parts = [join_path(paths.merged, f"rows={number}")] * (number > 0) + [batch_path(paths.history, n) for n in batches if n > until]
    return spark.read.schema(RUNNING_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], RUNNING_SCHEMA)


def history(spark: SparkSession, paths: RunningJobPaths) -> DataFrame:
    """Every emitted running-total row, each once: the newest merge and the batches after it."""
    return _stored(spark, paths, _merges(spark, paths), numbered(spark, paths.history, "batch_id"))


def merge_history(spark: SparkSession, paths: RunningJobPaths, cut: int | None = None) -> DataFrame:
    """Merge the history's small batch files into few large ones; returns the history as it is then.

    Of the rows up to the ``seq`` given as ``cut``, each word keeps only its last, which
    still holds its total at ``cut`` and after.  Without ``cut`` all rows stay.

    Readers go by the note of the last batch merged, which is written after the rows.  So
    they see each row once at any time, and a run that breaks off changes nothing.  What
    was replaced is removed at the end as far as this process wrote it; the rest is no
    longer read.  The running job can append meanwhile.
    """
    number, until = _merges(spark, paths)
    batches = numbered(spark, paths.history, "batch_id")  # later ones stay for the next merge
    rows = _stored(spark, paths, (number, until), batches)
    if cut is not None:
        old = F.col("seq") <= F.lit(cut)
        last = rows.where(old).groupBy("word").agg(F.max_by(F.struct("seq", "cnt", "total", "ts_ms"), "seq").alias("v")).select("v.*", "word")
        rows = rows.where(~old).unionByName(last)
    own = OwnFolders(spark)
    write_table(rows.hint("rebalance"), own.add(join_path(paths.merged, f"rows={number + 1}")))
    write_table(spark.createDataFrame([(max([until, *batches]),)], "batch long"), own.add(join_path(paths.merged, f"until={number + 1}")))
    for replaced in (*(batch_path(paths.history, n) for n in batches), *(join_path(paths.merged, f"{name}={number}") for name in ("until", "rows"))):
        own.remove(replaced)
    return history(spark, paths)


def stored_totals(spark: SparkSession, paths: RunningJobPaths) -> DataFrame:
    """Per-word totals as the job carries them, not recomputed from input."""
    return CarriedTable(spark, paths.totals, TOTALS_SCHEMA, ["word"], OwnFolders(spark)).latest()
