"""Window emissions with late re-emission on a stream, exactly as on the table.

Spark's own watermark has one delay, where these windows have two thresholds
(emit at the window's last millisecond, expire ``lateness`` later), and it
advances once per micro-batch rather than after every record.  The exact mode
therefore runs the table operator :func:`tidewell.operators.lateness.advance_windows`
on each micro-batch inside ``foreachBatch`` and carries between batches what a
later record can still change:

* ``progress``: the highest event time seen so far (the watermark source);
* ``state``: the unexpired windows with their accepted total, first record and
  whether the watermark has closed them.

Both are written per batch id next to the batch's emissions, rejects and log
lines, with overwrite; a batch replayed after a failure reads the state of the
batch before it and rewrites its own output, so nothing is lost or repeated.
Windows still waiting at end of input are emitted by :func:`flush_windows`.
The native mode, :func:`native_window_sum`, uses Spark's watermark instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.operators import lateness as lt
from tidewell.operators.records import parse_records, parse_rejects, read_lines, with_event_time
from tidewell.plans.feed_queries import emission_log
from tidewell.session import join_path
from tidewell.sinks.files import batch_path, read_batches, write_batch, write_log, write_table
from tidewell.sinks.folders import OwnFolders, exists, numbered
from tidewell.sources.feed import stream_feed

FIRST_TYPE = T.StructType([T.StructField("o0", T.LongType()), T.StructField("ts", T.LongType())])
STATE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("first", FIRST_TYPE),
    T.StructField("closed", T.BooleanType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_ts", T.LongType())])
EMISSION_SCHEMA = ("word string, window_start_ms long, window_end_ms long, total long, first_ts_ms long, "
                   "status string, emit_seq long")


@dataclass(frozen=True)
class WindowJobPaths:
    """Folders of one window job under its working folder."""

    work: str

    def _sub(self, name: str) -> str:
        return join_path(self.work, name)

    emissions = property(lambda self: self._sub("emissions"))
    state = property(lambda self: self._sub("state"))
    progress = property(lambda self: self._sub("progress"))
    rejects = property(lambda self: self._sub("rejects"))
    log = property(lambda self: self._sub("log"))
    batches = property(lambda self: self._sub("batches"))
    classified = property(lambda self: self._sub("classified"))
    flush = property(lambda self: self._sub("flush"))
    flush_log = property(lambda self: self._sub("flush_log"))
    checkpoint = property(lambda self: join_path(self.work, "checkpoints", "windows"))


def _initialise(spark: SparkSession, paths: WindowJobPaths) -> None:
    """Empty state and progress before the first batch (batch id -1); kept on restart."""
    marker = batch_path(paths.progress, -1)
    if not exists(spark, join_path(marker, "_SUCCESS")):
        write_table(spark.createDataFrame([], STATE_SCHEMA), batch_path(paths.state, -1))
        write_table(spark.createDataFrame([(None,)], PROGRESS_SCHEMA), marker)


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, paths: WindowJobPaths,
                  spec: lt.LatenessSpec, own: OwnFolders, output=None) -> None:
    """Emit one micro-batch's window results and store the state the next batch needs.

    The batch's own copies go at its end.  The state before the last one goes too: a
    batch begins only once its predecessor has committed, so no replay needs it.

    ``output(emissions, batch_id)`` also receives them; a batch repeated after a
    failure is handed over again under the same id.
    """
    for root in (paths.batches, paths.classified, paths.state):
        own.add(batch_path(root, batch_id))
    write_batch(parse_rejects(lines), paths.rejects, batch_id)
    parsed = parse_records(lines)
    write_batch(parsed, paths.batches, batch_id)
    records = spark.read.schema(parsed.schema).parquet(batch_path(paths.batches, batch_id))

    prior = batch_id - 1
    carried = spark.read.schema(STATE_SCHEMA).parquet(batch_path(paths.state, prior))
    max_row = spark.read.schema(PROGRESS_SCHEMA).parquet(batch_path(paths.progress, prior)).first()
    carried_max = max_row["max_ts"] if max_row is not None else None
    carried_max_col = F.lit(carried_max).cast("bigint") if carried_max is not None else None

    span = carried.agg(F.min("window_start_ms"), F.max("window_start_ms")).first()
    plans = lt.plan_lateness(records, spec, windows=(span[0], span[1]))
    classified = lt.classify_lateness(records, spec, carried_max_ts=carried_max_col, plan=plans.seq)
    write_batch(classified, paths.classified, batch_id)
    classified = spark.read.parquet(batch_path(paths.classified, batch_id))
    emissions, open_windows = lt.advance_windows(records, spec, carried=carried, carried_max_ts=carried_max_col,
                                                 final=False, classified=classified, plans=plans)
    write_batch(emissions.select(*lt.EMISSION_COLUMNS), paths.emissions, batch_id)
    emitted = spark.read.parquet(batch_path(paths.emissions, batch_id))
    if output:
        output(emitted, batch_id)
    write_batch(emission_log(emitted), paths.log, batch_id, fmt="text", column="line")
    write_batch(open_windows.select(*STATE_SCHEMA.fieldNames()), paths.state, batch_id)
    known = [v for v in (carried_max, plans.max_ts) if v is not None]
    new_max = max(known) if known else None
    write_batch(spark.createDataFrame([(new_max,)], PROGRESS_SCHEMA), paths.progress, batch_id)
    for done in (batch_path(paths.batches, batch_id), batch_path(paths.classified, batch_id), batch_path(paths.state, batch_id - 2)):
        own.remove(done)


def run_window_job(spark: SparkSession, source: str | DataFrame, work: str, pattern: str | None = None,
                   max_files_per_trigger: int | None = None, spec: lt.LatenessSpec = lt.LatenessSpec(),
                   output=None) -> WindowJobPaths:
    """Process every feed file now in folder ``source`` and stop, without the end-of-input flush.

    ``source`` may also be a stream of ``(seq, line)``.
    """
    paths, own = WindowJobPaths(work), OwnFolders(spark)
    _initialise(spark, paths)
    lines = source if isinstance(source, DataFrame) else read_lines(stream_feed(spark, source, pattern, max_files_per_trigger))
    query = (lines.writeStream.option("checkpointLocation", paths.checkpoint)
             .foreachBatch(lambda batch, batch_id: process_batch(spark, batch, batch_id, paths, spec, own, output))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def last_batch(spark: SparkSession, paths: WindowJobPaths) -> int:
    return numbered(spark, paths.progress, "batch_id")[-1]


def flush_windows(spark: SparkSession, paths: WindowJobPaths, spec: lt.LatenessSpec = lt.LatenessSpec()) -> DataFrame:
    """End of input: emit every window still waiting for its on-time emission (``emit_seq`` NULL)."""
    state = spark.read.schema(STATE_SCHEMA).parquet(batch_path(paths.state, last_batch(spark, paths)))
    pending = state.filter(~F.col("closed")).select(
        "word", "window_start_ms", (F.col("window_start_ms") + F.lit(spec.size_ms)).alias("window_end_ms"),
        "total", F.col("first.ts").alias("first_ts_ms"), F.lit("on_time").alias("status"),
        F.lit(None).cast("bigint").alias("emit_seq"))
    write_table(pending, paths.flush)
    flushed = spark.read.parquet(paths.flush)
    write_log(emission_log(flushed), paths.flush_log)
    return flushed


def emissions(spark: SparkSession, paths: WindowJobPaths) -> DataFrame:
    """All emissions written so far, flush included."""
    batches = read_batches(spark, paths.emissions, schema=EMISSION_SCHEMA + ", batch_id long")
    flushed = spark.read.schema(EMISSION_SCHEMA).parquet(paths.flush)
    return batches.unionByName(flushed)


def native_window_sum(records: DataFrame, size: str = "3 seconds", delay: str = "999 milliseconds") -> DataFrame:
    """Windowed sums with Spark's own watermark and late-row dropping (streaming records).

    The engine has a single delay, so it is set to the allowed lateness minus
    one millisecond: a record at ``start + size + lateness - 1`` closes the
    window, as the exact mode does.  Results differ from the exact mode in
    one documented way: the watermark moves per micro-batch.
    """
    timed = with_event_time(records).withWatermark("event_time", delay)
    return (timed.groupBy("word", F.window("event_time", size).alias("w"))
            .agg(F.sum(F.col("cnt").cast("bigint")).alias("total"), F.min_by("ts_ms", "seq").alias("first_ts_ms"))
            .select("word", F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("w.end")).alias("window_end_ms"), "total", "first_ts_ms"))


def run_native_window_sum(spark: SparkSession, source: str, work: str, pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run :func:`native_window_sum` over the feed files now in ``source``; every window's newest sum.

    Each micro-batch writes the windows it changed, so windows still open at the end are there too.
    """
    records = parse_records(read_lines(stream_feed(spark, source, pattern, max_files_per_trigger)))
    out = join_path(work, "windows")
    query = (native_window_sum(records).writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id)).option("checkpointLocation", join_path(work, "checkpoints", "native"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    newest = F.max_by(F.struct("window_end_ms", "total", "first_ts_ms"), "batch_id").alias("w")
    return read_batches(spark, out, keep_batch_id=True).groupBy("word", "window_start_ms").agg(newest).select(
        "word", "window_start_ms", "w.*")
