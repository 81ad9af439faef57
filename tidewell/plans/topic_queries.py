"""Topic jobs and queries over stored topic records and a commit log.

Each function takes a session and the folder holding ``topic_records``,
``offset_commits`` and ``explicit_offsets`` (Parquet in Spark's Kafka row
schema) and returns a DataFrame.  The jobs that publish or commit write their
side outputs under the shared folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.parsing import parsed_line, strip_one_cr
from tidewell.functions.placement import key_partition
from tidewell.functions.render import log_line
from tidewell.functions.text import decode_utf8
from tidewell.operators import lateness as lt
from tidewell.operators import offsets as of
from tidewell.operators import running as rn
from tidewell.operators import windows as wn
from tidewell.operators.scan import Agg, ordered_scan
from tidewell.session import fresh_dir, join_path
from tidewell.sinks.files import stage_table, write_log, write_table
from tidewell.sinks.folders import numbered
from tidewell.sources import messages as msg
from tidewell.sources.tables import table
from tidewell.sources.topics import RECORD_KEY, decoded, distinct_records
from tidewell.streaming.ingest import ingest_progress, run_topic_ingest
from tidewell.streaming.topics import stream_records

TOPIC = "test1"
GROUP = "group_1"
MESSAGE_TOPIC = "test01"
MESSAGE_GROUP = "group_2"


def _tables(spark: SparkSession, root: str):
    return table(spark, root, "topic_records"), table(spark, root, "offset_commits")


def read_topic(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    records = decoded(distinct_records(table(spark, root, "topic_records"), topic))
    return records.select("partition", "offset", "value_text")


def start_positions(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP,
                    policy: str = "latest") -> DataFrame:
    records, commits = _tables(spark, root)
    return of.start_positions(records, commits, topic, group, policy, table(spark, root, "explicit_offsets"))


def _read(spark: SparkSession, root: str, topic: str, group: str, policy: str, seek: bool) -> DataFrame:
    records, commits = _tables(spark, root)
    explicit = table(spark, root, "explicit_offsets") if seek else None
    positions = of.start_positions(records, commits, topic, group, policy, explicit)
    return decoded(of.read_from(records, topic, positions))


def resume_from_offsets(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP,
                        policy: str = "latest") -> DataFrame:
    return _read(spark, root, topic, group, policy, seek=False).select("partition", "offset", "value_text")


def seek_offsets(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP,
                 policy: str = "latest") -> DataFrame:
    return _read(spark, root, topic, group, policy, seek=True).select("partition", "offset", "value_text")


def scan_records(spark: SparkSession, root: str, topic: str = MESSAGE_TOPIC, group: str = MESSAGE_GROUP) -> DataFrame:
    return _read(spark, root, topic, group, "earliest", seek=False).select("partition", "offset", "key_text", "value_text")


def latest_commits(spark: SparkSession, root: str) -> DataFrame:
    return of.latest_commits(table(spark, root, "offset_commits"))


def topic_lag(spark: SparkSession, root: str) -> DataFrame:
    records, commits = _tables(spark, root)
    return of.topic_lag(commits, records)


def run_topic_job(spark: SparkSession, read: DataFrame, commits: DataFrame, group: str, work: str) -> DataFrame:
    """Log each record's value, then commit: offsets are merged only after the log is written.

    Writes ``log`` (text), ``output`` (Parquet rows) and ``offsets`` (the offsets
    table after the upsert) under ``work`` and returns the output rows.
    """
    rows = read.select("topic", "partition", "offset", "value_text", log_line(F.col("value_text")).alias("line"))
    write_table(rows, join_path(work, "output"))
    out = spark.read.parquet(join_path(work, "output"))
    write_log(out, join_path(work, "log"))
    merged = of.merge_commits(commits, of.new_commits(out, group))
    write_table(merged, join_path(work, "offsets"))
    return out


def topic_job(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP,
              policy: str = "latest", seek: bool = False) -> DataFrame:
    """Read ``topic`` from the group's commits, log each value and commit the new offsets."""
    _, commits = _tables(spark, root)
    read = _read(spark, root, topic, group, policy, seek)
    return run_topic_job(spark, read, commits, group, fresh_dir(spark, "topic-job"))


def topic_job_seek(spark: SparkSession, root: str) -> DataFrame:
    return topic_job(spark, root, seek=True)


def commit_offsets(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP,
                   policy: str = "latest") -> DataFrame:
    """The offsets table after a read of ``topic`` from the group's commits."""
    work = fresh_dir(spark, "commit-offsets")
    _, commits = _tables(spark, root)
    run_topic_job(spark, _read(spark, root, topic, group, policy, seek=False), commits, group, work)
    return spark.read.parquet(join_path(work, "offsets"))


def topic_ingest_job(spark: SparkSession, root: str, topic: str = TOPIC, group: str = GROUP) -> DataFrame:
    """Stream a topic from its start positions into tables of typed records and rejects; report each partition's progress."""
    positions = stage_table(start_positions(spark, root, topic, group), "ingest-positions")
    # The pattern fits a table stored as one file as well as a folder of files.
    stream = stream_records(spark, join_path(root, "topic_records.parque[t]"))
    paths = run_topic_ingest(stream, positions, topic, group, fresh_dir(spark, "topic-ingest"))
    committed = of.committed_offsets(table(spark, root, "offset_commits"), group, topic)
    return ingest_progress(spark, paths, positions, committed)


def _first_records(records: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """The records at the first ``n`` of ``places``, numbered and decoded.

    Values are read for the chosen records alone; the broadcast holds ``n`` rows.
    """
    found = distinct_records(records.join(F.broadcast(of.first_n(places, n)), RECORD_KEY))
    return decoded(found).select("message_no", "partition", "offset", "key_text", "value_text")


def consumer_job(spark: SparkSession, root: str, topic: str = MESSAGE_TOPIC, group: str = MESSAGE_GROUP,
                 limit: int = 30) -> DataFrame:
    """The first ``limit`` records from the group's commits (earliest otherwise), numbered from 1."""
    records, commits = _tables(spark, root)
    positions = of.start_positions(records, commits, topic, group, "earliest")
    return _first_records(records, of.read_from(records.select(RECORD_KEY), topic, positions), limit)


def first_messages(spark: SparkSession, root: str, topic: str = MESSAGE_TOPIC, n: int = 30) -> DataFrame:
    records = table(spark, root, "topic_records").filter(F.col("topic") == F.lit(topic))
    return _first_records(records, records.select(RECORD_KEY).distinct(), n)


def every_nth(spark: SparkSession, root: str, topic: str = MESSAGE_TOPIC, n: int = 5) -> DataFrame:
    records = decoded(distinct_records(table(spark, root, "topic_records"), topic))
    return of.every_nth(records, n).select("message_no", "partition", "offset", "value_text")


def topic_lines(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Distinct records of ``topic`` with the decoded value as a line (NULL for a tombstone)."""
    return decoded(distinct_records(table(spark, root, "topic_records"), topic)).withColumnRenamed("value_text", "line")


def _typed(lines: DataFrame) -> DataFrame:
    """Well-formed ``word,timestamp,count`` values of topic records, keeping their other columns."""
    return (lines.withColumn("p", parsed_line(strip_one_cr(F.col("line")))).filter(F.col("line").isNotNull() & F.col("p.ok"))
            .withColumn("word", F.col("p.word")).withColumn("ts_ms", F.col("p.ts_ms"))
            .withColumn("cnt", F.col("p.cnt")).drop("p"))


def _topic_records(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Parsed records of a topic; ``seq`` is each record's arrival rank.

    Arrival order is record time, then partition and offset; the rank is a
    distributed prefix count over it.
    """
    lines = topic_lines(spark, root, topic).withColumn("arrival_us", F.unix_micros(F.col("timestamp")))
    ranked = ordered_scan(_typed(lines), [Agg("seq", "sum", F.lit(1).cast("bigint"))],
                          order=["arrival_us", "partition", "offset"], inclusive=True)
    return ranked.select("seq", "word", "ts_ms", "cnt")


def topic_window_sum(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Per word and 3 s window over a topic's values; the first record is first in offset order."""
    typed = _typed(topic_lines(spark, root, topic))
    return wn.window_sum(typed, order=("offset", "partition"))


def topic_parse_rejects(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    lines = topic_lines(spark, root, topic)
    return (lines.select("partition", "offset", F.col("line").alias("value_text"), parsed_line(strip_one_cr(F.col("line"))).alias("p"))
            .filter(F.col("value_text").isNull() | ~F.col("p.ok"))
            .select("partition", "offset", "value_text"))


def topic_running_sum(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Running per-word totals over a topic's records in arrival order."""
    return rn.running_sum(stage_table(_topic_records(spark, root, topic), "topic-records"))


def topic_window_updates(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Window emissions with late re-emission over a topic's records in arrival order."""
    records = stage_table(_topic_records(spark, root, topic), "topic-records")
    plans = lt.plan_lateness(records)
    classified = stage_table(lt.classify_lateness(records, plan=plans.seq), "topic-classified")
    return lt.window_updates(None, classified=classified, plans=plans)


def publish(spark: SparkSession, root: str, messages: DataFrame, topic: str, log_folder: str) -> DataFrame:
    """Append messages to what was published in ``log_folder`` before and return the new rows.

    Only new records are written; they go on from the last offsets of the stored topic
    and of earlier calls with the same folder.

    With a broker, the same rows go to :func:`tidewell.sources.topics.write_kafka`
    with the producer settings of ``kafka_writer_options``.
    """
    place = ["topic", "partition", "offset"]
    log = table(spark, root, "topic_records").select(place)
    calls = numbered(spark, log_folder, "published")
    for call in calls:
        log = log.union(spark.read.parquet(join_path(log_folder, f"published={call}")).select(place))
    path = join_path(log_folder, f"published={max([0, *calls]) + 1}")
    write_table(msg.append_to_log(log, msg.as_topic_records(messages, topic), topic), path)
    return spark.read.parquet(path)


def write_topic(spark: SparkSession, root: str, topic: str = MESSAGE_TOPIC, log_folder: str | None = None) -> DataFrame:
    """Publish numbered messages; with the same ``log_folder``, a later call goes on after the offsets of this one."""
    published = publish(spark, root, msg.generate_messages(spark), topic, log_folder or fresh_dir(spark, "topic-log"))
    return published.select("message_no", "key", "value", "topic")


def producer_job(spark: SparkSession, root: str, n: int = 30, topic: str = MESSAGE_TOPIC,
                 every: int = 5, template: str = msg.DEFAULT_TEMPLATE, log_folder: str | None = None) -> DataFrame:
    """Publish ``n`` numbered messages, note every ``every``-th and log the progress."""
    work = fresh_dir(spark, "producer-job")
    messages = msg.generate_messages(spark, n, template)
    publish(spark, root, messages, topic, log_folder or join_path(work, "topic_log"))
    rows = messages.select("message_no", "key", "value", F.lit(topic).alias("topic"),
                           (F.pmod(F.col("message_no"), F.lit(every)) == 0).alias("noted"))
    progress = rows.filter("noted").select(F.concat(F.lit("sent: "), F.col("value")).alias("line"))
    final = spark.range(1).select(F.format_string("sent %d messages", F.lit(n)).alias("line"))
    write_log(progress.unionByName(final), join_path(work, "progress"))
    return rows


def topic_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every key in every topic and partition, to look values up or rebuild a topic."""
    return of.latest_per_key(table(spark, root, "topic_records"))


def topic_rekey_job(spark: SparkSession, root: str, topic: str = TOPIC, partitions: int = 8,
                    new_topic: str | None = None, store: str | None = None) -> DataFrame:
    """Key a topic's records by word, so that each word has one partition and its records an order.

    Writes two tables under ``store``: ``records``, the new topic in the topic row schema with
    each record's old position, and ``rejects``, the values that are no records.  Offsets of the new
    partitions follow the old offsets, so records of one old partition keep their order.
    """
    store = store or fresh_dir(spark, "rekeyed-topic")
    key = F.col("p.word").cast("binary")
    lines = topic_lines(spark, root, topic).withColumn("p", parsed_line(strip_one_cr(F.col("line"))))
    lines = stage_table(lines.withColumn("new_partition", key_partition(key, partitions)), "topic-lines")
    good = F.col("line").isNotNull() & F.col("p.ok")
    lines.filter(~good).select("partition", "offset", "value").write.parquet(join_path(store, "rejects"))
    keyed = lines.filter(good).select(
        key.alias("key"), "value", F.lit(new_topic or f"{topic}-by-word").alias("topic"), F.col("new_partition").alias("partition"),
        "timestamp", "timestampType", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    placed = ordered_scan(keyed, [Agg("offset", "sum", F.lit(1).cast("bigint"))], order=["old_offset", "old_partition"],
                          partition_by=["partition"]).withColumn("offset", F.col("offset") - 1)
    placed.write.parquet(join_path(store, "records"))
    return spark.read.parquet(join_path(store, "records")).select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"), decode_utf8(F.col("key")).alias("word"),
        F.col("partition").alias("new_partition"))


def typed_records(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """A topic's well-formed records with their position: ``topic, partition, offset, word, ts_ms, cnt``."""
    return _typed(topic_lines(spark, root, topic)).select(*RECORD_KEY, "word", "ts_ms", "cnt")
