"""Topic records in Spark's Kafka row schema, from Parquet or a live broker.

Spark's Kafka source neither reads nor commits consumer-group offsets, so the
group's progress lives in an offsets table and start positions are handed to
the source as ``startingOffsets`` JSON, which must name every partition.
The broker calls are kept thin; the record logic runs on any DataFrame with
the Kafka columns (``key, value, topic, partition, offset, timestamp,
timestampType``), so stored topic dumps and live topics share one code path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.text import decode_utf8

RECORD_KEY = ["topic", "partition", "offset"]

# Producer settings: wait for all replicas, never retry, and batch up to
# 16,384 bytes per partition.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "0", "kafka.batch.size": "16384"}

# Spark's Kafka source spells the reset positions as these offsets.
EARLIEST = -2
LATEST = -1


def distinct_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per record: delivered copies share ``(topic, partition, offset)``."""
    if topic is not None:
        records = records.filter(F.col("topic") == F.lit(topic))
    return records.dropDuplicates(RECORD_KEY)


def decoded(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` decoded as UTF-8."""
    return (records.withColumn("key_text", decode_utf8(F.col("key")))
            .withColumn("value_text", decode_utf8(F.col("value"))))


def kafka_reader_options(servers: str, topic: str, starting_offsets: str | None = None,
                         group_id: str | None = None) -> dict[str, str]:
    """Options for ``spark.read``/``readStream.format("kafka")`` on one topic."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting_offsets or "latest", "failOnDataLoss": "false"}
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = False) -> DataFrame:
    """Records of a live topic; needs the Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def starting_offsets_json(topic: str, positions: DataFrame) -> str:
    """``startingOffsets`` JSON naming every partition's start offset.

    ``positions`` has one row per partition of one topic (``partition``,
    ``start_offset``), so the collected rows are bounded by the partition count.
    """
    rows = positions.select("partition", "start_offset").collect()
    return json.dumps({topic: {str(r["partition"]): int(r["start_offset"]) for r in rows}}, sort_keys=True)


def kafka_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``write.format("kafka")`` with the producer settings above."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_OPTIONS}


def write_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Publish ``key``/``value`` rows; Spark's Kafka sink is at least once."""
    records.select("key", "value").write.format("kafka").options(**options).save()
