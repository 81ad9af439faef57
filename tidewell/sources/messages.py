"""Numbered test messages for a topic, and a Parquet-backed topic log to publish to.

Messages are made on the executors from ``spark.range``: message ``i`` is the
template with ``i`` in place of its placeholder, all under one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default message text, "Hello, this is message number {n}" in Chinese.
DEFAULT_TEMPLATE = "你好，这是第{n}条数据"
DEFAULT_KEY = "Message"
PLACEHOLDER = "{n}"


def generate_messages(spark: SparkSession, n: int = 30, template: str = DEFAULT_TEMPLATE,
                      key: str = DEFAULT_KEY) -> DataFrame:
    """``(message_no, key, value)`` for message numbers 1 to ``n``; ``template`` holds one ``{n}``."""
    numbers = spark.range(1, n + 1).select(F.col("id").cast("int").alias("message_no"))
    value = F.replace(F.lit(template), F.lit(PLACEHOLDER), F.col("message_no").cast("string"))
    return numbers.select("message_no", F.lit(key).alias("key"), value.alias("value"))


def as_topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages as publishable rows: key and value as UTF-8 bytes, with the topic."""
    return messages.select("message_no", F.encode(F.col("key"), "UTF-8").alias("key"),
                           F.encode(F.col("value"), "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def append_to_log(log: DataFrame, new: DataFrame, topic: str) -> DataFrame:
    """New records placed after each partition's last offset of a stored topic log.

    A record goes to partition ``pmod(hash(key), partitions)`` of the topic's
    existing partition count (1 for an empty topic) and takes the next offsets
    there in ``message_no`` order, stamped with the time of appending (type 1).  Existing records are left as they are.
    """
    mine = log.filter(F.col("topic") == F.lit(topic))
    ends = mine.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    count = mine.agg(F.greatest(F.countDistinct("partition"), F.lit(1)).alias("parts"),
                     F.coalesce(F.min("partition"), F.lit(0)).alias("low"))
    placed = (new.crossJoin(F.broadcast(count))
              .withColumn("partition", (F.col("low") + F.pmod(F.hash("key"), F.col("parts"))).cast("int")))
    from pyspark.sql import Window
    order = Window.partitionBy("partition").orderBy("message_no")
    return (placed.join(F.broadcast(ends), on="partition", how="left")
            .withColumn("offset", F.coalesce(F.col("next_offset"), F.lit(0)) + F.row_number().over(order) - 1)
            .select("key", "value", "topic", "partition", "offset",
                    F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"), "message_no"))
