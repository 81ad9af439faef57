"""Questions about the keys of a feed: spellings, repeats and trends.

All of them are grouped aggregates over records ``(seq, word, ts_ms, cnt)``, so
a hot word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.timefmt import window_start
from tidewell.operators.records import key_totals


def word_form(word: Column | str = "word") -> Column:
    """The word without leading and trailing spaces, in lower case."""
    return F.lower(F.trim(word))


def case_variants(records: DataFrame) -> DataFrame:
    """Words that differ from another word only by case or surrounding spaces, with their separate totals."""
    totals = key_totals(records).withColumn("form", word_form())
    shared = totals.groupBy("form").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") > 1)
    return totals.join(shared, "form").select("form", "word", "variants", "records", "total")


def resent_records(records: DataFrame) -> DataFrame:
    """Per word with records sent again (equal word, time and count): repeats, and totals with and without them."""
    sent = records.groupBy("word", "ts_ms", "cnt").agg(F.count(F.lit(1)).alias("n"))
    cnt = F.col("cnt").cast("bigint")
    return (sent.groupBy("word")
            .agg(F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("repeats"),
                 F.sum(cnt * F.col("n")).alias("total"), F.sum(cnt).alias("total_once"))
            .filter(F.col("repeats") > 0))


def trending_keys(records: DataFrame, key: Column | None = None, interval_ms: int = 60_000, n: int = 10) -> DataFrame:
    """The ``n`` keys with the highest totals in every interval of event time, ties in key order.

    ``key`` is any expression over a record; by default spellings that differ
    only by case or surrounding spaces count as one word.
    """
    start = window_start(F.col("ts_ms"), interval_ms).alias("interval_start_ms")
    totals = records.groupBy(start, (word_form() if key is None else key).alias("key")).agg(
        F.sum(F.col("cnt").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("records"))
    best = Window.partitionBy("interval_start_ms").orderBy(F.desc("total"), "key")
    return (totals.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("interval_start_ms", "rank", "key", "total", "records"))
