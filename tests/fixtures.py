"""Small hand-written inputs with known results (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import types as T

# Keyed records in arrival order: seq, line, watermark on arrival, status, running total.
KEYED = [
    (0, "a,1000,1", None, "on_time", 1),
    (1, "b,1500,10", 1000, "on_time", 10),
    (2, "a,500,2", 1500, "on_time", 3),
    (3, "a,2999,4", 1500, "on_time", 7),
    (4, "a,2000,8", 2999, "late", 15),
    (5, "c,100,5", 2999, "late", 5),
    (6, "b,3998,20", 2999, "on_time", 30),
    (7, "b,2500,30", 3998, "late", 60),
    (8, "a,3999,16", 3998, "on_time", 31),
    (9, "a,2100,32", 3999, "dropped", 63),
    (10, "a,3000,64", 3999, "on_time", 127),
    (11, "b,6000,1", 3999, "on_time", 61),
]

# Window emissions of KEYED: word, start, end, total, first_ts, status, emit_seq.
EMISSIONS = [
    ("a", 0, 3000, 7, 1000, "on_time", 3),
    ("b", 0, 3000, 10, 1500, "on_time", 3),
    ("a", 0, 3000, 15, 1000, "late", 4),
    ("c", 0, 3000, 5, 100, "late", 5),
    ("b", 0, 3000, 40, 1500, "late", 7),
    ("a", 3000, 6000, 80, 3999, "on_time", 11),
    ("b", 3000, 6000, 20, 3998, "on_time", 11),
    ("b", 6000, 9000, 1, 6000, "on_time", None),
]

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def feed(spark, rows=KEYED):
    """A feed table of the keyed lines."""
    return spark.createDataFrame([(r[0], r[1], None) for r in rows], FEED_SCHEMA)


def lines(spark, values):
    """A feed of arbitrary line texts, numbered in order."""
    return spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], FEED_SCHEMA)
