"""A dense, disordered record stream derived from a generic ``events`` table.

The events table (``event_id, ts, user_id, event_type, value, props``) is in
order and sparse per window, so it is reshaped into records that exercise
lateness: ``seq = event_id``, ``word = event_type``, ``cnt = floor(value)`` and
an event time 100 ms per id, pulled back by up to 5 s for every seventh id.
Rows that share an ``event_id`` are ordered by word, then count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event time of id 0: 2024-01-01 00:00:00 UTC in epoch milliseconds.
EVENTS_EPOCH_MS = 1704067200000
EVENTS_STEP_MS = 100
# Every seventh id is pulled back by (id * 7919) mod 5000 milliseconds.
EVENTS_LATE_EVERY = 7
EVENTS_LATE_FACTOR = 7919
EVENTS_LATE_SPAN_MS = 5000

EVENTS_ORDER = ("seq", "word", "cnt")

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def events_records(events: DataFrame) -> DataFrame:
    """``(seq, word, ts_ms, cnt)`` records from an events table; unusable rows are left out."""
    eid = F.col("event_id")
    pull = F.when(F.pmod(eid, F.lit(EVENTS_LATE_EVERY)) == 0,
                  F.pmod(eid * F.lit(EVENTS_LATE_FACTOR), F.lit(EVENTS_LATE_SPAN_MS))).otherwise(F.lit(0))
    floored = F.floor(F.col("value"))
    return (events.filter(F.col("event_type").isNotNull() & F.col("value").isNotNull()
                          & ~F.isnan(F.col("value"))
                          & (floored >= F.lit(INT_MIN)) & (floored <= F.lit(INT_MAX)))
            .select(eid.cast("bigint").alias("seq"), F.col("event_type").alias("word"),
                    (F.lit(EVENTS_EPOCH_MS) + eid * F.lit(EVENTS_STEP_MS) - pull).cast("bigint").alias("ts_ms"),
                    floored.cast("int").alias("cnt")))
