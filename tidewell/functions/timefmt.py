"""Event-time helpers on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window bounds print to the millisecond.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ts_ms`` (negative times round down)."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("bigint"))


def format_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds as UTC text, independent of the session time zone.

    Adding the milliseconds to a zone-less timestamp keeps the arithmetic in
    UTC whatever ``spark.sql.session.timeZone`` says.
    """
    ntz = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, TIME_PATTERN)
