"""Lines to typed records, rejected lines, event time and record text.

A record is ``(seq, word, ts_ms, cnt)``: ``seq`` is arrival order (unique and
increasing), ``word`` the key, ``ts_ms`` the event time in epoch milliseconds
and ``cnt`` a signed 32-bit increment.  Malformed lines never reach the
operators; :func:`parse_rejects` lists them instead, and ``strict=True`` fails
the job on the first one, for feeds that must be clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewell.functions.parsing import parsed_fields, reject_reason, split_fields, strip_one_cr
from tidewell.functions.render import log_line, record_text

RECORD_COLUMNS = ["seq", "word", "ts_ms", "cnt"]


def read_lines(feed: DataFrame, value: str = "value") -> DataFrame:
    """``(seq, line)`` with one trailing carriage return removed from each value."""
    return feed.select("seq", strip_one_cr(F.col(value)).alias("line"))


def parse_records(lines: DataFrame, line: str = "line", strict: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed lines as records; other columns of ``lines`` are dropped unless in ``keep``.

    The line is split once and its fields are parsed inside a one-element
    ``inline`` generator.  Filters on generator output stay above it, so
    Catalyst cannot push the well-formedness test below the split and
    re-evaluate the split and casts for every predicate.  With ``strict`` the
    first malformed line raises an error instead of being left out.
    """
    split = lines.select("seq", *keep, F.col(line).alias("_line"), split_fields(F.col(line)).alias("_f"))
    parsed = split.select("seq", *keep, "_line", F.inline(F.array(parsed_fields(F.col("_f")))))
    if strict:
        check = F.assert_true(F.col("ok"), F.format_string("malformed line at seq %s: %s",
                                                           F.col("seq").cast("string"), F.col("_line")))
        parsed = parsed.filter(check.isNull())
    return parsed.filter(F.col("ok")).select("seq", "word", "ts_ms", "cnt", *keep)


def parse_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(seq, line, reason)`` for every line that :func:`parse_records` leaves out."""
    return (lines.select("seq", F.col(line).alias("line"), reject_reason(F.col(line)).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def with_event_time(records: DataFrame, ts_ms: str = "ts_ms", out: str = "event_time") -> DataFrame:
    """Add the event-time instant; a value outside the timestamp range fails the job."""
    return records.withColumn(out, F.timestamp_millis(F.col(ts_ms)))


def format_records(records: DataFrame) -> DataFrame:
    """``(seq, text)``: each parsed record's text form with a ``null`` sum."""
    return records.select("seq", record_text(F.col("word"), F.col("cnt"), None, F.col("ts_ms")).alias("text"))


def log_records(records: DataFrame) -> DataFrame:
    """``(seq, line)``: the sink's log line for each parsed record."""
    text = record_text(F.col("word"), F.col("cnt"), None, F.col("ts_ms"))
    return records.select("seq", log_line(text).alias("line"))


def key_by(records: DataFrame, key: str | Column) -> GroupedData:
    """Group records by a column name or a Column expression (the key selector)."""
    return records.groupBy(key)


def key_totals(records: DataFrame, key: str = "word") -> DataFrame:
    """Per key: number of records and 64-bit total of ``cnt``."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("records"),
                                    F.sum(F.col("cnt").cast("bigint")).alias("total"))
