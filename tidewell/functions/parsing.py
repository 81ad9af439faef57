"""Strict parsing of ``word,timestamp,count`` lines.

A line is split on every comma (quotes mean nothing).  It is well formed when
it has at least three fields, the second is a signed decimal integer of ASCII
digits that fits 64 bits and the third one that fits 32 bits.  Fields after the
third are ignored and the word is kept byte for byte, so it may be empty or
carry spaces.  Spark's shortcuts are each looser than this: ``try_cast`` trims
whitespace, ``from_csv`` honours quotes and turns an empty word into NULL, and
``$`` in a pattern also matches before a trailing line break, hence ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then ASCII digits only, nothing around it.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, as a line reader does."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """All comma-separated fields, trailing empty fields included."""
    return F.split(line, ",", -1)


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name``, or NULL unless it is exactly one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parsed_fields(fields: Column) -> Column:
    """A struct ``(word, ts_ms, cnt, ok)`` from a line already split into fields."""
    word = F.get(fields, 0)
    ts_text = F.get(fields, 1)
    cnt_text = F.get(fields, 2)
    ts_ms = strict_integer(ts_text, "bigint")
    cnt = strict_integer(cnt_text, "int")
    ok = ts_ms.isNotNull() & cnt.isNotNull() & word.isNotNull()
    return F.struct(word.alias("word"), ts_ms.alias("ts_ms"), cnt.alias("cnt"), ok.alias("ok"))


def parsed_line(line: Column) -> Column:
    """A struct ``(word, ts_ms, cnt, ok)`` for a line whose CR is already removed."""
    return parsed_fields(split_fields(line))


def reject_reason(line: Column) -> Column:
    """A short text naming why a line (CR already removed) is malformed, else NULL."""
    fields = split_fields(line)
    ts_text = F.get(fields, 1)
    cnt_text = F.get(fields, 2)
    return (
        F.when(line == "", F.lit("empty line"))
        .when(F.size(fields) < 3, F.lit("missing field"))
        .when(~ts_text.rlike(INTEGER_PATTERN), F.lit("timestamp is not an integer"))
        .when(ts_text.try_cast("bigint").isNull(), F.lit("timestamp out of 64-bit range"))
        .when(~cnt_text.rlike(INTEGER_PATTERN), F.lit("count is not an integer"))
        .when(cnt_text.try_cast("int").isNull(), F.lit("count out of 32-bit range"))
    )
