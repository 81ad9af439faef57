"""Rejected lines whose meaning is plain, turned into records.

Producers differ in how they write the same three fields.  :func:`mended_fields`
undoes the known habits, in this order:

1. a JSON object with exactly ``word`` (text), ``ts`` and ``count`` (integers);
2. a first field in double quotes that holds a comma, as CSV writes it;
3. spaces around the two numbers, and decimal digits of other scripts;
4. a count that ends in a point and zeros;
5. a UTC time such as ``2026-01-01T00:00:05Z`` in place of epoch milliseconds.

The result must still satisfy the strict rules for records: missing, empty and
out-of-range numbers stay rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.parsing import parsed_fields, split_fields

# Type of a JSON line with these three members and no other, followed by the closing mark.
JSON_RECORD = "OBJECT<end: BIGINT, line: OBJECT<count: BIGINT, ts: BIGINT, word: STRING>>"
# A quoted first field and what follows it; possessive, so that long fields need no stack.
QUOTED_FIRST = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(?:,(.*))?\z'
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


@cache
def _digits() -> tuple[str, str]:
    """All decimal digits outside ASCII, and the ASCII digit for each."""
    found = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(found), "".join(str(unicodedata.digit(c)) for c in found)


def _number_text(field: Column) -> Column:
    others, ascii_digits = _digits()
    return F.translate(F.trim(field), others, ascii_digits)


def mended_fields(line: Column) -> Column:
    """The three fields of a rejected line as an array of texts, mended where a repair fits."""
    # The mark after the line shows that the object ends where the line does.
    json = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":0}')))
    from_json = F.when(F.schema_of_variant(json) == JSON_RECORD, F.array(
        *[F.try_variant_get(json, f"$.line.{name}", "string") for name in ("word", "ts", "count")]))
    quoted = F.regexp_extract(line, QUOTED_FIRST, 1)
    from_csv = F.when(quoted.contains(","), F.concat(
        F.array(F.replace(quoted, F.lit('""'), F.lit('"'))), split_fields(F.regexp_extract(line, QUOTED_FIRST, 2))))
    fields = F.coalesce(from_json, from_csv, split_fields(line))
    time, count = _number_text(F.get(fields, 1)), _number_text(F.get(fields, 2))
    instant = F.when(time.rlike(UTC_TIME), F.unix_millis(time.try_cast("timestamp")).cast("string"))
    return F.array(F.get(fields, 0), F.coalesce(instant, time), F.regexp_replace(count, r"\.0+\z", ""))


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """``rejects`` (``seq, line, reason``) with ``repaired`` and, where that is true, the record's ``word, ts_ms, cnt``."""
    mended = rejects.withColumn("_f", mended_fields(F.col("line")))
    parsed = mended.select("seq", "line", "reason", F.inline(F.array(parsed_fields(F.col("_f")))))
    return parsed.select("seq", "line", "reason", F.col("ok").alias("repaired"),
                         *[F.when(F.col("ok"), F.col(name)).alias(name) for name in ("word", "ts_ms", "cnt")])
