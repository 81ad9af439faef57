"""Text forms of records and log lines.

A record prints as ``WordWithCount{word='W', count=C,sum=S,timestamp=T}`` with
a space before ``count`` only and ``null`` for a missing sum; a log line is
sixteen ``=`` characters, ``value=`` and the record text.  ``format_string``
prints ``null`` for a NULL argument where ``concat`` would return NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sixteen '=' characters and 'value=', the prefix of every log line.
LOG_PREFIX = "================value="

RECORD_TEMPLATE = "WordWithCount{word='%s', count=%s,sum=%s,timestamp=%s}"


def record_text(word: Column, count: Column, total: Column | None, ts_ms: Column) -> Column:
    """The record's text form; ``total`` None or NULL prints as ``null``."""
    sum_col = F.lit(None).cast("string") if total is None else total.cast("string")
    return F.format_string(RECORD_TEMPLATE, word, count.cast("string"), sum_col, ts_ms.cast("string"))


def log_line(text: Column) -> Column:
    """A sink log line for a value's text; a NULL value prints as ``null``."""
    return F.format_string(LOG_PREFIX + "%s", text)
