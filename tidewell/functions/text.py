"""Byte decoding for topic keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column) -> Column:
    """Binary as UTF-8 text; each maximal invalid sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))
