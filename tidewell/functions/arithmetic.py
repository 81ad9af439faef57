"""32-bit two's-complement arithmetic for results that must match int totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_31 = 2 ** 31
TWO_32 = 2 ** 32


def wrap_int32(total: Column) -> Column:
    """Reduce a 64-bit sum to a signed 32-bit int by wrapping on overflow."""
    return (F.pmod(total.cast("bigint") + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)).cast("int")


def floor_div(value: Column, n: int) -> Column:
    """``value`` divided by ``n`` and rounded down, in integers: exact for every 64-bit value."""
    return F.call_function("div", value - F.pmod(value, F.lit(n).cast("bigint")), F.lit(n).cast("bigint"))
