"""Where a topic's producer places a key: 32-bit MurmurHash2 of its bytes, modulo the partition count.

Everything is integer arithmetic on 64-bit columns cut to 32 bits, so no Python
runs per row.  The bytes are taken as hexadecimal text, eight digits for each
group of four.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hash's fixed values: its seed in topic producers, its multiplier and the width of its words.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
MASK = 0xFFFFFFFF


def _times(value: Column) -> Column:
    return (value * F.lit(MULTIPLIER)).bitwiseAND(F.lit(MASK))


def _fold(value: Column, bits: int) -> Column:
    """``value`` with its high bits mixed into the low ones; the one-element array has ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), lambda v: v.bitwiseXOR(F.shiftrightunsigned(v, bits))), 0)


def _little_endian(digits: Column) -> Column:
    """Up to four bytes in hexadecimal, the first one lowest, as a number; 0 for none."""
    turned = F.concat(*[F.substring(digits, start, 2) for start in (7, 5, 3, 1)])
    return F.coalesce(F.conv(F.when(turned != "", turned), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))


def murmur2(key: Column) -> Column:
    """The hash of a binary ``key`` as an unsigned 32-bit number; NULL for NULL."""
    digits, size = F.hex(key), F.octet_length(key)
    start = F.lit(SEED).cast("bigint").bitwiseXOR(size.cast("bigint"))
    rest = _little_endian(F.substring(digits, size - size % 4 + size - size % 4 + 1, F.lit(6)))
    mixed = F.aggregate(
        F.regexp_extract_all(digits, F.lit("[0-9A-F]{8}"), F.lit(0)), start,
        lambda done, part: _times(done).bitwiseXOR(_times(_fold(_times(_little_endian(part)), 24))),
        lambda done: F.when(size % 4 == 0, done).otherwise(_times(done.bitwiseXOR(rest))))
    return _fold(_times(_fold(mixed, 13)), 15)


def key_partition(key: Column, partitions: int) -> Column:
    """The partition, from 0, in which a producer's standard placement puts a binary ``key``."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(partitions)).cast("int")
