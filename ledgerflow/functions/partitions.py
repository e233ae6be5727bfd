"""The topic partition that a keyed record belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2, 32 bits: its multiplier, and the seed that Kafka clients use.
MULTIPLIER, SEED = 0x5BD1E995, 0x9747B28C
LOW_32, LOW_31 = 2**32 - 1, 2**31 - 1


def _times(h: Column) -> Column:
    return (h * F.lit(MULTIPLIER)).bitwiseAND(F.lit(LOW_32))


def _little_endian(digits: Column) -> Column:
    """Up to four bytes in hexadecimal digits as a number, the first byte lowest."""
    return F.conv(F.regexp_replace(digits, "(..)(..)?(..)?(..)?", "$4$3$2$1"), 16, 10).cast("bigint")


def murmur2(key: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of a binary column, as a long; null for null."""
    digits, length = F.hex(key), F.octet_length(key)

    def mix(h: Column, four: Column) -> Column:
        k = _times(_little_endian(four))
        return _times(h).bitwiseXOR(_times(k.bitwiseXOR(F.shiftright(k, 24))))

    start = F.lit(SEED).cast("bigint").bitwiseXOR(length.cast("bigint"))
    body = F.aggregate(F.regexp_extract_all(digits, F.lit("([0-9A-F]{8})"), 1), start, mix)
    rest = F.substring(digits, length - length % 4 + length - length % 4 + 1, F.lit(8))
    last = lambda h: F.when(length % 4 == 0, h).otherwise(_times(h.bitwiseXOR(_little_endian(rest))))
    steps = [last, lambda h: _times(h.bitwiseXOR(F.shiftright(h, 13))), lambda h: h.bitwiseXOR(F.shiftright(h, 15))]
    for step in steps:
        body = F.transform(F.array(body), step)[0]  # each step names its input once, so the expression stays small
    return body


def partition_of(key: Column, partitions: int) -> Column:
    """The partition that Kafka's default partitioner gives a key; null for a null key, which may go to any."""
    return murmur2(key).bitwiseAND(F.lit(LOW_31)) % partitions
