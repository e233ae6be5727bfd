"""Lenient integer reading and 64-bit two's-complement wrapping."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = Decimal(2 ** 64)
TWO_POW_63 = Decimal(2 ** 63)
EXACT = "decimal(38,0)"

_INT_TEXT = r"^[+-]?[0-9]+$"
_PLAIN_FRACTION_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"
_EXPONENT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def wrap_int64(exact: Column) -> Column:
    """Low 64 bits, as a signed long, of an integral decimal(38,0) value."""
    r = F.pmod(exact.cast(EXACT), F.lit(TWO_POW_64))
    return F.when(r >= F.lit(TWO_POW_63), r - F.lit(TWO_POW_64)).otherwise(r).cast("bigint")


def digits_low64(text: Column) -> Column:
    """Low 64 bits of an integer written in decimal digits, of any length.

    Digits are folded 18 at a time modulo 2^64, so every intermediate value
    fits a decimal(38,0).
    """
    negative = F.startswith(text, F.lit("-"))
    digits = F.regexp_extract(text, r"^[+-]?0*([0-9]*)$", 1)
    width = F.greatest(F.ceil(F.length(digits) / 18), F.lit(1)) * 18
    padded = F.lpad(digits, width.cast("int"), "0")
    chunks = F.regexp_extract_all(padded, F.lit(r"([0-9]{18})"), 1)
    folded = F.aggregate(
        chunks, F.lit(Decimal(0)).cast(EXACT),
        lambda acc, c: F.pmod(acc * F.lit(Decimal(10 ** 18)) + c.cast(EXACT),
                              F.lit(TWO_POW_64)).cast(EXACT))
    signed = F.when(negative, -folded).otherwise(folded)
    return wrap_int64(signed)


def integral_text(text: Column) -> Column:
    """The integer part of plain number text (integers and plain fractions), else null."""
    return (F.when(F.regexp_like(text, F.lit(_INT_TEXT)), text)
            .when(F.regexp_like(text, F.lit(_PLAIN_FRACTION_TEXT)),
                  F.regexp_extract(text, r"^[+-]?[0-9]*", 0)))


def exponent_double(text: Column) -> Column:
    """Number text in exponent form as a double, else null."""
    return F.when(F.regexp_like(text, F.lit(_EXPONENT_TEXT)), text.try_cast("double"))


def long_from_parts(integral: Column, as_double: Column) -> Column:
    """A long from integral_text (low 64 bits) or, failing that, a double
    (truncated, saturating beyond the long range). Pass column references:
    each argument is used more than once."""
    from_double = (F.when((as_double >= F.lit(-2.0 ** 63)) & (as_double < F.lit(2.0 ** 63)), as_double.cast("bigint"))
                   .when(as_double > 0, F.lit(2 ** 63 - 1).cast("bigint"))
                   .when(as_double < 0, F.lit(-(2 ** 63)).cast("bigint")))
    return F.when(integral.isNotNull(), digits_low64(integral)).otherwise(from_double)


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's String.trim does."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


_SPAN, _HALF = Decimal(2**64), Decimal(2**63)


def place_in_order(ts: Column, record_id: Column) -> Column:
    """A record's time and id packed into one number that sorts by time, then id.

    Its minimum or maximum plans as a hash aggregate; that of a struct would
    sort all rows.
    """
    return F.unix_micros(ts).cast("decimal(17,0)") * F.lit(_SPAN) + (record_id.cast("decimal(19,0)") + F.lit(_HALF))


def id_at_place(place: Column) -> Column:
    """The record id in a number of ``place_in_order``."""
    return (F.pmod(place, F.lit(_SPAN)) - F.lit(_HALF)).cast("bigint")
