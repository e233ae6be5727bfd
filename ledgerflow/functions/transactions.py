"""Column rules for keyed JSON transactions: classification, amount, name, time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import exponent_double, integral_text, java_trim, long_from_parts, wrap_int64

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
NO_AMOUNT = "no_amount"

# Sender time: ISO-8601 UTC with 0 to 9 fraction digits and a trailing Z.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def parsed_json(value: Column) -> Column:
    """The value as a variant; null when it is not one valid JSON value.

    Spark's parser stops after the first value and ignores what follows. So
    the value is parsed as the only element of an array. Text that closes
    that array itself must also parse as a field of an object.

    Repeated fields keep their last occurrence when the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (see ledgerflow.session).
    """
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    single = F.try_variant_get(alone, "$[1]", "variant").isNull() & (~F.contains(value, F.lit("]")) | as_field)
    return F.when(single, F.try_variant_get(alone, "$[0]", "variant"))


def is_json_object(value: Column) -> Column:
    """True when valid JSON text is an object (its first non-blank character is '{')."""
    return F.startswith(F.ltrim(value, F.lit(" \t\n\r")), F.lit("{"))


def field(doc: Column, name: str) -> Column:
    """A top-level field as a variant; SQL null when the field is absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def reject_reason(value: Column, doc: Column) -> Column:
    """Why a record cannot be applied to a balance, or null when it can."""
    return (F.when(doc.isNull(), F.lit(MALFORMED))
            .when(~is_json_object(value), F.lit(NOT_OBJECT))
            .when(field(doc, "amount").isNull(), F.lit(NO_AMOUNT)))


def amount_text(kind: Column, amount: Column, value: Column) -> Column:
    """Text to read as a number for fractional and string amounts, else null.

    Integers too long for a decimal(38,0) arrive as doubles; for those the
    number's own text is taken from ``value`` (the JSON document), provided
    it denotes the same double, so their low 64 bits stay exact.
    """
    as_text = F.try_variant_get(amount, "$", "string")
    raw = F.get_json_object(value, "$.amount")
    same = raw.try_cast("double") == F.try_variant_get(amount, "$", "double")
    return (F.when(F.startswith(kind, F.lit("DECIMAL")), as_text)
            .when((kind == "DOUBLE") | (kind == "FLOAT"), F.when(same, raw).otherwise(as_text))
            .when(kind == "STRING", java_trim(as_text)))


def amount_from_parts(kind: Column, amount: Column, integral: Column, as_double: Column) -> Column:
    """The lenient amount from its staged parts (see lenient_amount)."""
    return (F.when(kind == "BIGINT", F.try_variant_get(amount, "$", "bigint"))
            .when(kind == "BOOLEAN",
                  F.when(F.try_variant_get(amount, "$", "boolean"), 1).otherwise(0).cast("bigint"))
            .otherwise(F.coalesce(long_from_parts(integral, as_double), F.lit(0).cast("bigint"))))


def lenient_amount(amount: Column, value: Column) -> Column:
    """The lenient amount rule over a variant field, as one expression.

    Integers as they are (beyond 64 bits, their low 64 bits); fractions
    truncated toward zero; true 1 and false 0; strings trimmed and read as a
    number, else 0; null, arrays and objects 0. Plans over many rows use the
    staged parts instead, which keep the generated code small.
    """
    kind = F.schema_of_variant(amount)
    text = amount_text(kind, amount, value)
    return amount_from_parts(kind, amount, integral_text(text), exponent_double(text))


def string_field(doc: Column, name: str) -> Column:
    """A top-level field when it is a JSON string, else null."""
    f = field(doc, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def event_time(text: Column) -> Column:
    """Sender time read as UTC and truncated to microseconds; null unless well formed."""
    micros = F.regexp_replace(text, r"^(.{19})(\.[0-9]{1,6})?[0-9]*Z$", "$1$2Z")
    return F.when(F.regexp_like(text, F.lit(EVENT_TIME_PATTERN)), micros.try_cast("timestamp"))


def exact(col: Column) -> Column:
    """An integer column widened for wrap-around sums (see sum_wrapped)."""
    return col.cast("decimal(38,0)")


def sum_wrapped(col: Column) -> Column:
    """Sum of longs with 64-bit two's-complement wrap on overflow.

    Summed exactly as decimal(38,0), then wrapped, so the result does not
    depend on the order rows are added in.
    """
    return wrap_int64(F.sum(exact(col)))
