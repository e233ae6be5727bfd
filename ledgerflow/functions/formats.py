"""Text formats of published records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of an instant in published JSON: UTC, exactly six fraction digits.
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def enriched_value(purchase: Column, info: Column, has_user: Column) -> Column:
    """'Purchase=<p>,UserInfo=[<info>]' with a user, else 'Purchase=<p>,UserInfo=null'."""
    user = F.when(has_user, F.concat(F.lit("["), F.coalesce(info, F.lit("")), F.lit("]"))) \
        .otherwise(F.lit("null"))
    return F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo="), user)


def iso_instant(ts: Column) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SS.ffffffZ; needs a UTC session time zone."""
    return F.date_format(ts, ISO_MICROS_UTC)


def transaction_json(name: Column, amount: Column, time: Column) -> Column:
    """{"name":N,"amount":A,"time":T} with no white space, fields in this order."""
    return F.to_json(F.struct(name.alias("name"), amount.alias("amount"), time.alias("time")),
                     {"ignoreNullFields": "false"})


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
