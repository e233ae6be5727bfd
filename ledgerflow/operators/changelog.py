"""Changelogs of upserts and deletes: current table, as-of table, versions.

A change is (key, value, ts, id); a null value deletes the key and a later
change re-creates it. Arrival order is ts, then id. Folding a changelog to
its last change per key is a max-by aggregate, combined map-side, so a key
with a huge history costs one row per map task in the shuffle. Copies of a
change are equal, so they never change a last-change result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.keyed_scan import HOUR_US, Measure, keyed_prefix


def last_change_per_key(changes: DataFrame, *, key: str = "key", ts: str = "ts",
                        change_id: str = "change_id", value: str = "value",
                        until: Column | None = None) -> DataFrame:
    """The last change of every key (deletes kept, value null): key, change_id, ts, value.

    With ``until``, only changes with ts at or before it count.
    """
    src = changes.where(F.col(key).isNotNull())
    if until is not None:
        src = src.where(F.col(ts) <= until)
    last = F.max_by(F.struct(F.col(value).alias("value"), F.col(change_id).alias("change_id"),
                             F.col(ts).alias("ts")),
                    F.struct(F.col(ts), F.col(change_id)))
    return (src.groupBy(F.col(key).alias("key")).agg(last.alias("_last"))
            .select("key", "_last.change_id", "_last.ts", "_last.value"))


def current_table(changes: DataFrame, *, until: Column | None = None, **cols) -> DataFrame:
    """Keys whose last change is not a delete: key, info, change_id, ts."""
    last = last_change_per_key(changes, until=until, **cols)
    return (last.where(F.col("value").isNotNull())
            .select("key", F.col("value").alias("info"), "change_id", "ts"))


def with_neighbours(changes: DataFrame, *, key: str = "key", ts: str = "ts",
                    change_id: str = "change_id", value: str = "value",
                    previous: bool = True, following: bool = True,
                    bucket_width_us: int = HOUR_US) -> DataFrame:
    """Each change with facts about the key's neighbouring changes in arrival order.

    ``previous`` adds ``prev_deleted`` (null for the key's first change);
    ``following`` adds ``next_ts`` (null for its last change). Expects one
    row per change and non-null keys. The scans run per (key, hour), so a
    key with a long history is spread over tasks.
    """
    order = [ts, change_id]
    out = changes
    if previous:
        me = F.struct(F.col(value).isNull().alias("deleted"))
        out = keyed_prefix(out.withColumn("_me", me), key, order, ts, [Measure("_prev", "last", "_me")],
                           inclusive=False, bucket_width_us=bucket_width_us)
        out = out.withColumn("prev_deleted", F.col("_prev.deleted")).drop("_me", "_prev")
    if following:
        out = keyed_prefix(out.withColumn("_at", F.col(ts)), key, order, ts, [Measure("next_ts", "last", "_at")],
                           inclusive=False, descending=True, bucket_width_us=bucket_width_us)
        out = out.drop("_at")
    return out
