"""The user table as a changelog of upserts and deletes.

A change (one per change_id) with a null key is skipped; a null value
deletes the key and a later change re-creates it. Keys match exactly. Every
query folds the log by its last change per key (map-side combined), or
scans it per (key, hour) when each change needs its neighbours.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions import text
from ledgerflow.operators.changelog import current_table, last_change_per_key, with_neighbours
from ledgerflow.operators.records import distinct_records, keyed, keyed_with_value
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed

AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)
SPLIT_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)
DIFF_FROM = datetime(2026, 3, 10, tzinfo=timezone.utc)
DIFF_TO = datetime(2026, 3, 20, tzinfo=timezone.utc)


def distinct_changes(raw: DataFrame) -> DataFrame:
    """One row per change with a key."""
    return distinct_records(keyed(raw))


def versions(changes: DataFrame) -> DataFrame:
    """Every change with the interval during which it was the key's state."""
    v = with_neighbours(changes, previous=False)
    return v.select("key", "change_id", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"),
                    F.col("value").alias("info"), F.col("value").isNull().alias("deleted"))


def lifecycle(changes: DataFrame) -> DataFrame:
    """Per key: changes, deletes, re-creations after a delete, and whether it exists now."""
    v = with_neighbours(changes, following=False)
    last_is_upsert = F.max_by(F.col("value").isNotNull(), F.struct(F.col("ts"), F.col("change_id")))
    return v.groupBy("key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
        F.count(F.when(F.col("value").isNotNull() & F.col("prev_deleted"), 1)).alias("recreations"),
        last_is_upsert.alias("present"))


def apply_changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of changes into a stored user table by key.

    Each key's last change in the batch inserts or replaces its row, or
    deletes it when the value is null; other rows stay. Applying the same
    batch again gives the same table.
    """
    last = last_change_per_key(batch)
    if stored is None:
        return last.where(F.col("value").isNotNull()) \
            .select("key", F.col("value").alias("info"), "change_id", "ts")
    s, b = stored.alias("s"), last.alias("b")
    joined = s.join(b, "key", "full_outer")
    has_change = F.col("b.change_id").isNotNull()
    merged = joined.select(
        "key",
        F.when(has_change, F.col("b.value")).otherwise(F.col("s.info")).alias("info"),
        F.when(has_change, F.col("b.change_id")).otherwise(F.col("s.change_id")).alias("change_id"),
        F.when(has_change, F.col("b.ts")).otherwise(F.col("s.ts")).alias("ts"),
        (has_change & F.col("b.value").isNull()).alias("_deleted"))
    return merged.where(~F.col("_deleted")).drop("_deleted")


def diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """key, op, info: inserts, updates and deletes turning one snapshot into another."""
    a, b = before.alias("a"), after.alias("b")
    j = a.join(b, "key", "full_outer")
    in_a, in_b = F.col("a.change_id").isNotNull(), F.col("b.change_id").isNotNull()
    op = (F.when(~in_a & in_b, F.lit("insert"))
          .when(in_a & ~in_b, F.lit("delete"))
          .when(in_a & in_b & (F.col("a.info") != F.col("b.info")), F.lit("update")))
    return (j.select("key", op.alias("op"), F.when(in_b, F.col("b.info")).alias("info"))
            .where(F.col("op").isNotNull()))


def case_variants(change_keys: DataFrame, purchase_keys: DataFrame) -> DataFrame:
    """Exact keys whose folded form (lower-cased, outer spaces trimmed) is shared.

    Works on one row per exact key, so the window per folded form only ever
    sees the handful of spellings of one name.
    """
    per_key = (change_keys.select("key", F.lit(1).alias("_c"), F.lit(0).alias("_p"))
               .unionByName(purchase_keys.select("key", F.lit(0).alias("_c"), F.lit(1).alias("_p")))
               .groupBy("key").agg(F.sum("_c").cast("bigint").alias("changes"),
                                   F.sum("_p").cast("bigint").alias("purchases")))
    folded = per_key.withColumn("folded", F.trim(F.lower("key")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (folded.withColumn("_n", spellings).where(F.col("_n") > 1)
            .select("folded", "key", "changes", "purchases"))


def _until(t: datetime) -> Column:
    return F.lit(t)


# ----------------------------------------------------------------- queries

def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(session.prepare(spark), data_dir, "user_changes")


def user_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table: key, info, change_id, ts."""
    return current_table(_changes(spark, data_dir))


def user_table_asof(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The user table as it stood at an instant."""
    return current_table(_changes(spark, data_dir), until=_until(as_of))


def user_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with its validity interval."""
    return versions(distinct_changes(_changes(spark, data_dir)))


def user_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes, deletes and re-creations per user key, and whether it exists now."""
    return lifecycle(distinct_changes(_changes(spark, data_dir)))


def user_keys_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys that differ only in case or surrounding spaces."""
    spark = session.prepare(spark)
    purchases = distinct_records(keyed(read_landed(spark, data_dir, "user_purchases")))
    return case_variants(distinct_changes(_changes(spark, data_dir)), purchases)


def run_compaction(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    """Write the last change per key as a keyed changelog (deletes as null values)."""
    return tables.write_changelog(last_change_per_key(changes), f"{out_dir}/compacted",
                                  order=("ts", "change_id"))


def user_changelog_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user changelog compacted to its last record per key."""
    return run_compaction(spark, _changes(spark, data_dir),
                          session.run_dir(spark, "user_changelog_compacted"))


def merge_changes(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Apply a batch of changes to a stored user table as a new version (once per batch_id)."""
    log = tables.committed(spark, table_path)
    if not tables.is_committed(log, batch_id):
        log = tables.commit(apply_changes(tables.read_current(spark, table_path, log), batch),
                            table_path, batch_id, log)
    return tables.read_current(spark, table_path, log)


def user_table_merge(spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    """Stored table at split_at, then the later changes merged in (twice, idempotently)."""
    changes = _changes(spark, data_dir)
    path = session.run_dir(spark, "user_table_merge") + "/users"
    cut = F.lit(split_at)
    merge_changes(spark, changes.where(F.col("ts") <= cut), path, "before")
    merge_changes(spark, changes.where(F.col("ts") > cut), path, "after")
    return merge_changes(spark, changes.where(F.col("ts") > cut), path, "after")


def run_diff(spark: SparkSession, changes: DataFrame, out_dir: str,
             start: datetime = DIFF_FROM, end: datetime = DIFF_TO) -> DataFrame:
    """Publish the changelog between two snapshots; returns key, op, info."""
    rows = diff(current_table(changes, until=_until(start)), current_table(changes, until=_until(end)))
    return tables.write_changelog(rows, f"{out_dir}/diff", order=("op",))


def user_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between two snapshots of the user table."""
    return run_diff(spark, _changes(spark, data_dir), session.run_dir(spark, "user_table_diff"))


def run_changes_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Land the changelog without copies; null-key changes go to a quarantine."""
    once = distinct_records(raw)
    tables.publish(once.where(F.col("key").isNull()), f"{out_dir}/quarantine")
    return tables.publish(once.where(F.col("key").isNotNull()), f"{out_dir}/changes")


def user_changes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean changelog table from the landed user changes."""
    return run_changes_ingest(spark, _changes(spark, data_dir), session.run_dir(spark, "user_changes_ingest"))


def run_purchases_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Land purchases without copies; those without key or value go to a quarantine."""
    once = distinct_records(raw)
    usable = F.col("key").isNotNull() & F.col("value").isNotNull()
    tables.publish(once.where(~usable), f"{out_dir}/quarantine")
    return tables.publish(once.where(usable), f"{out_dir}/purchases")


def user_purchases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases table from the landed purchases."""
    raw = read_landed(session.prepare(spark), data_dir, "user_purchases")
    return run_purchases_ingest(spark, raw, session.run_dir(spark, "user_purchases_ingest"))


def distinct_purchases(raw: DataFrame) -> DataFrame:
    """One row per purchase with key and value set."""
    return distinct_records(keyed_with_value(raw))


# ------------------------------------------------- reference SQL (DuckDB)

CHANGES_CTE = """
chg AS (SELECT change_id, any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
        FROM user_changes WHERE key IS NOT NULL GROUP BY change_id)
"""


def _table_at_sql(until: str | None) -> str:
    where = f"WHERE ts <= TIMESTAMPTZ '{until}'" if until else ""
    return f"""SELECT key, value AS info, change_id, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, change_id DESC) AS r FROM chg {where})
WHERE r = 1 AND value IS NOT NULL"""


USER_TABLE_CURRENT_SQL = f"WITH {CHANGES_CTE} {_table_at_sql(None)}"
USER_TABLE_ASOF_SQL = f"WITH {CHANGES_CTE} {_table_at_sql('2026-03-16 00:00:00+00')}"
USER_TABLE_MERGE_SQL = USER_TABLE_CURRENT_SQL

USER_HISTORY_VERSIONS_SQL = f"""WITH {CHANGES_CTE}
SELECT key, change_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY key ORDER BY ts, change_id) AS valid_to,
       value AS info, value IS NULL AS deleted
FROM chg"""

USER_CHANGELOG_COMPACTED_SQL = f"""WITH {CHANGES_CTE}
SELECT key, change_id, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, change_id DESC) AS r FROM chg)
WHERE r = 1"""

USER_LIFECYCLE_COUNTS_SQL = f"""WITH {CHANGES_CTE},
p AS (SELECT *, lag(value IS NULL) OVER (PARTITION BY key ORDER BY ts, change_id) AS prev_deleted,
             row_number() OVER (PARTITION BY key ORDER BY ts DESC, change_id DESC) AS r FROM chg)
SELECT key, count(*) AS changes, count(*) FILTER (WHERE value IS NULL) AS deletes,
       count(*) FILTER (WHERE value IS NOT NULL AND prev_deleted) AS recreations,
       bool_or(r = 1 AND value IS NOT NULL) AS present
FROM p GROUP BY key"""

USER_TABLE_DIFF_SQL = f"""WITH {CHANGES_CTE},
a AS ({_table_at_sql('2026-03-10 00:00:00+00')}),
b AS ({_table_at_sql('2026-03-20 00:00:00+00')})
SELECT coalesce(a.key, b.key) AS key,
       CASE WHEN a.key IS NULL THEN 'insert' WHEN b.key IS NULL THEN 'delete' ELSE 'update' END AS op,
       b.info AS info
FROM a FULL OUTER JOIN b ON a.key = b.key
WHERE a.key IS NULL OR b.key IS NULL OR a.info <> b.info"""

USER_KEYS_CASE_VARIANTS_SQL = f"""WITH {CHANGES_CTE},
pur AS (SELECT purchase_id, any_value(key) AS key FROM user_purchases WHERE key IS NOT NULL GROUP BY purchase_id),
k AS (SELECT key, sum(c) AS changes, sum(p) AS purchases FROM (
        SELECT key, 1 AS c, 0 AS p FROM chg UNION ALL SELECT key, 0, 1 FROM pur) GROUP BY key),
f AS (SELECT *, trim(lower(regexp_replace(replace(key, 'İ', 'i̇'),
          '([\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}][\\p{{Mn}}\\p{{Me}}\\p{{Cf}}\\p{{Lm}}\\p{{Sk}}''’.:·]*)Σ([\\p{{Mn}}\\p{{Me}}\\p{{Cf}}\\p{{Lm}}\\p{{Sk}}''’.:·]*)([^\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}]|$)',
          '\\1ς\\2\\3', 'g')), ' ') AS folded FROM k)
SELECT folded, key, CAST(changes AS BIGINT) AS changes, CAST(purchases AS BIGINT) AS purchases
FROM (SELECT *, count(*) OVER (PARTITION BY folded) AS n FROM f) WHERE n > 1"""

USER_CHANGES_INGEST_SQL = f"WITH {CHANGES_CTE} SELECT change_id, ts, key, value FROM chg"

USER_PURCHASES_INGEST_SQL = """SELECT purchase_id, any_value(ts) AS ts, any_value(key) AS key,
       any_value(value) AS value
FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY purchase_id"""
