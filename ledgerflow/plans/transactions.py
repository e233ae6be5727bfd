"""Keyed JSON transactions: classification, good records, quarantine, feed figures.

A record (one per record_id; copies are equal) with a null key or value is
skipped. The rest are bad when the value is not valid JSON, is JSON but not
an object, or is an object without an ``amount``; all others are good and
carry a lenient 64-bit amount. Every balance job builds on the good records.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions import formats
from ledgerflow.functions import transactions as tx
from ledgerflow.functions.numbers import exponent_double, integral_text
from ledgerflow.operators.records import distinct_records, keyed_with_value
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed

GOOD_COLUMNS = ["record_id", "ts", "key", "name", "event_time", "amount"]
MAX_LAG = timedelta(hours=1)


def classify(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Add ``reason`` (null for good records) and the parsed fields of good ones.

    Expects one row per record with key and value set. The JSON is parsed
    once per row, and each derived value sits in its own projection, so no
    expression is copied into its consumers and the generated code stays
    small.
    """
    base = ["record_id", "ts", "key"] + (["value"] if keep_value else [])
    doc = records.withColumn("_doc", tx.parsed_json(F.col("value")))
    fields = doc.select(
        *base, *([] if keep_value else ["value"]),
        tx.reject_reason(F.col("value"), F.col("_doc")).alias("reason"),
        tx.field(F.col("_doc"), "amount").alias("_amount"),
        tx.string_field(F.col("_doc"), "name").alias("_name"),
        tx.string_field(F.col("_doc"), "time").alias("_time"))
    kinds = fields.withColumn("_kind", F.schema_of_variant(F.col("_amount")))
    texts = kinds.withColumn("_text", tx.amount_text(F.col("_kind"), F.col("_amount"), F.col("value")))
    parts = texts.select("*", integral_text(F.col("_text")).alias("_int"),
                         exponent_double(F.col("_text")).alias("_exp"))
    good = F.col("reason").isNull()
    amount = tx.amount_from_parts(F.col("_kind"), F.col("_amount"), F.col("_int"), F.col("_exp"))
    return parts.select(
        *base, "reason",
        F.when(good, F.col("_name")).alias("name"),
        F.when(good, tx.event_time(F.col("_time"))).alias("event_time"),
        F.when(good, amount).alias("amount"))


def classified(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """One classified row per distinct record with key and value set.

    The null filter reaches the Parquet scan. Parsing runs before the
    de-duplicating shuffle, so only typed columns cross it (plus the raw
    value when ``keep_value``). The parsed fields pass through ``inline``,
    which keeps later filters from being copied below the parse.
    """
    parsed = classify(keyed_with_value(raw), keep_value)
    return distinct_records(parsed.select(F.inline(F.array(F.struct(*parsed.columns)))))


def accepted(records: DataFrame) -> DataFrame:
    """The good rows of classified records: record_id, ts, key, name, event_time, amount."""
    return records.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def rejected(records: DataFrame) -> DataFrame:
    """The bad rows of classified records (kept with their value): record_id, ts, key, value, reason."""
    return records.where(F.col("reason").isNotNull()).select("record_id", "ts", "key", "value", "reason")


def good_transactions(raw: DataFrame) -> DataFrame:
    """Good records: record_id, ts, key, name, event_time, amount."""
    return accepted(classified(raw))


def bad_transactions(raw: DataFrame) -> DataFrame:
    """Bad records with their reason: record_id, ts, key, value, reason."""
    return rejected(classified(raw, keep_value=True))


def feed_figures(raw: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """One row of volume and quality figures for a transaction feed.

    Volume comes from one aggregate over whole rows (copies are equal in
    every column), with no JSON parsing; quality from the classified
    records, which a job that already holds them (``records``, the output
    of ``classified``) passes in instead of parsing again.
    """
    per_record = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    volume = per_record.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("key").isNotNull() & F.col("value").isNull()).alias("null_values"),
        F.lit(1).alias("_one"))
    cls = classified(raw) if records is None else records
    quality = cls.agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.coalesce(tx.sum_wrapped(F.when(F.col("reason").isNull(), F.col("amount"))),
                   F.lit(0).cast("bigint")).alias("total_amount"),
        F.lit(1).alias("_one"))
    return volume.join(quality, "_one").select("rows", "records", "copies", "null_keys", "null_values",
                                               "bad", "good", "total_amount")


def as_published_json(good: DataFrame) -> DataFrame:
    """Good records as keyed JSON in the producer's shape: record_id, key, value."""
    time = formats.iso_instant(F.coalesce(F.col("event_time"), F.col("ts")))
    return good.select("record_id", "key",
                       formats.transaction_json(F.col("key"), F.col("amount"), time).alias("value"))


def name_mismatches(good: DataFrame) -> DataFrame:
    """Good records whose JSON name is missing or differs exactly from the key."""
    differs = F.col("name").isNull() | (F.col("name") != F.col("key"))
    return good.where(differs).select("record_id", "key", "name")


def late_records(good: DataFrame, max_lag: timedelta = MAX_LAG) -> DataFrame:
    """Good records whose sender time lags the log time by more than max_lag."""
    lag_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("event_time"))
    limit_us = int(max_lag.total_seconds() * 1_000_000)
    return (good.where(F.col("event_time").isNotNull())
            .select("record_id", "key", "ts", "event_time", lag_us.alias("lag_us"))
            .where(F.col("lag_us") > limit_us))


# ----------------------------------------------------------------- queries

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(session.prepare(spark), data_dir, "bank_transactions")


def transactions_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good transactions under the lenient amount rule."""
    return good_transactions(_raw(spark, data_dir))


def transactions_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: records that cannot be applied to a balance, with the reason."""
    return bad_transactions(_raw(spark, data_dir))


def transactions_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and quality figures of the transaction feed."""
    return feed_figures(_raw(spark, data_dir))


def transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions republished as canonical keyed JSON."""
    return as_published_json(good_transactions(_raw(spark, data_dir)))


def transactions_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good transactions whose JSON name does not match the record key."""
    return name_mismatches(good_transactions(_raw(spark, data_dir)))


def transactions_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good transactions whose sender time lags arrival by more than an hour."""
    return late_records(good_transactions(_raw(spark, data_dir)))


def run_transactions_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Land raw transactions as a typed table with a quarantine and feed figures.

    Records are parsed once and kept (memory, then disk) while the typed
    table, the quarantine and the feed figures are written. Each run
    publishes a new version of each, so a rerun leaves their contents
    unchanged. Returns the typed table.
    """
    once = classified(raw, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = tables.publish(accepted(once), f"{out_dir}/transactions")
        tables.publish(rejected(once), f"{out_dir}/quarantine")
        tables.publish(feed_figures(raw, once), f"{out_dir}/figures")
    finally:
        once.unpersist()
    return typed


def transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions table landed from the raw records, in a fresh run folder."""
    return run_transactions_ingest(spark, _raw(spark, data_dir), session.run_dir(spark, "transactions_ingest"))


# ------------------------------------------------- reference SQL (DuckDB)

# Classification and the lenient amount rule in DuckDB SQL, as CTEs over the
# landed table; repeated JSON fields resolve to their last occurrence.
CLASSIFIED_TRANSACTIONS_CTE = r"""
rec AS (
  SELECT record_id, any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
  FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY record_id),
cls AS (
  SELECT *, CASE WHEN NOT json_valid(value) THEN 'malformed'
                 WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS r0
  FROM rec),
mem AS (
  SELECT c.record_id, j.key AS k, CAST(j.value AS VARCHAR) AS v, j.type AS t, j.id AS pos,
         CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' END AS s
  FROM cls c, json_each(c.value) j WHERE c.r0 IS NULL),
lastmem AS (
  SELECT record_id, k, arg_max(v, pos) AS v, arg_max(t, pos) AS t, arg_max(s, pos) AS s
  FROM mem GROUP BY record_id, k),
fld AS (
  SELECT record_id,
         bool_or(k = 'amount') AS has_amount,
         max(CASE WHEN k = 'amount' THEN t END) AS a_type,
         max(CASE WHEN k = 'amount' THEN v END) AS a_json,
         max(CASE WHEN k = 'amount' THEN s END) AS a_text,
         max(CASE WHEN k = 'name' AND t = 'VARCHAR' THEN s END) AS name,
         max(CASE WHEN k = 'time' AND t = 'VARCHAR' THEN s END) AS time_text
  FROM lastmem GROUP BY record_id),
num AS (
  SELECT f.*,
         CASE WHEN a_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN a_json
              WHEN a_type = 'VARCHAR'
                THEN regexp_replace(a_text, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g')
         END AS ntext
  FROM fld f),
amt AS (
  SELECT record_id, name, time_text, has_amount,
         CASE
           WHEN a_type = 'BOOLEAN' THEN CASE WHEN a_json = 'true' THEN 1 ELSE 0 END
           WHEN regexp_full_match(ntext, '[+-]?[0-9]+') THEN
             CAST(((TRY_CAST(ntext AS HUGEINT) % 18446744073709551616) + 18446744073709551616)
                  % 18446744073709551616 AS HUGEINT)
           WHEN regexp_full_match(ntext, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN
             CAST(((CAST(regexp_extract(ntext, '^[+-]?', 0) ||
                         coalesce(nullif(regexp_extract(ntext, '^[+-]?([0-9]*)', 1), ''), '0')
                         AS HUGEINT) % 18446744073709551616) + 18446744073709551616)
                  % 18446744073709551616 AS HUGEINT)
           WHEN regexp_full_match(ntext, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') THEN
             CAST(((CAST(trunc(CAST(ntext AS DOUBLE)) AS HUGEINT) % 18446744073709551616)
                   + 18446744073709551616) % 18446744073709551616 AS HUGEINT)
           ELSE 0
         END AS u64
  FROM num),
classified AS (
  SELECT c.record_id, c.ts, c.key, c.value,
         coalesce(c.r0, CASE WHEN NOT a.has_amount THEN 'no_amount' END) AS reason,
         a.name,
         CASE WHEN regexp_full_match(a.time_text,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(replace(regexp_replace(a.time_text, '^(.{19})(\.[0-9]{1,6})?[0-9]*Z$', '\1\2'),
                                    'T', ' ') || '+00:00' AS TIMESTAMPTZ) END AS event_time,
         CAST(CASE WHEN a.u64 >= 9223372036854775808 THEN a.u64 - 18446744073709551616
                   ELSE a.u64 END AS BIGINT) AS amount
  FROM cls c LEFT JOIN amt a USING (record_id)),
good AS (
  SELECT record_id, ts, key, name, event_time, amount FROM classified WHERE reason IS NULL)
"""

TRANSACTIONS_PARSED_SQL = f"WITH {CLASSIFIED_TRANSACTIONS_CTE} SELECT * FROM good"

TRANSACTIONS_INVALID_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT record_id, ts, key, value, reason FROM classified WHERE reason IS NOT NULL"""

TRANSACTIONS_OBSERVED_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE},
per_record AS (
  SELECT record_id, count(*) AS n, any_value(key) AS key, any_value(value) AS value
  FROM bank_transactions GROUP BY record_id)
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND value IS NULL) AS null_values,
       (SELECT count(*) FROM classified WHERE reason IS NOT NULL) AS bad,
       (SELECT count(*) FROM good) AS good,
       (SELECT CAST(CASE WHEN s >= 9223372036854775808 THEN s - 18446744073709551616 ELSE s END AS BIGINT)
        FROM (SELECT ((coalesce(sum(CAST(amount AS HUGEINT)), 0) % 18446744073709551616)
                      + 18446744073709551616) % 18446744073709551616 AS s FROM good)) AS total_amount
FROM per_record"""

TRANSACTIONS_NAME_MISMATCH_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT record_id, key, name FROM good WHERE name IS NULL OR name <> key"""

TRANSACTIONS_LATE_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT record_id, key, ts, event_time, epoch_us(ts) - epoch_us(event_time) AS lag_us
FROM good WHERE event_time IS NOT NULL AND epoch_us(ts) - epoch_us(event_time) > 3600000000"""

TRANSACTIONS_JSON_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT record_id, key,
       '{{"name":' || to_json(key) || ',"amount":' || CAST(amount AS VARCHAR) || ',"time":"'
       || strftime(timezone('UTC', coalesce(event_time, ts)), '%Y-%m-%dT%H:%M:%S.%fZ') || '"}}' AS value
FROM good"""

TRANSACTIONS_INGEST_SQL = TRANSACTIONS_PARSED_SQL
