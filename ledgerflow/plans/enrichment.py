"""Purchase enrichment against the user changelog, and purchase reports.

A purchase (one per purchase_id, key and value set) sees the last change of
its key before it in the joint order: ts, changes before purchases at equal
ts, then id. A delete hides the user until a later change re-creates it.
The as-of lookup scans per (key, hour), so the hot key is split by time;
snapshot joins go through Spark's join planning, with AQE splitting skewed
partitions and broadcasting the user table only when its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions import formats
from ledgerflow.functions.numbers import wrap_int64
from ledgerflow.functions.transactions import exact
from ledgerflow.operators.asof import asof_lookup
from ledgerflow.operators.changelog import current_table
from ledgerflow.operators.keyed_scan import HOUR_US, Measure, keyed_prefix
from ledgerflow.operators.records import distinct_records, keyed, keyed_with_value
from ledgerflow.plans.transactions import CLASSIFIED_TRANSACTIONS_CTE, good_transactions
from ledgerflow.plans.users import CHANGES_CTE
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed

ENRICHED = ["purchase_id", "key", "ts", "value"]


def distinct_purchases(raw: DataFrame) -> DataFrame:
    """One row per purchase with key and value set."""
    return distinct_records(keyed_with_value(raw))


def enrich_asof(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Every purchase with its user as of the purchase.

    purchase_id, key, ts, value (formatted), matched, and reason ('never'
    or 'deleted', null when matched).
    """
    looked = asof_lookup(purchases, keyed(changes), fact_id="purchase_id")
    value = formats.enriched_value(F.col("value"), F.col("info"), F.col("_present"))
    reason = (F.when(~F.col("_seen"), F.lit("never"))
              .when(~F.col("_present"), F.lit("deleted")))
    return looked.select("purchase_id", "key", "ts", value.alias("value"),
                         F.col("_present").alias("matched"), reason.alias("reason"))


def enrich_snapshot(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Every purchase with its key's info in a (current) user table, and matched."""
    j = purchases.join(users.select("key", F.col("info").alias("_info"), F.lit(True).alias("_hit")),
                       "key", "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("purchase_id", "key", "ts",
                    formats.enriched_value(F.col("value"), F.col("_info"), matched).alias("value"),
                    matched.alias("matched"))


def repaired(asof: DataFrame, purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Purchases that missed at their time but whose key is in the current table."""
    misses = asof.where(~F.col("matched")).select("purchase_id")
    return (enrich_snapshot(purchases.join(misses, "purchase_id", "left_semi"), users)
            .where(F.col("matched")).select(*ENRICHED))


def figures(raw_purchases: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """One row of volume and match figures for the enrichment."""
    per_purchase = raw_purchases.groupBy(*raw_purchases.columns).agg(F.count(F.lit(1)).alias("_rows"))
    usable = F.col("key").isNotNull() & F.col("value").isNotNull()
    looked = enrich_asof(per_purchase.where(usable), raw_changes).select("purchase_id", "matched")
    p = (per_purchase.join(looked, "purchase_id", "left")
         .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
              F.count(F.lit(1)).alias("purchases"),
              F.count(F.when(~usable, 1)).alias("skipped"),
              F.count(F.when(F.col("matched"), 1)).alias("matched"),
              F.count(F.when(usable & ~F.col("matched"), 1)).alias("missed"),
              F.lit(1).alias("_one")))
    c = (distinct_records(keyed(raw_changes))
         .agg(F.count(F.lit(1)).alias("changes"),
              F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
              F.lit(1).alias("_one")))
    return p.join(c, "_one").drop("_one")


def counts_per_user(purchases: DataFrame) -> DataFrame:
    """key, n, first_ts, last_ts."""
    return purchases.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))


def item_counts(purchases: DataFrame) -> DataFrame:
    """value, n, users: how often each purchase text occurs and by how many keys."""
    return purchases.groupBy("value").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("key").alias("users"))


CHANGE, TRANSACTION, PURCHASE = 0, 1, 2


def purchase_context(purchases: DataFrame, good: DataFrame, changes: DataFrame | None,
                     bucket_width_us: int = HOUR_US) -> DataFrame:
    """Purchases with the buyer's balance (and, with changes, user info) as of the purchase.

    One keyed scan over the union of the three logs, ordered by ts with
    changes and transactions before purchases at equal ts: the running sum
    and count of amounts give the balance, the last change gives the info.
    Adds balance (null when no transaction precedes), n, and with changes
    ``_present`` and ``info``.
    """
    ver_type = "struct<info:string>"
    parts = [
        purchases.select("key", "ts", F.lit(PURCHASE).alias("_side"), F.col("purchase_id").alias("_id"),
                         F.lit(None).cast("decimal(38,0)").alias("_amt"), F.lit(None).cast(ver_type).alias("_ver")),
        good.select("key", "ts", F.lit(TRANSACTION).alias("_side"), F.col("record_id").alias("_id"),
                    exact(F.col("amount")).alias("_amt"), F.lit(None).cast(ver_type).alias("_ver")),
    ]
    measures = [Measure("_bal", "sum", "_amt"), Measure("n", "count", "_amt")]
    if changes is not None:
        parts.append(keyed(changes).select(
            "key", "ts", F.lit(CHANGE).alias("_side"), F.col("change_id").alias("_id"),
            F.lit(None).cast("decimal(38,0)").alias("_amt"),
            F.struct(F.col("value").alias("info")).alias("_ver")))
        measures.append(Measure("_state", "last", "_ver"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    scanned = keyed_prefix(union, "key", ["ts", "_side", "_id"], "ts", measures,
                           bucket_width_us=bucket_width_us)
    out = scanned.where(F.col("_side") == PURCHASE).select(
        F.col("_id").alias("purchase_id"), "key", "ts",
        F.when(F.col("n") > 0, wrap_int64(F.col("_bal"))).alias("balance"),
        F.col("n").cast("bigint").alias("n"),
        *([F.col("_state.info").alias("info")] if changes is not None else []))
    return out


# ----------------------------------------------------------------- queries

def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_purchases(read_landed(session.prepare(spark), data_dir, "user_purchases"))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(session.prepare(spark), data_dir, "user_changes")


def enrich_asof_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched with the user as of the purchase, keeping misses."""
    return enrich_asof(_purchases(spark, data_dir), _changes(spark, data_dir)).select(*ENRICHED)


def enrich_asof_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched with the user as of the purchase, dropping misses."""
    e = enrich_asof(_purchases(spark, data_dir), _changes(spark, data_dir))
    return e.where(F.col("matched")).select(*ENRICHED)


def enrich_snapshot_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched with the current user table, keeping misses."""
    return enrich_snapshot(_purchases(spark, data_dir), current_table(_changes(spark, data_dir))) \
        .select(*ENRICHED)


def enrich_snapshot_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched with the current user table, dropping misses."""
    e = enrich_snapshot(_purchases(spark, data_dir), current_table(_changes(spark, data_dir)))
    return e.where(F.col("matched")).select(*ENRICHED)


def enrich_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases without a user at their time, and why."""
    e = enrich_asof(_purchases(spark, data_dir), _changes(spark, data_dir))
    return e.where(~F.col("matched")).select("purchase_id", "key", "ts", "reason")


def enrich_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed purchases re-enriched with users that exist in the final table."""
    purchases, changes = _purchases(spark, data_dir), _changes(spark, data_dir)
    return repaired(enrich_asof(purchases, changes), purchases, current_table(changes))


def enrich_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and match figures for the enrichment."""
    spark = session.prepare(spark)
    return figures(read_landed(spark, data_dir, "user_purchases"), _changes(spark, data_dir))


def purchase_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of purchases per user key."""
    return counts_per_user(_purchases(spark, data_dir))


def purchase_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each purchase text occurs, and by how many users."""
    return item_counts(_purchases(spark, data_dir))


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_transactions(read_landed(session.prepare(spark), data_dir, "bank_transactions"))


def purchase_balance_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's balance at the moment of the purchase."""
    return purchase_context(_purchases(spark, data_dir), _good(spark, data_dir), None)


def purchase_context_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's user info and balance as of the purchase."""
    ctx = purchase_context(_purchases(spark, data_dir), _good(spark, data_dir), _changes(spark, data_dir))
    return ctx.select("purchase_id", "key", "ts", "info", "balance", "n")


def transactions_enriched_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good transaction with the holder's user info as of its arrival."""
    looked = asof_lookup(_good(spark, data_dir), keyed(_changes(spark, data_dir)), fact_id="record_id")
    return looked.select("record_id", "key", "ts", "amount", "info")


def run_enrich_job(spark: SparkSession, purchases: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """The enrichment application as a batch job.

    Computes the as-of left join once, publishes every row as a new version
    of the left-join output and the matched rows as a new version of the
    inner-join output (a rerun after a failure between the writes leaves
    each purchase once in each), and returns the left-join output.
    """
    rows = enrich_asof(purchases, changes).select(*ENRICHED, "matched")
    left = tables.publish(rows, f"{out_dir}/left_join")
    tables.publish(left.where(F.col("matched")), f"{out_dir}/inner_join")
    return left


def enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch enrichment job over the landed purchases and changes, in a fresh run folder."""
    return run_enrich_job(spark, _purchases(spark, data_dir), _changes(spark, data_dir),
                          session.run_dir(spark, "enrich_job"))


# ------------------------------------------------- reference SQL (DuckDB)

PURCHASES_CTE = """
pur AS (SELECT purchase_id, any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
        FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY purchase_id)
"""

ASOF_CTE = f"""{CHANGES_CTE}, {PURCHASES_CTE},
u AS (SELECT key, ts, 1 AS side, purchase_id AS id, value, NULL::STRUCT(info VARCHAR) AS ver FROM pur
      UNION ALL
      SELECT key, ts, 0, change_id, NULL, struct_pack(info := value) FROM chg),
s AS (SELECT *, last_value(ver IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, side, id
                                                  ROWS UNBOUNDED PRECEDING) AS st FROM u),
seen_at AS (SELECT id AS purchase_id, key, ts, value AS pvalue, st IS NOT NULL AS seen,
                st IS NOT NULL AND st.info IS NOT NULL AS present, st.info AS info
         FROM s WHERE side = 1)
"""

_CURRENT = """cur AS (SELECT key, value AS info FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, change_id DESC) AS r FROM chg)
  WHERE r = 1 AND value IS NOT NULL)"""

ENRICH_ASOF_LEFT_SQL = f"""WITH {ASOF_CTE}
SELECT purchase_id, key, ts, 'Purchase=' || pvalue || ',UserInfo=' ||
       CASE WHEN present THEN '[' || info || ']' ELSE 'null' END AS value FROM seen_at"""

ENRICH_ASOF_INNER_SQL = f"""WITH {ASOF_CTE}
SELECT purchase_id, key, ts, 'Purchase=' || pvalue || ',UserInfo=[' || info || ']' AS value
FROM seen_at WHERE present"""

ENRICH_JOB_SQL = f"""WITH {ASOF_CTE}
SELECT purchase_id, key, ts, 'Purchase=' || pvalue || ',UserInfo=' ||
       CASE WHEN present THEN '[' || info || ']' ELSE 'null' END AS value, present AS matched FROM seen_at"""

ENRICH_MISSES_SQL = f"""WITH {ASOF_CTE}
SELECT purchase_id, key, ts, CASE WHEN seen THEN 'deleted' ELSE 'never' END AS reason
FROM seen_at WHERE NOT present"""

ENRICH_SNAPSHOT_LEFT_SQL = f"""WITH {CHANGES_CTE}, {PURCHASES_CTE}, {_CURRENT}
SELECT purchase_id, pur.key, ts, 'Purchase=' || value || ',UserInfo=' ||
       coalesce('[' || info || ']', 'null') AS value
FROM pur LEFT JOIN cur ON pur.key = cur.key"""

ENRICH_SNAPSHOT_INNER_SQL = f"""WITH {CHANGES_CTE}, {PURCHASES_CTE}, {_CURRENT}
SELECT purchase_id, pur.key, ts, 'Purchase=' || value || ',UserInfo=[' || info || ']' AS value
FROM pur JOIN cur ON pur.key = cur.key"""

ENRICH_REPAIRED_SQL = f"""WITH {ASOF_CTE}, {_CURRENT}
SELECT purchase_id, seen_at.key, ts, 'Purchase=' || pvalue || ',UserInfo=[' || cur.info || ']' AS value
FROM seen_at JOIN cur ON seen_at.key = cur.key WHERE NOT present"""

ENRICH_OBSERVED_SQL = f"""WITH {ASOF_CTE},
pp AS (SELECT purchase_id, count(*) AS n, any_value(key) AS key, any_value(value) AS value
       FROM user_purchases GROUP BY purchase_id)
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS purchases,
       count(*) FILTER (WHERE key IS NULL OR value IS NULL) AS skipped,
       (SELECT count(*) FROM seen_at WHERE present) AS matched,
       (SELECT count(*) FROM seen_at WHERE NOT present) AS missed,
       (SELECT count(*) FROM chg) AS changes,
       (SELECT count(*) FROM chg WHERE value IS NULL) AS deletes
FROM pp"""

PURCHASE_COUNTS_PER_USER_SQL = f"""WITH {PURCHASES_CTE}
SELECT key, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM pur GROUP BY key"""

PURCHASE_ITEM_COUNTS_SQL = f"""WITH {PURCHASES_CTE}
SELECT value, count(*) AS n, count(DISTINCT key) AS users FROM pur GROUP BY value"""

_CONTEXT = f"""{CLASSIFIED_TRANSACTIONS_CTE}, {CHANGES_CTE}, {PURCHASES_CTE},
u AS (SELECT key, ts, 2 AS side, purchase_id AS id, NULL::HUGEINT AS amt, NULL::STRUCT(info VARCHAR) AS ver FROM pur
      UNION ALL SELECT key, ts, 1, record_id, CAST(amount AS HUGEINT), NULL FROM good
      UNION ALL SELECT key, ts, 0, change_id, NULL, struct_pack(info := value) FROM chg),
s AS (SELECT *, sum(amt) OVER w AS bal, count(amt) OVER w AS n,
             last_value(ver IGNORE NULLS) OVER w AS st
      FROM u WINDOW w AS (PARTITION BY key ORDER BY ts, side, id ROWS UNBOUNDED PRECEDING)),
ctx AS (SELECT id AS purchase_id, key, ts, st.info AS info,
               CASE WHEN n > 0 THEN CAST(CASE WHEN (bal % 18446744073709551616 + 18446744073709551616)
                    % 18446744073709551616 >= 9223372036854775808
                    THEN (bal % 18446744073709551616 + 18446744073709551616) % 18446744073709551616
                         - 18446744073709551616
                    ELSE (bal % 18446744073709551616 + 18446744073709551616) % 18446744073709551616
                    END AS BIGINT) END AS balance, n
        FROM s WHERE side = 2)
"""

PURCHASE_BALANCE_ASOF_SQL = f"WITH {_CONTEXT} SELECT purchase_id, key, ts, balance, n FROM ctx"

PURCHASE_CONTEXT_ASOF_SQL = f"WITH {_CONTEXT} SELECT purchase_id, key, ts, info, balance, n FROM ctx"

TRANSACTIONS_ENRICHED_ASOF_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE}, {CHANGES_CTE},
u AS (SELECT key, ts, 1 AS side, record_id AS id, amount, NULL::STRUCT(info VARCHAR) AS ver FROM good
      UNION ALL SELECT key, ts, 0, change_id, NULL, struct_pack(info := value) FROM chg),
s AS (SELECT *, last_value(ver IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, side, id
                                                  ROWS UNBOUNDED PRECEDING) AS st FROM u)
SELECT id AS record_id, key, ts, amount, st.info AS info FROM s WHERE side = 1"""
