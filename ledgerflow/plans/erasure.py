"""Erasing deleted users' info from stored results and from a stored topic log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions import formats
from ledgerflow.functions.numbers import place_in_order
from ledgerflow.operators.records import distinct_records, keyed
from ledgerflow.plans import topics
from ledgerflow.plans.enrichment import ASOF_CTE, distinct_purchases, run_enrich_job
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def erased_purchases(enriched: DataFrame, purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored enriched purchases without the info of users deleted after the purchase.

    Only a key's last delete matters: whatever an earlier one erases comes
    before the last one too. A delete at a purchase's own time counts as before it. Adds ``erased``;
    such rows read like purchases without a user and no longer match.
    """
    deletes = keyed(changes).where(F.col("value").isNull()).groupBy("key").agg(F.max("ts").alias("_deleted"))
    marked = enriched.join(deletes, "key", "left").withColumn(
        "erased", F.col("matched") & F.coalesce(F.col("ts") < F.col("_deleted"), F.lit(False)))
    texts = purchases.select("purchase_id", F.col("value").alias("_text"))
    plain = formats.enriched_value(F.col("_text"), F.lit(None).cast("string"), F.lit(False))
    rewritten = marked.where("erased").join(texts, "purchase_id").withColumn("value", plain).withColumn("matched", F.lit(False))
    columns = ["purchase_id", "key", "ts", "value", "matched", "erased"]
    return marked.where("NOT erased").select(*columns).unionByName(rewritten.select(*columns))


def run_enrich_erasure(spark: SparkSession, purchases: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Write both outputs of the enrichment, then rewrite them without erased info.

    The first writing goes to a folder of this run's own, which is gone when
    the job ends or fails, so no copy under ``out_dir`` ever holds erased info.
    A rerun publishes the same rows again.
    """
    own = f"{out_dir}/enriched-{uuid.uuid4().hex}"
    purchases = distinct_purchases(purchases)
    try:
        enriched = run_enrich_job(spark, purchases, changes, own)
        left = tables.publish(erased_purchases(enriched, purchases, changes), f"{out_dir}/left_join")
    finally:
        remove_folder(spark, own)
    tables.publish(left.where("matched"), f"{out_dir}/inner_join")
    return left


def enrich_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enriched purchases after all deletes of the user changelog were applied to them."""
    spark = session.prepare(spark)
    left = run_enrich_erasure(spark, read_landed(spark, data_dir, "user_purchases"), read_landed(spark, data_dir, "user_changes"),
                              session.run_dir(spark, "enrich_erasure"))
    return left.select("purchase_id", "key", "ts", "value", "erased")


def remaining_log(log: DataFrame) -> DataFrame:
    """The log's records without users' info that a later delete erases, each record once.

    Deletes stay, so the user table that the log gives is the same as before.
    """
    once = distinct_records(log)
    is_change = (F.col("topic") == topics.CHANGES) & F.col("key").isNotNull()
    changes = once.where(is_change).withColumn("_user", F.make_valid_utf8(F.col("key").cast("string"))) \
        .withColumn("_place", place_in_order(F.col("ts"), topics.log_id()))
    last = changes.where("value IS NULL").groupBy("_user").agg(F.max("_place").alias("_deleted"))
    kept = changes.join(last, "_user", "left").where("value IS NULL OR _deleted IS NULL OR _place > _deleted")
    columns = ["topic", "partition", "offset", "ts", "key", "value"]
    return once.where(~is_change).select(*columns).unionByName(kept.select(*columns))


def topic_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic log, stored anew without the info of deleted users."""
    return tables.publish(remaining_log(topics.read_log(spark, data_dir)), f"{session.run_dir(spark, 'topic_erasure')}/log")


# ------------------------------------------------- reference SQL (DuckDB)

ENRICH_ERASURE_SQL = f"""WITH {ASOF_CTE},
gone AS (SELECT key, max(ts) AS deleted FROM chg WHERE value IS NULL GROUP BY key),
marked AS (SELECT *, present AND coalesce(ts < deleted, false) AS erased FROM seen_at LEFT JOIN gone USING (key))
SELECT purchase_id, key, ts, 'Purchase=' || pvalue || ',UserInfo=' ||
       CASE WHEN present AND NOT erased THEN '[' || info || ']' ELSE 'null' END AS value, erased FROM marked"""
