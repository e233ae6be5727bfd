"""Closing balances restated by when transactions were made, beside those first reported.

A transaction belongs to the day its sender made it. One that arrives after
that day has closed changes every later closing of its account.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions import formats
from ledgerflow.functions.numbers import wrap_int64
from ledgerflow.functions.transactions import exact
from ledgerflow.operators.records import materialized
from ledgerflow.plans.balances import wrapped_sql
from ledgerflow.plans.transactions import TRANSACTIONS_PARSED_SQL, good_transactions
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed


def restated_closings(good: DataFrame) -> DataFrame:
    """day, key, reported, late and balance for every day on which an account made a good transaction.

    ``reported`` holds what had arrived by the end of the day, ``balance`` all
    that was made by then, and ``late`` counts the difference. An amount enters
    the balance on its own day and the reported one when it has also arrived.
    Amounts are added up by day first, so an account's window has one row a day.
    """
    own = formats.utc_day(F.coalesce("event_time", "ts"))
    known = F.greatest(own, formats.utc_day(F.col("ts")))
    sums = good.groupBy("key", own.alias("own"), known.alias("known")).agg(F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("amount"))).alias("x"))
    none, zero = F.lit(0).cast("bigint"), exact(F.lit(0))
    moves = F.array(F.struct(F.col("own").alias("day"), F.col("n").alias("made"), none.alias("arrived"), F.col("x").alias("made_x"), zero.alias("arrived_x")),
                    F.struct(F.col("known").alias("day"), none.alias("made"), F.col("n").alias("arrived"), zero.alias("made_x"), F.col("x").alias("arrived_x")))
    days = sums.select("key", F.inline(moves)).groupBy("key", "day").agg(*[F.sum(c).alias(c) for c in ("made", "arrived", "made_x", "arrived_x")])
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(upto)
    return days.select("day", "key", wrap_int64(total("arrived_x")).alias("reported"), (total("made") - total("arrived")).alias("late"),
                       wrap_int64(total("made_x")).alias("balance"), "made").where("made > 0").drop("made")


def run_restatement(good: DataFrame, out_dir: str) -> DataFrame:
    """Store closings as first reported, and publish the restated ones beside them; returns both.

    A stored closing never changes: later runs only add those of new days
    and accounts. Restated closings are a new version each time.
    """
    spark = good.sparkSession
    now = materialized(restated_closings(good))
    stored = tables.read_batches(spark, f"{out_dir}/reported")
    first = now.select("day", "key", "reported")
    tables.commit(first if stored is None else first.join(stored, ["day", "key"], "left_anti"), f"{out_dir}/reported", uuid.uuid4().hex)
    restated = tables.publish(now.drop("reported"), f"{out_dir}/restated")
    return tables.read_batches(spark, f"{out_dir}/reported").join(restated, ["day", "key"]).select("day", "key", "reported", "late", "balance")


def balance_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing balances as first reported and as restated with late transactions."""
    good = good_transactions(read_landed(session.prepare(spark), data_dir, "bank_transactions"))
    return run_restatement(good, session.run_dir(spark, "balance_restated"))


BALANCE_RESTATED_SQL = f"""WITH p AS ({TRANSACTIONS_PARSED_SQL}),
g AS (SELECT key, CAST(amount AS HUGEINT) AS x, CAST(timezone('UTC', coalesce(event_time, ts)) AS DATE) AS own,
             CAST(timezone('UTC', ts) AS DATE) AS arrived FROM p)
SELECT d.own AS day, d.key, {wrapped_sql('coalesce(sum(x) FILTER (WHERE arrived <= d.own), 0)')} AS reported,
       count(*) FILTER (WHERE arrived > d.own) AS late, {wrapped_sql('sum(x)')} AS balance
FROM (SELECT DISTINCT key, own FROM g) d JOIN g ON g.key = d.key AND g.own <= d.own GROUP BY d.own, d.key"""
