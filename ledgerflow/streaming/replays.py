"""Replays of landed tables through the streams, compared row by row with the batch jobs.

A table is fed in arrival order, one slice after another. The stream is
stopped after each slice and goes on from its checkpoint with the next one.
The last slice also brings copies of earlier records, as a log redelivers them.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.plans.balances import balance_running
from ledgerflow.plans.enrichment import enrich_job
from ledgerflow.sources.landed import read_landed, stream_landed
from ledgerflow.streaming.balances import read_balances, start_balance_stream
from ledgerflow.streaming.enrichment import read_enriched, start_enrich_stream

SLICES = 4
REDELIVERED = 50  # one record in so many comes again in the last slice


class Interrupted(RuntimeError):
    """A failure caused on purpose."""


def slice_bounds(rows: DataFrame, order: list[str], slices: int) -> list[Column]:
    """The last place of every slice but the last one, for slices of like size.

    Each is the place of a row, so a slice can end between rows of equal time.
    """
    at = F.percentile_approx(F.unix_micros("ts"), [k / slices for k in range(1, slices)])
    times = rows.agg(at).first()[0] or []
    firsts = [rows.where(F.unix_micros("ts") >= t).agg(F.min(F.struct(*order))).first()[0] for t in times]
    return [F.struct(*[F.lit(first[c]).alias(c) for c in order]) for first in firsts]


def write_slice(rows: DataFrame, place: Column, bounds: list[Column], number: int, id_col: str, folder: str) -> None:
    """Add one slice of a table to the folder that a stream reads."""
    own = sum([(place > bound).cast("int") for bound in bounds], F.lit(0))
    again = (F.lit(number == len(bounds))) & (F.pmod(F.xxhash64(id_col), F.lit(REDELIVERED)) == 0)
    rows.where((own == number) | again).write.parquet(f"{folder}/{number:03d}")


def compared(emitted: DataFrame, expected: DataFrame, id_col: str, columns: list[str], shown: str) -> DataFrame:
    """Each id's row as emitted, how often it was, the expected value of ``shown``, and whether both sides agree."""
    own = emitted.groupBy(id_col).agg(F.count(F.lit(1)).alias("emitted"), F.first(F.struct(*columns)).alias("_own"))
    both = own.join(expected.select(id_col, F.struct(*columns).alias("_expected")), id_col, "full")
    count = F.coalesce("emitted", F.lit(0)).cast("bigint")
    equal = F.col("_expected").isNotNull() & F.col("_own").eqNullSafe(F.col("_expected"))
    return both.select(id_col, "_own.*", count.alias("emitted"), F.col(f"_expected.{shown}").alias("expected"), ((count == 1) & equal).alias("agrees"))


def balance_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances of a stream that was stopped between batches, and once failed behind a batch's writes, beside the batch job's."""
    spark = session.prepare(spark)
    out = session.run_dir(spark, "balance_stream_restart")
    rows, order = read_landed(spark, data_dir, "bank_transactions"), ["ts", "record_id"]
    bounds = slice_bounds(rows, order, SLICES)

    def fail(batch_id: int) -> None:
        raise Interrupted(f"stopped behind the writes of batch {batch_id}")

    def run(written=None) -> None:
        feed = stream_landed(spark, f"{out}/feed/*", "bank_transactions")
        start_balance_stream(feed, f"{out}/results", f"{out}/checkpoint", written=written).awaitTermination()

    for number in range(len(bounds) + 1):
        write_slice(rows, F.struct(*order), bounds, number, "record_id", f"{out}/feed")
        if number == 1:
            try:
                run(fail)
            except StreamingQueryException as stopped:
                if Interrupted.__name__ not in str(stopped):
                    raise
        run()
    return compared(read_balances(spark, f"{out}/results"), balance_running(spark, data_dir), "record_id", ["key", "ts", "amount", "balance"], "balance")


def enrich_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched by a stream that got both tables in slices of their joint order, beside the batch job's."""
    spark = session.prepare(spark)
    out = session.run_dir(spark, "enrich_stream_replay")
    ids = {"user_changes": "change_id", "user_purchases": "purchase_id"}
    feeds = {table: read_landed(spark, data_dir, table) for table in ids}
    places = {table: [F.col("ts"), F.lit(side).alias("side"), F.col(id_col).alias("id")] for side, (table, id_col) in enumerate(ids.items())}
    joint = feeds["user_changes"].select(*places["user_changes"]).union(feeds["user_purchases"].select(*places["user_purchases"]))
    bounds = slice_bounds(joint, ["ts", "side", "id"], SLICES)
    for number in range(len(bounds) + 1):
        for table, id_col in ids.items():
            write_slice(feeds[table], F.struct(*places[table]), bounds, number, id_col, f"{out}/{table}")
        streams = [stream_landed(spark, f"{out}/{table}/*", table) for table in ids]
        start_enrich_stream(*streams, f"{out}/results", f"{out}/checkpoint").awaitTermination()
    return compared(read_enriched(spark, f"{out}/results"), enrich_job(spark, data_dir), "purchase_id", ["key", "ts", "value", "matched"], "value")
