"""The user table maintained from the changelog read as a stream.

A streaming aggregate keeps the last change of every key (max-by on
ts, change_id), so re-applied or redelivered changes leave it unchanged;
each batch publishes the new state of every key it touched, deletes
included, to a keyed sink. The table is the latest state of every key that
is not a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import session
from ledgerflow.operators.records import keyed
from ledgerflow.sources import tables
from ledgerflow.sources.landed import stream_landed, stream_table
from ledgerflow.streaming import runner


def user_state_updates(changes: DataFrame) -> DataFrame:
    """Streaming last change per key: key, info, change_id, ts, deleted."""
    last = F.max_by(F.struct(F.col("value").alias("info"), F.col("change_id"), F.col("ts")),
                    F.struct(F.col("ts"), F.col("change_id")))
    return (keyed(changes).groupBy("key").agg(last.alias("_l"))
            .select("key", "_l.info", "_l.change_id", "_l.ts", F.col("_l.info").isNull().alias("deleted")))


def start_user_table_stream(changes: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    writer = (user_state_updates(changes).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: tables.write_keyed_batch(df, sink, batch_id)))
    return runner.start(writer, checkpoint, available_now)


def read_user_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current users: key, info, change_id, ts."""
    latest = tables.read_keyed_latest(spark, sink, ["key"])
    return latest.where(~F.col("deleted")).select("key", "info", "change_id", "ts")


def run_user_table_stream(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    changes = stream_landed(spark, source, "user_changes", max_files_per_trigger)
    start_user_table_stream(changes, f"{out_dir}/users", f"{out_dir}/_checkpoint").awaitTermination()
    return read_user_table(spark, f"{out_dir}/users")


def user_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table kept by a stream over the landed changelog."""
    spark = session.prepare(spark)
    out = session.run_dir(spark, "user_table_stream")
    start_user_table_stream(stream_table(spark, data_dir, "user_changes"), f"{out}/users",
                            f"{out}/_checkpoint").awaitTermination()
    return read_user_table(spark, f"{out}/users")
