"""The word-count application as a restartable stream.

Lines are de-duplicated by line_id in state, tokenized, and counted per
word in a streaming aggregate (update mode); each batch publishes the new
count of every word it changed to a keyed sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import session
from ledgerflow.functions import text
from ledgerflow.sources import tables
from ledgerflow.sources.landed import stream_landed, stream_table
from ledgerflow.streaming import runner


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming word counts: word, n."""
    return (lines.dropDuplicates(["line_id"])
            .select(F.explode(text.tokens(F.col("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def start_word_count_stream(lines: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Publish changed word counts of each batch to the keyed sink at ``sink``."""
    writer = (word_count_updates(lines).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: tables.write_keyed_batch(df, sink, batch_id)))
    return runner.start(writer, checkpoint, available_now)


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The last published count of every word."""
    return tables.read_keyed_latest(spark, sink, ["word"])


def run_word_count_stream(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch up on a folder of line files; returns the current counts."""
    lines = stream_landed(spark, source, "text_lines", max_files_per_trigger)
    start_word_count_stream(lines, f"{out_dir}/word_counts", f"{out_dir}/_checkpoint").awaitTermination()
    return read_word_counts(spark, f"{out_dir}/word_counts")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept by a stream over the landed lines, in a fresh run folder."""
    spark = session.prepare(spark)
    out = session.run_dir(spark, "word_count_stream")
    start_word_count_stream(stream_table(spark, data_dir, "text_lines"), f"{out}/word_counts",
                            f"{out}/_checkpoint").awaitTermination()
    return read_word_counts(spark, f"{out}/word_counts")
