"""Kafka topics as landed tables, and keyed records for Kafka sinks.

The Kafka connector is a separate package on Spark's classpath; these
functions only shape the columns. A topic read becomes the landed-table
shape (id, ts, key, value) with the offset as id, which is unique and in
arrival order within one partition. Records written back carry a string
key and a string or 8-byte big-endian value, and the record id in a header
so that readers can drop the copies an at-least-once sink may produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.codec import long_to_bytes


def as_landed(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Kafka source rows (key, value binary; partition, offset, timestamp) as a landed table.

    Invalid UTF-8 is replaced rather than rejected, so one bad record cannot
    stop a job. The id combines partition and offset; offsets are below
    2^48 in practice, leaving the high bits for the partition.
    """
    def text(c: str) -> Column:
        return F.make_valid_utf8(F.col(c).cast("string"))

    record_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    return records.select(record_id.alias(id_col), F.col("timestamp").alias("ts"),
                          text("key").alias("key"), text("value").alias("value"))


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      id_col: str = "record_id", **options: str) -> DataFrame:
    """A topic as a streaming landed table, from the earliest offset on a first run."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for name, value in options.items():
        reader = reader.option(name, value)
    return as_landed(reader.load(), id_col)


def keyed_records(df: DataFrame, key: str, value: Column, record_id: Column | None = None) -> DataFrame:
    """Rows shaped for a Kafka sink: key and value as bytes, optional id header."""
    cols = [F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value")]
    if record_id is not None:
        cols.append(F.array(F.struct(F.lit("record_id").alias("key"),
                                     record_id.cast("string").cast("binary").alias("value")))
                    .alias("headers"))
    return df.select(*cols)


def keyed_long_records(df: DataFrame, key: str, total: str) -> DataFrame:
    """A keyed 64-bit total as a Kafka record: 8-byte big-endian value."""
    return keyed_records(df, key, long_to_bytes(F.col(total)))


def writer_options(servers: str, checkpoint: str | None = None, **options: str) -> dict[str, str]:
    """Options of a Kafka sink: full acknowledgement and retries that write nothing twice.

    ``options`` are passed on as they are and win over these. A stream also needs its checkpoint.
    """
    own = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "kafka.enable.idempotence": "true", "kafka.retries": "3"}
    return own | ({"checkpointLocation": checkpoint} if checkpoint else {}) | options


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None, **options: str) -> StreamingQuery | None:
    """Publish keyed records to a topic; for streaming records, the running query.

    The sink may repeat records after a failure. Readers drop the copies by
    the record id in the header.
    """
    settings = writer_options(servers, checkpoint, topic=topic, **options)
    if records.isStreaming:
        return records.writeStream.format("kafka").options(**settings).start()
    records.write.format("kafka").options(**settings).save()
    return None
