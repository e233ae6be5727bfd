"""Publishing the landed tables back to the applications' input topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions.partitions import partition_of
from ledgerflow.operators.records import distinct_records
from ledgerflow.plans import topics
from ledgerflow.sources import tables
from ledgerflow.sources.kafka import write_topic
from ledgerflow.sources.landed import ID_COLUMNS, read_landed

INPUT_TOPICS = {"bank_transactions": topics.TRANSACTIONS, "text_lines": topics.LINES,
                "user_changes": topics.CHANGES, "user_purchases": topics.PURCHASES}
PARTITIONS = 2


def topic_records(landed: dict[str, DataFrame], partitions: int = PARTITIONS) -> DataFrame:
    """topic, source_id, partition, ts, key and value of every landed record, keys and values as their UTF-8 bytes.

    Redelivered copies count once; null keys and values stay null.
    """
    def records(table: str, rows: DataFrame) -> DataFrame:
        key = F.col("key").cast("binary")
        return distinct_records(rows).select(F.lit(INPUT_TOPICS[table]).alias("topic"), F.col(ID_COLUMNS[table]).alias("source_id"),
                                             partition_of(key, partitions).alias("partition"), "ts", key.alias("key"), F.col("value").cast("binary").alias("value"))
    return reduce(DataFrame.unionByName, [records(table, rows) for table, rows in landed.items()])


def land_feed(records: DataFrame, out_dir: str) -> DataFrame:
    """Publish the records as a landing: files in name order hold each partition's records in arrival order."""
    order = ["topic", "partition", "ts", "source_id"]
    return tables.publish(records.repartitionByRange(*order).sortWithinPartitions(*order), f"{out_dir}/feed")


def send_feed(records: DataFrame, servers: str, **options: str) -> None:
    """Send the records to a broker, each partition's in arrival order.

    A partition is sent by one task, as only that keeps its order. The sink
    waits for full acknowledgement, and its retries write nothing twice.
    """
    for topic in INPUT_TOPICS.values():
        own = records.where(F.col("topic") == topic).repartition("partition").sortWithinPartitions("partition", "ts", "source_id")
        write_topic(own.select("key", "value", F.col("partition").cast("int").alias("partition")), servers, topic, **options)


def topics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed tables as keyed records of the input topics."""
    spark = session.prepare(spark)
    landed = {table: read_landed(spark, data_dir, table) for table in INPUT_TOPICS}
    return land_feed(topic_records(landed), session.run_dir(spark, "topics_feed"))


TOPICS_FEED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{topic}' AS topic, {ID_COLUMNS[table]} AS source_id, ts, encode(key) AS key, encode(value) AS value FROM {table}"
    for table, topic in INPUT_TOPICS.items())
