"""Landed topic tables: keyed string records as a log delivers them.

Every table has an id column, the log time ``ts``, and nullable ``key`` and
``value`` strings. Readers always declare the schema, so a scan reads only
the columns a plan needs and never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Id column of each landed table.
ID_COLUMNS = {
    "bank_transactions": "record_id",
    "text_lines": "line_id",
    "user_changes": "change_id",
    "user_purchases": "purchase_id",
}


def landed_schema(table: str) -> T.StructType:
    """Declared schema of a landed table."""
    return T.StructType([
        T.StructField(ID_COLUMNS[table], T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(landed_schema(table)).parquet(table_path(data_dir, table))


def stream_landed(spark: SparkSession, path: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table from a folder or glob of Parquet files.

    New files are picked up batch by batch; the source keeps the list of
    files it has read in the stream's checkpoint.
    """
    reader = spark.readStream.schema(landed_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table file in a data folder.

    The file source lists folders, so the single file is named by a glob.
    """
    glob = f"{data_dir.rstrip('/')}/{{{table}}}.parquet"
    return stream_landed(spark, glob, table, max_files_per_trigger)
