"""Tables on plain Parquet folders that are written, never overwritten.

Without a table format, every write goes to a fresh folder
``<table>/data/<seq>-<id>`` and becomes visible only once a row naming it
is appended to the table's commit log ``<table>/_commits``. Nothing is
ever deleted or overwritten: a crash between the data write and the
commit leaves an uncommitted folder that readers ignore, and the next
attempt writes a folder of its own.

Each commit carries a batch id, and a batch already committed is skipped,
so merging the same batch twice, or replaying a stream's micro-batch,
changes nothing. Two ways to read:

- ``read_current``: the latest committed version (tables replaced as a
  whole, such as merged balances or a job's output);
- ``read_batches``: every committed batch (logs appended batch by batch,
  such as a stream's keyed updates or a quarantine), and
  ``read_keyed_latest``: the latest update of every key among them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
DATA = "data"
LOG_SCHEMA = "seq BIGINT, batch_id STRING, folder STRING, committed_at TIMESTAMP"


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A handful of rows in one partition, as literals: their write needs no Python worker."""
    types = T.StructType.fromDDL(schema)
    values = F.array(*[F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, types)]) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def committed(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """(seq, batch_id, folder) of every commit, oldest first.

    The log holds one small row per commit, so it is read on the driver.
    """
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/{COMMITS}")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.seq, r.batch_id, r.folder) for r in log.select("seq", "batch_id", "folder").collect())


def is_committed(log: list[tuple[int, str, str]], batch_id: str) -> bool:
    return any(b == batch_id for _, b, _ in log)


def commit(df: DataFrame, path: str, batch_id: str,
           log: list[tuple[int, str, str]] | None = None) -> list[tuple[int, str, str]]:
    """Write df as a new committed version of the table, unless batch_id is committed.

    ``log`` may pass the commit log already read by the caller. Returns the
    commit log after the call (unchanged when the batch was committed before).
    """
    spark = df.sparkSession
    log = committed(spark, path) if log is None else log
    if is_committed(log, batch_id):
        return log
    seq = (log[-1][0] + 1) if log else 1
    folder = f"{path}/{DATA}/{seq:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    (few_rows(spark, [(seq, batch_id, folder)], "seq BIGINT, batch_id STRING, folder STRING")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{path}/{COMMITS}"))
    return [*log, (seq, batch_id, folder)]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace a table's contents with df as a new version; returns the table."""
    return read_current(df.sparkSession, path, commit(df, path, uuid.uuid4().hex))


def read_current(spark: SparkSession, path: str,
                 log: list[tuple[int, str, str]] | None = None) -> DataFrame | None:
    """The latest committed version of the table, or None before the first commit."""
    log = committed(spark, path) if log is None else log
    return spark.read.parquet(log[-1][2]) if log else None


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every committed batch, or None before the first commit."""
    folders = [folder for _, _, folder in committed(spark, path)]
    return spark.read.parquet(*folders) if folders else None


def write_keyed_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Publish one micro-batch of keyed updates, tagged with its batch id.

    A micro-batch replayed after a failure carries the same rows, so a
    committed one is not written again. It is still read to its end, because
    Spark accepts a stateful batch only once all of its state is stored. The
    stream's identity is kept with each commit: a stream with a new checkpoint
    would count its batches from 0 again, so it may not go on in the folder
    of another stream.
    """
    spark = df.sparkSession
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    log = committed(spark, path)
    if {b.rpartition("/")[0] for _, b, _ in log} - {stream, ""}:
        raise ValueError(f"{path} holds the output of another stream; start this one in a new folder")
    name = f"{stream}/{batch_id}"
    if is_committed(log, name):
        df.write.format("noop").mode("overwrite").save()
    else:
        commit(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, name, log)


def read_keyed_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest published update of every key in a keyed sink.

    Aggregated by max-by, combined map-side, so a key updated in every batch
    costs one row per task before the shuffle.
    """
    updates = read_batches(spark, path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def write_changelog(df: DataFrame, path: str, key: str = "key", order: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Publish a keyed changelog in key order, each key's changes in arrival order.

    Range partitioning on (key, order) keeps the whole log sorted across
    files, so a hot key is split over several files instead of filling one,
    and a reader replaying files in name order sees each key's changes in
    order. Their number follows the data. Returns the published version.
    """
    return publish(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order), path)
