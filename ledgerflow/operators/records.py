"""Record hygiene for landed logs: redelivered copies and null keys or values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: redelivered copies share their id and are equal in
    every column, so whole rows are de-duplicated.

    Grouping on all columns plans as a hash aggregate (a first-value
    aggregate over string columns would fall back to sorting), and copies
    collapse inside each map task, so a hot group of copies ships at most
    one row per task. ``redelivered`` in ledgerflow.plans.quality checks the
    promise that copies are identical.
    """
    return df.distinct()


def keyed(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows whose key is set."""
    return df.where(F.col(key).isNotNull())


def keyed_with_value(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows whose key and value are both set."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def materialized(df: DataFrame) -> DataFrame:
    """The rows of a batch plan written once to the session's checkpoint folder.

    Used where a plan reads the same expensive input in two branches that
    Spark would otherwise compute twice; it also cuts the lineage, so a lost
    executor does not recompute the upstream. Without a checkpoint folder
    named by the session (or for a stream) the input is returned as is.
    """
    if df.isStreaming:
        return df
    try:
        has_dir = df.sparkSession.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = False
    return df.checkpoint(eager=True) if has_dir else df
