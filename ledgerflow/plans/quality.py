"""Data-quality reports across the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.sources.landed import ID_COLUMNS, read_landed


def redelivered(raw: DataFrame, source: str, id_col: str) -> DataFrame:
    """Ids held by more than one row: source, id, copies, identical.

    Rows are first counted per distinct whole row (nulls group together),
    then per id: the copies are identical when an id has one distinct row.
    Both are hash aggregates combined map-side, so a hot group of copies
    never gathers its rows in one task.
    """
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(F.col(id_col).alias("id")).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return (per_id.where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "id", "copies",
                    (F.col("_variants") == 1).alias("identical")))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once in any landed table, with a copy check."""
    spark = session.prepare(spark)
    parts = [redelivered(read_landed(spark, data_dir, t), t, id_col) for t, id_col in ID_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REDELIVERED_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, {c} AS id, count(*) AS copies,
       count(DISTINCT (ts, key, value)) = 1 AS identical
FROM {t} GROUP BY {c} HAVING count(*) > 1"""
    for t, c in ID_COLUMNS.items())
