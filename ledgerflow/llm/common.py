"""Reading corpus tables, storing intermediate results and ranking rows at scale."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import prepare, run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the session settings the jobs rely on."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet to the session's shared checkpoint folder.

    Cuts the lineage: later steps read the files, so a lost executor never
    repeats the work behind them. A local run that names no checkpoint folder
    gets a temporary one; on a cluster that is an error.
    """
    spark = df.sparkSession
    if spark.sparkContext.master.split("[")[0] == "local" and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """The documents' rows put through ``run``, which returns doc_id and the given columns.

    Ids travel as text: beside a null, pandas would turn whole numbers into
    floating-point ones, which cannot tell large ids apart.
    """
    out = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, f"doc_id string, {columns}")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def fold(doc_id: Column, parts: int) -> Column:
    """A document's fold, from 0 to parts - 1: the CRC-32 of its id as text, modulo parts."""
    return F.crc32(doc_id.cast("string")) % F.lit(parts)


def sampled_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled ids of each of the classes 0 and 1, the same ones on every run.

    Returns doc_id and label (0 or 1). Rows without an id or a label are left out.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    order = F.xxhash64(F.col("doc_id"), F.lit(17))
    zero, one = (rows.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1))
    return zero.unionByName(one)


def labelled_windows(docs: DataFrame, labels: DataFrame, chars: int) -> pd.DataFrame:
    """doc_id, label and up to ``chars`` characters of each labelled document, in id order.

    ``labels`` must be bounded (see ``sampled_labels``): it is broadcast, and
    its documents' windows come to the driver. A longer text gives a window
    that starts at a place drawn from its id.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
            .select("doc_id", "label", F.coalesce(F.substring("text", start, F.lit(chars)), F.lit("")).alias("text")))
    return rows.toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)


def slices(frames: Iterable[pd.DataFrame], column: str, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The frames cut so that a slice holds about ``chars`` characters of a text column (or one row)."""
    for frame in frames:
        if len(frame):
            at = frame[column].str.len().fillna(0).cumsum() // chars
            for _, part in frame.groupby(at, sort=False):
                yield part.reset_index(drop=True)
