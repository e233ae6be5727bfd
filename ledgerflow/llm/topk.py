"""Exact top-k search by inner product: sorted lists read in step, with bounds instead of random access."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored


class SortedLists:
    """A block of vectors with one list for each dimension, sorted by component.

    ``read`` counts the list entries that searches have read so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.read = ids, vectors, 0
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.lists = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of every vector that can be among the k best for a query, its own id aside.

        Each list is read from the end that favours the query, to depths that
        grow fourfold. A vector's bounds add up the entries read of it; for the
        others the lower bound takes the list's worst entry, the upper bound the
        entry just read. Whoever's upper bound is below the k-th best lower bound is out.
        Reading stops when k are left or an eighth of the lists is read, as full scores
        then cost less than reading on; those left get theirs. Ties at the limit stay in.
        """
        n, dims = self.vectors.shape
        left = others = np.flatnonzero(self.ids != own)
        depth = max(n // 32, 1)
        while len(left) > k and 8 * depth <= n:
            steps = np.arange(depth)[:, None]
            at = np.where(query > 0, n - 1 - steps, steps), np.arange(dims)
            vector, part = self.order[at].ravel(), self.lists[at] * query
            worst = np.where(query > 0, self.lists[0], self.lists[-1]) * query
            lower, upper = np.full(n, worst.sum()), np.full(n, part[-1].sum())
            np.add.at(lower, vector, (part - worst).ravel())
            np.add.at(upper, vector, (part - part[-1]).ravel())
            self.read += part.size
            left = others[upper[others] >= np.partition(lower[others], len(others) - k)[len(others) - k]]
            depth *= 4
        return left, self.vectors[left] @ query


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def top_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, block: int = 2048, query_block: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product for each query.

    Components become floor(scale * x), so scores are exact integers; ties go
    to the smaller vec_id. ``queries`` marks the vec_ids that ask; each is held
    against every other vector. Vectors are dealt into blocks of about
    ``block``, queries into blocks of about ``query_block``, and every pair of
    blocks is one small task; only the k best (and ties) of a block go on.
    Vectors that are null or hold null or non-finite components take no part;
    a shorter vector counts as ending in zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                  .select("vec_id", whole.alias("v"), queries.alias("asks")), "vectors")
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    blocks, query_blocks, size = math.ceil(n / block) or 1, math.ceil(asking / query_block) or 1, size or 0
    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    all_of = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "v", deal(blocks, 1).alias("block"), all_of(query_blocks).alias("query_block"))
    asked = rows.where("asks").select("vec_id", "v", deal(query_blocks, 2).alias("query_block"), all_of(blocks).alias("block"))

    def matrix(frame: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(frame), size), dtype=np.int64)
        for i, v in enumerate(frame["v"]):
            out[i, :len(v)] = v
        return out

    def search(own: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(own) and len(asks):
            lists = SortedLists(own["vec_id"].to_numpy(), matrix(own))
            for query_id, query in zip(asks["vec_id"], matrix(asks), strict=True):
                at, score = lists.best(query, k, query_id)
                best = np.lexsort((lists.ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": lists.ids[at[best]], "score": score[best]}))
        return pd.concat(found, ignore_index=True)

    found = candidates.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
