"""Hard negatives for contrastive training: candidate lists shared by clusters of anchors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.llm.topk import usable

SAMPLE = 4096  # anchors that the cluster centres are fitted to
FIRST_STEP = 512  # candidates that an anchor looks at before it checks for the first time whether it can stop


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; a zero vector stays."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def cluster_centres(vectors: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centres of n clusters of directions, by spherical k-means from evenly spread rows."""
    points = directions(vectors)
    centres = points[np.arange(n) * len(points) // n]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.bincount(nearest, minlength=n)[:, None] > 0, directions(sums), centres)
    return centres


class SharedList:
    """Candidates sorted once for a cluster of anchors, by the most that any of these anchors can score with them.

    By angles, an anchor is no nearer to a candidate than the cluster's centre
    is, less the cluster's widest angle. Times both lengths this bounds the
    inner product.
    """

    def __init__(self, anchors: np.ndarray, vectors: np.ndarray):
        centre = directions(directions(anchors).sum(axis=0, keepdims=True))[0]
        angles = lambda rows: np.arccos(np.clip(directions(rows) @ centre, -1, 1))
        apart = np.maximum(angles(vectors) - angles(anchors).max(), 0)
        bound = np.linalg.norm(vectors, axis=1) * (np.cos(apart) + 1e-6)  # more than rounding can take off
        self.order = np.argsort(-bound, kind="stable")
        self.bound, self.vectors = bound[self.order], vectors[self.order]

    def walk(self, anchor: np.ndarray, eligible: np.ndarray, bands: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores that hold the k best eligible candidates within each band of scores.

        Reads the list in growing steps. It ends where nothing further down can
        enter any band's k best: the bound is below the band, or the band has k scores
        above the bound.
        """
        n, length, start, step = len(self.order), float(np.linalg.norm(anchor)), 0, FIRST_STEP
        at, scores = np.empty(0, np.int64), np.empty(0)
        while start < n:
            own = self.order[start:start + step]
            may = np.flatnonzero(eligible[own])
            at, scores = np.concatenate([at, own[may]]), np.concatenate([scores, self.vectors[start + may] @ anchor])
            start, step = start + step, 2 * step
            if start < n:
                most = length * self.bound[start]
                if all(most < low or np.count_nonzero((scores > most) & (scores <= high)) >= k for low, high in bands):
                    break
        return at, scores


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, block: int = 16_384, anchor_block: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that are neither too far nor too near.

    Scores are inner products of floor(scale * component), exact whole numbers;
    ties go to the smaller vec_id. An anchor's positives are its
    ``n_positives`` best rows of its own label. Negatives score from ``low`` to ``high``
    hundredths of the positive's score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Anchors and candidates are dealt into blocks, and each pair of blocks is a
    task. It sorts its candidates once for each cluster of its anchors. The
    centres are fitted to at most 4,096 anchors, which affects speed only. Rows without an id,
    label or vector, or with null or non-finite components, take no part; equal rows
    count once, and a shorter vector ends in zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                  .select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("v"), F.coalesce(anchors, F.lit(False)).alias("asks")).distinct(), "vectors")
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    blocks, anchor_blocks, size = math.ceil(n / block) or 1, math.ceil(asking / anchor_block) or 1, size or 0
    sample = rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    centres = cluster_centres(matrix(sample, size), max(math.isqrt(len(sample)) // 2, 1)) if len(sample) else np.zeros((1, size))

    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    all_of = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "label", "v", deal(blocks, 1).alias("block"), all_of(anchor_blocks).alias("anchor_block"))

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows of the anchor's label, or of other labels within the band of each of its positives."""
        def run(own: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
            found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "vec_id": [], "score": []}, dtype="int64")]
            if len(own) and len(asks):
                ids, labels, all_vectors, all_anchors = own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["v"], size), matrix(asks["v"], size)
                cluster = (all_anchors @ centres.T).argmax(axis=1)
                for c in np.unique(cluster):
                    members = np.flatnonzero(cluster == c)
                    shared = SharedList(all_anchors[members], all_vectors)
                    for m in members:
                        anchor, label = asks["vec_id"].iloc[m], asks["label"].iloc[m]
                        positives = [(anchor, 0)] if same_label else [(p["vec_id"], p["score"]) for p in asks["positives"].iloc[m]]
                        bands = [(-math.inf, math.inf)] if same_label else [(-(-low * s // 100), high * s // 100) for _, s in positives]
                        eligible = (labels == label) & (ids != anchor) if same_label else labels != label
                        at, scores = shared.walk(all_anchors[m], eligible, bands, k)
                        for (positive, score), (least, most) in zip(positives, bands, strict=True):
                            inside = np.flatnonzero((scores >= least) & (scores <= most))
                            best = inside[np.lexsort((ids[at[inside]], -scores[inside]))[:k]]
                            found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "positive_score": score,
                                                       "vec_id": ids[at[best]], "score": scores[best].astype(np.int64)}))
            return pd.concat(found, ignore_index=True)

        dealt = asked.toDF(*asked.columns).withColumn("anchor_block", deal(anchor_blocks, 2)).withColumn("block", all_of(blocks))
        best = candidates.groupBy("block", "anchor_block").cogroup(dealt.groupBy("block", "anchor_block")).applyInPandas(
            run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id"))
        return best.withColumn("rank", rank).where(F.col("rank") <= k)

    asked = rows.where("asks").select("vec_id", "label", "v")
    positives = search(asked, n_positives, True).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return search(asked.join(positives, "vec_id"), n_negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
