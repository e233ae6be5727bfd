"""Text quality from compression: which of two dictionaries, good or bad, packs a text better."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import fold, labelled_windows, map_texts, read_table, sampled_labels

BLOCK = 1024
SAMPLE = 512
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve from compressed sizes to a score."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    intercept: float

    def score(self, sizes: np.ndarray) -> np.ndarray:
        """Probability, from 0 to 1, that texts with these size figures are good."""
        return 1 / (1 + np.exp(-np.clip(sizes @ self.weights + self.intercept, -30, 30)))


def compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    """One compressor for each dictionary."""
    out = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
    return out


def size_figures(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """The normalised size difference of a text, and its compressed share with each dictionary.

    The difference is positive where the good dictionary packs the text
    better. The shares tell repetitive text, which both pack well. The whole
    text is compressed in blocks of 1 KB, so that a long text is held against
    the dictionaries throughout, not against its own beginning.
    """
    data = (text or "").encode("utf-8", "replace")
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    with_good = sum(len(good.compress(b)) for b in blocks)
    with_bad = sum(len(bad.compress(b)) for b in blocks)
    size = max(len(data), 1)
    return (with_bad - with_good) / max(with_bad, with_good, 1), with_good / size, with_bad / size


def train_dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of the pieces that recur in the texts; of the plain texts where these are too few to train on."""
    pieces = [data[i:i + SAMPLE] for data in (t.encode("utf-8", "replace") for t in texts)
              for i in range(0, len(data), SAMPLE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size]


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic curve, by Newton steps with a light ridge."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(len(w))
        step = np.clip(np.linalg.solve(hessian, a.T @ (y - p) - 1e-2 * w), -5, 5)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1] / spread, float(w[-1] - (w[:-1] * mean / spread).sum())


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, window: int = 8192,
                dictionary_bytes: int = 112_640) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class, ``window`` characters of each.

    ``labels`` holds doc_id and quality (1 good, 0 bad). Half of the sample
    trains the dictionaries, the other half fits the curve, which is then
    moved to the classes' shares among all labels. With fewer than four
    documents of a class, every score is the smoothed share of good labels.
    """
    counts = {k: 0 for k in (0, 1)} | {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    rows = labelled_windows(docs, sampled_labels(labels, "quality", per_class), window)
    texts = [rows.loc[(rows["label"] == k) & (rows["text"] != ""), "text"].tolist() for k in (0, 1)]
    if min(map(len, texts)) < 4:
        return QualityModel(b"", b"", np.zeros(3), math.log((counts[1] + 1) / (counts[0] + 1)))
    bad, good = (train_dictionary(t[::2], dictionary_bytes) for t in texts)
    pair = compressors(good, bad)
    x = np.array([size_figures(t, *pair) for own in texts for t in own[1::2]])
    y = np.repeat([0.0, 1.0], [len(own[1::2]) for own in texts])
    weights, intercept = fit_curve(x, y)
    shift = math.log(counts[1] / counts[0]) - math.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(good, bad, weights, intercept + shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 on) of every document.

    The whole text counts. A null or empty text has size figures of zero and
    is scored from them; equal texts get equal scores.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = compressors(model.good, model.bad) if model.good else None
        for frame in frames:
            sizes = np.array([size_figures(t, *pair) if pair else (0.0,) * 3 for t in frame["text"]], dtype=float)
            score = model.score(sizes.reshape(-1, 3))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score, "predicted": (score >= 0.5).astype("int32")})

    return map_texts(docs.select("doc_id", "text"), run, "score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels.

    held_out marks the third of the documents whose labels were never seen.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
