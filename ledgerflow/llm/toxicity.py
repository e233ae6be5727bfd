"""Toxicity as ordered grades: cumulative-link regression over sparse word features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import labelled_windows, map_texts, read_table, sampled_labels

GRADES = 4
STEMS = range(4, 9)
NOT_WORD = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words between single spaces, with a space at both ends."""
    return f" {NOT_WORD.sub(' ', (text or '').lower())} ".replace("  ", " ")


def features(words: set[str]) -> set[str]:
    """What a document's words show: each whole word, and its first four to eight letters.

    A feature begins with a space; one that also ends with a space is a whole word.
    """
    out = {f" {w} " for w in words}
    for w in words:
        out.update(f" {w[:n]}" for n in STEMS if len(w) >= n)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights shared by all grades, and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grade_chances(self, evidence: np.ndarray) -> np.ndarray:
        """Probability of each grade, one row for each document."""
        above = 1 / (1 + np.exp(-np.clip(evidence[:, None] - self.thresholds[None, :], -30, 30)))
        edges = np.hstack([np.ones((len(evidence), 1)), above, np.zeros((len(evidence), 1))])
        return edges[:, :-1] - edges[:, 1:]


def matcher(weights: dict[str, float]) -> ahocorasick.Automaton | None:
    """Finds all weighted features of a text in one pass."""
    automaton = ahocorasick.Automaton()
    for feature, weight in weights.items():
        automaton.add_word(feature, (feature, weight))
    automaton.make_automaton()
    return automaton if weights else None


def evidence(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Sum of the weights of the distinct features in a whole text."""
    return sum(dict(found for _, found in automaton.iter(plain(text))).values()) if automaton else 0.0


def telling_features(texts: list[str], toxic: np.ndarray, least_docs: int = 4) -> dict[str, float]:
    """All features that lean clearly to toxic documents, with their log-odds.

    A stem and a longer form found in the same documents say the same; the shorter one stays.
    """
    counts = {k: Counter() for k in (False, True)}
    for text, label in zip(texts, toxic, strict=True):
        counts[bool(label)].update(features(set(plain(text).split())))
    n = {k: max(int((toxic == k).sum()), 1) for k in (0, 1)}
    odds = {}
    for feature, hits in counts[True].items():
        if hits >= least_docs:
            value = np.log((hits + 0.5) / n[1]) - np.log((counts[False][feature] + 0.5) / n[0])
            if value > 2.5:
                odds[feature] = (float(value * np.sqrt(hits)), float(value), hits)
    kept: dict[str, float] = {}
    for feature in sorted(odds, key=lambda f: (-odds[f][0], len(f), f)):
        stem = feature.strip()
        same = any(f" {stem[:k]}" in kept and odds[f" {stem[:k]}"][2] <= 1.5 * odds[feature][2] for k in STEMS if k <= len(stem))
        if not same:
            kept[feature] = odds[feature][1]
    return kept


def severity_grades(texts: list[str], toxic: np.ndarray, marks: dict[str, float]) -> np.ndarray:
    """Grades 0 to 3 from yes-or-no labels: a toxic document's grade is how many telling words it repeats.

    0 not toxic; toxic with up to one telling word 1, two to four 2, more 3.
    """
    automaton = matcher(marks)
    hits = np.array([sum(1 for _ in automaton.iter(plain(t))) if automaton else 0 for t in texts])
    return np.where(toxic == 1, 1 + (hits > 1) + (hits > 4), 0)


def fit_toxicity(texts: list[str], toxic: np.ndarray, rounds: int = 400, ridge: float = 0.15, shares: tuple[float, float] | None = None) -> ToxicityModel:
    """Fit shared weights and ordered thresholds by gradient steps on the penalised likelihood.

    ``shares`` are how much the documents that are not toxic and the toxic ones
    count for together, where the texts hold them in another mix.
    Without documents of both kinds no feature is telling, and no text is toxic.
    """
    toxic = np.asarray(toxic, dtype=int)
    marks = telling_features(texts, toxic) if 0 < toxic.sum() < len(toxic) else {}
    if not marks:
        return ToxicityModel({}, np.array([8.0, 9.0, 10.0]))
    grades = severity_grades(texts, toxic, marks)
    names, automaton = {f: i for i, f in enumerate(marks)}, matcher(marks)
    found = [sorted({names[f] for _, (f, _) in automaton.iter(plain(t))}) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(x) for x in found])
    col = np.array([i for x in found for i in x], dtype=int)
    mix = np.bincount(toxic, minlength=2) / len(toxic)
    weight = (np.array(shares or mix) / mix)[toxic]
    w = np.full(len(names), 0.5)
    first, gaps = 1.0, np.zeros(GRADES - 2)  # later thresholds lie exp(gap) apart, so they stay in order
    steps = np.zeros(len(names) + 1 + len(gaps))
    for _ in range(rounds):
        cuts = first + np.concatenate([[0.0], np.exp(gaps).cumsum()])
        x = np.bincount(row, w[col], len(texts))
        above = 1 / (1 + np.exp(-np.clip(x[:, None] - cuts[None, :], -30, 30)))
        edges = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = edges * (1 - edges)
        at = np.arange(len(x))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        lower, upper = weight * slope[at, grades] / chance, weight * slope[at, grades + 1] / chance
        by_cut = np.array([-lower[grades == k + 1].sum() + upper[grades == k].sum() for k in range(len(cuts))])
        gradient = np.concatenate([np.bincount(col, (lower - upper)[row], len(w)) - ridge * w, [by_cut.sum()],
                                   [by_cut[k + 1:].sum() * np.exp(gaps[k]) for k in range(len(gaps))]])
        steps += gradient ** 2
        move = 0.3 * gradient / np.sqrt(steps + 1e-9)
        w, first, gaps = np.maximum(w + move[:len(w)], 0), first + move[len(w)], gaps + move[len(w) + 1:]
    cuts = first + np.concatenate([[0.0], np.exp(gaps).cumsum()])
    return ToxicityModel({f: float(w[i]) for f, i in names.items() if w[i] > 1e-3}, cuts)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, window: int = 20_000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each kind, ``window`` characters of each.

    Each kind counts for its share among all labels, so that the thresholds
    do not depend on how many labels there are.
    """
    kind = F.col("toxic").cast("int")
    clean, toxic = labels.where("doc_id is not null").agg(F.count_if(kind == 0), F.count_if(kind == 1)).first()
    rows = labelled_windows(docs, sampled_labels(labels, "toxic", per_class), window)
    shares = (clean / (clean + toxic), toxic / (clean + toxic)) if clean and toxic else None
    return fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy(), shares=shares)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, severity, grade and toxic of every document, from its whole text.

    severity is the expected grade (0 to 3), grade the likeliest one, score the
    probability of any grade above 0, and toxic is 1 where that reaches a half.
    A null or empty text shows nothing, so only the thresholds speak.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = matcher(model.weights)
        for frame in frames:
            chances = model.grade_chances(np.array([evidence(t, automaton) for t in frame["text"]], dtype=float))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": (chances[:, 0] <= 0.5).astype("int32"),
                                "score": 1 - chances[:, 0], "severity": chances @ np.arange(GRADES),
                                "grade": chances.argmax(axis=1).astype("int32")})

    return map_texts(docs.select("doc_id", "text"), run, "toxic int, score double, severity double, grade int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
