"""Document fingerprints under edits: shared random walks turn edit distance into Hamming distance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, slices

KINDS = 256  # one for each ASCII character; all others share the upper half
PERIOD = 1 << 14
PER_OCTAVE = 16
BAND = 4


@cache
def stays(seed: int = 11) -> np.ndarray:
    """For each step of the walk and kind of character, how many steps the walk stays on that character.

    A shared coin for every (step, kind) says whether the walk moves on, so
    two texts that reach the same characters at the same step go on together,
    and after an edit they meet again by chance. The coins repeat after PERIOD steps.
    """
    coins = np.random.default_rng(seed).integers(0, 2, (PERIOD, KINDS), dtype=np.uint8)
    coins[-1] = 1
    wait = np.ones((PERIOD, KINDS), dtype=np.uint8)
    for step in range(PERIOD - 2, -1, -1):
        wait[step] = np.where(coins[step] == 1, 1, np.minimum(wait[step + 1], 254) + 1)
    return wait.ravel()


@cache
def samples(octaves: int, seed: int = 12) -> np.ndarray:
    """Steps at which every walk is read for its fingerprint.

    The first 16 steps are all read; from then on 16 steps of each octave, so
    the samples of a text grow with the logarithm of its length, without end.
    """
    steps = [np.arange(PER_OCTAVE)]
    for k in range(4, octaves):
        width = (1 << k) // PER_OCTAVE
        steps.append((1 << k) + np.arange(PER_OCTAVE) * width + np.random.default_rng([seed, k]).integers(0, width, PER_OCTAVE))
    return np.concatenate(steps)


def walk_ends(kinds: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The step at which each text's walk leaves each character; texts lie end to end in ``kinds``.

    All texts advance together, one character at a time. The few longest
    ones are finished singly, where that is faster.
    """
    wait = stays()
    left = np.zeros(len(kinds), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    at, size = starts[order].astype(np.int64), lengths[order]
    step = np.zeros(len(order), dtype=np.int64)
    together = int(size[63]) if len(size) > 63 else 0
    active = len(size) - np.searchsorted(size[::-1], np.arange(together), side="right")
    for i in range(together):
        n = active[i]
        here, now = at[:n] + i, step[:n]
        now += wait[((now & (PERIOD - 1)) * KINDS) + kinds[here]]
        left[here] = now
    plain = wait.tobytes()
    for k in np.flatnonzero(size > together):
        now, out = int(step[k]), []
        for kind in kinds[at[k] + together:at[k] + size[k]].tobytes():
            now += plain[(now & (PERIOD - 1)) * KINDS + kind]
            out.append(now)
        left[at[k] + together:at[k] + size[k]] = out
    return left


def walks(texts: list[str]) -> list[np.ndarray]:
    """The whole walk of each text: the kind of character on which it stands at every step."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], lengths.cumsum()])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.where(points < 128, points, 128 + (points * np.uint32(2654435761) >> np.uint32(25))).astype(np.uint8)
    left = walk_ends(kinds, starts[:-1], lengths)
    return [np.repeat(kinds[a:b], np.diff(left[a:b], prepend=0)) for a, b in zip(starts[:-1], starts[1:])]


def fingerprint(walk: np.ndarray) -> str:
    """Two hex digits for each sampled step of a walk, then a digest of all steps: only equal walks have equal ones."""
    if not len(walk):
        return ""
    steps = samples(max(len(walk), 16).bit_length() + 1)
    return f"{walk[steps[:np.searchsorted(steps, len(walk))]].tobytes().hex()}-{hashlib.blake2b(walk.tobytes(), digest_size=8).hexdigest()}"


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text. Equal texts have equal ones; an empty text has an empty one."""
    return [fingerprint(walk) for walk in walks(texts)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal steps of two whole walks, from 0 to 1; steps that only the longer one has differ. 1 for two empty texts."""
    n, m = min(len(a), len(b)), max(len(a), len(b))
    return np.count_nonzero(a[:n] == b[:n]) / m if m else 1.0


def share_band(a: str, b: str) -> bool:
    """Whether two fingerprints agree on a whole band of sampled symbols among their last two octaves.

    Only such pairs are candidates in a search; ``likeness`` verifies them.
    """
    a, b = (bytes.fromhex(mark.partition("-")[0]) for mark in (a, b))
    low = max(min(len(a), len(b)) // BAND * BAND - 2 * PER_OCTAVE, 0)
    return a == b or any(len(a[i:i + BAND]) == BAND and a[i:i + BAND] == b[i:i + BAND] for i in range(low, min(len(a), len(b)), BAND))


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of another."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt in ranges of doc_id, each range closed by a copy of the next range's first document.

    Returns part, closes (true for the copies), doc_id and text, sorted
    within partitions. Every text is moved once; only the ranges' first ids
    (at most ``parts``) reach the driver. The last range is closed by the
    first document of all.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    least, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * parts)).first()
    firsts = np.array(sorted({least, *(cuts or [])} - {None}) or [0], dtype=np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, ids, side="right") - 1)

    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part_of("doc_id").alias("own"))
    opens = F.col("doc_id").isin(firsts.tolist())
    before = F.pmod(F.col("own") - 1, F.lit(len(firsts)))
    places = F.when(opens, F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("closes")), F.struct(before.alias("part"), F.lit(True).alias("closes")))
                    ).otherwise(F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("closes"))))
    dealt = placed.select("doc_id", "text", F.explode(places).alias("place")).select("place.part", "place.closes", "doc_id", "text")
    return dealt.repartitionById(len(firsts), F.col("part")).sortWithinPartitions("part", "closes", "doc_id")


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edit puts the beginning of the next document (by doc_id) in place of
    the last quarter. near_edited and near_next compare the document with its
    edited text and with the next document, over their whole walks; candidate_edited and
    candidate_next tell whether a search by bands would compare them at all;
    no such search over all pairs is made here.
    A null text counts as empty. Rows without a doc_id are left out.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "candidate_edited", "candidate_next"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in slices(frames, "text", 12_000_000):
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            held = rows.iloc[-1:]
            texts = rows["text"].tolist()
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
            own, new = walks(texts), walks(edited)
            marks, new_marks = [fingerprint(w) for w in own], [fingerprint(w) for w in new]
            out = [(doc_id, len(text), hashlib.sha256(edit.encode("utf-8", "replace")).hexdigest(), a, e, likeness(x, z), likeness(x, y), share_band(a, e), share_band(a, b))
                   for doc_id, closes, text, edit, a, b, e, x, y, z in zip(rows["doc_id"], rows["closes"], texts, edited, marks, marks[1:], new_marks, own, own[1:], new) if not closes]
            yield pd.DataFrame(out, columns=columns)

    return with_next(docs.where("doc_id is not null"), parts).mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, candidate_edited boolean, candidate_next boolean")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-tolerant fingerprints of all documents, tried on an edit of each."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
