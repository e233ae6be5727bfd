"""SentencePiece encoding and decoding with the n best segmentations of every text."""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import map_texts, read_table, slices

MARK = "▁"  # stands for a space in pieces
UNIT = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
CUT = "\0"  # where plain texts are cut into units
BASE = np.uint64(0x9E3779B97F4A7C15)
LONG = 24  # characters from which a unit is solved by itself
KEPT = 400_000  # solved units that a worker keeps
FIRST_BITS = 18  # of a hash; they rule out most strings that are no pieces


@dataclass
class Pieces:
    """The pieces of a model by id, with scores, for segmentation without the model file.

    Merge models rank their pieces instead of weighing them. A piece's score
    is therefore the log of its share by Zipf's law: -log(place in the list).
    A character without a piece is spelled by byte pieces.
    """

    texts: list[str]
    is_byte: list[bool]

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        usable = lambda i: not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        return cls([model.id_to_piece(i) if usable(i) else "" for i in ids], [model.is_byte(i) for i in ids])

    @cached_property
    def ids(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.texts) if t and not self.is_byte[i]}

    @cached_property
    def scores(self) -> np.ndarray:
        return -np.log(np.arange(len(self.texts)) + 1.0)

    @cached_property
    def costs(self) -> list[float]:
        return self.scores.tolist()

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The units that this worker has solved so far, in all its tasks."""
        return Lexicon(self)

    @cached_property
    def byte_ids(self) -> list[int]:
        own = {self.texts[i]: i for i in range(len(self.texts)) if self.is_byte[i]}
        return [own.get(f"<0x{b:02X}>", 0) for b in range(256)]

    @cached_property
    def raw(self) -> list[bytes]:
        """The bytes that each piece stands for."""
        return [bytes([int(t[3:5], 16)]) if b else t.replace(MARK, " ").encode() for t, b in zip(self.texts, self.is_byte)]

    @cached_property
    def by_length(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the hashes of its pieces in order, their ids, and which first bits any of the hashes has."""
        out = {}
        for n in sorted({len(t) for t in self.ids}):
            own = [t for t in self.ids if len(t) == n]
            codes = np.frombuffer("".join(own).encode("utf-32-le"), "<u4").reshape(-1, n).astype(np.uint64)
            hashes = prefix_hashes(codes)[:, -1]
            order = np.argsort(hashes)
            some = np.zeros(1 << FIRST_BITS, dtype=bool)
            some[hashes >> np.uint64(64 - FIRST_BITS)] = True
            out[n] = hashes[order], np.array([self.ids[t] for t in own])[order], some
        return out

    @cached_property
    def of_character(self) -> np.ndarray:
        """For each code point the id of the piece that is just this character, or -1."""
        out = np.full(sys.maxunicode + 1, -1, np.int32)
        for text, i in self.ids.items():
            if len(text) == 1:
                out[ord(text)] = i
        return out

    def spelled(self, char: str) -> float:
        """Score of a character written byte by byte; below any piece."""
        return 2 * float(self.scores[-1]) * len(char.encode("utf-8", "replace"))

    def edges(self, unit: str, end: int) -> list[tuple[int, float, int]]:
        """(start, score, id) of every piece that ends at a place of the unit; id -1 spells a character in bytes."""
        found = [(i, self.costs[k], k) for i in range(max(end - self.longest, 0), end) if (k := self.ids.get(unit[i:end])) is not None]
        return found if any(i == end - 1 for i, _, _ in found) else [*found, (end - 1, self.spelled(unit[end - 1]), -1)]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Rolling hashes of each row's prefixes, from the empty one on."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


def n_best(unit: str, pieces: Pieces, n: int) -> list[tuple[float, list[int]]]:
    """The n best segmentations of a text, best first, as (score, ids).

    A forward Viterbi pass finds the best score up to every place. A backward
    A* search then grows suffixes from the end; what a suffix can still reach
    is exactly the Viterbi score of its start, so segmentations are completed
    in order of their scores and nothing else is explored to the end.
    """
    best = [0.0] + [-np.inf] * len(unit)
    edges = [[], *(pieces.edges(unit, end) for end in range(1, len(unit) + 1))]
    for end in range(1, len(unit) + 1):
        best[end] = max([best[start] + score for start, score, _ in edges[end]])
    found, queue, order = [], [(-best[-1], 0, len(unit), 0.0, None)], 1
    while queue and len(found) < n:
        _, _, at, score, suffix = heapq.heappop(queue)
        if at == 0:
            ids = []
            while suffix:
                (piece, place), suffix = suffix
                ids += [piece] if piece >= 0 else [pieces.byte_ids[b] for b in unit[place].encode("utf-8", "replace")]
            found.append((score, ids))
            continue
        for start, own, piece in edges[at]:
            heapq.heappush(queue, (-(best[start] + own + score), order, start, own + score, ((piece, start), suffix)))
            order += 1
    return found


@dataclass
class Solved:
    """Best segmentations of many short texts: their ids end to end, and where each one's begin and how many they are."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    gaps: np.ndarray

    def joined(self, units: np.ndarray) -> np.ndarray:
        """The ids of a sequence of these texts."""
        counts = self.counts[units]
        ends = counts.cumsum()
        return self.ids[np.repeat(self.starts[units] - ends + counts, counts) + np.arange(ends[-1])]


def best_units(units: list[str], pieces: Pieces) -> Solved:
    """Solve many short texts, by Viterbi passes over all of one length at once; gaps are to the second best scores."""
    found: list[np.ndarray] = []
    score, gap, count, begin, filled = np.zeros(len(units)), np.full(len(units), np.inf), np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), 0
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        if size > LONG:  # as many passes as characters would cost more than the plain search
            for k in rows.tolist():
                ways = n_best(units[k], pieces, 2)
                found.append(np.array(ways[0][1], np.int32))
                begin[k], count[k], filled = filled, len(found[-1]), filled + len(found[-1])
                score[k] = ways[0][0]
                gap[k] = max(ways[0][0] - ways[1][0], 0.0) if len(ways) > 1 else np.inf
            continue
        codes = np.frombuffer("".join([units[r] for r in rows.tolist()]).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size)
        hashes = np.ascontiguousarray(prefix_hashes(codes.astype(np.uint64)).T)
        first, second = np.full((2, size + 1, len(rows)), -np.inf)
        first[0] = 0
        piece, step = np.full((size + 1, len(rows)), -1, np.int32), np.ones((size + 1, len(rows)), np.int32)
        for end in range(1, size + 1):
            for n, (known, own, some) in pieces.by_length.items():
                if n > end:
                    break
                if n == 1:  # characters without a piece are spelled in bytes
                    number = pieces.of_character[codes[:, end - 1]]
                    lost = np.flatnonzero(number < 0)
                    cost = pieces.scores[number]
                    cost[lost] = [pieces.spelled(chr(c)) for c in codes[lost, end - 1].tolist()]
                    on = np.arange(len(rows))
                else:
                    wanted = hashes[end] - hashes[end - n] * np.uint64(pow(int(BASE), n, 1 << 64))
                    on = np.flatnonzero(some[wanted >> np.uint64(64 - FIRST_BITS)])
                    at = np.minimum(np.searchsorted(known, wanted[on]), len(known) - 1)
                    hit = known[at] == wanted[on]
                    on, number = on[hit], own[at[hit]]
                    cost = pieces.scores[number]
                if len(on):
                    one, two = first[end - n, on] + cost, second[end - n, on] + cost
                    old, next_ = first[end, on], second[end, on]
                    better = one > old
                    first[end, on] = np.maximum(one, old)
                    second[end, on] = np.maximum(np.minimum(one, old), np.maximum(two, next_))
                    piece[end, on[better]], step[end, on[better]] = number[better], n
        score[rows], gap[rows] = first[size], first[size] - second[size]
        table = paths(piece, step)
        used = table != -2
        for k in np.flatnonzero((table == -1).any(axis=1)).tolist():  # characters to spell in bytes
            ids = np.array(n_best(units[rows[k]], pieces, 1)[0][1], np.int32)
            found.append(ids)
            begin[rows[k]], count[rows[k]], filled = filled, len(ids), filled + len(ids)
            used[k] = False
        own = used.sum(axis=1)
        plain = own > 0
        count[rows[plain]] = own[plain]
        begin[rows[plain]] = filled + (own.cumsum() - own)[plain]
        found.append(table[used])
        filled += len(found[-1])
    return Solved(np.concatenate([*found, np.empty(0, np.int32)]), begin, count, score, gap)


def paths(piece: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Each column's best pieces in a row, read back from its end; -2 fills the front."""
    at = np.full(piece.shape[1], piece.shape[0] - 1)
    columns, taken = np.arange(piece.shape[1]), []
    while (at > 0).any():
        taken.append(np.where(at > 0, piece[at, columns], -2))
        at = np.where(at > 0, at - step[at, columns], 0)
    return np.array(taken[::-1], dtype=np.int32).T


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of a sequence of piece ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(pieces.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class Lexicon:
    """The units that a worker has solved, kept from slice to slice."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.at: dict[str, int] = {}
        self.solved = best_units([], self.pieces)
        self.others: dict[int, list[tuple[float, list[int]]]] = {}

    def numbers(self, units: list[str]) -> np.ndarray:
        """The units' numbers among the solved ones; new ones are solved first, together. Units may repeat."""
        if len(self.at) > KEPT:
            self.clear()
        found = list(map(self.at.get, units))
        new = list(dict.fromkeys([u for u, k in zip(units, found, strict=True) if k is None]))
        if new:
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new)), strict=True))
            old, own = self.solved, best_units(new, self.pieces)
            own.starts += len(old.ids)
            self.solved = Solved(*(np.concatenate([getattr(old, c), getattr(own, c)]) for c in ("ids", "starts", "counts", "scores", "gaps")))
            found = [self.at[u] if k is None else k for u, k in zip(units, found, strict=True)]
        return np.array(found, np.int64)


def units_of(text: str) -> list[str]:
    """The words of a text, each with the marks for the spaces before it, and its line breaks."""
    if not text:
        return []
    if "  " in text or text[0] == " " or MARK in text or CUT in text:
        return UNIT.findall(MARK + text.replace(" ", MARK))
    # Single spaces only: plain splitting gives the same units much faster.
    cut = text.replace(" ", CUT + MARK).replace("\n", f"{CUT}\n{CUT}")
    return list(filter(None, (MARK + cut).split(CUT)))


def encode_slice(texts: list[str], known: Lexicon, n: int) -> Iterator[tuple[list[np.ndarray], list[float]]]:
    """Ids and scores of the n best segmentations of each text, best first.

    No piece reaches over the start of a word or over a line break, so a
    text's segmentations are combinations of its units' ones. Each distinct
    unit is solved once. Only the n - 1 occurrences with the smallest gaps to
    their second best can tell the n best of the text apart; those are searched in full.
    """
    split = [units_of(t) for t in texts]
    number = known.numbers([u for own in split for u in own])
    solved, gap = known.solved, known.solved.gaps
    at = 0
    for own in split:
        here = number[at:at + len(own)]
        at += len(own)
        if not own:
            yield [np.empty(0, np.int32)], [0.0]
            continue
        # Each choice: what it loses against the best, and the units (by place) that it cuts otherwise.
        choices: list[tuple[float, dict[int, list[int]]]] = [(0.0, {})]
        close = np.argpartition(gap[here], n - 2)[:n - 1] if len(here) >= n > 1 else np.arange(len(here) if n > 1 else 0)
        for place in close.tolist():
            unit = int(here[place])
            if np.isfinite(gap[unit]):
                if unit not in known.others:
                    known.others[unit] = other_cuts(own[place], solved.joined(here[place:place + 1]).tolist(), known.pieces, n)
                more = [(a + b, {**cuts, place: ids}) for a, cuts in choices for b, ids in known.others[unit]]
                choices = heapq.nlargest(n, choices + more, key=itemgetter(0))
        best, total = solved.joined(here), float(solved.scores[here].sum())
        ends = solved.counts[here].cumsum()
        yield [replaced(best, ends, cuts) for _, cuts in choices], [total + lost for lost, _ in choices]


def other_cuts(unit: str, best: list[int], pieces: Pieces, n: int) -> list[tuple[float, list[int]]]:
    """The n - 1 best segmentations of a unit besides the given best one, with what each loses against it."""
    found = n_best(unit, pieces, n)
    return [(min(score - found[0][0], 0.0), ids) for score, ids in found if ids != best][:n - 1]


def replaced(best: np.ndarray, ends: np.ndarray, cuts: dict[int, list[int]]) -> np.ndarray:
    """A text's best ids with those of some units replaced; ``ends`` tells where each unit's ids end."""
    parts, at = [], 0
    for place in sorted(cuts):
        parts += [best[at:ends[place - 1] if place else 0], np.array(cuts[place], np.int32)]
        at = ends[place]
    return np.concatenate([*parts, best[at:]])


def encode_documents(docs: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """The n best segmentations of every document, with their scores.

    Returns doc_id, pieces (ids of the best one), n_pieces, more_pieces (ids
    of the others, best first), scores (of all, in the same order) and exact.
    A text with fewer than n segmentations has fewer entries. exact tells
    whether decoding the pieces gives the text back; it is false only for
    texts that hold the mark for spaces themselves. A null or empty text has
    no pieces and the single score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = shared.value
        known = pieces.lexicon
        for frame in slices(frames, "text", 3_000_000):
            texts = [t or "" for t in frame["text"]]
            rows = [(found[0], len(found[0]), found[1:], scores, decode(found[0].tolist(), pieces) == text)
                    for text, (found, scores) in zip(texts, encode_slice(texts, known, n), strict=True)]
            out = pd.DataFrame(rows, columns=["pieces", "n_pieces", "more_pieces", "scores", "exact"])
            out.insert(0, "doc_id", frame["doc_id"])
            yield out

    return map_texts(docs.select("doc_id", "text"), run, "pieces array<int>, n_pieces long, more_pieces array<array<int>>, scores array<double>, exact boolean")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document into SentencePiece ids, with their scores."""
    return encode_documents(read_table(spark, data_dir, "documents"), default_model())
