"""Repeated passages by a distributed merge sort of suffixes.

The job removes every passage of ``span`` bytes that a document shares with a
document of a smaller id. It sorts suffixes, but not all of them:

1. Places to sort at are chosen by content: in every window of ``span`` bytes,
   the 16-byte gram with the least hash. Equal windows choose equal places.
2. Places whose gram occurs in one document only are dropped; a hash decides
   this before any suffix is sent.
3. Each task sorts its suffixes into a run. Runs travel front-coded, without the
   bytes that a suffix shares with the one before it, cut at common splitters.
4. A loser tree merges the runs of each range. It keeps how many bytes a suffix
   shares with the last winner and compares only what follows them.
5. Equal neighbours tell which windows around a place are repeats. The answers go
   back to the run they came from, and the passages are cut out of the texts.

The texts are packed into slices first. A slice is what a task sorts at once, and
it travels compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, slices, stored

GRAM = 16
BASE = 0x9E3779B97F4A7C15
PAD = 0xFF  # never occurs in UTF-8
SLICE = 3_000_000  # characters that a task sorts at once
RANGE = 16_000_000  # bytes of text for each range of hashes or suffixes


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash, never 0, of the 16 bytes from every place on."""
    out, length = text.astype(np.uint64) + np.uint64(1), 1
    while length < GRAM:
        out = out[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + out[length:]
        length *= 2
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return (out ^ (out >> np.uint64(32))) | np.uint64(1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def chosen_places(text: np.ndarray, ends: np.ndarray, span: int, block: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram has the least hash of a window, and these hashes.

    ``text`` holds documents end to end; windows do not reach over ``ends``.
    The work runs block by block, with margins as wide as a window.
    """
    near = (ends[:, None] - np.arange(1, span)).ravel()
    crosses = np.zeros(len(text), dtype=bool)
    crosses[near[near >= 0]] = True
    places, hashes, width = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], span - GRAM + 1
    for start in range(0, len(text), block):
        low, high = max(start - span, 0), min(start + block + span, len(text))
        if high - low < span:
            continue
        grams = gram_hashes(text[low:high])
        least = np.where(crosses[low:high - span + 1], np.uint64(0), sliding(grams, width, np.minimum))
        around = sliding(np.pad(least, width - 1), width, np.maximum)
        at = np.flatnonzero(around == grams)
        at = at[(at + low >= start) & (at + low < start + block)]
        places.append(at + low)
        hashes.append(grams[at])
    return np.concatenate(places), np.concatenate(hashes)


def packed(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as compressed steps, byte by byte: the high bytes are almost all 0."""
    steps = np.diff(numbers, prepend=0).astype(np.uint32)
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(raw: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(steps.T).view(np.uint32).ravel().cumsum(dtype=np.int64)


def text_slices(docs: DataFrame) -> DataFrame:
    """The documents' texts end to end in compressed slices, with their ids and the places where they end."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, frame in enumerate(slices(frames, "text", SLICE)):
            raw = [(t or "").encode("utf-8", "replace") for t in frame["text"]]
            ends = np.cumsum([len(t) for t in raw])
            yield pd.DataFrame({"slice": [(TaskContext.get().partitionId() << 32) + number], "ids": [frame["doc_id"].to_numpy(np.int64).tobytes()],
                                "ends": [ends.tobytes()], "text": [zstandard.compress(b"".join(raw), 3)]})

    return docs.select("doc_id", "text").mapInPandas(run, "slice long, ids binary, ends binary, text binary")


def opened(ids: bytes, ends: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ends and text of a slice."""
    return np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64), np.frombuffer(zstandard.decompress(text), np.uint8)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys start, and how long they are."""
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return start, np.diff(np.append(start, len(keys)))


def range_numbers(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each chosen hash. They are the least of their windows, so only mixed anew do they fill all ranges alike."""
    return (hashes * np.uint64(BASE) >> np.uint64(32)).astype(np.int64) * ranges >> 32


def by_range(part: np.ndarray, wanted: np.ndarray, ranges: int) -> list[np.ndarray]:
    """For each range the wanted rows in it, in order."""
    rows = np.flatnonzero(wanted)
    rows = rows[np.argsort(part[rows], kind="stable")]
    return np.split(rows, np.searchsorted(part[rows], np.arange(1, ranges)))


def gram_rows(texts: DataFrame, span: int, ranges: int) -> DataFrame:
    """The chosen places of every slice, packed by range of their hashes.

    A gram that several documents of a slice share is known to be shared. Only
    one of its places is sent to be compared; all of them travel without a hash.
    A gram that every document holds thus sends one row of each slice to a range.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, *own in frame.itertuples(index=False):
                ids, ends, text = opened(*own)
                places, hashes = chosen_places(text, ends, span)
                doc_ids = ids[np.searchsorted(ends, places, side="right")]
                order = np.argsort(hashes, kind="stable")
                start, size = groups(hashes[order])
                shared = doc_ids[order[start]] != doc_ids[order[start + size - 1]]
                known = np.zeros(len(order), dtype=bool)
                known[order[np.repeat(shared, size)]] = True
                sent = ~known
                sent[order[start[shared]]] = True
                part = range_numbers(hashes, ranges)
                told, kept = by_range(part, sent, ranges), by_range(part, known, ranges)
                rows = [(k, name, hashes[told[k]].astype(np.uint32).tobytes(), packed(places[told[k]]), packed(places[kept[k]])) for k in np.unique(part).tolist()]
                yield pd.DataFrame(rows, columns=["range", "slice", "grams", "places", "known"])

    return texts.select("slice", "ids", "ends", "text").mapInPandas(run, "range int, slice long, grams binary, places binary, known binary")


def shared_places(grams: DataFrame) -> DataFrame:
    """For each slice the chosen places whose gram occurs in several documents."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        places = [unpacked(p) for p in frame["places"]]
        of = np.repeat(np.arange(len(frame)), [len(p) for p in places])
        hashes = np.frombuffer(b"".join(frame["grams"]), np.uint32)
        order = np.argsort(hashes, kind="stable")
        start, size = groups(hashes[order])
        keep = np.zeros(len(order), dtype=bool)
        keep[order[np.repeat(of[order[start]] != of[order[start + size - 1]], size)]] = True
        at = np.cumsum([0, *map(len, places)])
        found = [np.union1d(own[keep[a:a + len(own)]], unpacked(known)) for own, a, known in zip(places, at, frame["known"])]
        return pd.DataFrame({"slice": frame["slice"], "places": [packed(p) for p in found]})

    return grams.groupBy("range").applyInPandas(run, "slice long, places binary")


def words_of(strings: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of big-endian 64-bit numbers, which sort alike."""
    wide = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    wide[:, :strings.shape[1]] = strings
    return wide.view(">u8").astype(np.uint64)


def sorted_order(strings: np.ndarray) -> np.ndarray:
    return np.lexsort(words_of(strings).T[::-1]) if len(strings) else np.empty(0, np.int64)


def common_prefixes(strings: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the row before it; 0 for the first."""
    differ = strings[1:] != strings[:-1]
    return np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])])[:len(strings)]


def front_coded(strings: np.ndarray) -> bytes:
    """Sorted rows without the bytes that each shares with the one before it."""
    shared = common_prefixes(strings)
    rest = strings[np.arange(strings.shape[1]) >= shared[:, None]]
    return zstandard.compress(shared.astype(np.uint8).tobytes() + rest.tobytes(), 1)


def front_decoded(packed: bytes, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``front_coded`` and their common prefixes."""
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    shared = raw[:n].astype(np.int64)
    strings = np.zeros((n, width), np.uint8)
    strings[np.arange(width) >= shared[:, None]] = raw[n:]
    rows = np.arange(n)
    for column in range(width):
        strings[:, column] = strings[np.maximum.accumulate(np.where(shared <= column, rows, 0)), column]
    return strings, shared


def merged(runs: list[tuple[Iterable[list[int]], list[int]]], width: int) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of (suffixes as 64-bit words, common prefixes) by a loser tree.

    Returns the run and the place in it of every suffix in sorted order, and
    the bytes it shares with the suffix before it. A node keeps its loser and
    the bytes that the loser shares with the winner. Of two suffixes, the one
    that shares more with the last winner is the smaller; only where both share
    equally much are the following bytes compared. Only the suffix that a run
    offers is held as a list, so runs may unpack theirs one by one.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    words: list[list[int] | None] = [None] * leaves  # the suffix each run offers; None after its last
    shared, at = [0] * leaves, [0] * leaves
    rests = [iter(own) for own, _ in runs]
    for k, rest in enumerate(rests):
        words[k] = next(rest, None)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        one, two = words[a], words[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        k = shared[a] >> 3
        last = len(one)
        while k < last and one[k] == two[k]:
            k += 1
        if k == last:
            shared[b] = width
            return a, b
        same = 8 * k + 8 - ((one[k] ^ two[k]).bit_length() + 7 >> 3)
        if one[k] < two[k]:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    losers, row = [0] * leaves, list(range(leaves))
    while len(row) > 1:
        half = len(row) // 2
        played = [play(row[2 * i], row[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in played]
        row = [winner for winner, _ in played]
    top, out_run, out_at, out_shared = row[0], [], [], []
    while words[top] is not None:
        place = at[top]
        out_run.append(top)
        out_at.append(place)
        out_shared.append(shared[top])
        at[top] = place = place + 1
        words[top] = next(rests[top], None)
        if words[top] is not None:
            shared[top] = runs[top][1][place]
        node = top + leaves >> 1
        while node:
            top, losers[node] = play(top, losers[node])
            node >>= 1
    return out_run, out_at, out_shared


def repeated_around(strings: np.ndarray, shared: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated windows around each place reach to the left and to the right (0, 0 if none is).

    ``strings`` are distinct and sorted: ``span`` bytes from the place on, then
    those before it, backwards. ``first`` is the smallest id that has them. The
    window that starts j bytes before a place is repeated if another row of a
    smaller first id has the same span - j bytes on the right and j on the left.
    Neighbours that share fewer bytes rule that out without a look.
    """
    n, back = len(strings), span - GRAM
    left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return left, right
    most = np.minimum(np.maximum(shared, np.append(shared[1:], 0)), span)
    order = sorted_order(strings[:, span:])
    backwards = common_prefixes(strings[order, span:])
    room_right, room_left = ((part != PAD).sum(axis=1) for part in (strings[:, :span], strings[:, span:]))
    for j in range(back + 1):
        rows = np.flatnonzero((most >= span - j) & (room_right >= span - j) & (room_left >= j))
        if len(rows):
            same_left = np.empty(n, np.int64)
            same_left[order] = np.cumsum(backwards < j)
            key = np.cumsum(shared < span - j)[rows] * (n + 1) + same_left[rows]
            by = np.argsort(key, kind="stable")
            edge = np.flatnonzero(np.append(True, np.diff(key[by]) != 0))
            least = np.repeat(np.minimum.reduceat(first[rows[by]], edge), np.diff(np.append(edge, len(by))))
            found = rows[by[least < first[rows[by]]]]
            left[found] = j
            right[found] = np.maximum(right[found], span - j)
    return left, right


class Run(NamedTuple):
    """The suffixes at some places of a slice: the distinct ones in order, and who has them."""

    strings: np.ndarray  # span bytes from the place on, then those before it, backwards
    of: np.ndarray  # for each place its suffix
    places: np.ndarray
    ids: np.ndarray


def sorted_run(ids: np.ndarray, ends: np.ndarray, text: np.ndarray, places: pd.Series, span: int) -> Run:
    """Sort the suffixes of a slice; bytes beyond a document are pads."""
    back = span - GRAM
    at = np.unique(np.concatenate([np.empty(0, np.int64), *map(unpacked, places)]))
    doc = np.searchsorted(ends, at, side="right")
    pad = np.full(span, PAD, np.uint8)
    padded = np.concatenate([pad, *(part for own in np.split(text, ends[:-1]) for part in (own, pad))])
    around = np.lib.stride_tricks.sliding_window_view(padded, back + span)[at + span * (doc + 1) - back]
    strings = np.concatenate([around[:, back:], around[:, :back][:, ::-1]], axis=1)
    order = sorted_order(strings)
    strings = strings[order]
    new = np.append(True, common_prefixes(strings)[1:] < strings.shape[1])[:len(order)]
    return Run(strings[new], np.cumsum(new) - 1, at[order], ids[doc[order]])


def suffix_runs(texts: DataFrame, places: DataFrame, splitters: np.ndarray, span: int) -> DataFrame:
    """Sorted, front-coded runs of distinct suffixes with the smallest id that has each, cut at the splitters."""
    def run(own: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for name, *packed_text in own[["slice", "ids", "ends", "text"]].itertuples(index=False):
            found = sorted_run(*opened(*packed_text), places["places"], span)
            if len(found.of):
                first = np.minimum.reduceat(found.ids, groups(found.of)[0])
                part = np.searchsorted(splitters, words_of(found.strings[:, :8])[:, 0], side="right")
                for low, n in zip(*groups(part)):
                    rows.append((part[low], name, low, n, front_coded(found.strings[low:low + n]), first[low:low + n].tobytes()))
        return pd.DataFrame(rows, columns=["range", "slice", "head", "n", "packed", "first"])

    return texts.groupBy("slice").cogroup(places.groupBy("slice")).applyInPandas(run, "range int, slice long, head long, n long, packed binary, first binary")


def merged_ranges(runs: DataFrame, span: int) -> DataFrame:
    """For each run's piece of each range: its suffixes' smallest ids anywhere, and how far repeats reach around that first one."""
    width = 2 * span - GRAM

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        decoded = [front_decoded(p, n, width) for p, n in zip(frame["packed"], frame["n"], strict=True)]
        heads = np.cumsum(frame["n"].to_numpy()) - frame["n"].to_numpy()
        which, at, shared = map(np.array, merged([(map(np.ndarray.tolist, words_of(s)), c.tolist()) for s, c in decoded], width))
        strings, first = np.concatenate([s for s, _ in decoded]), np.frombuffer(b"".join(frame["first"]), np.int64)
        order = heads[which] + at
        edge = np.flatnonzero(np.append(True, shared[1:] < width))
        least = np.minimum.reduceat(first[order], edge)
        left, right = repeated_around(strings[order[edge]], shared[edge], least, span)
        distinct = np.empty(len(order), np.int64)
        distinct[order] = np.repeat(np.arange(len(edge)), np.diff(np.append(edge, len(order))))
        pieces = [distinct[h:h + n] for h, n in zip(heads, frame["n"], strict=True)]
        return pd.DataFrame({"slice": frame["slice"], "head": frame["head"], "first": [least[p].tobytes() for p in pieces],
                             "left": [left[p].astype(np.uint8).tobytes() for p in pieces], "right": [right[p].astype(np.uint8).tobytes() for p in pieces]})

    return runs.groupBy("range").applyInPandas(run, "slice long, head long, first binary, left binary, right binary")


def cut_texts(texts: DataFrame, places: DataFrame, answers: DataFrame, span: int) -> DataFrame:
    """Every document without its repeated passages; the run of each slice is sorted again to tell whom the answers are for."""
    def run(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"doc_id": [], "text": [], "n_bytes": [], "n_removed": [], "n_spans": []})]
        told = told.sort_values("head")
        answers = told[told["first"].notna()]
        first, left, right = (np.frombuffer(b"".join(answers[c]), kind) for c, kind in (("first", np.int64), ("left", np.uint8), ("right", np.uint8)))
        for packed_text in own[["ids", "ends", "text"]].itertuples(index=False):
            ids, ends, text = opened(*packed_text)
            starts = np.append(0, ends[:-1])
            found = sorted_run(ids, ends, text, told["places"].dropna(), span)
            again = found.ids > first[found.of]  # the first document has all that surrounds the place
            some = np.flatnonzero(again | (right[found.of] > 0))
            place, of, again = found.places[some], found.of[some], again[some]
            doc = np.searchsorted(ends, place, side="right")
            low = np.maximum(place - np.where(again, span - GRAM, left[of]), starts[doc])
            high = np.minimum(place + np.where(again, span, right[of]), ends[doc])
            gone = (np.bincount(low, minlength=len(text) + 1) - np.bincount(high, minlength=len(text) + 1)).cumsum()[:-1] > 0
            begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
            begins[starts[starts < ends]] = gone[starts[starts < ends]]
            count = lambda marks: np.diff(np.append(0, np.cumsum(marks))[np.append(0, ends)])
            removed, kept = count(gone), text[~gone].tobytes()
            size = np.diff(np.append(0, ends))
            to = np.cumsum(size - removed)
            out.append(pd.DataFrame({"doc_id": ids, "text": [kept[a:b] for a, b in zip(np.append(0, to[:-1]), to)],
                                     "n_bytes": size, "n_removed": removed, "n_spans": count(begins)}))
        return pd.concat(out[1:] or out)

    told = places.select("slice", "places", F.lit(0).cast("long").alias("head"), *[F.lit(None).cast("binary").alias(c) for c in ("first", "left", "right")]).unionByName(
        answers.withColumn("places", F.lit(None).cast("binary")))
    return texts.groupBy("slice").cogroup(told.groupBy("slice")).applyInPandas(run, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")


def splitters_of(docs: DataFrame, ranges: int, span: int, n_docs: int) -> np.ndarray:
    """First words of suffixes that cut their order into ranges of like size, from about a thousand documents.

    Only the balance of the ranges depends on this sample; up to 20,000
    characters of each of its documents are looked at.
    """
    sample = docs.where("text is not null").sample(min(1.0, 1000 / max(n_docs, 1)), seed=7).select(F.encode(F.substring("text", 1, 20_000), "utf-8").alias("text"))
    raw = [bytes(t) for t in sample.toPandas()["text"]]
    text = np.frombuffer(b"".join(raw), np.uint8)
    places, _ = chosen_places(text, np.cumsum([len(t) for t in raw], dtype=np.int64), span)
    if not len(places):
        return np.empty(0, np.uint64)
    heads = np.sort(words_of(np.lib.stride_tricks.sliding_window_view(text, 8)[places])[:, 0])
    return np.unique(heads[np.arange(1, ranges) * len(heads) // ranges])


def without_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """Every document without the passages of ``span`` or more bytes that one of a smaller id has too.

    Returns doc_id, text (the bytes left, as binary), n_bytes, n_removed and
    n_spans (removed stretches). Passages are judged on the texts as given, and
    overlapping ones count. A null text is empty. Rows that share an id take
    nothing from each other. A row without an id keeps its text and is no
    source of repeats.
    """
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = (n_bytes or 0) // RANGE + 8
    known = docs.where("doc_id is not null")
    texts = stored(text_slices(known), "texts")
    places = stored(shared_places(gram_rows(texts, span, ranges)), "places")
    runs = suffix_runs(texts, places, splitters_of(known, ranges, span, n_docs), span)
    whole = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    others = docs.where("doc_id is null").select("doc_id", whole.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"),
                                                 F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return cut_texts(texts, places, merged_ranges(runs, span), span).union(others)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes from earlier ones, and a digest of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
