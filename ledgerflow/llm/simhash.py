"""Near-duplicates by SimHash: fingerprints, a Gray-order hierarchical index, and their components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_texts, read_table, stored

SEED = 42
BITS = 64
LEAVES = 64


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of all shingles of a text; repeats count, and no words give 0.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text of fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), dtype=np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and code (the SimHash as a signed long) of every document, from its whole text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = np.array([fingerprint(t, words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "code": codes.view(np.int64)})

    return map_texts(docs.select("doc_id", "text"), run, "code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def shared_patterns(distance: int) -> list[tuple[int, ...]]:
    """Masks of which two codes within ``distance`` bits agree on at least one.

    The 64 bits are cut into distance + 2 blocks. At most ``distance`` blocks
    differ, so two whole blocks are equal: one mask for each pair of blocks.
    """
    blocks = distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def near_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """Pairs (i, j) that connect all of the codes that lie within ``distance`` bits, by one group's tree.

    The codes are sorted by Gray rank, so that similar ones stand together,
    and every 64 of them form a leaf group. An upper node keeps the bits on
    which its whole group agrees. Two groups that already differ by more than
    ``distance`` bits there are dropped together; only the rest are compared
    code by code. Pairs are reduced to links of a spanning forest, so that a
    large group of copies returns no more links than codes.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    sorted_codes = codes[order]
    starts = np.arange(0, len(codes), LEAVES)
    both, either = np.bitwise_and.reduceat(sorted_codes, starts), np.bitwise_or.reduceat(sorted_codes, starts)
    agreed = ~(both ^ either)
    root = np.arange(len(codes))
    for g, start in enumerate(starts):
        gap = np.bitwise_count((both[g] ^ both[g:]) & agreed[g] & agreed[g:])
        near = g + np.flatnonzero(gap <= distance)
        others = (starts[near][:, None] + np.arange(LEAVES)).ravel()
        others = others[others < len(codes)]
        own = sorted_codes[start:start + LEAVES]
        i, j = np.nonzero(np.bitwise_count(own[:, None] ^ sorted_codes[others][None, :]) <= distance)
        i, j = i + start, others[j]
        merge_labels(root, i[i < j], j[i < j])
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return np.column_stack([order[root[linked]], order[linked]])


def merge_labels(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of each i and j in place; a set's label is its smallest member."""
    while len(i):
        a, b = root[i], root[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        differ = low != high
        if not differ.any():
            return
        np.minimum.at(root, high[differ], low[differ])
        while (root[root] != root).any():
            root[:] = root[root]
        i, j = i[differ], j[differ]


def linked_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct codes within ``distance`` bits.

    Each code goes to one group for every shared masked pattern; these groups
    are the index's top nodes. Groups of one code are gone before the shuffle
    ends. Sorted partitions are read group by group, never more than one at a
    time, so memory follows the largest group's codes of 8 bytes each.
    """
    masks = shared_patterns(distance)
    signed = [m - (1 << BITS) if m >= 1 << BITS - 1 else m for m in masks]
    keyed = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pattern"), F.col("code").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for k, m in enumerate(signed)
    ])).alias("node")).select("code", "node.pattern", "node.bits")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames):
            bits, pattern, code = group
            edge = np.flatnonzero(np.concatenate([[True], (bits[1:] != bits[:-1]) | (pattern[1:] != pattern[:-1]), [True]]))
            size = np.diff(edge)
            found = [np.empty((0, 2), dtype=np.int64)]
            pairs = edge[:-1][size == 2]
            close = pairs[np.bitwise_count((code[pairs] ^ code[pairs + 1]).view(np.uint64)) <= distance]
            found.append(np.column_stack([code[close], code[close + 1]]))
            for start, n in zip(edge[:-1][size > 2], size[size > 2], strict=True):
                own = code[start:start + n]
                found.append(own[near_codes(own.view(np.uint64), distance)])
            links = np.concatenate(found)
            yield pd.DataFrame({"a": np.minimum(links[:, 0], links[:, 1]), "b": np.maximum(links[:, 0], links[:, 1])})

    parted = keyed.repartition("pattern", "bits").sortWithinPartitions("pattern", "bits", "code")
    return parted.mapInPandas(run, "a long, b long").distinct()


def whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bits, pattern, code) of the sorted rows, cut only between groups."""
    held: list[np.ndarray] = []
    for frame in frames:
        rows = frame[["bits", "pattern", "code"]].to_numpy(dtype=np.int64).T
        if not rows.shape[1]:
            continue
        last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
        cut = last[-1] + 1 if len(last) else 0
        if cut or (held and (held[0][0, 0] != rows[0, 0] or held[0][1, 0] != rows[1, 0])):
            ready = np.concatenate([*held, rows[:, :cut]], axis=1)
            held = []
            yield tuple(ready)
        held.append(rows[:, cut:])
    if held:
        yield tuple(np.concatenate(held, axis=1))


def components(links: DataFrame) -> DataFrame:
    """node and root (its smallest connected node) of every node of the links (a, b).

    Alternates two steps until nothing changes: every node's neighbours are
    joined to the smallest of them, seen once from below and once from above.
    The number of rounds grows with the logarithm of the longest chain. Each
    round is written to the shared folder; only two numbers reach the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = large.where("u <> v").distinct()
        down = star.groupBy("u").agg(F.min("v").alias("m"))
        small = star.join(down, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(down.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and component_id is the smallest doc_id reachable over links.
    Exact copies share a fingerprint, so the search runs on distinct
    fingerprints and its work does not grow with the copies. Texts without
    words have fingerprint 0 and are linked like any others.
    """
    coded = stored(fingerprints(docs, words), "fingerprints")
    firsts = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    roots = components(linked_codes(firsts.select("code"), distance))
    named = stored(firsts.join(roots.withColumnRenamed("node", "code"), "code"), "members")
    smallest = named.select("root", "first").union(
        firsts.join(named.select(F.col("root").alias("code")).distinct(), "code").select(F.col("code").alias("root"), "first")
    ).groupBy("root").agg(F.min("first").alias("component_id"))
    members = named.select("code", "root").union(smallest.select(F.col("root").alias("code"), "root"))
    moved = members.join(smallest, "root").select("code", "component_id")
    classes = firsts.join(moved, "code", "left").select("code", F.coalesce("component_id", "first").alias("component_id"))
    return coded.join(classes, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document: four-word shingles, up to four bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
