"""Language-model scores: a hierarchical Pitman-Yor model of words in the context of the word before."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerflow.llm.common import fold, read_table, stored

END = b""
STRENGTH = 1.0
DISCOUNT = 0.6
SWEEPS = 6
KEPT = 3
CELL = 8_000_000  # bytes of text for each cell of pairs
SLICE = 2_000_000  # tokens that a task deals to cells at once


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end of the text."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def uniform(seeds: np.ndarray, draw: int) -> np.ndarray:
    """The draw-th random number in (0, 1) of each seed; the same on every machine and every retry."""
    x = seeds + np.uint64((draw * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53) + 2.0 ** -54


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray, drawn: int = 32) -> np.ndarray:
    """Tables of each dish after its customers have sat down one by one.

    A customer opens a new table with chance pull / (pull + seated - discount * tables),
    where pull is what the restaurant's parent offers for the dish. Whole runs
    of customers who join old tables are drawn at once, from the closed form of
    their chance, so a dish costs one draw for each table, not for each
    customer. Beyond ``drawn`` tables, the rest of a dish's tables is one
    normal draw around the number that the same chances lead to.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    open_, at = np.flatnonzero(customers > 1), np.ones(int((customers > 1).sum()))
    pull = np.maximum(pull, 1e-12)
    for draw in range(drawn):
        joined = at - discount * tables[open_]
        at = np.floor(discount * tables[open_] + joined * np.exp(np.minimum(-np.log(uniform(seeds[open_], draw)) / pull[open_], 60))) + 1
        more = at <= customers[open_]
        open_, at = open_[more], at[more]
        tables[open_] += 1
    if len(open_):
        all_, first, own, more = customers[open_], tables[open_], pull[open_], np.zeros(len(open_))
        reach = own * (1 - discount)
        for _ in range(30):
            more = own * np.log(np.maximum((all_ - discount * (first + more) + reach) / (at - discount * first + reach), 1))
        normal = np.sqrt(-2 * np.log(uniform(seeds[open_], drawn))) * np.cos(2 * np.pi * uniform(seeds[open_], drawn + 1))
        tables[open_] = np.clip(np.rint(first + more + normal * np.sqrt(more)), first, all_).astype(np.int64)
    return tables


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes, then all next ones, so that the zeros of small numbers vanish."""
    return zstandard.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.array(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T, order="C").view(np.int64).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Whole numbers as the steps between them, which are small if they are sorted."""
    return packed(np.diff(numbers, prepend=np.int64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def text_words(texts: list[str | None]) -> tuple[np.ndarray, list[int]]:
    """The 64-bit hashes of all tokens of some texts, end to end, and each text's number of tokens."""
    own = [tokens(t) for t in texts]
    codes, words = pd.factorize(np.array([w for text in own for w in text], dtype=object))
    return pd.util.hash_array(words, categorize=False).view(np.int64)[codes], [len(text) for text in own]


def arrow_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The batches' rows in frames of about ``size`` bytes of a text column; only one frame's texts are Python strings at a time."""
    for batch in batches:
        at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        for start, end in zip(starts, np.append(starts, len(at))[1:], strict=True):
            yield batch.slice(start, end - start).to_pandas()


def dealt_slice(frame: pd.DataFrame, words: np.ndarray, sizes: np.ndarray, parts: int) -> pd.DataFrame:
    """One row for each cell with the pairs of neighbours that some texts have there.

    The context of a text's first word is the end of a text. Texts follow each
    other, so the last token of one is what the first word of the next needs.
    """
    part = (words.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts * parts))
    context, owner = np.roll(words, 1), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    cell = np.roll(part, 1) * part.dtype.type(parts) + part
    order = np.argsort(cell, kind="stable")
    ends = np.cumsum(np.bincount(cell, minlength=parts * parts))
    del part, cell
    texts = {"rows": packed_sorted(frame["row"].to_numpy()), "ids": packed_sorted(frame["doc_id"].to_numpy()), "flags": packed(frame["flags"].to_numpy())}
    out = []
    for number, at in enumerate(np.split(order, ends[:-1])):
        if len(at):
            (contexts, above), (below_words, below) = (np.unique(keys[at], return_inverse=True) for keys in (context, words))
            entries, k = np.unique((above * len(below_words) + below) * len(sizes) + owner[at], return_counts=True)
            out.append({"cell": number // parts << 16 | number % parts, **texts, "contexts": packed_sorted(contexts), "words": packed_sorted(below_words),
                        "pairs": packed_sorted(entries // len(sizes)), "owners": packed(entries % len(sizes)), "k": packed(k)})
    return pd.DataFrame(out)


def kept(df: DataFrame, key: str) -> DataFrame:
    """The rows kept where their key is dealt to, so that later steps by the same key do not send them again.

    What does not fit in memory is read once more from the files of that one exchange; there is no second copy on disk.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist(StorageLevel.MEMORY_ONLY)


def deal_pairs(docs: DataFrame) -> DataFrame:
    """Every text's pairs of neighbours, packed and dealt to cells. Expects row, doc_id, text and train.

    Words are dealt to parts by their hash. A cell holds the pairs of one
    part's contexts with another part's words, so that even the pairs of a very
    frequent word are spread. The number of cells grows with the texts.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(math.sqrt(n_bytes / CELL + 1.5))

    columns = ("rows", "ids", "flags", "contexts", "words", "pairs", "owners", "k")
    schema = pa.schema([("cell", pa.int32()), *[(c, pa.binary()) for c in columns]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[pd.DataFrame] = []
        words: list[np.ndarray] = []
        sizes: list[int] = []

        def dealt() -> pa.RecordBatch:
            whole = np.concatenate(words)
            words.clear()
            out = dealt_slice(pd.concat(texts), whole, np.array(sizes), parts)
            texts.clear()
            sizes.clear()
            return pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

        for frame in arrow_slices(batches, "text"):
            own, n = text_words(frame["text"].tolist())
            texts.append(frame[["row", "doc_id", "flags"]])
            words.append(own)
            sizes.extend(n)
            if sum(map(len, words)) >= SLICE:
                yield dealt()
        if words:
            yield dealt()

    # Beside a null, pandas would turn ids into floating-point numbers, so a flag tells who has none.
    flags = F.col("train").cast("int") + F.when(F.col("doc_id").isNull(), 0).otherwise(2)
    named = docs.select("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), "text", flags.alias("flags"))
    return kept(named.mapInArrow(run, "cell int, " + ", ".join(f"{c} binary" for c in columns)), "cell")


def count_pairs(docs: DataFrame) -> DataFrame:
    """The pairs of neighbours of all texts, to learn from; see ``deal_pairs``."""
    return deal_pairs(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.lit(True).alias("train")))


class Cell(NamedTuple):
    """A cell's distinct pairs: places of their context and word, and their count in training."""

    contexts: np.ndarray
    words: np.ndarray
    above: np.ndarray
    below: np.ndarray
    n: np.ndarray
    slices: list[tuple[np.ndarray, np.ndarray]]  # each slice's pairs, and how many of its texts have each


def cell_pairs(frame: pd.DataFrame) -> Cell:
    """Put together what the slices have in one cell."""
    own = [[unpacked_sorted(p) for p in frame[c]] for c in ("contexts", "words")]
    contexts, words = (np.unique(np.concatenate(keys)) for keys in own)
    codes, counts, texts = [], [], []
    for above, below, pairs, owners, k, flags in zip(*own, frame["pairs"], frame["owners"], frame["k"], frame["flags"], strict=True):
        steps = unpacked(pairs)
        new = np.flatnonzero(np.append(True, steps[1:] > 0))
        pair = np.cumsum(steps)[new]
        codes.append(np.searchsorted(contexts, above)[pair // len(below)] * len(words) + np.searchsorted(words, below)[pair % len(below)])
        counts.append(np.add.reduceat(unpacked(k) * (unpacked(flags) & 1)[unpacked(owners)], new).astype(np.int32))
        texts.append(np.diff(np.append(new, len(steps))).astype(np.int32))
    ends = np.cumsum([len(c) for c in codes])
    distinct, of = np.unique(np.concatenate(codes), return_inverse=True)
    n = np.bincount(of, np.concatenate(counts)).astype(np.int64)
    return Cell(contexts, words, distinct // len(words), distinct % len(words), n, list(zip(np.split(of.astype(np.int32), ends[:-1]), texts, strict=True)))


def mixed(seeds: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    """XXH64 of a 64-bit number (an array) or a 32-bit one (an int) with the given seeds, as ``xxhash64`` in Spark SQL chains them."""
    one, two, three, four, five = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    if isinstance(key, int):
        x = turned((seeds + five + np.uint64(4)) ^ np.uint64(key * int(one) % (1 << 64)), 23) * two + three
    else:
        x = turned((seeds + five + np.uint64(8)) ^ (turned(key.view(np.uint64) * two, 31) * one), 27) * one + four
    x = (x ^ (x >> np.uint64(33))) * two
    x = (x ^ (x >> np.uint64(29))) * three
    return x ^ (x >> np.uint64(32))


def seeds_of(sweep: int, *keys: np.ndarray) -> np.ndarray:
    """The random seeds of words or pairs of words in one sweep."""
    seeds = np.full(len(keys[0]), 42, np.uint64)
    for key in (*keys, sweep):
        seeds = mixed(seeds, key)
    return seeds


@F.pandas_udf(LongType())
def tables_of(customers: pd.Series, pull: pd.Series, seeds: pd.Series) -> pd.Series:
    """Tables of each dish of each restaurant; see ``seat``."""
    return pd.Series(seat(customers.to_numpy(), pull.to_numpy(), DISCOUNT, seeds.to_numpy().view(np.uint64)))


def pair_tables(sweep: int) -> Column:
    """Tables of a word in its context's restaurant in one sweep, from what the sweep before left; the same whenever it is asked."""
    return tables_of("n", (STRENGTH + DISCOUNT * F.col(f"opened{sweep}")) * F.col(f"parent{sweep}"), F.xxhash64("context", "word", F.lit(sweep)))


class Parent(NamedTuple):
    """Sums over the parent restaurant after a sweep, which turn a word's customers and tables there into its chance."""

    customers: int
    even: float  # what every word gets, and a word never seen

    def chance(self, sent, own):
        return (sent - DISCOUNT * own + self.even) / (self.customers + STRENGTH)


class Learnt(NamedTuple):
    """The restaurants after all sweeps."""

    parts: DataFrame  # each part's words, and which of them each cell has
    states: DataFrame  # tables and customers of each part's words after the kept sweeps
    parents: list[Parent]  # after each sweep, the first one before any
    n_tokens: int
    size: int


SENT = "part int, cell int, side int, data array<binary>"
WORDS = -1  # in place of a cell: the row is about all words of a part


def again_pairs(cell: Cell) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs seen more than once, and the places of their contexts and words in the cell."""
    more = np.flatnonzero(cell.n > 1)
    return more, np.unique(cell.above[more]), np.unique(cell.below[more])


def count_cells(pairs: DataFrame) -> DataFrame:
    """For each cell its pairs to seat anew (part is null), and for both of its parts the words it has and their counts.

    A pair seen once has one table in any sweep, so only the others are seated anew.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        number, cell = int(frame["cell"].iloc[0]), cell_pairs(frame)
        more, contexts, words = again_pairs(cell)
        count = lambda at, keys, weights: packed(np.bincount(at, weights, len(keys)))
        again = [packed_sorted(cell.contexts[contexts]), packed_sorted(cell.words[words]),
                 packed_sorted(np.searchsorted(contexts, cell.above[more]) * max(len(words), 1) + np.searchsorted(words, cell.below[more])), packed(cell.n[more])]
        sides = [[packed_sorted(keys), packed_sorted(some), count(at, keys, cell.n == 1), count(at, keys, values)]
                 for keys, some, at, values in ((cell.contexts, contexts, cell.above, cell.n > 0), (cell.words, words, cell.below, cell.n))]
        return pd.DataFrame({"part": [WORDS, number >> 16, number & 0xFFFF], "cell": number, "side": [WORDS, 0, 1], "data": [again, *sides]})

    return stored(pairs.groupBy("cell").applyInPandas(run, SENT), "pairs")


def gather_parts(counted: DataFrame) -> DataFrame:
    """For each part its words with their counts, and for each cell the places of its words among them."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        own = [unpacked_sorted(data[0]) for data in frame["data"]]
        words = np.unique(np.concatenate(own))
        once, values = np.zeros((2, len(words)), np.int64), np.zeros((2, len(words)), np.int64)
        rows = []
        for keys, (cell, side, data) in zip(own, frame[["cell", "side", "data"]].itertuples(index=False), strict=True):
            at = np.searchsorted(words, keys)
            once[side, at] += unpacked(data[2])
            values[side, at] += unpacked(data[3])
            rows.append((cell, side, [packed_sorted(at), data[1]]))
        rows.append((WORDS, WORDS, [packed_sorted(words), packed(once[0]), packed(once[1]), packed(values[0]), packed(values[1])]))
        return pd.DataFrame(rows, columns=["cell", "side", "data"]).assign(part=frame["part"].iloc[0])[["part", "cell", "side", "data"]]

    return kept(counted.where(F.col("part") != WORDS).groupBy("part").applyInPandas(run, SENT), "part")


def seat_parts(parts: DataFrame, tables: DataFrame | None, sweep: int, pull: float) -> DataFrame:
    """Sum up the tables that the cells opened, seat the parent restaurant, and tell each cell what its next sweep needs.

    Without ``tables``, before the first sweep, each pair has one table and the parent is empty.
    customers and tables are a part's sums.
    """
    empty = tables is None

    def run(own: pd.DataFrame, opened: pd.DataFrame) -> pd.DataFrame:
        whole = own["cell"] == WORDS
        words, *counts = own.loc[whole, "data"].iloc[0]
        words, above, sent, distinct, _ = unpacked_sorted(words), *map(unpacked, counts)
        routes = {(cell, side): unpacked_sorted(at)[unpacked_sorted(some)] for cell, side, (at, some) in own.loc[~whole, ["cell", "side", "data"]].itertuples(index=False)}
        if empty:
            above, sent, seated = distinct, np.zeros_like(sent), np.zeros_like(sent)
        else:
            for cell, side, data in opened[["cell", "side", "data"]].itertuples(index=False):
                (sent if side else above)[routes[cell, side]] += unpacked(data[0])
            seated = seat(sent, np.full(len(sent), pull), DISCOUNT, seeds_of(sweep, words))
        rows = [(cell, side, [packed(v[at]) for v in ((sent, seated) if side else (above,))], 0, 0) for (cell, side), at in routes.items()]
        rows.append((WORDS, WORDS, [packed(above), packed(sent), packed(seated)], sent.sum(), seated.sum()))
        return pd.DataFrame(rows, columns=["cell", "side", "data", "customers", "tables"]).assign(part=own["part"].iloc[0], sweep=sweep)

    opened = parts.sparkSession.range(0).selectExpr("0 AS part", "0 AS cell", "0 AS side", "CAST(NULL AS array<binary>) AS data") if empty else tables
    return stored(parts.groupBy("part").cogroup(opened.groupBy("part")).applyInPandas(run, f"{SENT}, customers long, tables long, sweep int"), "words")


def seat_cells(again: DataFrame, told: DataFrame, sweep: int, parent: Parent) -> DataFrame:
    """Seat the pairs of every cell; returns for both of its parts the tables of the words it has."""
    def run(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        number = int(own["cell"].iloc[0])
        contexts, words, pairs = map(unpacked_sorted, own["data"].iloc[0][:3])
        above, below = np.divmod(pairs, max(len(words), 1))
        data = dict(zip(told["side"], told["data"], strict=True))
        pull = (STRENGTH + DISCOUNT * unpacked(data[0][0]))[above] * parent.chance(*map(unpacked, data[1]))[below]
        tables = seat(unpacked(own["data"].iloc[0][3]), pull, DISCOUNT, seeds_of(sweep, contexts[above], words[below]))
        sums = [[packed(np.bincount(at, tables, len(keys)))] for at, keys in ((above, contexts), (below, words))]
        return pd.DataFrame({"part": [number >> 16, number & 0xFFFF], "cell": number, "side": [0, 1], "data": sums})

    return again.groupBy("cell").cogroup(told.where(F.col("cell") != WORDS).groupBy("cell")).applyInPandas(run, SENT)


def learn_words(pairs: DataFrame) -> Learnt:
    """Seat all restaurants, one for each context, in Gibbs sweeps; ``pairs`` come from ``deal_pairs``.

    The parent restaurant's customers are the contexts' tables. Pairs stay in
    their cells. In each sweep a cell is told about its own words only, and
    tells how many tables they have. Only sums reach the driver.
    """
    counted = count_cells(pairs)
    again, parts = kept(counted.where(F.col("part") == WORDS), "cell"), gather_parts(counted)

    @F.pandas_udf("n long, size long")
    def totals(data: pd.Series) -> pd.DataFrame:
        own = [unpacked(d[4]) for d in data]
        return pd.DataFrame({"n": [t.sum() for t in own], "size": [np.count_nonzero(t) for t in own]})

    n, size = parts.where(F.col("cell") == WORDS).select(totals("data").alias("t")).agg(F.coalesce(F.sum("t.n"), F.lit(0)), F.coalesce(F.sum("t.size"), F.lit(0))).first()
    width = size + 1
    pull, parents = (STRENGTH + DISCOUNT * size) / width, [Parent(0, STRENGTH / width)]
    states = [seat_parts(parts, None, 0, pull)]
    for sweep in range(SWEEPS):
        # Random numbers of the parent restaurant are those of the sweep that fills it.
        states.append(seat_parts(parts, seat_cells(again, states[-1], sweep, parents[-1]), sweep, pull))
        customers, tables = states[-1].agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
        parents.append(Parent(customers, (STRENGTH + DISCOUNT * tables) / width))
    again.unpersist()
    last = [state.where(F.col("cell") == WORDS).select("part", "sweep", "data") for state in states[SWEEPS - KEPT:]]
    return Learnt(parts, reduce(DataFrame.unionByName, last), parents, n, size)


def learn_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """What the restaurants have learnt from ``pairs``, as tables to look at.

    Returns the contexts with seated (customers) and opened3, opened4, ...
    (tables after so many sweeps), the words with total (their count) and
    parent3, parent4, ... (their chances in the parent restaurant), and the
    parent's chances of a word never seen.
    """
    learnt, sweeps = learn_words(pairs), range(SWEEPS - KEPT, SWEEPS + 1)
    parents = learnt.parents

    def run(own: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        words = own.loc[own["cell"] == WORDS, "data"].iloc[0]
        out = pd.DataFrame({"word": unpacked_sorted(words[0]), "total": unpacked(words[4])})
        for k, data in zip(sweeps, states.sort_values("sweep")["data"], strict=True):
            opened, sent, seated = map(unpacked, data)
            out[f"opened{k}"], out[f"parent{k}"] = opened, parents[k].chance(sent, seated)
        return out[out["total"] > 0]

    columns = ", ".join(f"opened{k} long, parent{k} double" for k in sweeps)
    rows = stored(learnt.parts.groupBy("part").cogroup(learnt.states.groupBy("part")).applyInPandas(run, f"word long, total long, {columns}"), "words")
    # Texts follow each other in a ring, so a word is a context as often as it occurs.
    contexts = rows.select(F.col("word").alias("context"), F.col("total").alias("seated"), *[f"opened{k}" for k in sweeps])
    return contexts, rows.select("word", "total", *[f"parent{k}" for k in sweeps]), {f"parent{k}": parents[k].chance(0, 0) for k in sweeps}


def shared_chance(unseen: dict[str, float]) -> Column:
    """What a context's parent adds to a word's chance, averaged over the kept sweeps; a context never seen leaves all to its parent."""
    left = lambda k: F.coalesce((STRENGTH + DISCOUNT * F.col(f"opened{k}")) / (F.col("seated") + STRENGTH), F.lit(1.0))
    return sum(left(k) * F.coalesce(f"parent{k}", F.lit(unseen[f"parent{k}"])) for k in range(SWEEPS - KEPT + 1, SWEEPS + 1)) / KEPT


def pair_chances(pairs: DataFrame, contexts: DataFrame, words: DataFrame, unseen: dict[str, float]) -> DataFrame:
    """context, word, total and chance of every pair seen in training."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        cell = cell_pairs(frame)
        return pd.DataFrame({"context": cell.contexts[cell.above], "word": cell.words[cell.below], "n": cell.n})

    counted = pairs.groupBy("cell").applyInPandas(run, "context long, word long, n long").where("n > 0")
    tables = sum(pair_tables(k) for k in range(SWEEPS - KEPT, SWEEPS)) / KEPT
    own = (F.col("n") - DISCOUNT * tables) / (F.col("seated") + STRENGTH)
    return counted.join(contexts, "context").join(words, "word").select("context", "word", "total", (own + shared_chance(unseen)).alias("chance"))


def tell_words(learnt: Learnt) -> DataFrame:
    """For each cell the counts of its words and what the kept sweeps left them."""
    def run(own: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        whole = own["cell"] == WORDS
        total = unpacked(own.loc[whole, "data"].iloc[0][4])
        left = [[unpacked(d) for d in data] for data in states.sort_values("sweep")["data"]]
        told = [[total, *(opened for opened, _, _ in left)], [total, *(v for _, *both in left for v in both)]]
        rows = [(cell, side, [packed(v[unpacked_sorted(at)]) for v in told[side]]) for cell, side, (at, _) in own.loc[~whole, ["cell", "side", "data"]].itertuples(index=False)]
        return pd.DataFrame(rows, columns=["cell", "side", "data"]).assign(part=own["part"].iloc[0])

    return learnt.parts.groupBy("part").cogroup(learnt.states.groupBy("part")).applyInPandas(run, SENT)


def cell_chances(cell: Cell, seated: np.ndarray, opened: list[np.ndarray], parent: list[np.ndarray]) -> np.ndarray:
    """The chance of every pair of a cell, averaged over the kept sweeps.

    ``seated`` and ``opened`` are the contexts' customers and tables, ``parent``
    the words' chances in the parent restaurant, both before each kept sweep
    and after the last.
    """
    left = [(STRENGTH + DISCOUNT * tables) / (seated + STRENGTH) for tables in opened]
    shared = sum(left[k][cell.above] * parent[k][cell.below] for k in range(1, KEPT + 1)) / KEPT
    tables, (more, _, _) = np.minimum(cell.n, 1).astype(np.float64), again_pairs(cell)
    above, below = cell.above[more], cell.below[more]
    tables[more] = sum(seat(cell.n[more], (STRENGTH + DISCOUNT * opened[k][above]) * parent[k][below], DISCOUNT,
                            seeds_of(SWEEPS - KEPT + k, cell.contexts[above], cell.words[below])) for k in range(KEPT)) / KEPT
    return (cell.n - DISCOUNT * tables) / (seated[cell.above] + STRENGTH) + shared


def score_cells(pairs: DataFrame, learnt: Learnt) -> DataFrame:
    """What each cell adds to the scores of the texts that have pairs there."""
    parents, n, size = learnt.parents[SWEEPS - KEPT:], learnt.n_tokens, learnt.size
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"

    def run(frame: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        cell, data = cell_pairs(frame), dict(zip(told["side"], told["data"], strict=True))
        (seated, *opened), (total, *left) = (list(map(unpacked, data[side])) for side in (0, 1))
        chance = np.log10(cell_chances(cell, seated, opened, [p.chance(*left[2 * k:2 * k + 2]) for k, p in enumerate(parents)]))
        base, known = np.log10((total + 1) / float(n + size + 1))[cell.below], (total > 0)[cell.below]
        out = []
        for (own, texts), (rows, ids, flags, owners, k) in zip(cell.slices, frame[["rows", "ids", "flags", "owners", "k"]].itertuples(index=False), strict=True):
            flags, owners, k, entries = unpacked(flags), unpacked(owners), unpacked(k), np.repeat(own, texts)
            tokens_, known_, base_, score = (np.bincount(owners, k * v, len(flags)) for v in (1, known[entries], base[entries], chance[entries]))
            some, ids = np.flatnonzero(tokens_), pd.array(unpacked_sorted(ids), "Int64")
            ids[flags & 2 == 0] = pd.NA
            out.append(pd.DataFrame({"row": unpacked_sorted(rows)[some], "doc_id": ids[some], "held_out": (flags & 1 == 0)[some],
                                     "n_tokens": tokens_[some].astype(np.int64), "n_known": known_[some].astype(np.int64), "base_score": base_[some], "score": score[some]}))
        return pd.concat(out)

    return pairs.groupBy("cell").cogroup(tell_words(learnt).groupBy("cell")).applyInPandas(run, schema)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every whole text under a unigram base and the Pitman-Yor model.

    ``training`` marks the documents to learn from; all their words count, in
    the context of the word before. Both models tell apart the words seen in
    training and one more event, a word never seen. Pairs of words are sent
    once, packed, to cells that grow in number with the corpus. They are
    counted, seated and scored there.

    A null or empty text has one token, its end. Without training text, every
    word is unseen. perplexity is the model's, per token.
    """
    pairs = deal_pairs(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(training, F.lit(False)).alias("train")))
    learnt = learn_words(pairs)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    scored = stored(score_cells(pairs, learnt).groupBy("row", "doc_id", "held_out").agg(*sums), "scores")
    pairs.unpersist()
    learnt.parts.unpersist()
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(learnt.n_tokens)).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; one seventh is held out of the training."""
    return score_texts(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) != 2)
