"""How sources differ in the words they use, by cells of a cube of (sources, sources, terms)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

# A-Z become a-z; every other ASCII character that is no letter becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD = 300_000  # counts that a task holds before it passes them on

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL
), grid AS (
    SELECT lang, source, term, coalesce(n, 0) AS n, total
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER own + 5 * count(*) OVER own) AS p,
           1 + (1000000000::HUGEINT * (total + 5)) // (sum(total) OVER own + 5 * count(*) OVER own) AS q
    FROM grid WINDOW own AS (PARTITION BY lang, source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it).

    Every group of documents also has a row without a term. Each task counts
    what it reads, so a source that holds a third of all text sends no more
    rows than there are terms for each task.
    """
    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pd.DataFrame:
        out = [(*group, None, 0, 0) for group in held]
        out += [(*group, term.decode("utf-8", "replace"), n, within[term]) for group, (counts, within) in held.items() for term, n in counts.items()]
        return pd.DataFrame(out, columns=["lang", "source", "term", "n", "docs"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for frame in frames:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"], strict=True):
                counts, within = held[lang, source]
                words = text.encode("utf-8", "replace").translate(LETTERS).split()
                counts.update(words)
                within.update(set(words))
            if sum(len(counts) for counts, _ in held.values()) > HELD:
                yield rows(held)
                held.clear()
        yield rows(held)

    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = plain.mapInPandas(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


# A count's smoothed share of its group's words, in billionths from 1 on; exact, as the product is a decimal.
SHARE = "1 + 1000000000BD * ({count} + 5) div ({total} + 5 * terms)"


def pair_divergences(shares: DataFrame, source_blocks: int, term_blocks: int) -> DataFrame:
    """lang, one, other, value and present of every two sources of a language, one < other.

    ``shares`` has p of every term that a source uses, and for every source a
    row without a term whose p is that of a term it never uses. Sources are dealt into
    blocks, terms too. A task owns one cell (block of sources, block of
    sources, block of terms): it gets the two slices, works out the partial
    sums over its terms, and these are added up along the terms. ``present``
    counts the terms that cells have seen; both sources lack all others, which
    adds ``gap`` for each.
    """
    sides = F.transform(F.sequence(F.lit(0), F.lit(source_blocks - 1)),
                        lambda other: F.struct(F.least("slice", other).alias("a"), F.greatest("slice", other).alias("b")))
    terms = F.when(F.col("term").isNull(), F.sequence(F.lit(0), F.lit(term_blocks - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int")))
    dealt = (shares.withColumn("slice", F.pmod(F.xxhash64("source"), F.lit(source_blocks)).cast("int"))
             .withColumn("t", F.explode(terms)).withColumn("cell", F.explode(sides))
             .select("lang", "source", "term", "p", "slice", "cell.a", "cell.b", "t"))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        unused = frame[frame["term"].isna()].sort_values("source")
        used = frame[frame["term"].notna()]
        names, lacking, side = unused["source"].to_numpy(), unused["p"].to_numpy(), unused["slice"].to_numpy()
        term, known = pd.factorize(used["term"])
        p = np.repeat(lacking[:, None], len(known), axis=1)
        p[np.searchsorted(names, used["source"]), term] = used["p"]
        a, b = frame["a"].iloc[0], frame["b"].iloc[0]
        out = []
        for i in range(len(names)):
            j = np.arange(i + 1, len(names))
            j = j if a == b else j[side[j] != side[i]]
            out.append(pd.DataFrame({"one": names[i], "other": names[j], "value": np.abs(p[j] - p[i]).sum(axis=1), "gap": np.abs(lacking[j] - lacking[i])}))
        return pd.concat(out).assign(lang=frame["lang"].iloc[0], present=len(known))[["lang", "one", "other", "value", "gap", "present"]]

    cells = dealt.groupBy("lang", "a", "b", "t").applyInPandas(run, "lang string, one string, other string, value long, gap long, present long")
    return cells.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"), F.max("gap").alias("gap"), F.sum("present").alias("present"))


def source_differences(docs: DataFrame, least_docs: int = 30, top: int = 50, sources_in_cell: int = 64, terms_in_cell: int = 20_000) -> DataFrame:
    """How every source of a language differs from the others, and by which terms.

    Terms are runs of letters, A-Z lower-cased; a language keeps those in at
    least ``least_docs`` of its documents. Returns lang, source, part, item,
    value and rank. Part "pair" has a row for every other source: the sum over
    all kept terms of how much the shares of both differ, in billionths. Part
    "term" has the ``top`` terms that the source uses more than its language
    does. Null lang, source and text count as empty; a language without kept
    terms has pairs of value 0. Repeated rows count each time.
    """
    counts = stored(term_counts(docs), "term_counts")
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "in_lang"))
    uses = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "in_lang"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                     .fillna(0, ["terms", "lang_total", "total"]), "sources")
    most = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).agg(F.max("sources"), F.max("terms")).first()

    p = F.expr(SHARE.format(count="n", total="total"))
    shares = uses.join(sources, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), F.expr(SHARE.format(count="in_lang", total="lang_total")).alias("q"))
    unused = sources.select("lang", "source", F.lit(None).cast("string").alias("term"),
                            F.expr(f"CASE WHEN terms = 0 THEN 0 ELSE {SHARE.format(count='0', total='total')} END").alias("p"))
    pairs = pair_divergences(shares.select("lang", "source", "term", "p").union(unused), math.ceil((most[0] or 1) / sources_in_cell), math.ceil((most[1] or 1) / terms_in_cell))
    value = F.col("value") + (F.col("terms") - F.col("present")) * F.col("gap")
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = (pairs.join(sources.groupBy("lang").agg(F.max("terms").alias("terms")), "lang")
             .select("lang", value.alias("value"), both.alias("of")).select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value"))
    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(above.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in wording between the sources of every language, over all documents."""
    return source_differences(read_table(spark, data_dir, "documents"))
