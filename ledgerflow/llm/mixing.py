"""Mixing sources to target weights: integer quotas of equal blocks, then a seeded choice of blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


def apportion(rows: DataFrame, group: list[str], key: list[str], weight: str, seats: str) -> DataFrame:
    """Sainte-Laguë apportionment: key columns of each row and its quota, an integer share of its group's seats.

    Seats go to the highest quotients weight / (2 k + 1). All but about two a
    row are certain from the group's totals, so only those that lie near the
    last seat are written out and ranked. Rows of no weight get none; equal
    quotients go to the smaller key.
    """
    own, total, n = F.col(weight).cast("double"), F.col("_total"), F.col("_rows")
    order = W.partitionBy(*group)
    sized = (rows.where(own > 0).withColumns({"_total": F.sum(own).over(order), "_rows": F.count("*").over(order)})
             .withColumns({"_sure": F.greatest(F.floor((own * (2 * F.col(seats) - n) + total) / (2 * total)), F.lit(0)),
                           "_most": F.floor((own * (2 * F.col(seats) + n) + total) / (2 * total)) + 1}))
    places = (sized.withColumn("_left", F.col(seats) - F.sum("_sure").over(order))
              .withColumn("_k", F.explode(F.sequence("_sure", "_most")))
              .withColumn("_rank", F.row_number().over(order.orderBy((own / (2 * F.col("_k") + 1)).desc(), *key, "_k"))))
    won = F.sum(F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0))
    return places.groupBy(*dict.fromkeys([*group, *key])).agg((F.first("_sure") + won).cast("long").alias("quota"))


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """source, source_size, docs and target of every source, one row each.

    Sources weigh 1, 2, 3 and so on again in the order of their names (code
    points, null last) and share the words of all sources. No target passes
    ``most`` times its source's size; what is over is shared again by weight.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
                     .withColumn("weight", (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1), "sources")
    cap = most * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share = (total or 0) / (weights or 1)
    while total:  # the share only rises, and each round fixes at least one more source at its cap
        full = cap < share * F.col("weight")
        fixed, free = sources.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if (total - fixed) / free == share:
            break
        share = (total - fixed) / free
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(float(share)) * F.col("weight")))


def mix_sources(docs: DataFrame, block: int = 32, shard_docs: int = 10_000, most: int = 3, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and taken (words that the mix takes) of every document.

    The mix is as large as all documents together, in blocks of ``block``
    words. Sources, and then each source's shards of about ``shard_docs``
    documents, get whole numbers of blocks by Sainte-Laguë apportionment. A
    shard's documents stand in seeded order as one stream of blocks; its quota
    is met by whole passes over the stream and by blocks at even distances
    from a seeded start. A document's taken words follow from where it lies in
    the stream, so no block is written out. No document is taken more than
    ``most`` times. Null and empty texts have size 0 and are never taken.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = source_targets(sizes, most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    named = sources.withColumns({"name": F.coalesce("source", F.lit("")), "unnamed": F.col("source").isNull(), "blocks": F.lit(total // block)})
    quotas = apportion(named, [], ["unnamed", "name"], "target", "blocks")
    sources = stored(named.drop("blocks").join(quotas.withColumnRenamed("quota", "blocks"), ["unnamed", "name"], "left")
                     .fillna(0, ["blocks"]).drop("unnamed", "name"), "quotas")

    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("docs") / shard_docs))
    placed = (sizes.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source"))).drop("own")
              .withColumn("shard", shard).withColumn("name", F.concat(F.col("source").isNull().cast("string"), F.coalesce("source", F.lit("")))))
    shards = placed.groupBy("name", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    shards = stored(shards.join(apportion(shards, ["name"], ["shard"], "shard_size", "blocks"), ["name", "shard"]).drop("blocks"), "shards")
    start = W.partitionBy("name", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id").rowsBetween(W.unboundedPreceding, -1)
    streamed = (placed.join(shards, ["name", "shard"], "left").withColumn("start", F.coalesce(F.sum("size").over(start), F.lit(0)))
                .withColumns(_shard_plan(block, most, seed)))
    taken = F.col("passes") * F.col("size") + _chosen_before(F.col("start") + F.col("size"), block) - _chosen_before(F.col("start"), block)
    return streamed.select("doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def _shard_plan(block: int, most: int, seed: int) -> dict[str, Column]:
    """Whole passes over a shard's stream, its number of blocks, how many more are chosen, and the seeded start."""
    wanted, size = F.col("quota") * block, F.col("shard_size")
    passes = F.least(F.floor(wanted / size), F.lit(most))
    blocks = F.greatest(F.floor(size / block), F.lit(1))
    return {"passes": passes, "in_shard": blocks,
            "more": F.when(passes < most, F.least(F.round((wanted - passes * size) / block).cast("long"), blocks)).otherwise(0),
            "offset": F.pmod(F.xxhash64("name", "shard", F.lit(seed + 2)), blocks)}


def _chosen_before(place: Column, block: int) -> Column:
    """Words of chosen blocks that lie before a place in the stream; the last block holds the rest of the stream."""
    at = F.least(F.floor(place / block), F.col("in_shard") - 1)
    chosen = lambda k: F.floor((k * F.col("more") + F.col("offset")) / F.col("in_shard"))
    return chosen(at) * block + (chosen(at + 1) - chosen(at)) * (place - at * block)


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix: each as often as the mix takes its words, in whole copies.

    A part of a document becomes a copy with that part as its chance, drawn
    from its id, so that sources keep to their targets on the whole. A
    document without an id takes part like any other, with a hash of its
    source and text in place of the id, and is returned without an id.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("source", "text"))
    share = F.col("taken") / F.greatest("size", F.lit(1))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 3)), F.lit(1 << 30)) / (1 << 30)
    copies = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), seed=seed).select(F.col("doc_id").alias("_id"), (F.floor(share) + (chance < share - F.floor(share)).cast("int")).alias("_copies"))
    copies = copies.where("_copies > 0").groupBy("_id").agg(F.max("_copies").cast("int").alias("_copies"))
    whole = docs.select(key.alias("_id"), F.struct(*docs.columns).alias("doc"))  # other columns may have any name
    return whole.join(copies, "_id").select("doc", F.explode(F.sequence(F.lit(1), "_copies"))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
