"""License scans by diagonal voting: word pairs of texts against places in license notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves: every place where they stand is counted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Sentences of common license notices, as words; the words in brackets, which name the license and its version, must all be there.
NOTICES = {
    "released under the [mit license]": "mit",
    "permission is hereby granted free of charge to any person [obtaining a copy of this software]": "mit",
    "[the above copyright notice and this permission notice] shall be included in all copies or substantial portions of the software": "mit",
    "licensed under the [apache license version 2 0]": "apache-2.0",
    "you may not use this file except [in compliance with the license] you may obtain a copy of the license at http www [apache org licenses license 2 0]": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public license]": "gpl",
    "this work is licensed under the [gnu general public license version 3]": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice [this list of conditions and the following disclaimer]": "bsd",
    "redistributions in binary form must reproduce the above copyright notice [this list of conditions and the following disclaimer]": "bsd",
    "this source code form is subject to the terms of the [mozilla public license v 2 0]": "mpl-2.0",
    "licensed under [cc by nc 4 0]": "cc-by-nc",
    "licensed under [cc by sa 4 0]": "cc-by-sa",
    "licensed under a [creative commons attribution 4 0 international] license": "cc-by",
    "this work is [dedicated to the public domain]": "public-domain",
}


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """template, label, exact, pairs, needs, place, bit, pair: every word pair of every template, with its place there.

    ``bit`` stands for the place, ``needs`` for all pairs within brackets. A template has at most 63 pairs.
    """
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            inside, bracketed = False, []
            for word in text.split():
                inside |= word.startswith("[")
                bracketed.append((word.strip("[]"), inside))
                inside &= not word.endswith("]")
            pairs = [(f"{a} {b}", one and two) for (a, one), (b, two) in zip(bracketed, bracketed[1:])]
            needs = sum(1 << i for i, (_, needed) in enumerate(pairs) if needed)
            rows += [(text, label, exact, len(pairs), needs, i, 1 << i, pair) for i, (pair, _) in enumerate(pairs)]
    return spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, needs long, place int, bit long, pair string")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  cover: float = 0.75, drift: int = 3) -> DataFrame:
    """One row for each document: its words, the places of phrases, and the licenses found.

    Every word pair of every whole text meets the templates by hash and by
    its words. A hit votes for the diagonal on which it lies: its place in the text
    less its place in the template. A phrase stands where a diagonal has all
    its votes. For notices, diagonals up to ``drift`` apart are merged, which
    forgives words put in or left out. A span of text counts if it has ``cover`` of
    the notice's word pairs, each place counted once, has all pairs that name
    the license, and is no longer than the notice plus the drift.

    Only the small template table is broadcast. Null and empty texts have no
    words, null places and empty labels; score is the best cover found, 0 to 1.
    """
    templates = F.broadcast(template_places(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
                            .withColumn("hash", F.xxhash64("pair")).withColumnRenamed("pair", "words"))
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.array_remove(F.split(text, NOT_WORD), "").alias("w"))
    # A text's last word has no pair: its null keeps texts without hits and tells the number of words, as "" does for none.
    rolling = F.transform("w", lambda word, i: F.concat(word, F.lit(" "), F.get("w", i + 1)))
    pairs = words.select("doc_id", "row", F.posexplode(F.when(F.size("w") > 0, rolling).otherwise(F.array(F.lit("")))).alias("at", "pair"))
    hits = (pairs.withColumn("own", F.xxhash64("pair")).join(templates, (F.col("own") == F.col("hash")) & (F.col("pair") == F.col("words")), "left")
            .where("template is not null or pair is null or pair = ''")
            .withColumn("n", F.when(F.col("pair").isNull(), F.col("at") + 1).otherwise(0)))
    diagonals = hits.groupBy("row", "doc_id", "template", "label", "exact", "pairs", "needs", (F.col("at") - F.col("place")).alias("start")).agg(
        F.coalesce(F.bit_or("bit"), F.lit(0)).alias("seen"), F.max("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    # A phrase's diagonals are judged alone, a notice's in runs of neighbours.
    near = W.partitionBy("row", "template").orderBy("start")
    runs = (diagonals.withColumn("new", (F.coalesce(F.col("exact"), F.lit(True)) | F.coalesce(F.col("start") - F.lag("start").over(near) > drift, F.lit(True))).cast("int"))
            .withColumn("run", F.sum("new").over(near)))
    spans = runs.groupBy("row", "doc_id", "template", "label", "exact", "pairs", "needs", "run").agg(
        F.min("start").alias("start"), F.bit_or("seen").alias("seen"), F.bit_count(F.bit_or("seen")).alias("votes"), F.max("n").alias("n"), (F.max("last") - F.min("first") + 1).alias("length"))
    whole = F.col("exact") & (F.col("votes") == F.col("pairs"))
    found = whole | (~F.col("exact") & (F.col("votes") >= cover * F.col("pairs")) & (F.col("seen").bitwiseAND(F.col("needs")) == F.col("needs")) & (F.col("length") <= F.col("pairs") + drift * 2))
    join = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max("n").cast("long").alias("n_words"), F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        join(whole).alias("base_labels"), join(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.least(F.col("votes") / F.col("pairs"), F.lit(1.0)))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
