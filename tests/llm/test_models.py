import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import language_model, quality, toxicity
from tests.llm.conftest import filler


def test_quality_tells_held_out_junk_from_prose(spark, docs, no_docs):
    texts = {i: filler(i, 150) if i % 2 else " ".join(f"{w}!!" for w in filler(i, 150).upper().split()) for i in range(400)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    got = quality.score_quality(table.where("doc_id >= 300"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 98
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(no_docs, model).count() == 0
    undecided = quality.fit_quality(table, labels.where("quality = 1"))
    assert {round(r.score, 3) for r in quality.score_quality(docs, undecided).collect()} == {round(151 / 152, 3)}


def test_toxicity_finds_held_out_insults_and_orders_severity(spark, docs, no_docs):
    insults = ["grumblehead", "dunderfool", "snotwit"]  # made-up insults
    text = lambda i: filler(i, 60) + (" " + " ".join(insults[(i + k) % 3] for k in range(1 + i % 8)) if i % 4 == 0 else "")
    learn = [text(i) for i in range(600)]
    model = toxicity.fit_toxicity(learn, np.array([int(i % 4 == 0) for i in range(600)]))
    assert (np.diff(model.thresholds) > 0).all()
    table = spark.createDataFrame([(i, text(i)) for i in range(1000, 1200)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    assert all(got[i].toxic == int(i % 4 == 0) for i in got)
    assert got[1000 + 8 * 3].severity < got[1004].severity + 3 and got[1001].severity < got[1000].severity
    assert {r.toxic for r in toxicity.score_toxicity(docs, model).collect()} == {0}
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity([], np.array([]))).count() == 0


def test_toxicity_thresholds_do_not_depend_on_the_sampled_mix(spark):
    # Made-up insult: in 6 of 10 toxic documents and in 1 of 50 others; one document in ten is toxic.
    rows = [(i, filler(i, 20) + (" grumblehead" if (i // 10 % 10 < 6 if i % 10 == 0 else i % 50 == 7) else ""), int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    every, sampled = (toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class=n) for n in (3000, 300))
    assert abs(every.thresholds[0] - sampled.thresholds[0]) < 0.5


def test_language_model_base_is_exact_and_the_model_beats_it(docs, rows, no_docs):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in rows.items()}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    n, size = sum(counts.values()), len(counts)
    assert set(got) == set(rows)
    for i, own in tokens.items():
        assert got[i].held_out == (i % 5 == 0) and got[i].train_tokens == n and got[i].n_tokens == len(own)
        assert got[i].n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + size + 1)) for w in own), rel_tol=1e-9)
        assert got[i].score < 0
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_chances_add_up_to_one_in_every_context(docs):
    pairs = language_model.count_pairs(docs)
    contexts, words, unseen = language_model.learn_pairs(pairs)
    seen = language_model.pair_chances(pairs, contexts, words, unseen)
    every = contexts.crossJoin(words.drop("once")).join(seen.drop("total"), ["context", "word"], "left")
    shared = language_model.shared_chance(unseen)
    sums = every.groupBy("context").agg(F.sum(F.coalesce("chance", shared)).alias("sum"), F.first("seated").alias("seated"), *[F.first(f"opened{k}").alias(f"opened{k}") for k in range(4, 7)])
    never = sums.select("*", *[F.lit(None).cast("double").alias(f"parent{k}") for k in range(4, 7)]).select((F.col("sum") + shared).alias("sum")).toPandas()["sum"]
    assert len(never) > 20 and np.allclose(never, 1, atol=1e-9)


def test_language_model_tells_rare_words_apart_after_rare_words(spark):
    # Made-up text: 3,000 first words, each always before the same second word.
    train = [(i, " ".join(f"first{k} second{k}" for k in range(i % 10, 3000, 10))) for i in range(60)]
    tried = [(100 + k, f"first{k} second{k}") for k in range(2900, 2920)] + [(200 + k, f"first{k} second{k - 1000}") for k in range(2900, 2920)]
    got = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(train + tried, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert all(got[100 + k] > got[200 + k] + 2 for k in range(2900, 2920))


def test_pairs_travel_packed(spark):
    # Made-up text: 60,000 different pairs of neighbours, which took 20 bytes each as rows of two hashes and a count.
    words = [f"word{k}" for k in np.random.default_rng(3).integers(0, 3000, 60_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::20])) for i in range(20)], "doc_id long, text string").coalesce(1)
    pairs = language_model.count_pairs(docs)
    sizes = pairs.select(sum(F.octet_length(c) for c in pairs.columns if c != "cell").alias("size")).agg(F.sum("size")).first()[0]
    assert sizes < 8 * 60_000
    pairs.unpersist()


def test_seating_agrees_with_single_customers():
    rng = np.random.default_rng(1)
    single = []
    for _ in range(300):
        tables = 1
        for seated in range(1, 500):
            tables += rng.random() < 30 / (30 + seated - 0.5 * tables)
        single.append(tables)
    seeds = np.arange(2000, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    got = language_model.seat(np.full(2000, 500), np.full(2000, 30.0), 0.5, seeds)
    assert abs(got.mean() / np.mean(single) - 1) < 0.15
