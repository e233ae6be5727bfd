import hashlib
import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import edits, licenses, mixing, simhash, topk
from tests.llm.conftest import filler


def classes(ids, linked):
    """Smallest reachable id of every id, by trying all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_equal_all_pairs(docs, rows, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, words=4, distance=12).collect()}
    codes = {}
    for i, text in rows.items():
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(len(words) - 3, 1))] if words else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == codes
    linked = [(a, b) for a, b in combinations(codes, 2) if (codes[a] ^ codes[b]).bit_count() <= 12]
    assert {i: r.component_id for i, r in got.items()} == classes(codes, linked)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_code_index_equals_all_pairs_in_a_large_group():
    rng = np.random.default_rng(2)
    codes = np.unique(np.concatenate([rng.integers(0, 2**63, 300, dtype=np.uint64), np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64))]))
    links = simhash.near_codes(codes, 2)
    want = [(a, b) for a, b in combinations(range(len(codes)), 2) if int(codes[a] ^ codes[b]).bit_count() <= 2]
    assert classes(range(len(codes)), links.tolist()) == classes(range(len(codes)), want)
    assert len(links) < len(codes)


def test_license_phrases_equal_a_plain_scan_and_notices_forgive_small_changes(spark, no_docs):
    texts = {1: "Licensed CC-BY, and cc by cc by.", 2: "All Rights\nReserved; GNU General Public License", 3: None, 4: "", 5: "cc", 6: "all rights are reserved",
             7: "x Redistribution and use in source or binary forms, with or without any modification, are permitted y", 8: "éall rights reserved"}
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))
    assert got[7].labels == "bsd" and 0.5 < got[7].score < 1
    assert licenses.scan_licenses(no_docs).count() == 0


def test_notices_need_their_own_words_and_versions(spark):
    # Made-up texts that repeat parts of notices or name another version.
    texts = {1: "released under released under released under", 2: "licensed under " * 6,
             3: "This work is licensed under the GNU General Public License version 2",
             4: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1",
             5: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             6: "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
             7: "This work is licensed under the GNU General Public License, version 3", 8: "Licensed under CC BY-SA 4.0"}
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: "", 2: "", 3: "gpl", 4: "", 5: "mpl-2.0", 6: "mit", 7: "gpl,gpl-3.0", 8: "cc-by,cc-by-sa"}


def test_sorted_lists_are_read_only_as_far_as_needed():
    rng = np.random.default_rng(3)
    lengths = rng.pareto(1, 2000).clip(0, 1000)  # a few long vectors lead every list
    vectors = (100 * lengths[:, None] * rng.uniform(0.5, 1, (2000, 6))).astype(np.int64)
    lists = topk.SortedLists(np.arange(2000), vectors)
    for own in range(0, 2000, 100):
        at, score = lists.best(vectors[own], 10, own)
        full = vectors @ vectors[own]
        full[own] = np.iinfo(np.int64).min
        assert sorted(score)[-10:] == sorted(full)[-10:] and (score == full[at]).all()
    assert 0 < lists.read < 20 * vectors.size / 4


def test_top_products_equal_brute_force(spark):
    draw = random.Random(4)
    vectors = {i: [draw.choice([-0.5, 0.0, 0.25, draw.uniform(-1, 1)]) for _ in range(8)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)} | {400: None, 401: [None] + [0.0] * 7, 402: [float("nan")] * 8, 403: [float("inf")] * 8}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in topk.top_products(table, F.col("vec_id") % 20 == 0, block=64, query_block=8).collect()]
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v] for i, v in vectors.items() if i < 400}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(got) == sorted(want)
    assert topk.top_products(table.where("vec_id > 1000"), F.lit(True)).count() == 0


def test_apportionment_gives_the_highest_quotients(spark):
    draw = random.Random(5)
    for seats in (0, 3, 50, 997):
        weights = {f"k{i:02d}": draw.choice([0, 1, 10, draw.randint(1, 9000)]) for i in range(20)}
        table = spark.createDataFrame([(k, w, seats) for k, w in weights.items()], "name string, w long, seats long")
        got = {r.name: r.quota for r in mixing.apportion(table, [], ["name"], "w", "seats").collect() if r.quota}
        quotients = sorted((-w / (2 * k + 1), name, k) for name, w in weights.items() if w for k in range(seats + 1))[:seats]
        want = {name: sum(q[1] == name for q in quotients) for name in weights}
        assert got == {k: v for k, v in want.items() if v}


def test_mix_meets_its_targets_and_repeats_no_document_too_often(docs, rows, no_docs):
    got = mixing.mix_sources(docs, block=4).collect()
    assert len(got) == len(rows) and got and sorted(got) == sorted(mixing.mix_sources(docs, block=4).collect())
    assert all(0 <= r.taken <= 3 * r.size and r.size == len((rows[r.doc_id] or "").split()) for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 24
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_documents_without_an_id_stay_in_the_mix(spark):
    table = spark.createDataFrame([(i if i % 2 else None, "s", filler(i, 2000)) for i in range(40)], "doc_id long, source string, text string")
    got = mixing.mixed_documents(table).collect()
    without = {r.text for r in got if r.doc_id is None}
    assert len(without) > 10 and without <= {filler(i, 2000) for i in range(0, 40, 2)}


def test_likeness_sees_edits_between_the_samples_of_a_long_text():
    text = filler(7, 20_000)
    edited = [text[:at] + "#" * 300 + text[at + 300:] for at in range(60_000, 80_000, 1000)]
    own, *others = edits.walks([text, *edited])
    assert len({edits.fingerprint(walk) for walk in (own, *others)}) == len(others) + 1  # even where no sampled step differs
    assert all(0.3 < edits.likeness(own, walk) < 1 for walk in others) and edits.likeness(own, own) == 1


def test_edit_fingerprints(docs, rows, no_docs):
    got = {r.doc_id: r for r in edits.fingerprint_edits(docs, parts=4).collect()}
    ids = sorted(rows)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = rows[i] or "", rows[after] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == edits.fingerprints([text])[0] and got[i].edited_fingerprint == edits.fingerprints([edited])[0]
    long = [r for r in got.values() if r.n_chars > 100]
    assert got[63].fingerprint == got[5].fingerprint and min(r.near_edited for r in long) > 0.6
    assert edits.fingerprint_edits(no_docs).count() == 0


def test_edit_fingerprints_tell_all_ascii_characters_apart():
    texts = [chr(c) * 50 for c in range(128)]
    assert len(set(edits.fingerprints(texts))) == 128
    zero, g = edits.walks(["0" * 50, "g" * 50])
    assert edits.likeness(zero, g) == 0
