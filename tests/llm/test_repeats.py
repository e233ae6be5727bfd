import hashlib
import random

import numpy as np

from ledgerflow.llm import repeats
from tests.llm.conftest import filler


def brute(texts: dict[int, str], span: int) -> dict[int, tuple[int, int, int, str]]:
    """What is left of every text, by looking every window up among all earlier documents."""
    seen, out = {}, {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        windows = [raw[k:k + span] for k in range(len(raw) - span + 1)]
        for k, w in enumerate(windows):
            if w in seen:
                gone[k:k + span] = True
        seen |= dict.fromkeys(windows)
        runs = int(gone[0] + (gone[1:] & ~gone[:-1]).sum()) if len(raw) else 0
        out[i] = len(raw), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest()
    return out


def passages() -> dict[int, str]:
    """Made-up texts that share passages of all lengths around the span, at the start, the end and inside."""
    rng = random.Random(3)
    shared = [filler(1000 + k, 20) for k in range(6)] + ["a" * 90, "ab" * 60, "é" * 40]
    texts = {}
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            p = rng.choice(shared)
            a = rng.randrange(len(p) - 30)
            parts += [p[a:a + rng.randrange(30, 90)], filler(rng.randrange(10**6), rng.randrange(0, 6))]
        texts[i * 3] = rng.choice(["", " "]).join(parts)
    return texts


def test_equals_a_search_for_every_window(spark, docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 3000)  # several runs, also of one document each
    monkeypatch.setattr(repeats, "RANGE", 4000)
    for texts, table in ((rows, docs), (made := passages(), spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(4))):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.text).hexdigest()) for r in repeats.without_repeats(table).collect()}
        assert got == brute(texts, 50)
    assert repeats.without_repeats(no_docs).count() == 0


def test_rows_without_an_id_keep_their_text_and_large_ids_stay_exact(spark):
    text = filler(5, 30)
    table = spark.createDataFrame([(None, text), (2**53 + 1, text), (2**53 + 2, text), (2**53 + 2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(table).collect())
    assert got == [(0, 0), (2**53 + 1, 0), (2**53 + 2, len(text)), (2**53 + 2, len(text))]


def test_merge_keeps_order_and_common_prefixes():
    rng = np.random.default_rng(1)
    runs = []
    for n in (40, 0, 1, 77, 5):
        strings = rng.choice(np.array([97, 98], np.uint8), (n, 20))
        runs.append(strings[repeats.sorted_order(strings)])
    packed = [repeats.front_decoded(repeats.front_coded(r), len(r), 20) for r in runs]
    assert all((a == b).all() for (a, _), b in zip(packed, runs, strict=True))
    which, at, shared = repeats.merged([(repeats.words_of(s).tolist(), c.tolist()) for s, c in packed], 20)
    out = np.array([runs[k][i] for k, i in zip(which, at, strict=True)])
    assert [r.tobytes() for r in out] == sorted(r.tobytes() for run in runs for r in run)
    assert shared == repeats.common_prefixes(out).tolist()


def test_chosen_places_do_not_depend_on_blocks():
    texts = [filler(k, 30 + k).encode() for k in range(8)] + [b"", b"short", b"z" * 200]
    text, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    whole, in_blocks = (repeats.chosen_places(text, ends, 50, block)[0].tolist() for block in (1 << 20, 64))
    assert whole == in_blocks
    starts = ends - [len(t) for t in texts]
    for low, high in zip(starts, ends):
        for k in range(low, high - 49):
            assert any(k <= p <= k + 34 for p in whole)


def test_ranges_of_chosen_places_are_of_like_size():
    text = np.random.default_rng(4).integers(97, 123, 200_000).astype(np.uint8)
    _, hashes = repeats.chosen_places(text, np.array([len(text)]), 50)
    sizes = np.bincount(repeats.range_numbers(hashes, 16), minlength=16)
    assert len(hashes) > 5000 and sizes.max() < 1.3 * sizes.mean() and sizes.min() > 0.7 * sizes.mean()


def test_merge_takes_suffixes_as_they_are_unpacked():
    runs = [((row for row in ([1], [3], [5])), [0, 7, 7]), ((row for row in ([2], [4])), [0, 7])]
    which, at, _ = repeats.merged(runs, 8)
    assert (which, at) == ([0, 1, 0, 1, 0], [0, 0, 1, 1, 2])
