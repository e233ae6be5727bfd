import math
import os
import random
import time

import pytest

from ledgerflow.llm import pages, pieces
from tests.llm.conftest import filler

PAGE = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p><b>First&nbsp;line<br>goes   on.<p>Second &lt;b&gt; line.</p>
<section class="comments"><p>I liked this text a lot.</p></section></article><aside><p>Read this too.</p></aside><footer>&copy; someone</footer></body></html>"""


def test_main_text_of_odd_pages(spark):
    table = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "u", "<p"), (5, "u", "</div></p><article><p>Left open at the end.")], "page_id long, url string, html string")
    got = {r.page_id: r for r in pages.extract_text(table).collect()}
    assert got[1].text == "A & B\n\nFirst line goes on.\n\nSecond <b> line."
    assert got[5].text == "Left open at the end." and got[2].text == got[3].text == ""
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert pages.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("html, want", [
    ("<html><head><title>no <p></title><meta charset=utf-8><body><p>One.</p></body>", ["One."]),
    ("<head><title>no</title><script>'<p>'</script><link href=a><p>One.<p>Two.", ["One.", "Two."]),
    ("<head><title>no</title>One.<p>Two.</p>", ["One.", "Two."]),
    ("<head><title>no<body><p>One.</p>", ["One."]),
    ("<p>One <svg width='1'/>two.</p><p>Three.</p>", ["One two.", "Three."]),
    ("<p>One <svg><title>no</title><text>no</text></svg>two.</p>", ["One two."]),
    ("<div><button>no</div><p>One.</p>", ["One."]),
    ("<p>One. <button>no<p>Two.</p>", ["One.", "Two."]),
    ("<ul><li>One. <select><option>no<li>Two.</ul>", ["One.", "Two."]),
    ("<div><object data=a>no</div><p>One.</p>", ["One."]),
    ("<p>One <button><div>no</div></button>two.</p><div><object><p>no</p></object>Three.</div>", ["One two.", "Three."]),
])
def test_elements_that_are_never_text_end_where_they_should(html, want):
    assert [b.text for b in pages.leaf_blocks(html)] == want


def test_blocks_of_held_out_layouts():
    model = pages.fit_blocks(pages.training_pages())
    right = total = 0
    for page in pages.training_pages(100, 77):
        blocks = pages.leaf_blocks(page)
        right += sum(a == b.main for a, b in zip(model.main_blocks(blocks), blocks, strict=True))
        total += len(blocks)
    assert right / total > 0.95


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_scores(text, model):
    unit, out = "▁" + text.replace(" ", "▁"), []

    def go(at, score):
        if at == len(unit):
            out.append(score)
        for end in range(at + 1, len(unit) + 1):
            piece = model.ids.get(unit[at:end])
            if piece is not None:
                go(end, score + float(model.scores[piece]))
            elif end == at + 1:
                go(end, score + model.spelled(unit[at]))

    go(0, 0.0)
    return sorted(out, reverse=True)


def test_n_best_equal_all_segmentations_and_decoding_each_gives_the_text_back(model):
    texts = ["the cat", "hello ñ", "a", " x\n b", "日𝄞 ab", "aa aa aa", "\t\r"]
    for text, (found, scores) in zip(texts, pieces.encode_slice(texts, pieces.Lexicon(model), 4), strict=True):
        want = all_scores(text, model)[:4]
        assert len(scores) == len(want) and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(scores, want))
        assert len({tuple(ids.tolist()) for ids in found}) == len(found) == len(scores)
        for ids, score in zip(found, scores):
            assert pieces.decode(ids.tolist(), model) == text
            assert math.isclose(score, sum(2 * model.scores[-1] if model.is_byte[i] else model.scores[i] for i in ids), rel_tol=1e-9)


def test_encoding_of_odd_documents(docs, rows, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in pieces.encode_documents(docs, file).collect()}
    assert set(got) == set(rows) and all(r.exact and r.n_pieces == len(r.pieces) for r in got.values())
    assert got[60].pieces == [] and got[63].pieces == got[5].pieces
    assert got[60].more_pieces == [] and all(len(r.more_pieces) == len(r.scores) - 1 for r in got.values())
    assert len(got[5].more_pieces) == 2 and got[5].pieces not in got[5].more_pieces
    assert pieces.encode_documents(no_docs, file).count() == 0


def test_long_texts_without_spaces_and_known_units(model, monkeypatch):
    rng = random.Random(8)
    long = "".join(rng.choices("的一是在不了有和人这中大为上个国我以要他時来用们生到作地于出就分对成会可主发年动", k=150_000))
    known = pieces.Lexicon(model)
    started = time.process_time()
    (found, scores), = pieces.encode_slice([long], known, 2)
    assert time.process_time() - started < 20
    assert pieces.decode(found[0].tolist(), model) == pieces.decode(found[1].tolist(), model) == long
    assert scores[0] >= scores[1]
    texts = [filler(k, 30) + "abcdefghij" * (k % 3 * 4) for k in range(20)]
    plain = lambda rows: [([ids.tolist() for ids in found], [round(s, 6) for s in scores]) for found, scores in rows]
    want = plain(pieces.encode_slice(texts, pieces.Lexicon(model), 3))
    monkeypatch.setattr(pieces, "LONG", 5)  # units solved one by one give the same
    assert plain(pieces.encode_slice(texts, pieces.Lexicon(model), 3)) == want
    monkeypatch.setattr(pieces, "KEPT", 10)
    assert [plain(pieces.encode_slice([t], known, 3))[0] for t in texts] == want


@pytest.mark.parametrize("part", ["<a ", "<a title='", "<title ", "<div class=\"x", "<!x "])
def test_pages_of_unclosed_tags_take_linear_time(part):
    started = time.process_time()
    pages.leaf_blocks("<p>Text before.</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 1


def test_plain_splitting_gives_the_same_units_as_the_pattern():
    mark = pieces.MARK
    for text in ("", "a", "a b", " a", "a ", "a  b", "a\nb", "a\n\nb c\n", "\na", "a \n b", "\n", " ", f"a{mark}b c", "a\0b c", "a\tb\r\nc"):
        assert pieces.units_of(text) == (pieces.UNIT.findall(mark + text.replace(" ", mark)) if text else [])
