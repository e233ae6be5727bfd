"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import read_table, slices

# Elements whose content is never text of the page and is no markup either; without an end tag they reach to the end of the page, as in browsers.
SILENT = "script|style|noscript|template|iframe|textarea"
# Elements whose content is markup, but never text of the page. They end with the element around them at the latest.
HIDDEN = {"svg", "object", "select", "button", "head"}
# What may stand in a head; anything else begins the body.
IN_HEAD = {"head", "base", "link", "meta"}
# Elements that begin a new block of text; all others stand within one.
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# A new element of these kinds ends an open one of the same kind.
SIBLINGS = {"li", "p", "dd", "dt", "td", "th", "tr"}
# What follows a tag's name. Like a quoted value, a tag that is never closed takes the rest of the page, so no part of it is searched twice.
REST = r"(?:[^>=]++|=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+"
TAG = re.compile(rf"<!--(.*?)(?:-->|\Z)|<({SILENT})\b{REST}(?:>|\Z).*?(?:</\2\s*>|\Z)"
                 r"|<title\b[^>]*+(?:>|\Z).*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
                 rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({REST})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between block elements: its text, its ancestors' features, and its share of link text."""

    text: str
    above: frozenset[str]
    linked: float
    main: bool = False


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order; entities are decoded and white space is one space.

    Unclosed and stray tags are forgiven, as browsers do. The comments
    ``main`` and ``/main`` mark the main text of training pages.
    """
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    pieces: list[str] = []
    linked, in_link, main, at, html = 0, 0, False, 0, html or ""
    hidden = 0  # place in the stack of the outermost hidden element, or 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            out.append(Block(text, stack[-1][1], min(linked / len(text), 1.0), main))
        pieces.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal hidden
        del stack[depth:]
        hidden = hidden if hidden < len(stack) else 0

    def innermost(*names: str) -> int:
        return next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in names), 0)

    def read(text: str) -> None:
        nonlocal linked
        if hidden and stack[hidden][0] == "head" and text.strip():
            leave(hidden)
        if not hidden:
            pieces.append(text)
            linked += in_link and len(text)

    for tag in TAG.finditer(html):
        read(html[at:tag.start()])
        at = tag.end()
        note, silent, ending, name, rest = tag.groups()
        if note is not None and note.strip() in ("main", "/main"):
            close()
            main = note.strip() == "main"
        if not name:
            continue
        name = name.lower()
        if hidden and stack[hidden][0] == "head" and not ending and name not in IN_HEAD:
            leave(hidden)
        if name in HIDDEN:
            # A button or select ends an open one before it.
            if (ending or name in ("button", "select")) and (depth := innermost(name)):
                leave(depth)
            if not ending and not (name == "svg" and rest.endswith("/")):
                hidden = hidden or len(stack)
                stack.append((name, stack[-1][1]))
        elif name not in BLOCKS:
            if hidden:
                continue
            if name == "a":
                in_link = not ending
            elif name in ("br", "img", "input"):
                pieces.append(" ")
        elif ending:
            depth = innermost(name)
            if not hidden or 0 < depth < hidden:
                close()
            if depth:
                leave(depth)
        else:
            cut = 0
            # No paragraph, item or cell stands in a button or select: one left open ends with the element around it.
            last = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in ("button", "select"))
            if name in SIBLINGS or stack[-1][0] == "p":
                inner = innermost(name, "p")
                if inner and (stack[inner][0] == "p" or name in ("td", "th", "tr") or inner == last) and (not hidden or inner > hidden or inner == last):
                    cut = inner
            if not hidden or 0 < cut < hidden:
                close()
            if cut:
                leave(cut)
            if name != "hr":
                words = {f"named {w}" for m in NAMES.findall(rest) for w in PART.findall("".join(m).lower())} if rest else set()
                stack.append((name, stack[-1][1] | {f"in {name}"} | words))
    read(html[at:])
    close()
    return out


def block_features(block: Block) -> set[str]:
    """What the model sees of a block: its ancestors, and the shape of its text."""
    words = block.text.count(" ") + 1
    return set(block.above) | {"always", f"words {min(int(math.log2(words)), 6)}", f"linked {round(2 * block.linked)}",
                               "sentence" if block.text[-1] in ".!?:;" else "no sentence", "rights" if "©" in block.text else "no rights"}


@dataclass
class BlockModel:
    """Weights of features for main text, and of the four steps between other (0) and main (1) blocks."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks together, by Viterbi."""
        (stay, enter), (leave, on) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for block in blocks:
            weight = sum(self.weights.get(f, 0.0) for f in block_features(block))
            back.append((enter + other > on + main, stay + other < leave + main))
            other, main = max(stay + other, leave + main), max(enter + other, on + main) + weight
        label, out = main > other, []
        for from_other, from_main in reversed(back):
            out.append(label)
            label = not from_other if label else from_main
        return out[::-1]


def fit_blocks(pages: list[str], rounds: int = 60, rate: float = 0.4, ridge: float = 0.02) -> BlockModel:
    """Fit the chain to marked pages by gradient steps on the penalised likelihood, with forward and backward sums."""
    parsed = [b for b in map(leaf_blocks, pages) if b]
    names = {f: i for i, f in enumerate(sorted({f for page in parsed for b in page for f in block_features(b)}))}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(names)), dtype=np.float32)
    y, there = np.zeros((2, len(parsed), longest), dtype=int)
    for p, page in enumerate(parsed):
        for i, block in enumerate(page):
            x[p, i, [names[f] for f in block_features(block)]] = 1
            y[p, i], there[p, i] = block.main, 1
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares = np.full(len(names) + 4, 1e-6)
    both = there[:, 1:] * there[:, :-1]
    for _ in range(rounds):
        emit = np.stack([np.zeros(y.shape), x @ w], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for i in range(1, longest):
            ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + steps, axis=1) + emit[:, i]
        for i in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (emit[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
            behind[:, i] = np.where(there[:, i + 1, None] == 1, onward, 0.0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        chance = np.exp(ahead + behind - total[:, :, None])
        pair = np.exp(ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - total[:, :-1, None, None])
        seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & (both == 1)).sum() for b in (0, 1)] for a in (0, 1)])
        gradient = np.concatenate([np.tensordot((y - chance[:, :, 1]) * there, x, 2) - ridge * w, (seen - (pair * both[:, :, None, None]).sum(axis=(0, 1)) - ridge * steps).ravel()])
        squares += gradient ** 2
        move = rate * gradient / np.sqrt(squares)
        w, steps = w + move[:-4], steps + move[-4:].reshape(2, 2)
    return BlockModel({f: float(w[i]) for f, i in names.items()}, steps)


# Names that page authors give to the parts of a page.
PARTS = {
    "menu": "nav menu navbar breadcrumb breadcrumbs navigation toolbar tabs pagination skip",
    "top": "header masthead topbar branding logo hero",
    "bottom": "footer copyright legal colophon imprint",
    "side": "sidebar aside widget related recommended popular trending tags toc share social author-bio",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion banner adsense",
    "notice": "cookie cookies notice consent gdpr alert popup modal overlay newsletter subscribe paywall",
    "comments": "comment comments discussion replies reply respond disqus reader-comments feedback",
    "form": "search login signup contact form",
}
MAIN = "content article post entry story main text body page".split()


@cache
def training_pages(number: int = 240, seed: int = 3) -> list[str]:
    """Made-up pages of common layouts with their main text marked; the words are filler."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))).capitalize()

    def sentences(n: int) -> str:
        return ". ".join(words(1, 14) for _ in range(n)) + "."

    def paragraphs(low: int, high: int) -> str:
        kinds = ("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<div>{}</div>",
                 "<table><tr><td>{}</td><td>{}</td></tr></table>", "<pre>{}</pre>", "<p>{} <a href='#'>more</a></p>", "<figure><figcaption>{}</figcaption></figure>")
        return "".join(k.replace("{}", "{0}").format(sentences(draw.randint(1, 5)) if draw.random() < 0.8 else words(1, 6)) for k in draw.choices(kinds, k=draw.randint(low, high)))

    def part(kind: str, tag: str) -> str:
        name = draw.choice(PARTS[kind].split())
        links = "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(draw.randint(1, 6)))
        inside = {"menu": f"<ul>{links}</ul>", "side": draw.choice([f"<h3>{words(1, 3)}</h3><ul>{links}</ul>", paragraphs(1, 2)]),
                  "bottom": f"&copy; {words(1, 5)} &middot; {sentences(1)}", "comments": paragraphs(1, 4),
                  "form": f"<label>{words(1, 3)}</label><input><p>{words(1, 8)}</p>"}.get(kind, draw.choice([sentences(1), f"<p>{sentences(2)}</p>", words(1, 4)]))
        tag = draw.choice([tag, tag, "div", "section"])
        label = "" if tag in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.5 else f" {draw.choice(['class', 'class', 'id'])}='{name}'"
        return f"<{tag}{label}>{inside}</{tag}>"

    pages = []
    for _ in range(number):
        some = lambda kind, tag, chance: part(kind, tag) if draw.random() < chance else ""
        tag = draw.choice(["article", "article", "main", "div", "section"])
        label = f" class='{draw.choice(MAIN)}'" if tag in ("div", "section") or draw.random() < 0.3 else ""
        inner = some("ad", "div", 0.2) + some("side", "aside", 0.15)
        body = f"<!--main--><h1>{words(1, 9)}</h1>{paragraphs(0, 5)}<!--/main-->{inner}<!--main-->{paragraphs(0, 5)}<!--/main-->"
        article = f"<{tag}{label}>{body}{some('comments', 'section', 0.25)}</{tag}>"
        pages.append(f"<html><head><title>{words(1, 5)}</title></head><body>" + some("notice", "div", 0.3) + some("top", "header", 0.4) + some("menu", "nav", 0.8)
                     + some("form", "form", 0.25) + some("ad", "div", 0.5) + article + some("comments", "div", 0.3) + some("side", "aside", 0.4)
                     + some("ad", "div", 0.2) + some("form", "form", 0.15) + some("notice", "div", 0.15) + some("bottom", "footer", 0.85) + "</body></html>")
    return pages


def main_text(html: str | None, model: BlockModel) -> str:
    """The main text of a page: its main blocks in page order, with an empty line between them."""
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, model.main_blocks(blocks), strict=True) if main)


def extract_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page, from its whole html.

    Without a model, one is fitted to the built-in training pages. A null or
    empty page, or one without main text, gives an empty text.
    """
    model = model or fit_blocks(training_pages())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "html"):
            texts = [main_text(h, model) for h in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
