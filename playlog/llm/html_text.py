"""Main text of web pages, by a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's blocks in order, each as hashed vectors of
its tag path and its words and a few measures, and tells for every block
whether it belongs to the article. It is trained here, on pages laid out at
random from the elements that web pages are made of.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlog.llm.html_blocks import Block, blocks
from playlog.llm.words import slices

TAG_SIZE, WORD_SIZE, MEASURES, HIDDEN = 512, 64, 6, 24
WIDTH = TAG_SIZE + WORD_SIZE + MEASURES
PAGES, STEPS, BATCH, RATE = 2_000, 500, 32, 0.01
# Blocks of pages that are labelled together.
BLOCKS_AT_ONCE = 8_192


@lru_cache(maxsize=100_000)
def _slots(name: str) -> tuple[int, ...]:
    """Places of a tag, class or id: of the name and of its parts."""
    parts = {name, *name.split("=")[-1].split("-")} if "=" in name else {name}
    return tuple(zlib.crc32(p.encode()) % TAG_SIZE for p in parts)


def features(page: list[Block]) -> np.ndarray:
    rows = np.zeros((len(page), WIDTH), dtype=np.float32)
    for i, block in enumerate(page):
        for name in block.path:
            rows[i, list(_slots(name))] = 1.0
        words = block.text.lower().split()
        for word in words[:12]:
            rows[i, TAG_SIZE + zlib.crc32(word.encode()) % WORD_SIZE] = 0.3
        n = len(block.text)
        marks = sum(map(block.text.count, ".,;:!?"))
        # Beyond the length of a long paragraph, length says no more.
        rows[i, -MEASURES:] = (np.log1p(min(n, 500)) / 6, block.linked / n, min(10 * marks / n, 0.4), np.log1p(min(len(words), 80)) / 5, i == 0, i == len(page) - 1)
    return rows


class Labeller:
    """The network: two LSTMs in opposite directions and a logistic output."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed).normal
        self.weights = {}
        for way in ("on", "back"):
            kernel = draw(0, 0.1, (WIDTH + HIDDEN, 4 * HIDDEN))
            bias = np.zeros(4 * HIDDEN)
            bias[HIDDEN : 2 * HIDDEN] = 1.0  # remember at first
            self.weights |= {f"{way}_kernel": kernel, f"{way}_bias": bias}
        self.weights |= {"out": draw(0, 0.1, 2 * HIDDEN), "out_bias": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each block; x: time, page, feature."""
        kernel, bias = self.weights[f"{way}_kernel"], self.weights[f"{way}_bias"]
        given = x @ kernel[:WIDTH] + bias
        h = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        c, states, tape = h, np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), []
        order = range(len(x)) if way == "on" else range(len(x) - 1, -1, -1)
        for t in order:
            gates = given[t] + h @ kernel[WIDTH:]
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN])), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            squashed = np.tanh(new)
            here = mask[t][:, None]
            if keep:
                tape.append((t, h, c, i, f, o, g, squashed, here))
            h, c = np.where(here, o * squashed, h), np.where(here, new, c)
            states[t] = h
        return states, tape

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        on, on_tape = self._read("on", x, mask, keep)
        back, back_tape = self._read("back", x, mask, keep)
        both = np.concatenate([on, back], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], (both, on_tape, back_tape)

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss, by going back through time."""
        logits, (both, on_tape, back_tape) = self.logits(x, mask, keep=True)
        error = ((1 / (1 + np.exp(-logits)) - labels) * mask / mask.sum()).astype(np.float32)
        found = {"out": np.einsum("tp,tpk->k", error, both), "out_bias": error.sum()[None]}
        for way, tape, part in (("on", on_tape, slice(0, HIDDEN)), ("back", back_tape, slice(HIDDEN, None))):
            recurrent = self.weights[f"{way}_kernel"][WIDTH:]
            d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
            d_recurrent = np.zeros_like(recurrent)
            dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
            for t, h, c, i, f, o, g, squashed, here in reversed(tape):
                dh = dh + error[t][:, None] * self.weights["out"][part]
                inner = here * (dc + dh * o * (1 - squashed**2))
                d = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), here * dh * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1)
                d_gates[t] = d
                d_recurrent += h.T @ d
                dh, dc = np.where(here, d @ recurrent.T, dh), np.where(here, inner * f, dc)
            d_given = x.reshape(-1, WIDTH).T @ d_gates.reshape(-1, 4 * HIDDEN)
            found |= {f"{way}_kernel": np.concatenate([d_given, d_recurrent]), f"{way}_bias": d_gates.sum(axis=(0, 1))}
        return found

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block belongs to the article."""
        result: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order, at = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: -len(pages[i])), 0
        while at < len(order):
            some = order[at : at + max(1, BLOCKS_AT_ONCE // len(pages[order[at]]))]
            x, mask = stacked([pages[i] for i in some])
            found = self.logits(x, mask)[0] > 0
            for column, i in enumerate(some):
                result[i] = found[: len(pages[i]), column]
            at += len(some)
        return result


def stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
    mask = np.zeros(x.shape[:2], dtype=bool)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, True
    return x, mask


# What random training pages are made of: names of elements around an article
# and of everything else, and words that the latter often hold.
ARTICLE = ["article", "main", "div.content", "div.post", "div.entry-content", "div.article-body", "div.story", "section.article", "div#main", "div.text", "div.post-content", "div"]
ASIDE = {
    "nav": ["nav", "div.menu", "ul.nav", "div.navbar", "div#navigation", "div.breadcrumb", "header", "div.header", "div#header", "div.topbar"],
    "aside": ["aside", "div.sidebar", "div#sidebar", "div.related", "div.widget", "div.share", "div.social", "section.related-posts"],
    "ad": ["div.ad", "div.ads", "div.advert", "div.advertisement", "aside.ad", "div.sponsored", "div.promo", "div.banner"],
    "notice": ["div.cookie", "div.notice", "div.cookie-banner", "div.consent", "div#gdpr", "div.alert", "div.newsletter", "div.popup"],
    "form": ["form", "form.search", "div.login", "form.subscribe", "form#contact"],
    "comments": ["section.comments", "div#comments", "div.comment", "ol.comment-list", "div.comments", "div.replies", "div.disqus"],
    "footer": ["footer", "div.footer", "div#footer", "div.copyright", "div.legal"],
}
SMALL_PRINT = "home menu login search share subscribe accept cookies privacy terms copyright reply comment sponsored advertisement related next previous".split()


@lru_cache(maxsize=1)
def _made_up_words() -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 9))) for _ in range(20_000)]


def random_page(rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """Blocks of a made-up page and which of them belong to the article."""
    found: list[tuple[Block, bool]] = []

    draw = random.Random(int(rng.integers(1 << 62)))

    def text(words: int, small: float = 0.0, dotted: float = 0.12) -> str:
        said = draw.choices(_made_up_words(), k=words)
        for i in range(words):
            if draw.random() < small:
                said[i] = draw.choice(SMALL_PRINT)
            if draw.random() < dotted:
                said[i] += draw.choice(",.")
        return " ".join(said)

    def names(spec: str) -> tuple[str, ...]:
        for mark, kind in ((".", "c"), ("#", "i")):
            if mark in spec:
                tag, name = spec.split(mark)
                return tag, f"{kind}={name}"
        return (spec,)

    def add(path: tuple[str, ...], tags: list[str], words: int, mine: bool, linked: float = 0.0, small: float = 0.0) -> None:
        said = text(words, small, 0.12 if words > 6 else 0.05)
        found.append((Block(said, (*path, *tags), int(linked * len(said))), mine))

    def around(kind: str, path: tuple[str, ...]) -> None:
        own = (*path, *names(ASIDE[kind][rng.integers(len(ASIDE[kind]))]))
        prose = kind in ("comments", "ad", "notice", "footer") and rng.random() < 0.7
        for _ in range(rng.integers(1, 4 if prose else 9)):
            tags = [["p"], [], ["div"]][rng.integers(3)] if prose else [["ul", "li"], ["li"], ["div"], ["p"]][rng.integers(4)]
            add(own, tags, int(rng.integers(2, 60 if prose else 6)), False, 0.0 if prose else float(rng.random() < 0.8), 0.3 * (rng.random() < 0.5))

    body: tuple[str, ...] = ("html", "body")
    bare = rng.random() < 0.1  # an article and nothing else
    if not bare and rng.random() < 0.8:
        add(("html", "head"), ["title"], int(rng.integers(2, 14)), False)
    if rng.random() < 0.3:
        body = (*body, "div", f"c={['page', 'wrapper', 'container', 'site'][rng.integers(4)]}")
    before = [k for k in ("nav", "notice", "ad", "nav", "aside", "form") if not bare and rng.random() < 0.45]
    after = [k for k in ("ad", "comments", "aside", "notice", "form", "footer") if not bare and rng.random() < 0.5]
    for kind in before:
        around(kind, body)
    own = (*body, *names(ARTICLE[rng.integers(len(ARTICLE))]))
    if rng.random() < 0.2:
        own = (*own, *names(ARTICLE[rng.integers(len(ARTICLE))]))
    if rng.random() < 0.8:
        add((*own, "header") if rng.random() < 0.15 else own, ["h1"], int(rng.integers(1, 14)), True)
    within = [k for k in ("ad", "aside", "notice", "form", "comments") if rng.random() < 0.08]
    for _ in range(rng.integers(1, 16)):
        tags = [["p"], ["p"], ["p"], ["p"], ["h2"], ["ul", "li"], ["blockquote", "p"], ["pre"], ["table", "tr", "td"], ["h3"], []][rng.integers(11)]
        short = tags and tags[-1] in ("h2", "h3", "li", "td") or rng.random() < 0.35
        add(own, tags, int(rng.integers(1, 12 if short else 90)), True, float(rng.random() < 0.05))
        if within and rng.random() < 0.3:
            around(within.pop(), own)
    for kind in after:
        around(kind, own if kind == "comments" and rng.random() < 0.2 else body)
    return [b for b, _ in found], np.array([mine for _, mine in found])


@lru_cache(maxsize=1)
def trained_labeller(seed: int = 1) -> Labeller:
    """Train the network on PAGES random pages; the same seed gives the same."""
    rng = np.random.default_rng(seed)
    made = [random_page(rng) for _ in range(PAGES)]
    pages = [(features(page), labels) for page, labels in made]
    model = Labeller(seed)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, STEPS + 1):
        some = [pages[i] for i in rng.integers(len(pages), size=BATCH)]
        x, mask = stacked([p for p, _ in some])
        labels, _ = stacked([y[:, None].astype(np.float32) for _, y in some])
        # Names that no training page has must not decide alone.
        x[..., :TAG_SIZE] *= rng.random((1, len(some), TAG_SIZE)) > 0.03
        rate = RATE * (1 - 0.9 * step / STEPS)
        for name, slope in model.gradients(x, mask, labels[..., 0]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            model.weights[name] -= rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without what surrounds it.

    ``pages``: ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``url``,
    ``text`` and ``n_chars``. Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by an empty line.
    Null and empty pages, and pages without an article, have an empty text.
    Each page is read whole and by itself; repeated rows stay."""
    model = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 22):
                found = [blocks(html or "") for html in part.column("html").to_pylist()]
                labels = model.value.label([features(page) for page in found])
                texts = ["\n\n".join(b.text for b, mine in zip(page, own, strict=True) if mine) for page, own in zip(found, labels, strict=True)]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(work, "page_id long, url string, text string, n_chars long")
