"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks of text, each with the tags, classes and ids above it.
A small bidirectional LSTM reads the blocks of a page in order and decides for
each whether it belongs to the article, with the whole page as context.  It
learns from pages that mark their article (``article`` or ``main``); to work on
others too, it also sees the same pages with their parts in other wrappers.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNSEEN = frozenset("script style noscript template svg iframe object textarea select".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S
)
ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in UNSEEN}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MATH = frozenset(
    "math annotation annotation-xml maction menclose merror mfenced mfrac mglyph mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr br img input button".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
# Wrappers that teaching pages get instead of their own, for the article and for the rest.
ARTICLE_WRAPS = ("article", "main", "div .content", "div .post-content", "div .entry-content", "div .article-body", "section .story", "div #content")
OTHER_WRAPS = (
    "nav", "header", "footer", "aside", "form", "div .menu", "div .navbar", "div .sidebar", "div .footer", "div .header", "div .ad",
    "div .advert", "div .banner", "div .promo", "div .cookie-notice", "div .notice", "div .comments", "section .comments #comments",
    "div .comment", "div .newsletter", "div .related", "div .share", "ul .breadcrumbs", "div .widget",
)
MAIN, OTHER = frozenset(("article", "main")), frozenset(("nav", "header", "footer", "aside", "form", "head", ".ad", ".comments", ".comment"))
PATH_SIZE, WORD_SIZE, HIDDEN = 48, 8, 16
_vectors: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """A stretch of text and the names above it, outermost first."""

    path: tuple[str, ...]
    text: str
    linked: int


def blocks(page: str) -> list[Block]:
    """All non-empty blocks of visible text, in page order.

    Character references are decoded, white space is single spaces.  Tags without an
    end last until their parent ends or, for paragraphs and list items, until the next block.
    That holds for tags that hide their text too, such as ``script``.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag in UNSEEN for tag, _ in stack):
            found.append(Block(tuple(name for tag, names in stack if tag not in INLINE for name in names), text, linked))
        parts.clear()
        linked = 0

    at, endless = 0, set()
    while token := TOKEN.search(page, at):
        piece = page[at : token.start()]
        at = token.end()
        parts.append(piece)
        if any(tag == "a" for tag, _ in stack[-3:]):
            linked += len(piece)
        tag = (token["tag"] or "").lower()
        if not tag or tag == "svg" and token["rest"].endswith("/"):
            continue
        if tag in UNSEEN and not token["close"] and tag not in endless:
            if end := ENDS[tag].search(page, at):
                at = end.end()
                continue
            endless.add(tag)
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag in VOID or tag in MATH and token["rest"].endswith("/"):
                pass
            elif token["close"]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i]
                        break
                    if stack[i][0] not in INLINE:
                        break
            else:
                stack.append((tag, ()))
            continue
        close()
        while stack and stack[-1][0] in INLINE:
            stack.pop()
        if token["close"]:
            if any(tag == open_ for open_, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if stack and stack[-1][0] == "p" or tag in ENDS_ITSELF and stack and stack[-1][0] == tag:
                stack.pop()
            names = [tag]
            for value in NAMES.finditer(token["rest"] or ""):
                names += ("." + name.lower() for name in "".join(filter(None, value.groups())).split())
            stack.append((tag, tuple(names)))
    parts.append(page[at:])
    close()
    return found


def vector(name: str, size: int) -> np.ndarray:
    """A fixed random vector for a hashed name."""
    found = _vectors.get(name)
    if found is None:
        if len(_vectors) > 300_000:
            _vectors.clear()
        # Words share 4096 vectors, so that rare ones can't be learnt by heart.
        seed = crc32(name.encode("utf-8", "replace"))
        found = _vectors[name] = _table(size)[seed % 4096]
    return found


_tables: dict[int, np.ndarray] = {}


def _table(size: int) -> np.ndarray:
    if size not in _tables:
        _tables[size] = np.random.default_rng(size).standard_normal((4096, size)).astype(np.float32)
    return _tables[size]


def features(page: list[Block]) -> np.ndarray:
    """One row per block: its path, all its words, its length, links and place."""
    rows = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 4), np.float32)
    words_of = _table(WORD_SIZE)
    for i, block in enumerate(page):
        rows[i, :PATH_SIZE] = np.mean([vector(name, PATH_SIZE) for name in dict.fromkeys(block.path)] or [np.zeros(PATH_SIZE)], axis=0)
        words = np.array([crc32(w) & 4095 for w in block.text.encode("utf-8", "replace").split()])
        if len(words):
            rows[i, PATH_SIZE : PATH_SIZE + WORD_SIZE] = (np.bincount(words, minlength=4096).astype(np.float32) @ words_of) / len(words)
        rows[i, -4:] = (
            np.log1p(len(words)) / 5, min(1.0, block.linked / max(1, len(block.text))), i / len(page), float(block.text[-1:] in ".!?")
        )
    return rows


class Labeller:
    """Bidirectional LSTM over the blocks of a page with one logistic output per block."""

    def __init__(self, inputs: int = PATH_SIZE + WORD_SIZE + 4, hidden: int = HIDDEN):
        draw = np.random.default_rng(2)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{way}{name}": value for way in "fb" for name, value in
                        (("x", normal(inputs, 4 * hidden)), ("h", normal(hidden, 4 * hidden)), ("0", np.zeros(4 * hidden, np.float32)))}
        self.weights |= {"out": normal(2 * hidden, 1), "out0": np.zeros(1, np.float32)}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction for ``x`` of shape (blocks, pages, inputs)."""
        w, size = self.weights, len(self.weights[way + "h"])
        h = c = np.zeros((x.shape[1], size), np.float32)
        states, tape = np.zeros((*x.shape[:2], size), np.float32), []
        inputs = x @ w[way + "x"] + w[way + "0"]
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ w[way + "h"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * size], -30, 30)))
            i, f, o, g = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :], np.tanh(z[:, 3 * size :])
            before, last = c, h
            c = (f * c + i * g) * mask[t][:, None]
            h = o * np.tanh(c) * mask[t][:, None]
            states[t] = h
            tape.append((t, i, f, o, g, before, last, c))
        return states, tape

    def _probability(self, states: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((states @ self.weights["out"])[..., 0] + self.weights["out0"], -30, 30)))

    def predict(self, pages: list[np.ndarray], most: int = 20_000) -> list[np.ndarray]:
        """Probability of each block; pages of like length run together, about ``most`` blocks at once."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable").tolist() if len(pages[i])]
        while order:
            n = max(1, min(len(order), most // len(pages[order[-1]])))
            part, order = order[-n:], order[:-n]
            x, mask = stack([pages[i] for i in part])
            found = self._probability(np.concatenate([self._run(way, x, mask)[0] for way in "fb"], axis=2))
            for k, i in enumerate(part):
                result[i] = found[: len(pages[i]), k]
        return result

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy by back-propagation through time."""
        w, size = self.weights, len(self.weights["fh"])
        runs = {way: self._run(way, x, mask) for way in "fb"}
        states = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        error = (self._probability(states) - y) * mask / mask.sum()
        result = {"out": np.einsum("tbh,tb->h", states, error)[:, None], "out0": error.sum(keepdims=True)[0]}
        into = error[..., None] * w["out"][:, 0]
        for k, way in enumerate("fb"):
            result |= {way + name: np.zeros_like(w[way + name]) for name in "xh0"}
            dh = dc = np.zeros((x.shape[1], size), np.float32)
            for t, i, f, o, g, before, last, c in reversed(runs[way][1]):
                dh = (dh + into[t, :, k * size : (k + 1) * size]) * mask[t][:, None]
                bent = np.tanh(c)
                dc = (dc + dh * o * (1 - bent**2)) * mask[t][:, None]
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                result[way + "x"] += x[t].T @ dz
                result[way + "h"] += last.T @ dz
                result[way + "0"] += dz.sum(axis=0)
                dh, dc = dz @ w[way + "h"].T, dc * f
        return result


def stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of rows as one array (blocks, pages, columns), with a mask of real blocks."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def marked(page: list[Block]) -> list[int] | None:
    """Whether each block lies in the marked article; None for a page that marks none."""
    labels = [int(bool(MAIN & set(b.path)) and not OTHER & set(b.path)) for b in page]
    return labels if any(labels) else None


def rewrapped(page: list[Block], labels: list[int], draw: random.Random) -> tuple[list[Block], list[int]]:
    """The page with other wrappers around its parts, and some of its other parts repeated."""
    article = tuple(draw.choice(ARTICLE_WRAPS).replace("#", ".").split())
    order = [(b, label) for b, label in zip(page, labels)]
    extra = [(b, 0) for b, label in zip(page, labels) if not label and "head" not in b.path]
    order += draw.sample(extra, min(len(extra), draw.randint(0, 3)))
    # Readers' comments are prose like the article, but stand in a wrapper of their own.
    prose = [b for b, label in zip(page, labels) if label]
    order += [(Block(("html", "body", "article", draw.choice(("p", "div"))), b.text, 0), 2) for b in draw.sample(prose, min(len(prose), draw.randint(0, 2)))]
    out, wraps = [], {}
    for block, label in order:
        outer = next((n for n in block.path if n in MAIN or n in OTHER), "")
        if label == 2:
            wrap = ("div", draw.choice((".comments", ".comment", ".comment-list", ".responses")))
        else:
            wrap = article if label else wraps.setdefault(outer, tuple(draw.choice(OTHER_WRAPS).replace("#", ".").split()))
        inner = tuple(n for n in block.path if n not in MAIN and n not in OTHER and n not in ("html", "body", "div"))
        out.append((Block(("html", "body", *wrap, *inner), block.text, block.linked), int(label == 1)))
    return [b for b, _ in out], [label for _, label in out]


def fit(pages: list[str], epochs: int = 12, rate: float = 0.01, batch: int = 32) -> Labeller:
    """Train on pages that mark their article, as they are and twice in other wrappers, by Adam."""
    draw, model = random.Random(4), Labeller()
    lessons = []
    for page in pages:
        found = blocks(page)
        labels = marked(found)
        if labels:
            for one, y in ((found, labels), rewrapped(found, labels, draw), rewrapped(found, labels, draw)):
                lessons.append((features(one), np.array(y, np.float32)))
    first = {name: np.zeros_like(w) for name, w in model.weights.items()}
    second = {name: np.zeros_like(w) for name, w in model.weights.items()}
    step = 0
    for _ in range(epochs if lessons else 0):
        draw.shuffle(lessons)
        for a in range(0, len(lessons), batch):
            part = lessons[a : a + batch]
            x, mask = stack([x for x, _ in part])
            y = stack([y[:, None] for _, y in part])[0][..., 0]
            step += 1
            for name, g in model.gradients(x, mask, y).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - rate * move).astype(np.float32)
    return model


def train(pages: DataFrame, most: int = 400) -> Labeller:
    """Fit on at most ``most`` pages that mark their article, chosen by a hash of the id."""
    marking = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    order = [F.xxhash64("page_id"), "page_id"]
    # Ids are chosen before any page is fetched, so that tasks don't send pages that others outdo.
    chosen = marking.select("page_id").orderBy(*order).limit(most)
    rows = pages.join(F.broadcast(chosen), "page_id", "left_semi").orderBy(*order).select("html").collect()
    return fit([row["html"] for row in rows])


def main_text(pages: DataFrame, model: Labeller) -> Column:
    """The column of main texts for ``pages.html``: article blocks joined by line breaks.

    Null and empty pages, and pages without an article, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(StringType())
    def run(column: pd.Series) -> pd.Series:
        texts: list[str] = []
        for a in range(0, len(column), 500):
            found = [blocks(page or "") for page in column.iloc[a : a + 500]]
            scores = shared.value.predict([features(page) for page in found])
            texts += ("\n".join(b.text for b, p in zip(page, score) if p >= 0.5) for page, score in zip(found, scores))
        return pd.Series(texts, dtype=object)

    return run(F.col("html"))
