"""Text quality by a generalised additive model with pairwise interactions.

Every document is described by a few statistics of its characters, words and
lines.  Boosting visits the features in turn, fits a shallow tree to the
current residual of one feature at a time and adds it to that feature's lookup
table; afterwards the strongest feature pairs get small two-way tables.  A
score is then a sum of table entries, one per feature and pair, and each table
can be read and plotted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexiclass.llm.common import labelled_sample, slices, text_bytes

FEATURES = (
    "log_words", "word_length", "upper", "digits", "spaces", "lines", "stops", "commas", "marks", "bars", "symbols",
    "non_ascii", "distinct_words", "distinct_lines", "words_with_marks", "long_words",
)
UPPER = np.zeros(256)
UPPER[65:91] = 1
SYMBOLS = np.zeros(256)
SYMBOLS[[ord(c) for c in "#$%&*@^~_=+<>{}[]\\/"]] = 1
MARKS = b"!?#$%&*@^~|"


def describe(text: bytes) -> tuple[float, ...]:
    """The statistics in :data:`FEATURES` of one UTF-8 text; zeros for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(count[65:91].sum() + count[97:123].sum()))
    lines = text.split(b"\n")
    marked = sum(map(text.count, (b"! ", b"% ", b"$ ", b"# ", b"& ", b"* ", b"| ")))
    return (
        float(np.log1p(n)), size / n, float(count @ UPPER) / letters, float(count[48:58].sum()) / size, count[32] / size,
        len(lines) / n, count[46] / n, count[44] / n, (count[33] + count[63]) / n, count[124] / n,
        float(count @ SYMBOLS) / size, float(count[128:].sum()) / size, len(set(words)) / n, len(set(lines)) / len(lines),
        marked / n, sum(map((12).__lt__, map(len, words))) / n,
    )


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two feature numbers to a two-way table."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], "right")]
        bins = {j: np.searchsorted(self.coarse[j], x[:, j], "right") for pair in self.pairs for j in pair}
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Leaf values per bin of a tree grown by the best split of its worst leaf."""
    g, h = np.concatenate([[0], gradient.cumsum()]), np.concatenate([[0], weight.cumsum()])

    def best(a: int, b: int) -> tuple[float, int]:
        if b - a < 2:
            return 0.0, a
        cut = np.arange(a + 1, b)
        gain = (
            (g[cut] - g[a]) ** 2 / (h[cut] - h[a] + smooth)
            + (g[b] - g[cut]) ** 2 / (h[b] - h[cut] + smooth)
            - (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)
        )
        at = int(gain.argmax())
        return float(gain[at]), int(cut[at])

    parts = [(*best(0, len(gradient)), 0, len(gradient))]
    while len(parts) < leaves:
        gain, cut, a, b = max(parts)
        if gain <= 1e-9:
            break
        parts.remove((gain, cut, a, b))
        parts += [(*best(a, cut), a, cut), (*best(cut, b), cut, b)]
    value = np.zeros(len(gradient))
    for _, _, a, b in parts:
        value[a:b] = (g[b] - g[a]) / (h[b] - h[a] + smooth)
    return value


def _pair_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    """The best tree of one split along the rows and one along the columns in each half.

    All row splits are tried with what their halves gain, as the rows alone show
    nothing of an interaction once the features' own tables have been learnt.
    """
    best, most = np.zeros_like(g), 0.0
    for cut in range(len(g)):
        tree = np.zeros_like(g)
        for part in (slice(0, cut), slice(cut, None)):
            tree[part] = _tree(g[part].sum(0), h[part].sum(0), 2, smooth)
        gain = float((g * tree - (h * tree**2) / 2).sum())
        if gain > most:
            best, most = tree, gain
    return best


def fit(
    x: np.ndarray, y: np.ndarray, bins: int = 48, coarse_bins: int = 8, rounds: int = 60, rate: float = 0.15,
    leaves: int = 3, top_pairs: int = 6, smooth: float = 4.0,
) -> AdditiveModel:
    """Cyclic boosting of one lookup table per feature, then of the best pairs."""
    width = x.shape[1]
    cuts = lambda n: [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(width)]
    edges, coarse = cuts(bins), cuts(coarse_bins)
    rate_of_one = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], coarse, {}, float(np.log(rate_of_one / (1 - rate_of_one))))
    if not len(x) or y.min() == y.max():
        return model
    binned = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)]
    total = np.full(len(x), model.bias)
    residual = lambda: (lambda p: (y - p, p * (1 - p)))(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    for _ in range(rounds):
        for j, b in enumerate(binned):
            g, h = residual()
            n = len(model.tables[j])
            step = rate * _tree(np.bincount(b, g, n), np.bincount(b, h, n), leaves, smooth)
            model.tables[j] += step
            total += step[b]
    rough = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(coarse)]

    def table(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = residual()
        n = len(coarse[b]) + 1
        size = (len(coarse[a]) + 1) * n
        at = rough[a] * n + rough[b]
        return np.bincount(at, g, size).reshape(-1, n), np.bincount(at, h, size).reshape(-1, n)

    gain = {pair: float((g**2 / (h + smooth)).sum()) for pair in combinations(range(width), 2) for g, h in [table(*pair)]}
    chosen = sorted(gain, key=gain.get, reverse=True)[:top_pairs]
    model.pairs = {(a, b): np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in chosen}
    for _ in range(rounds // 3):
        for (a, b), values in model.pairs.items():
            g, h = table(a, b)
            step = rate * _pair_tree(g, h, smooth)
            values += step
            total += step[rough[a], rough[b]]
    return model


def train(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most: int = 5000) -> AdditiveModel:
    """Fit on at most ``most`` labelled documents per class outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", folds, held_out, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = [list(describe(text)) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(run, f"doc_id {kind}, label int, x array<double>").orderBy("doc_id").toPandas()
    x = np.array([list(r) for r in rows["x"]], float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability of good quality.

    A null text is scored like an empty one: all its statistics are zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            x = np.array([describe(text) for text in text_bytes(batch.column(1))]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.probability(x))], ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
