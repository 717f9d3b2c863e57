"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet one sentence is enough to make a
document toxic.  Each sentence gets a probability from a linear model over
hashed words and word beginnings; a document's probability is the noisy-or of
what its sentences add to a plain one, ``1 - prod(1 - p)``, so plain sentences
count for nothing however many there are.  Training pushes the document's error
back through the noisy-or, so the blame settles on the sentences that explain
it, and the fitted model can point at them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from lexiclass.llm.common import labelled_sample
from lexiclass.llm.encoders import release

SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
BITS = 20
# Lengths of the word beginnings that are features beside the whole word.
PREFIXES = (4, 5, 6)
CACHED_WORDS = 250_000


def word_features(word: str) -> list[int]:
    """Hashed feature numbers of one lower-case word."""
    parts = [word, *(f"{n}^{word[:n]}" for n in PREFIXES if len(word) >= n)]
    return [crc32(part.encode("utf-8", "replace")) >> (32 - BITS) for part in parts]


def evidence(sums: np.ndarray, bias: float) -> np.ndarray:
    """``-log(1 - p)`` of sentences by their sums of weights, above that of a sentence without any."""
    return np.logaddexp(0, np.maximum(sums, 0) + bias) - np.logaddexp(0, bias)


class SentenceModel:
    """Linear sentence scores; ``weights`` has one entry per hashed feature."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self._words = weights, bias, {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_words": {}}

    def word(self, word: str) -> float:
        score = self._words.get(word)
        if score is None:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            score = self._words[word] = float(self.weights[word_features(word)].sum())
        return score

    def sentences(self, text: str) -> np.ndarray:
        """The probability of each sentence that holds a word, in text order; 0 without evidence."""
        found = (WORD.findall(part) for part in SENTENCE.split(text.lower()))
        sums = np.array([sum(map(self.word, words)) for words in found if words])
        return -np.expm1(-evidence(sums, self.bias))

    def document(self, text: str) -> tuple[float, int]:
        """Noisy-or over the sentences, and the position of the worst one (-1 without words)."""
        p = self.sentences(text)
        if not len(p):
            return 0.0, -1
        return float(abs(np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum()))), int(p.argmax())


def fit(
    texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.2, batch: int = 64, support: int = 4,
    decay: float = 1e-3, excess: float = 4.0,
) -> SentenceModel:
    """Fit sentence weights from document labels by AdaGrad on the noisy-or likelihood.

    A feature counts only if ``support`` toxic documents or more share it, and that is
    ``excess`` standard deviations above what its frequency in all documents suggests;
    others would explain single documents or chance.
    """
    known: dict[str, list[int]] = {}
    docs = []
    for text in texts:
        features, sizes = [], []
        for part in SENTENCE.split(text.lower()):
            row: set[int] = set()
            for word in WORD.findall(part):
                if word not in known:
                    known[word] = word_features(word)
                row.update(known[word])
            if row:
                features.extend(row)
                sizes.append(len(row))
        docs.append((np.array(features, np.int64), np.array(sizes, np.int64)))
    y = np.array(labels, float)
    shared = np.zeros((2, 1 << BITS))
    for label, (features, _) in zip(labels, docs):
        shared[int(label), np.unique(features)] += 1
    toxic = max(1, sum(labels))
    expected = shared.sum(axis=0) * toxic / max(1, len(labels))
    free = (shared[1] >= support) & (shared[1] - expected >= excess * np.sqrt(expected))
    usable = np.array([i for i, (_, sizes) in enumerate(docs) if len(sizes)], np.int64)
    weights, seen, bias = np.zeros(1 << BITS), np.full(1 << BITS, 1e-2), 0.0
    # Plain sentences start so low that a whole document of them stays below one in twenty.
    bias = float(np.log(0.05 / max(1.0, np.mean([len(sizes) for _, sizes in docs] or [1]))))
    # In training, a document without evidence is as likely toxic as any other.
    unexplained = toxic / max(1, len(labels))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for chosen in np.array_split(order.permutation(usable), max(1, len(usable) // batch)):
            if not len(chosen):
                continue
            features = np.concatenate([docs[i][0] for i in chosen])
            sizes = np.concatenate([docs[i][1] for i in chosen])
            sentences = np.array([len(docs[i][1]) for i in chosen])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            firsts = np.concatenate([[0], np.cumsum(sentences)[:-1]])
            z = np.add.reduceat(weights[features], starts)
            p = np.where(z >= 0, 1 / (1 + np.exp(-np.clip(z + bias, -30, 30))), 0)
            whole = 1 - (1 - unexplained) * np.exp(-np.add.reduceat(evidence(z, bias), firsts))
            # d loss / d z: p for a clean document, -p (1 - P) / P for a toxic one.
            blame = np.where(y[chosen] > 0, -(1 - whole) / whole, 1.0)
            step = p * np.repeat(blame, sentences)
            kept = free[features]
            touched, where = np.unique(features[kept], return_inverse=True)
            gradient = np.bincount(where, np.repeat(step, sizes)[kept], len(touched)) + decay * weights[touched]
            seen[touched] += gradient**2
            weights[touched] -= rate * gradient / np.sqrt(seen[touched])
            background = np.where(z >= 0, 1 / (1 + np.exp(-bias)), 0)
            bias -= 0.002 * float(np.clip(((p - background) * np.repeat(blame, sentences)).sum(), -5, 5))
    return SentenceModel(weights.astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most: int = 2500) -> SentenceModel:
    """Fit on at most ``most`` labelled documents per class outside the held-out fold.

    Without any labelled document the model scores everything near zero.
    """
    rows = labelled_sample(docs, labels, "toxic", folds, held_out, most).orderBy("doc_id").toPandas()
    return fit([text or "" for text in rows["text"]], rows["label"].tolist())


def scorer(spark: SparkSession, model: SentenceModel) -> Callable[[str], Column]:
    """A column function from a text column to a struct of ``score`` and ``worst``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(StructType([StructField("score", DoubleType()), StructField("worst", IntegerType())]))
    def run(text: pd.Series) -> pd.DataFrame:
        release()
        return pd.DataFrame([shared.value.document(value or "") for value in text], columns=["score", "worst"])

    return run


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and the worst sentence.

    ``worst`` is the position of the most toxic sentence among those that hold
    words, -1 for a null, empty or wordless text, which scores 0.
    """
    return docs.select("doc_id", scorer(docs.sparkSession, model)("text").alias("found")).select("doc_id", "found.*")


def without_toxic(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """``docs`` with all columns, without the documents that score ``least`` or more."""
    scores = scorer(docs.sparkSession, model)
    marked = docs.withColumn("toxicity_found", scores("text"))
    return marked.where(F.col("toxicity_found.score") < least).drop("toxicity_found")


def offending_sentences(text: str, model: SentenceModel, least: float = 0.5) -> list[tuple[str, float]]:
    """The sentences of ``text`` with a probability of ``least`` or more, with that probability."""
    parts = [part.strip() for part in SENTENCE.split(text) if WORD.search(part.lower())]
    return [(part, float(p)) for part, p in zip(parts, model.sentences(text)) if p >= least]
