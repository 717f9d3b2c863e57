"""Training: class counts, class/word document frequencies and the model.

For ``N`` training lines, ``N_c`` of them with class ``c`` and ``df(c, w)``
lines of class ``c`` containing word ``w`` at least once:

* prior ``P(c) = N_c / N`` (unsmoothed);
* seen word ``p(c, w) = (df(c, w) + 1) / (N_c + 2)``;
* any other word ``p(c, w) = 1 / (N_c + 2)``.

Another smoothing ``s`` may take the place of 1: ``(df(c, w) + s) / (N_c + 2s)``.  The
class table tells it, so a saved model is used with the smoothing it was fit with.

The model stays distributed as two tables: ``classes(label, n_docs, prior,
unseen_prob)`` and the sparse ``word_counts(label, word, doc_freq)``, with
no row for pairs that never occur.  ``words`` adds their probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.functions.text import training_words


def smoothing() -> F.Column:
    """The smoothing ``s`` behind a class's fallback probability ``s / (n_docs + 2s)``, to 9 decimals."""
    return F.round(F.col("unseen_prob") * F.col("n_docs") / (1 - 2 * F.col("unseen_prob")), 9)


@dataclass(frozen=True)
class Model:
    """A trained classifier: the class table and the sparse word table."""

    classes: DataFrame  # label, n_docs, prior, unseen_prob
    word_counts: DataFrame  # label, word, doc_freq

    @property
    def words(self) -> DataFrame:
        """``(label, word, doc_freq, prob)`` with ``prob = (doc_freq + s) / (n_docs + 2s)``."""
        return self.word_counts.join(self.classes.select("label", "n_docs", smoothing().alias("s")), "label").select(
            "label", "word", "doc_freq", ((F.col("doc_freq") + F.col("s")) / (F.col("n_docs") + 2 * F.col("s"))).alias("prob"))

    @property
    def smoothing(self) -> F.Column:
        """The model's smoothing as a value for other queries; 1 without classes."""
        return F.coalesce(self.classes.select(F.max(smoothing())).scalar(), F.lit(1.0))


def training_terms(corpus: DataFrame) -> DataFrame:
    """``(doc_id, label, word)``: each distinct word of each line once.

    De-duplicating inside the row before ``explode`` keeps repeated words
    from ever reaching the shuffle.
    """
    return corpus.select("doc_id", "label", F.explode(training_words("text")).alias("word"))


def class_doc_counts(corpus: DataFrame) -> DataFrame:
    """``(label, n_docs)``: line occurrences per class, copies included."""
    return corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))


def class_word_doc_counts(corpus: DataFrame) -> DataFrame:
    """``(label, word, doc_freq)`` for every class and word that occur together.

    Partial aggregation before the shuffle collapses a frequent word to one
    row per map task and class.
    """
    return (
        training_terms(corpus)
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def class_priors(class_counts: DataFrame) -> DataFrame:
    """``(label, prior)`` with ``prior = n_docs / sum(n_docs)``.

    The total is a scalar subquery, computed once and folded into the
    projection.
    """
    total = class_counts.select(F.sum("n_docs")).scalar()
    return class_counts.select("label", (F.col("n_docs") / total).alias("prior"))


def word_likelihoods(word_counts: DataFrame, class_counts: DataFrame) -> DataFrame:
    """``(label, word, prob)`` with ``prob = (doc_freq + 1) / (n_docs + 2)``."""
    return (
        word_counts.join(class_counts.select("label", "n_docs"), "label")
        .select("label", "word",
                ((F.col("doc_freq") + 1) / (F.col("n_docs") + 2)).alias("prob"))
    )


def unseen_likelihoods(class_counts: DataFrame) -> DataFrame:
    """``(label, prob)``: the fallback ``1 / (n_docs + 2)`` of each class."""
    return class_counts.select("label", (F.lit(1.0) / (F.col("n_docs") + 2)).alias("prob"))


def likelihood_table(word_probs: DataFrame, unseen_probs: DataFrame) -> DataFrame:
    """All seen pairs plus one fallback row per class, marked by a NULL word."""
    fallback = unseen_probs.select("label", F.lit(None).cast("string").alias("word"), "prob")
    return word_probs.select("label", "word", "prob").unionByName(fallback)


def model_from_counts(class_counts: DataFrame, word_counts: DataFrame, smoothing: float | F.Column = 1.0) -> Model:
    """The model from ``(label, n_docs)`` and ``(label, word, doc_freq)``."""
    total = class_counts.select(F.sum("n_docs")).scalar()
    s = F.lit(smoothing)
    classes = class_counts.select(
        "label",
        "n_docs",
        (F.col("n_docs") / total).alias("prior"),
        (s / (F.col("n_docs") + 2 * s)).alias("unseen_prob"),
    )
    return Model(classes, word_counts.select("label", "word", "doc_freq"))


def fit(corpus: DataFrame) -> Model:
    """Train on a corpus ``(doc_id, label, text)``; any number of classes."""
    return model_from_counts(class_doc_counts(corpus), class_word_doc_counts(corpus))


def merge_counts(class_counts: list[DataFrame], word_counts: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Add several count tables together, key by key.

    Counts are additive, so a model of the union of two corpora is the model
    of the summed counts.
    """
    classes = class_counts[0].select("label", "n_docs")
    for extra in class_counts[1:]:
        classes = classes.unionByName(extra.select("label", "n_docs"))
    words = word_counts[0].select("label", "word", "doc_freq")
    for extra in word_counts[1:]:
        words = words.unionByName(extra.select("label", "word", "doc_freq"))
    return (
        classes.groupBy("label").agg(F.sum("n_docs").alias("n_docs")),
        words.groupBy("label", "word").agg(F.sum("doc_freq").alias("doc_freq")),
    )
