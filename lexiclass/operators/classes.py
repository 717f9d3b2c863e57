"""Classes behind hand-written labels.

People write one class in several ways, such as ``Sport`` and ``' sport '``, and now
and then give a label nobody else uses.  A label's class is the label in lower case
without leading and trailing spaces.  Empty classes and stray ones, with few documents
for the size of the corpus, are set aside, as a stray class would win most documents:
unseen words cost less in a small class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.operators import training as T

# A class with fewer than one in so many documents is stray.
ONE_IN = 1000
EMPTY, STRAY = "empty", "stray"


def class_of(label: str | Column) -> Column:
    return F.lower(F.trim(F.col(label) if isinstance(label, str) else label))


def with_classes(corpus: DataFrame) -> DataFrame:
    """The corpus with each label replaced by its class."""
    return corpus.withColumn("label", class_of("label"))


def common_classes(class_counts: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """The ``(label, n_docs)`` rows of classes that are neither empty nor stray."""
    named = class_counts.where(F.col("label") != "").select("label", "n_docs")
    total = named.select(F.sum("n_docs")).scalar()
    return named.where(F.col("n_docs") * one_in >= total)


def label_classes(corpus: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``(label, class, n_docs, set_aside)``: each label as written, its class, and why that was set aside."""
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("class", class_of("label"))
    kept = common_classes(counts.groupBy(F.col("class").alias("label")).agg(F.sum("n_docs").alias("n_docs")), one_in)
    reason = F.when(F.col("class") == "", EMPTY).when(F.col("kept").isNull(), STRAY)
    return counts.join(kept.select(F.col("label").alias("class"), F.lit(True).alias("kept")), "class", "left").select(
        "label", "class", "n_docs", reason.alias("set_aside"))


def common_rows(corpus: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """The corpus with classes for labels, without the rows of classes set aside."""
    rows = with_classes(corpus).where(F.col("label") != "")
    return rows.join(common_classes(T.class_doc_counts(rows), one_in).select("label"), "label", "left_semi")


def fit_classes(corpus: DataFrame, one_in: int = ONE_IN) -> T.Model:
    """Train on classes instead of labels, without the classes set aside.

    Counts are kept per class, so setting one aside drops its counts and never joins the corpus.
    """
    rows = with_classes(corpus).where(F.col("label") != "")
    kept = common_classes(T.class_doc_counts(rows), one_in)
    return T.model_from_counts(kept, T.class_word_doc_counts(rows).join(kept.select("label"), "label", "left_semi"))
