"""Classifiers over the ``documents`` table (and its ``labels`` side table).

Each job builds a corpus from table columns, holds part of it out by a rule
on ``doc_id``, trains on the rest and predicts the held-out documents.  Ids
keep their bigint type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators.corpus import corpus_from_table, require_labels
from lexiclass.operators.evaluation import accuracy_row, confusion_counts
from lexiclass.operators.scoring import predict
from lexiclass.operators.training import fit
from lexiclass.plans.files import classify_files, export_corpus_lines
from lexiclass.session import work_dir
from lexiclass.sources.tables import read_table


def held_out_split(corpus: DataFrame, modulus: int) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: rows with ``doc_id % modulus <> 0`` train, the rest test."""
    held = F.col("doc_id") % modulus == 0
    return corpus.where(~held), corpus.where(held)


def classify_held_out(corpus: DataFrame, modulus: int) -> DataFrame:
    """``(doc_id, predicted, score)`` for held-out rows of a labelled corpus."""
    train, test = held_out_split(corpus, modulus)
    return predict(test, fit(require_labels(train)))


def documents_corpus(spark: SparkSession, base_dir: str, label_col: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents")
    return corpus_from_table(docs, "doc_id", label_col, "text")


def classify_documents_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of held-out documents (``doc_id % 5 = 0``)."""
    return classify_held_out(documents_corpus(spark, base_dir, "lang"), 5)


def classify_documents_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the source of held-out documents (``doc_id % 7 = 0``)."""
    return classify_held_out(documents_corpus(spark, base_dir, "source"), 7)


def _lang_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    preds = classify_documents_by_lang(spark, base_dir)
    langs = read_table(spark, base_dir, "documents").select("doc_id", "lang")
    return preds.join(langs, "doc_id", "left")


def evaluate_documents_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the language classifier on held-out documents, one row."""
    return accuracy_row(_lang_rows(spark, base_dir), label="lang")


def confusion_documents_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out documents per true and predicted language."""
    return confusion_counts(_lang_rows(spark, base_dir), label="lang")


def _classify_labelled(spark: SparkSession, base_dir: str, label_col: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", label_col)
    corpus = corpus_from_table(docs.join(labels, "doc_id"), "doc_id", label_col, "text")
    preds = classify_held_out(corpus, 5)
    _, test = held_out_split(corpus, 5)
    return preds.join(test.select("doc_id", "label"), "doc_id").select(
        "doc_id", "label", "predicted", "score"
    )


def classify_documents_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the two-class quality label of held-out documents."""
    return _classify_labelled(spark, base_dir, "quality")


def classify_documents_toxic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the two-class toxicity label of held-out documents."""
    return _classify_labelled(spark, base_dir, "toxic")


def documents_lines_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export documents as line files, read them back and classify them.

    Rows go to training files for ``doc_id % 5 <> 0`` and to test files
    otherwise, as ``doc_id:lang,text``; the files then run through
    :func:`lexiclass.plans.files.classify_files`.  Ids come back as strings.
    """
    folder = work_dir(spark, "documents-lines")
    docs = read_table(spark, base_dir, "documents")
    corpus = corpus_from_table(docs, "doc_id", "lang", "text").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(""))
    )
    export_corpus_lines(corpus, f"{folder}/train", f"{folder}/test", 5)
    return classify_files(spark, f"{folder}/train", f"{folder}/test", f"{folder}/out")
