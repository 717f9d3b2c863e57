"""Batch jobs over folders of line files, with outputs written as tables.

Each job takes input folders and an output folder.  Malformed lines are
quarantined with their reason instead of stopping the job; outputs are
committed tables (see :mod:`lexiclass.sources.commit_log`), so a rerun after
a stop leaves exactly one complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import classes as K
from lexiclass.operators import corpus as C
from lexiclass.operators import evaluation as E
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.sources import commit_log
from lexiclass.sources.lines import format_lines, read_lines, write_lines
from lexiclass.sources.model_store import load_model, merge_batch, save_model


def quarantine_lines(spark: SparkSession, train_path: str, test_path: str, out_path: str) -> DataFrame:
    """Split both line folders into parsed records and a quarantine.

    Writes ``corpus`` ``(origin, doc_id, label, text)`` and ``quarantine``
    ``(origin, line, reason)``; returns the quarantine.
    """
    train_records, train_q = C.split_lines(read_lines(spark, train_path), "train", require_id=False)
    test_records, test_q = C.split_lines(read_lines(spark, test_path), "test", require_id=True)
    corpus = train_records.withColumn("origin", F.lit("train")).unionByName(
        test_records.withColumn("origin", F.lit("test"))
    ).select("origin", *C.CORPUS_COLUMNS)
    attempt = commit_log.commit(spark, out_path, {
        "corpus": corpus,
        "quarantine": train_q.unionByName(test_q),
    })
    return commit_log.read_snapshot(spark, out_path, "quarantine", attempt)


def _classified(spark: SparkSession, train_path: str, test_path: str) -> tuple[DataFrame, DataFrame]:
    train, train_q = C.split_lines(read_lines(spark, train_path), "train", require_id=False)
    test, test_q = C.split_lines(read_lines(spark, test_path), "test", require_id=True)
    preds = S.predict(test, T.fit(train))
    return E.labelled_predictions(preds, C.true_labels(test)), train_q.unionByName(test_q)


def classify_files(spark: SparkSession, train_path: str, test_path: str, out_path: str) -> DataFrame:
    """Train on one line folder, classify every id of another.

    Writes ``predictions`` ``(doc_id, label, predicted, score)`` (the label
    is the id's greatest true label) and ``quarantine``; returns the
    predictions.
    """
    rows, quarantine = _classified(spark, train_path, test_path)
    attempt = commit_log.commit(spark, out_path, {"predictions": rows, "quarantine": quarantine})
    return commit_log.read_snapshot(spark, out_path, "predictions", attempt)


def classify_files_by_class(spark: SparkSession, train_path: str, test_path: str, out_path: str,
                            one_in: int = K.ONE_IN) -> DataFrame:
    """As :func:`classify_files`, with the spellings of a label merged into one class.

    Empty classes, and those with fewer than one in ``one_in`` training lines, are set
    aside.  Writes ``predictions`` ``(doc_id, label, predicted, score)`` with the id's
    greatest class, '' if unknown; ``label_classes``, which tells what became of each
    training label; ``accuracy`` over the ids whose class is known; ``quarantine``; and
    the model under ``<out_path>/model``.  Returns the predictions.
    """
    train, train_q = C.split_lines(read_lines(spark, train_path), "train", require_id=False)
    test, test_q = C.split_lines(read_lines(spark, test_path), "test", require_id=True)
    version = save_model(spark, f"{out_path}/model", K.fit_classes(train, one_in))
    preds = S.predict(test, load_model(spark, f"{out_path}/model", version))
    labels = C.true_labels(K.with_classes(test))
    # An id keeps its row even if no class is left to predict.
    rows = labels.join(preds, "doc_id", "left").select("doc_id", "label", "predicted", "score")
    commit_log.commit(spark, f"{out_path}/results", {"predictions": rows})
    rows = commit_log.read_snapshot(spark, f"{out_path}/results", "predictions")
    commit_log.commit(spark, f"{out_path}/reports", {
        "label_classes": K.label_classes(train, one_in),
        "accuracy": E.accuracy_row(rows.where(F.col("label") != "")),
        "quarantine": train_q.unionByName(test_q),
    })
    return rows


def evaluate_files(spark: SparkSession, train_path: str, test_path: str, out_path: str) -> DataFrame:
    """Accuracy of a model trained on one line folder over another, one row."""
    rows, quarantine = _classified(spark, train_path, test_path)
    attempt = commit_log.commit(spark, out_path, {
        "accuracy": E.accuracy_row(rows), "quarantine": quarantine,
    })
    return commit_log.read_snapshot(spark, out_path, "accuracy", attempt)


def train_model_files(spark: SparkSession, train_path: str, model_path: str) -> DataFrame:
    """Train from a line folder and save the model; returns the class table."""
    records, quarantine = C.split_lines(read_lines(spark, train_path), "train", require_id=False)
    attempt = save_model(spark, model_path, T.fit(records))
    commit_log.commit(spark, f"{model_path}/_quarantine", {"quarantine": quarantine})
    return load_model(spark, model_path, attempt).classes


def score_with_saved_model(spark: SparkSession, model_path: str, test_path: str, out_path: str) -> DataFrame:
    """Classify a line folder with a saved model, without retraining."""
    records, quarantine = C.split_lines(read_lines(spark, test_path), "test", require_id=True)
    preds = S.predict(records, load_model(spark, model_path))
    attempt = commit_log.commit(spark, out_path, {"predictions": preds, "quarantine": quarantine})
    return commit_log.read_snapshot(spark, out_path, "predictions", attempt)


def update_model_with_lines(spark: SparkSession, model_path: str, batch_path: str, batch_name: str) -> DataFrame:
    """Merge a folder of labelled lines into a saved model by adding counts.

    Lines with an empty label carry no class and are skipped; lines without
    an id still count.  A batch name already merged is not merged again.
    Returns the updated word table.
    """
    records = C.well_formed(read_lines(spark, batch_path), require_id=False).where(F.col("label") != "")
    model = merge_batch(spark, model_path, batch_name,
                        T.class_doc_counts(records), T.class_word_doc_counts(records))
    return model.words


def export_corpus_lines(corpus: DataFrame, train_path: str, test_path: str, modulus: int) -> None:
    """Write a table corpus as line files: ``doc_id % modulus <> 0`` to training."""
    held = F.col("doc_id") % modulus == 0
    write_lines(format_lines(corpus.where(~held)), train_path)
    write_lines(format_lines(corpus.where(held)), test_path)
