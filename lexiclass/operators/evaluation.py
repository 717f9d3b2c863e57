"""Evaluation of predictions against true labels.

``predictions`` are ``(doc_id, predicted, score)`` rows, one per id, and
``labels`` are ``(doc_id, label)`` rows, one per id (see
:func:`lexiclass.operators.corpus.true_labels`).  Labels compare exactly:
case, surrounding spaces and Unicode form all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, label, predicted, score)``; a prediction without a label is an error."""
    guard = F.when(F.col("label").isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("prediction without a true label: "), F.col("doc_id").cast("string")))
    )
    return (
        predictions.join(labels, "doc_id", "left")
        .where(guard)
        .select("doc_id", "label", "predicted", "score")
    )


def accuracy_row(rows: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row ``(n_correct, n_total, accuracy)``; accuracy is NULL with no rows.

    A NULL label never matches.
    """
    correct = F.coalesce(F.col(label) == F.col(predicted), F.lit(False))
    return rows.agg(
        F.count_if(correct).cast("bigint").alias("n_correct"),
        F.count(F.lit(1)).alias("n_total"),
    ).select(
        "n_correct", "n_total",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_total")).alias("accuracy"),
    )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of predicted ids whose class equals the true label, as one row."""
    return accuracy_row(labelled_predictions(predictions, labels))


def correct_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id)`` of the correctly classified ids (a semi join)."""
    return predictions.join(
        labels,
        (predictions["doc_id"] == labels["doc_id"]) & (predictions["predicted"] == labels["label"]),
        "left_semi",
    ).select("doc_id")


def confusion_counts(rows: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``(label, predicted, n_docs)`` for every pair that occurs."""
    return rows.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n_docs"))


def per_class_metrics(rows: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class seen as a label or a prediction.

    Each row of ``rows`` counts once towards its true class and once towards
    its predicted class; both are stacked and summed in one aggregation.
    """
    hit = (F.col("label") == F.col("predicted")).cast("bigint")
    stacked = rows.select(
        F.explode(F.array(
            F.struct(F.col("label").alias("cls"), hit.alias("tp"), F.lit(1).cast("bigint").alias("t"),
                     F.lit(0).cast("bigint").alias("p")),
            F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("bigint").alias("tp"),
                     F.lit(0).cast("bigint").alias("t"), F.lit(1).cast("bigint").alias("p")),
        )).alias("e")
    ).select("e.*")
    counts = stacked.groupBy("cls").agg(
        F.sum("tp").alias("tp"), F.sum("t").alias("n_true"), F.sum("p").alias("n_pred")
    )
    return counts.select(
        F.col("cls").alias("label"), "tp", "n_true", "n_pred",
        F.try_divide(F.col("tp").cast("double"), F.col("n_pred")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_true")).alias("recall"),
        F.try_divide(2.0 * F.col("tp"), F.col("n_true") + F.col("n_pred")).alias("f1"),
    )


def macro_metrics(class_metrics: DataFrame) -> DataFrame:
    """One row: macro precision, recall and F1, with overall accuracy.

    Every prediction is counted once in ``n_true``, and in ``tp`` if it is right, so the
    accuracy follows from the classes and needs no second look at the predictions.
    """
    return class_metrics.agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        F.try_divide(F.coalesce(F.sum("tp"), F.lit(0)).cast("double"), F.sum("n_true")).alias("accuracy"),
    )
