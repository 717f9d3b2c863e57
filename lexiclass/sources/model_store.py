"""Saved models: a class table and a word table, replaced together.

Layout under the model folder (see :mod:`lexiclass.sources.commit_log`):
``classes/attempt=...`` holds ``(label, n_docs, prior, unseen_prob)``,
``words/attempt=...`` holds ``(label, word, doc_freq, prob)`` and
``batches/attempt=...`` the names of the labelled batches merged into the
model so far.  ``folded/attempt=...`` tells up to which batch the count changes
of a stream are part of the model.  A new version becomes visible only once all
parts are written, so a reader never sees half a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators.training import Model, merge_counts, model_from_counts
from lexiclass.sources import commit_log

CLASS_COLUMNS = ["label", "n_docs", "prior", "unseen_prob"]
WORD_COLUMNS = ["label", "word", "doc_freq", "prob"]
BATCH_SCHEMA = "batch string"
FOLDED_SCHEMA = "log string, batch_id bigint"


def save_model(spark: SparkSession, root: str, model: Model, batches: DataFrame | None = None,
               based_on: str | None = None, folded: dict[str, int] | None = None) -> str:
    """Write ``model`` as the new current version; returns its attempt id.

    A model derived from a stored version names that version in ``based_on``.
    """
    if batches is None:
        batches = spark.createDataFrame([], BATCH_SCHEMA)
    return commit_log.commit(spark, root, {
        "words": model.words.select(*WORD_COLUMNS),
        "classes": model.classes.select(*CLASS_COLUMNS),
        "batches": batches.select("batch"),
        "folded": spark.createDataFrame(list((folded or {}).items()), FOLDED_SCHEMA),
    }, based_on=based_on)


def load_model(spark: SparkSession, root: str, attempt: str | None = None) -> Model:
    """The current (or the given) version of the saved model."""
    attempt = attempt or commit_log.latest_attempt(spark, root)
    return Model(
        commit_log.read_snapshot(spark, root, "classes", attempt).select(*CLASS_COLUMNS),
        commit_log.read_snapshot(spark, root, "words", attempt).select("label", "word", "doc_freq"),
    )


def folded_changes(spark: SparkSession, root: str, attempt: str) -> dict[str, int]:
    """Per change log, the last batch whose changes a version holds."""
    if not commit_log.has_part(spark, root, "folded", attempt):
        return {}
    return dict(commit_log.read_snapshot(spark, root, "folded", attempt).select("log", "batch_id").collect())


def merge_batch(spark: SparkSession, root: str, batch_name: str, class_counts: DataFrame,
                word_counts: DataFrame) -> Model:
    """Add a batch's counts to the stored model and save the result.

    The batch name is recorded with the model; merging a batch that is
    already recorded leaves the model as it is, so a batch never counts
    twice.  If another writer changes the model meanwhile, the merge fails and can
    be repeated.  Returns the current model after the merge.
    """
    attempt = commit_log.latest_attempt(spark, root)
    stored = load_model(spark, root, attempt)
    batches = commit_log.read_snapshot(spark, root, "batches", attempt)
    if batches.where(F.col("batch") == batch_name).limit(1).count() > 0:
        return stored
    classes, words = merge_counts([stored.classes, class_counts], [stored.word_counts, word_counts])
    merged = model_from_counts(classes, words, stored.smoothing)
    known = batches.unionByName(spark.createDataFrame([(batch_name,)], BATCH_SCHEMA))
    new_attempt = save_model(spark, root, merged, known, based_on=attempt, folded=folded_changes(spark, root, attempt))
    return load_model(spark, root, new_attempt)
