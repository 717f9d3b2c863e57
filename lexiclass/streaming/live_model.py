"""The live model: a stored version plus the count changes that came after it.

A stream writes the changes that human feedback brings to class and word counts as
one committed batch after another.  Whoever reads the live model adds them to the
stored version, which gets slower with every batch.  :func:`compact` folds them into
a new stored version, which also records the last batch it holds.  Counts are
additive, so the live model stays the same before, during and after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators.training import Model, merge_counts, model_from_counts
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import folded_changes, load_model, save_model

CLASS_CHANGES = "label string, n_docs bigint, batch_id bigint"
WORD_CHANGES = "label string, word string, doc_freq bigint, batch_id bigint"


def changes(spark: SparkSession, path: str, after: int = -1, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Class and word count changes of the batches above ``after``, up to ``upto``."""
    chosen = F.col("batch_id") > after
    if upto is not None:
        chosen &= F.col("batch_id") <= upto
    return (commit_log.read_log(spark, path, "classes", CLASS_CHANGES).where(chosen),
            commit_log.read_log(spark, path, "words", WORD_CHANGES).where(chosen))


def changed_model(base: Model | None, *deltas: tuple[DataFrame, DataFrame]) -> Model:
    """``base`` with count changes added; classes and words that fall to 0 disappear."""
    parts = [(base.classes, base.word_counts)] if base else []
    classes, words = merge_counts(*map(list, zip(*parts, *deltas)))
    return model_from_counts(classes.where(F.col("n_docs") > 0), words.where(F.col("doc_freq") > 0), base.smoothing if base else 1.0)


def live_model(spark: SparkSession, model_path: str, changes_path: str, upto: int | None = None) -> Model:
    """The stored model plus the changes it doesn't hold yet, up to batch ``upto``."""
    version, position = commit_log.latest_attempt(spark, model_path), commit_log.log_position(spark, changes_path)
    base = load_model(spark, model_path, version)
    if position is None:
        return base
    after = folded_changes(spark, model_path, version).get(position[0], -1)
    last = position[1] if upto is None else min(upto, position[1])
    return changed_model(base, changes(spark, changes_path, after, last)) if last > after else base


def compact(spark: SparkSession, model_path: str, changes_path: str) -> Model:
    """Fold all changes committed so far into a new stored version, and return it.

    Changes that arrive meanwhile stay for the next time.  A run that stops half-way
    leaves the old version in place, and one without new changes writes nothing.  If
    another writer has replaced the model meanwhile, this fails and can be repeated.
    """
    version, position = commit_log.latest_attempt(spark, model_path), commit_log.log_position(spark, changes_path)
    folded = folded_changes(spark, model_path, version)
    if position is None or folded.get(position[0], -1) >= position[1]:
        return load_model(spark, model_path, version)
    model = live_model(spark, model_path, changes_path, upto=position[1])
    batches = commit_log.read_snapshot(spark, model_path, "batches", version)
    saved = save_model(spark, model_path, model, batches, based_on=version, folded=folded | {position[0]: position[1]})
    return load_model(spark, model_path, saved)
