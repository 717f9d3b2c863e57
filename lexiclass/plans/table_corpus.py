"""Jobs over the labelled corpus kept as a revision log (``labelled_docs``).

Training and scoring use each document's current revision, with a NULL
text as '' and CR and LF as spaces; labels compare exactly, so 'Sport' and
'sport' are different classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import evaluation as E
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.operators.corpus import corpus_from_table
from lexiclass.operators.held_out import suspect_labels, walk_forward
from lexiclass.operators.revisions import REVISION_COLUMNS, current_state, merge_revisions, revision_history
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.tables import read_table


def upsert_revisions(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of revisions into the current-state table at ``table_path``.

    The first batch creates the table.  Each merge commits a new snapshot,
    so readers see the table before or after a batch, never in between.
    """
    if commit_log.has_commits(spark, table_path):
        merged = merge_revisions(commit_log.read_snapshot(spark, table_path, "current"), batch)
    else:
        merged = current_state(batch.select(*REVISION_COLUMNS))
    attempt = commit_log.commit(spark, table_path, {"current": merged})
    return commit_log.read_snapshot(spark, table_path, "current", attempt)


def upsert_labelled_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current state of every document of the ``labelled_docs`` log."""
    log = read_table(spark, base_dir, "labelled_docs")
    return upsert_revisions(spark, work_dir(spark, "labelled-docs-current"), log)


def _current_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_state(read_table(spark, base_dir, "labelled_docs").select(*REVISION_COLUMNS))
    return corpus_from_table(current, "doc_id", "label", "text")


def unlabelled_predictions(corpus: DataFrame) -> DataFrame:
    """Train on labelled rows of a corpus and predict its unlabelled rows."""
    model = T.fit(corpus.where(F.col("label").isNotNull()))
    return S.predict(corpus.where(F.col("label").isNull()), model)


def classify_unlabelled_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for documents whose current revision has no label."""
    preds = unlabelled_predictions(_current_corpus(spark, base_dir))
    out = work_dir(spark, "unlabelled-predictions")
    attempt = commit_log.commit(spark, out, {"predictions": preds})
    return commit_log.read_snapshot(spark, out, "predictions", attempt)


def label_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return revision_history(read_table(spark, base_dir, "labelled_docs"))


def evaluate_table_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold out documents whose id ends in '0' or '5'; accuracy on them."""
    corpus = _current_corpus(spark, base_dir).where(F.col("label").isNotNull())
    held = F.substring(F.col("doc_id"), -1, 1).isin("0", "5")
    train, test = corpus.where(~held), corpus.where(held)
    preds = S.predict(test, T.fit(train))
    rows = preds.join(test.select("doc_id", "label"), "doc_id")
    return E.accuracy_row(rows)


def suspect_corpus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled documents that a model of all other documents puts into another class."""
    suspects = suspect_labels(_current_corpus(spark, base_dir).where(F.col("label").isNotNull()))
    out = work_dir(spark, "suspect-labels")
    attempt = commit_log.commit(spark, out, {"suspects": suspects})
    return commit_log.read_snapshot(spark, out, "suspects", attempt)


def walk_forward_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how well a model of the days before would have labelled the new documents."""
    return walk_forward(read_table(spark, base_dir, "labelled_docs"))
