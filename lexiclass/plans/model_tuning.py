"""Jobs around a model in use: choose its smoothing and size, refresh what it predicted, route documents by trust.

Classes are those behind the labels as written, see :mod:`lexiclass.operators.classes`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import clean_table_text
from lexiclass.operators import classes as K
from lexiclass.operators import corpus as C
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.operators import tuning as U
from lexiclass.plans.lines import test_records, train_records
from lexiclass.plans.model_updates import feedback_corpus
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import load_model, save_model
from lexiclass.sources.tables import read_table
from lexiclass.streaming.state import first_arrivals


def _class_model(spark: SparkSession, corpus: DataFrame, path: str) -> tuple[T.Model, str]:
    version = save_model(spark, path, K.fit_classes(corpus))
    return load_model(spark, path, version), version


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, text)`` of each message id's first arrival."""
    return first_arrivals(read_table(spark, base_dir, "doc_stream")).select("doc_id", clean_table_text("text").alias("text"))


def tune_model(spark: SparkSession, corpus: DataFrame, out_path: str,
               smoothings: Sequence[float] = U.SMOOTHINGS) -> DataFrame:
    """Compare smoothings on unseen documents and save the model with the best one.

    Writes :func:`~lexiclass.operators.tuning.smoothing_accuracy` under ``<out_path>/settings``
    and the model, fit over all of ``corpus``, under ``<out_path>/model``.  Without
    documents to compare on, the model gets a smoothing of 1.  Returns the comparison.
    """
    commit_log.commit(spark, f"{out_path}/settings", {"settings": U.smoothing_accuracy(corpus, smoothings)})
    settings = commit_log.read_snapshot(spark, f"{out_path}/settings", "settings")
    best = settings.where("is_best").first()
    save_model(spark, f"{out_path}/model", T.model_from_counts(
        T.class_doc_counts(corpus), T.class_word_doc_counts(corpus), best["smoothing"] if best else 1.0))
    return settings


def tune_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the classifier is right on unseen training documents with each smoothing."""
    return tune_model(spark, K.common_rows(train_records(spark, base_dir)), work_dir(spark, "smoothing"))


def save_smaller_models(spark: SparkSession, model: T.Model, test: DataFrame, truth: DataFrame, out_path: str,
                        sizes: Sequence[int] = U.VOCABULARY_SIZES) -> DataFrame:
    """Save models of the most informative words only, and measure how accurate each stays.

    Writes every word's information and rank under ``<out_path>/words`` and each model under
    ``<out_path>/top-<size>``.  Texts scored with such a model must keep its words only.
    """
    commit_log.commit(spark, f"{out_path}/words", {"words": U.ranked_words(U.word_information(model))})
    ranks = commit_log.read_snapshot(spark, f"{out_path}/words", "words")
    for size in sizes:
        kept = model.word_counts.join(ranks.where(F.col("rank") <= size).select("word"), "word", "left_semi")
        save_model(spark, f"{out_path}/top-{size}", T.Model(model.classes, kept))
    return U.vocabulary_accuracy(test, truth, model, ranks, sizes)


def shrink_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy over the test lines with the 100 to 100,000 most informative words."""
    out, test = work_dir(spark, "small-models"), test_records(spark, base_dir)
    model, _ = _class_model(spark, train_records(spark, base_dir), f"{out}/full")
    truth = C.true_labels(K.with_classes(test)).where(F.col("label") != "")
    return save_smaller_models(spark, model, test, truth, out)


def refresh_predictions(spark: SparkSession, docs: DataFrame, model: T.Model, version: str, store: str) -> DataFrame:
    """Replace the predictions stored at ``store`` by those of ``model`` for all ``docs``.

    Rows are ``(doc_id, predicted, score, previous, version)``; ``previous`` is what the
    model before predicted.  They are replaced as a whole, and a rerun with the same
    ``version`` after a stop gives the same rows.  Returns the stored rows.
    """
    found = docs.select("doc_id").join(S.predict(docs, model), "doc_id", "left")
    based_on = commit_log.latest_attempt(spark, store)
    if based_on is None:
        found = found.withColumn("previous", F.lit(None).cast("string"))
    else:
        old = commit_log.read_snapshot(spark, store, "predictions", based_on)
        before = F.when(F.col("version") == version, F.col("previous")).otherwise(F.col("predicted"))
        found = found.join(old.select("doc_id", before.alias("previous")), "doc_id", "left")
    attempt = commit_log.commit(spark, store, {"predictions": found.withColumn("version", F.lit(version))}, based_on=based_on)
    return commit_log.read_snapshot(spark, store, "predictions", attempt)


def refresh_stored_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed documents whose predicted class changes once the model has learnt from human feedback."""
    out, docs = work_dir(spark, "refreshed"), _messages(spark, base_dir)
    corpus = train_records(spark, base_dir).select("label", "text")
    extra = feedback_corpus(read_table(spark, base_dir, "doc_stream"), read_table(spark, base_dir, "label_feedback"))
    for rows in (corpus, corpus.unionByName(extra.select("label", "text"))):
        model, version = _class_model(spark, rows.withColumn("doc_id", F.lit(None)), f"{out}/model")
        stored = refresh_predictions(spark, docs, model, version, f"{out}/predictions")
    changed = stored.where(~F.col("previous").eqNullSafe(F.col("predicted"))).select(
        "doc_id", F.col("previous").alias("old_predicted"), "predicted", "score")
    attempt = commit_log.commit(spark, f"{out}/changed", {"changed": changed})
    return commit_log.read_snapshot(spark, f"{out}/changed", "changed", attempt)


def route_documents(spark: SparkSession, docs: DataFrame, model: T.Model, thresholds: DataFrame, out_path: str) -> DataFrame:
    """``(doc_id, predicted, margin, accepted)``: which documents can be filed by their predicted class alone.

    A document is accepted if its margin reaches the threshold of its class, see
    :func:`~lexiclass.operators.tuning.trust_thresholds`.  Writes the parts ``accepted`` and
    ``review``; a document without a prediction, margin or threshold goes to review.
    """
    margins = S.prediction_margins(S.best_line_scores(S.scoring_lines(docs), model, 2))
    reached = F.round("margin", U.DECIMALS) >= F.col("threshold")
    routed = docs.select("doc_id").join(margins, "doc_id", "left").join(thresholds, "predicted", "left").select(
        "doc_id", "predicted", "margin", F.coalesce(reached, F.lit(False)).alias("accepted"))
    # Written first, so that the documents are scored once for both parts.
    commit_log.commit(spark, f"{out_path}/scored", {"rows": routed})
    routed = commit_log.read_snapshot(spark, f"{out_path}/scored", "rows")
    attempt = commit_log.commit(spark, out_path, {"accepted": routed.where("accepted"), "review": routed.where("NOT accepted")})
    accepted, review = (commit_log.read_snapshot(spark, out_path, part, attempt) for part in ("accepted", "review"))
    return accepted.unionByName(review)


def route_confident_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed documents to file by their predicted class, and those that a person must see."""
    out, test = work_dir(spark, "routed"), test_records(spark, base_dir)
    model, _ = _class_model(spark, train_records(spark, base_dir), f"{out}/model")
    margins = S.prediction_margins(S.best_line_scores(S.scoring_lines(test), model, 2))
    truth = C.true_labels(K.with_classes(test)).where(F.col("label") != "")
    commit_log.commit(spark, f"{out}/thresholds", {"thresholds": U.trust_thresholds(margins.join(truth, "doc_id"))})
    thresholds = commit_log.read_snapshot(spark, f"{out}/thresholds", "thresholds")
    return route_documents(spark, _messages(spark, base_dir), model, thresholds, f"{out}/documents")
