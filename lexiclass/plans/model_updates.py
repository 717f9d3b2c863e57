"""Growing and checking a model: merged batches, human feedback, cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import clean_table_text, training_words
from lexiclass.operators import classes as K
from lexiclass.operators import corpus as C
from lexiclass.operators import evaluation as E
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.operators.line_scores import score_lines
from lexiclass.plans.lines import test_records, train_records
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import load_model, merge_batch, save_model
from lexiclass.sources.tables import read_table, test_lines
from lexiclass.streaming.state import first_arrivals


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """``(doc_id, label, given_at, n_labels, n_annotators)`` per labelled id.

    NULL labels are ignored; the current label is the one given last, ties
    to the greatest label.
    """
    latest = F.max_by(F.struct("label", "given_at"), F.struct("given_at", "label"))
    return (
        feedback.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_labels"),
             F.count_distinct("annotator").alias("n_annotators"))
        .select("doc_id", F.col("l.label").alias("label"), F.col("l.given_at").alias("given_at"),
                "n_labels", "n_annotators")
    )


def feedback_corpus(messages: DataFrame, feedback: DataFrame) -> DataFrame:
    """``(doc_id, label, text)``: one training row per message id with a human label.

    Deliveries of an id may differ in text; the first arrival counts.
    Feedback for ids that never arrived is ignored.
    """
    labels = latest_feedback(feedback).select("doc_id", "label")
    texts = first_arrivals(messages.join(labels.select("doc_id"), "doc_id", "left_semi")).select("doc_id", "text")
    return texts.join(labels, "doc_id").select("doc_id", "label", clean_table_text("text").alias("text"))


def retrain_with_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class table of the line-trained model extended with feedback-labelled messages.

    The line model is saved first; the feedback documents' counts are then
    merged into the stored class and word tables and saved as a new version.
    """
    store = work_dir(spark, "feedback-model")
    save_model(spark, store, T.fit(train_records(spark, base_dir)))
    extra = feedback_corpus(read_table(spark, base_dir, "doc_stream"),
                            read_table(spark, base_dir, "label_feedback"))
    model = merge_batch(spark, store, "label_feedback", T.class_doc_counts(extra), T.class_word_doc_counts(extra))
    return model.classes


def compare_models(test: DataFrame, old: T.Model, new: T.Model) -> DataFrame:
    """``(label, n_total, n_correct_old, n_correct_new, n_fixed, n_broken)`` per known class of ``test``."""
    truth = C.true_labels(K.with_classes(test)).where(F.col("label") != "")
    rows = truth
    for name, model in (("old", old), ("new", new)):
        rows = rows.join(S.predict(test, model).select("doc_id", F.col("predicted").alias(name)), "doc_id", "left")
    was, now = (F.coalesce(F.col(name) == F.col("label"), F.lit(False)) for name in ("old", "new"))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(was).alias("n_correct_old"), F.count_if(now).alias("n_correct_new"),
        F.count_if(~was & now).alias("n_fixed"), F.count_if(was & ~now).alias("n_broken"))


def compare_retrained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test ids that the line model and one retrained with human feedback get right, class by class."""
    corpus, store = train_records(spark, base_dir).select("label", "text"), work_dir(spark, "class-model")
    version = save_model(spark, store, K.fit_classes(corpus.withColumn("doc_id", F.lit(None))))
    extra = feedback_corpus(read_table(spark, base_dir, "doc_stream"), read_table(spark, base_dir, "label_feedback"))
    retrained = K.fit_classes(corpus.unionByName(extra.select("label", "text")).withColumn("doc_id", F.lit(None)))
    out = work_dir(spark, "model-comparison")
    rows = compare_models(test_records(spark, base_dir), load_model(spark, store, version), retrained)
    attempt = commit_log.commit(spark, out, {"classes": rows})
    return commit_log.read_snapshot(spark, out, "classes", attempt)


def incremental_model_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word table after merging the labelled test lines into the stored line model."""
    store = work_dir(spark, "incremental-model")
    save_model(spark, store, T.fit(train_records(spark, base_dir)))
    batch = C.well_formed(test_lines(spark, base_dir), require_id=False).where(F.col("label") != "")
    model = merge_batch(spark, store, "test_lines", T.class_doc_counts(batch), T.class_word_doc_counts(batch))
    return model.words


N_FOLDS = 5


def fold_of(doc_id: str = "doc_id", n_folds: int = N_FOLDS) -> F.Column:
    """Deterministic fold of an id from a 64-bit hash; all lines of an id share it."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(n_folds)).cast("int")


def cross_validate(records: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """``(fold, n_total, n_correct, accuracy)``: train on the other folds, test on one.

    All fold models come from one pass: counts are taken per fold, and the
    model that holds fold ``f`` out is the total minus fold ``f``'s counts.
    A word's row carries the counts of all folds, and each line takes
    those of its own.
    """
    rows = records.where(F.col("doc_id").isNotNull()).withColumn("fold", fold_of("doc_id", n_folds))

    def others(keys: list[str], frame: DataFrame) -> DataFrame:
        """Per key, an array with the rows outside each fold."""
        return frame.groupBy(*keys).agg(F.array(*[F.count_if(F.col("fold") != f) for f in range(n_folds)]).alias("n"))

    spark, path = records.sparkSession, work_dir(records.sparkSession, "classes")
    # Written first, as the numbers are used several times.
    by_label = others(["label"], rows)
    by_label.join(S.numbered_classes(by_label), "label").write.parquet(path)
    numbers = spark.read.parquet(path)
    held = numbers.select("class", F.posexplode("n").alias("model", "n_docs"))
    totals = held.groupBy("model").agg(F.sum("n_docs").alias("total"))
    classes = held.where(F.col("n_docs") > 0).join(totals, "model").select(
        "model", "class", F.log(F.col("n_docs") / F.col("total")).alias("log_prior"),
        F.log(F.col("n_docs") + 2).alias("log_denom"))
    terms = rows.select("fold", "label", F.explode(training_words("text")).alias("word"))
    words = others(["label", "word"], terms).join(F.broadcast(numbers.select("label", "class")), "label").select(
        "word", "class", F.col("n").cast("array<int>").alias("counts"))
    lines = S.scoring_lines(rows).withColumn("model", fold_of("doc_id", n_folds))
    scores = score_lines(lines, classes, words, ["doc_id"], most=1)
    preds = S.best_per_id(scores, "class").join(F.broadcast(numbers), F.col("predicted") == F.col("class")).select(
        "doc_id", F.col("label").alias("predicted"), fold_of("doc_id", n_folds).alias("fold"))
    truth = C.true_labels(rows)
    hit = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    return preds.join(truth, "doc_id", "left").groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(hit).cast("bigint").alias("n_correct")
    ).select("fold", "n_total", "n_correct", (F.col("n_correct") / F.col("n_total")).alias("accuracy"))


def cross_validate_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-fold cross-validation over the training lines with an id."""
    rows = cross_validate(train_records(spark, base_dir))
    out = work_dir(spark, "cross-validation")
    attempt = commit_log.commit(spark, out, {"folds": rows})
    return commit_log.read_snapshot(spark, out, "folds", attempt)


def feedback_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message ids whose non-NULL human labels disagree."""
    feedback = read_table(spark, base_dir, "label_feedback").where(F.col("label").isNotNull())
    return (
        feedback.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_labels"), F.array_sort(F.collect_set("label")).alias("labels"))
        .where(F.size("labels") >= 2)
    )


__all__ = [
    "compare_models",
    "compare_retrained_model",
    "cross_validate",
    "cross_validate_accuracy",
    "feedback_corpus",
    "feedback_label_conflicts",
    "incremental_model_update",
    "latest_feedback",
    "retrain_with_feedback",
    "test_records",
]
