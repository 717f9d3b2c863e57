"""Queries over the raw line tables ``train_lines`` and ``test_lines``.

Training uses every well-formed training line (lines without an id still
train); scoring uses the well-formed test lines that carry an id.  Each
function takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import line_doc_id, line_label, line_text, malformed_reason
from lexiclass.operators import classes
from lexiclass.operators import corpus as C
from lexiclass.operators import evaluation as E
from lexiclass.operators import profiling as P
from lexiclass.operators import scoring as S
from lexiclass.operators import sketches as K
from lexiclass.operators import training as T
from lexiclass.sources.tables import test_lines, train_lines


def train_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.well_formed(train_lines(spark, base_dir), require_id=False)


def test_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.well_formed(test_lines(spark, base_dir), require_id=True)


def trained_model(spark: SparkSession, base_dir: str) -> T.Model:
    return T.fit(train_records(spark, base_dir))


# Parsing and tokens ---------------------------------------------------------

def parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict parse of every training line; raises on the first malformed one."""
    return C.parse_records(train_lines(spark, base_dir))


def doc_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.doc_labels(test_records(spark, base_dir))


def training_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.training_terms(train_records(spark, base_dir))


def scoring_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.scoring_token_rows(test_records(spark, base_dir))


# Training -----------------------------------------------------------------------

def class_doc_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.class_doc_counts(train_records(spark, base_dir))


def class_word_doc_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.class_word_doc_counts(train_records(spark, base_dir))


def class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.class_priors(class_doc_counts(spark, base_dir))


def word_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    records = train_records(spark, base_dir)
    return T.word_likelihoods(T.class_word_doc_counts(records), T.class_doc_counts(records))


def unseen_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.unseen_likelihoods(class_doc_counts(spark, base_dir))


def likelihood_table(spark: SparkSession, base_dir: str) -> DataFrame:
    records = train_records(spark, base_dir)
    counts = T.class_doc_counts(records)
    return T.likelihood_table(
        T.word_likelihoods(T.class_word_doc_counts(records), counts), T.unseen_likelihoods(counts)
    )


def fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class table of the model trained on the training lines."""
    return trained_model(spark, base_dir).classes


# Scoring ----------------------------------------------------------------------

def token_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.token_likelihoods(test_records(spark, base_dir), trained_model(spark, base_dir))


def class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.class_scores(test_records(spark, base_dir), trained_model(spark, base_dir))


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.predict(test_records(spark, base_dir), trained_model(spark, base_dir))


def _line_scores(spark: SparkSession, base_dir: str, most: int) -> DataFrame:
    """The best classes of every test line."""
    lines = S.scoring_lines(test_records(spark, base_dir))
    return S.best_line_scores(lines, trained_model(spark, base_dir), most)


def top_three_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.top_classes(_line_scores(spark, base_dir, 3), 3)


def prediction_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.prediction_margins(_line_scores(spark, base_dir, 2))


def posterior_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.posterior_probabilities(test_records(spark, base_dir), trained_model(spark, base_dir))


# Evaluation -------------------------------------------------------------------

def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, label, predicted, score)`` for every test id."""
    records = test_records(spark, base_dir)
    preds = S.predict(records, trained_model(spark, base_dir))
    return E.labelled_predictions(preds, C.true_labels(records))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    records = test_records(spark, base_dir)
    preds = S.predict(records, trained_model(spark, base_dir))
    return E.accuracy(preds, C.true_labels(records))


def correct_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    records = test_records(spark, base_dir)
    preds = S.predict(records, trained_model(spark, base_dir))
    return E.correct_predictions(preds, C.true_labels(records))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.confusion_counts(classified(spark, base_dir))


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.per_class_metrics(classified(spark, base_dir))


def macro_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.macro_metrics(per_class_metrics(spark, base_dir))


def misclassified_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong predictions with the best score the true class reached."""
    records = test_records(spark, base_dir)
    model = trained_model(spark, base_dir)
    labels = C.true_labels(records)
    lines = S.scoring_lines(records).join(labels.withColumnRenamed("label", "also"), "doc_id")
    scores = S.best_line_scores(lines, model, 1)
    rows = E.labelled_predictions(S.best_per_id(scores), labels)
    true_scores = S.class_best_scores(scores).withColumnRenamed("score", "true_score")
    return (
        rows.where(F.col("label") != F.col("predicted"))
        .join(true_scores, ["doc_id", "label"], "left")
        .select("doc_id", "label", "predicted", "score", "true_score")
    )


LENGTH_BANDS = [(10, "0-9"), (100, "10-99"), (1000, "100-999")]


def accuracy_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per band of the id's largest line token count."""
    records = test_records(spark, base_dir)
    lengths = P.line_lengths(S.scoring_lines(records))
    band = F.lit("1000+")
    for upper, name in reversed(LENGTH_BANDS):
        band = F.when(F.col("n_tokens") < upper, F.lit(name)).otherwise(band)
    rows = classified(spark, base_dir).join(lengths, "doc_id").withColumn("band", band)
    hit = F.count_if(F.col("label") == F.col("predicted")).cast("bigint")
    return rows.groupBy("band").agg(F.count(F.lit(1)).alias("n_total"), hit.alias("n_correct")).select(
        "band", "n_total", "n_correct",
        (F.col("n_correct") / F.col("n_total")).alias("accuracy"),
    )


def sampled_accuracy(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                     seed: int = 17) -> DataFrame:
    """Accuracy estimated on a pseudo-random tenth of the test ids.

    An id is kept when a seeded 64-bit hash of it falls below the fraction,
    so every line of a kept id is kept, ids are drawn independently, and the
    sample is pruned before any scoring work is done.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30))
    records = test_records(spark, base_dir).where(bucket < F.lit(int(fraction * (1 << 30))))
    preds = S.predict(records, trained_model(spark, base_dir))
    acc = E.accuracy(preds, C.true_labels(records))
    return acc.select(
        F.col("n_total").alias("n_sampled"), "n_correct", F.col("accuracy").alias("accuracy_est")
    )


# Profiles ---------------------------------------------------------------------

def vocabulary_doc_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.vocabulary_doc_freq(class_word_doc_counts(spark, base_dir))


def class_vocabulary_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    records = train_records(spark, base_dir)
    return P.class_vocabulary_sizes(records, T.class_word_doc_counts(records))


def top_words_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_words_per_class(trained_model(spark, base_dir).words, 10)


def distinctive_words_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    model = trained_model(spark, base_dir)
    return P.distinctive_words_per_class(model.words, model.classes, 10)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.document_token_counts(S.scoring_lines(test_records(spark, base_dir)))


def doc_term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.doc_term_frequencies(S.scoring_lines(test_records(spark, base_dir)))


def oov_token_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    vocabulary = class_word_doc_counts(spark, base_dir).select("word").distinct()
    return P.oov_token_rates(S.scoring_lines(test_records(spark, base_dir)), vocabulary)


def repeated_test_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.repeated_ids(test_records(spark, base_dir))


def train_test_id_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.id_overlap(train_records(spark, base_dir), test_records(spark, base_dir))


def corpus_class_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = train_lines(spark, base_dir)
    usable = lines.where(malformed_reason("value", require_id=False).isNull()).select(
        F.col("value").alias("line"),
        line_doc_id("value").alias("doc_id"),
        line_label("value").alias("label"),
        line_text("value").alias("text"),
    )
    return P.corpus_class_profile(usable)


def unseen_test_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    classes = class_doc_counts(spark, base_dir)
    return P.unseen_labels(test_records(spark, base_dir), classes)


# Quarantine -------------------------------------------------------------------

def line_quarantine(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(origin, line, reason)`` of unusable training and test lines."""
    return C.quarantined(train, "train", require_id=False).unionByName(
        C.quarantined(test, "test", require_id=True)
    )


def line_format_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and distinct lines per origin and reason (``'ok'`` if usable)."""
    rows = C.with_reason(train_lines(spark, base_dir), require_id=False).withColumn(
        "origin", F.lit("train")
    ).unionByName(
        C.with_reason(test_lines(spark, base_dir), require_id=True).withColumn("origin", F.lit("test"))
    )
    return rows.groupBy("origin", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(P.digest("line")).alias("n_distinct"),
    )


# Sketches -----------------------------------------------------------------------

def approx_class_vocabulary_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_class_vocabulary_sizes(train_records(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_top_words(train_records(spark, base_dir), 10)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_score_quantiles(predict(spark, base_dir))


def sketched_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.sketched_word_counts(train_records(spark, base_dir))


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that spoke most for each prediction, with labels merged into classes."""
    return S.explanations(test_records(spark, base_dir), classes.fit_classes(train_records(spark, base_dir)))
