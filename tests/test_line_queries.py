"""Line-table queries against their expected-result SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from lexiclass.plans import lines as Q
from lexiclass.plans import lines_sql as SQL
from tests.oracle import compare

CASES = [
    ("class_doc_counts", SQL.CLASS_DOC_COUNTS_SQL),
    ("class_word_doc_counts", SQL.CLASS_WORD_DOC_COUNTS_SQL),
    ("class_priors", SQL.CLASS_PRIORS_SQL),
    ("word_likelihoods", SQL.WORD_LIKELIHOODS_SQL),
    ("unseen_likelihoods", SQL.UNSEEN_LIKELIHOODS_SQL),
    ("likelihood_table", SQL.LIKELIHOOD_TABLE_SQL),
    ("fit", SQL.FIT_SQL),
    ("training_terms", SQL.TRAINING_TERMS_SQL),
    ("doc_labels", SQL.DOC_LABELS_SQL),
    ("scoring_tokens", SQL.SCORING_TOKENS_SQL),
    ("class_scores", SQL.CLASS_SCORES_SQL),
    ("predict", SQL.PREDICT_SQL),
    ("accuracy", SQL.ACCURACY_SQL),
    ("correct_predictions", SQL.CORRECT_PREDICTIONS_SQL),
    ("confusion_matrix", SQL.CONFUSION_MATRIX_SQL),
    ("vocabulary_doc_freq", SQL.VOCABULARY_DOC_FREQ_SQL),
    ("class_vocabulary_sizes", SQL.CLASS_VOCABULARY_SIZES_SQL),
    ("top_words_per_class", SQL.TOP_WORDS_PER_CLASS_SQL),
    ("doc_term_frequencies", SQL.DOC_TERM_FREQUENCIES_SQL),
    ("document_token_counts", SQL.DOCUMENT_TOKEN_COUNTS_SQL),
    ("repeated_test_ids", SQL.REPEATED_TEST_IDS_SQL),
    ("train_test_id_overlap", SQL.TRAIN_TEST_ID_OVERLAP_SQL),
    ("unseen_test_labels", SQL.UNSEEN_TEST_LABELS_SQL),
    ("corpus_class_profile", SQL.CORPUS_CLASS_PROFILE_SQL),
    ("line_format_report", SQL.LINE_FORMAT_REPORT_SQL),
    ("oov_token_rates", SQL.OOV_TOKEN_RATES_SQL),
    ("posterior_probabilities", SQL.POSTERIOR_PROBABILITIES_SQL),
    ("macro_metrics", SQL.MACRO_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    base = os.path.join(data_root, folder)
    compare(getattr(Q, name)(spark, base), base, sql)


def test_strict_parse_fails_on_dirty_lines(spark, data_root):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        Q.parse_records(spark, os.path.join(data_root, "sf0.01")).collect()
