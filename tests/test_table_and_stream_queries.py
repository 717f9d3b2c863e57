"""Revision-log, feedback and streaming queries against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from lexiclass.plans import lines as L
from lexiclass.plans import lines_sql as LS
from lexiclass.plans import model_updates as M
from lexiclass.plans import streams as ST
from lexiclass.plans import table_corpus as TC
from lexiclass.plans import table_corpus_sql as SQL
from tests.oracle import compare

BATCH_CASES = [
    ("upsert_labelled_docs", TC.upsert_labelled_docs, SQL.UPSERT_LABELLED_DOCS_SQL),
    ("label_revision_history", TC.label_revision_history, SQL.LABEL_REVISION_HISTORY_SQL),
    ("classify_unlabelled_docs", TC.classify_unlabelled_docs, SQL.CLASSIFY_UNLABELLED_DOCS_SQL),
    ("evaluate_table_corpus", TC.evaluate_table_corpus, SQL.EVALUATE_TABLE_CORPUS_SQL),
    ("feedback_label_conflicts", M.feedback_label_conflicts, SQL.FEEDBACK_LABEL_CONFLICTS_SQL),
    ("retrain_with_feedback", M.retrain_with_feedback, SQL.RETRAIN_WITH_FEEDBACK_SQL),
    ("compare_retrained_model", M.compare_retrained_model, SQL.COMPARE_RETRAINED_MODEL_SQL),
    ("explain_predictions", L.explain_predictions, LS.EXPLAIN_PREDICTIONS_SQL),
    ("incremental_model_update", M.incremental_model_update, LS.INCREMENTAL_MODEL_UPDATE_SQL),
    ("token_likelihoods", L.token_likelihoods, LS.TOKEN_LIKELIHOODS_SQL),
    ("top_three_classes", L.top_three_classes, LS.TOP_THREE_CLASSES_SQL),
    ("prediction_margin", L.prediction_margin, LS.PREDICTION_MARGIN_SQL),
    ("misclassified_docs", L.misclassified_docs, LS.MISCLASSIFIED_DOCS_SQL),
    ("per_class_metrics", L.per_class_metrics, LS.PER_CLASS_METRICS_SQL),
    ("accuracy_by_length", L.accuracy_by_length, LS.ACCURACY_BY_LENGTH_SQL),
]

STREAM_CASES = [
    ("stream_dedup_docs", ST.stream_dedup_docs, SQL.STREAM_DEDUP_DOCS_SQL),
    ("stream_late_arrivals", ST.stream_late_arrivals, SQL.STREAM_LATE_ARRIVALS_SQL),
    ("stream_latest_feedback_label", ST.stream_latest_feedback_label, SQL.STREAM_LATEST_FEEDBACK_LABEL_SQL),
    ("stream_model_counts", ST.stream_model_counts, SQL.STREAM_MODEL_COUNTS_SQL),
    ("stream_classify_docs", ST.stream_classify_docs, SQL.STREAM_CLASSIFY_DOCS_SQL),
    ("stream_hourly_class_volume", ST.stream_hourly_class_volume, SQL.STREAM_HOURLY_CLASS_VOLUME_SQL),
    ("stream_hourly_class_volume_watermarked", ST.stream_hourly_class_volume_watermarked,
     SQL.STREAM_HOURLY_CLASS_VOLUME_WATERMARKED_SQL),
    ("stream_channel_class_mix", ST.stream_channel_class_mix, SQL.STREAM_CHANNEL_CLASS_MIX_SQL),
    ("class_prior_drift", ST.class_prior_drift, SQL.CLASS_PRIOR_DRIFT_SQL),
    ("model_compaction", ST.model_compaction, SQL.MODEL_COMPACTION_SQL),
    ("stream_feedback_accuracy_daily", ST.stream_feedback_accuracy_daily, SQL.STREAM_FEEDBACK_ACCURACY_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", BATCH_CASES, ids=[c[0] for c in BATCH_CASES])
def test_batch_query_matches_sql(spark, data_root, folder, name, query, sql):
    base = os.path.join(data_root, folder)
    compare(query(spark, base), base, sql)


@pytest.mark.parametrize("name,query,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_query_matches_sql(spark, data_root, name, query, sql):
    base = os.path.join(data_root, "odd")
    compare(query(spark, base), base, sql)


def test_hourly_distinct_ids_within_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    from tests.oracle import duckdb_frame

    exact = {r.window_start.tz_convert("UTC").tz_localize(None): (r.n_rows, r.n_ids_est)
             for r in duckdb_frame(base, SQL.APPROX_STREAM_DISTINCT_DOCS_HOURLY_SQL).itertuples()}
    got = ST.approx_stream_distinct_docs_hourly(spark, base).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        n_rows, n_ids = exact[r.window_start]
        assert r.n_rows == n_rows
        if n_ids <= 100:
            assert r.n_ids_est == n_ids
        else:
            assert abs(r.n_ids_est - n_ids) <= 0.05 * n_ids
