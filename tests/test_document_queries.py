"""Classifiers over the documents table against their expected-result SQL."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lexiclass.plans import documents as D
from lexiclass.plans import documents_sql as SQL
from tests.oracle import compare

CASES = [
    ("classify_documents_by_lang", D.classify_documents_by_lang, SQL.CLASSIFY_DOCUMENTS_BY_LANG_SQL),
    ("evaluate_documents_by_lang", D.evaluate_documents_by_lang, SQL.EVALUATE_DOCUMENTS_BY_LANG_SQL),
    ("confusion_documents_by_lang", D.confusion_documents_by_lang, SQL.CONFUSION_DOCUMENTS_BY_LANG_SQL),
    ("classify_documents_by_source", D.classify_documents_by_source, SQL.CLASSIFY_DOCUMENTS_BY_SOURCE_SQL),
    ("classify_documents_quality", D.classify_documents_quality, SQL.CLASSIFY_DOCUMENTS_QUALITY_SQL),
    ("classify_documents_toxic", D.classify_documents_toxic, SQL.CLASSIFY_DOCUMENTS_TOXIC_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, name, query, sql):
    base = os.path.join(data_root, "sf0.01")
    compare(query(spark, base), base, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_null_training_label_is_an_error(spark, data_root, name, query, sql):
    # The odd tables hold documents whose label column is NULL in the training split.
    with pytest.raises((PySparkException, Py4JJavaError), match="training row without a label"):
        query(spark, os.path.join(data_root, "odd")).collect()


def test_language_classifier_figures(spark, data_root):
    row = D.evaluate_documents_by_lang(spark, os.path.join(data_root, "sf0.01")).first()
    assert (row.n_correct, row.n_total) == (188, 200)
