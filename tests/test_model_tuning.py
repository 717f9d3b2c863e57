"""Tuning, shrinking and trusting a model, against plain versions; documents are made up for the test."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from lexiclass.operators import line_scores
from lexiclass.operators import scoring as S
from lexiclass.operators.tuning import best_without_own, smoothing_accuracy, trust_thresholds
from lexiclass.plans import model_tuning as M
from lexiclass.plans import model_tuning_sql as Q
from lexiclass.session import work_dir
from lexiclass.sources.model_store import load_model
from tests.oracle import compare

CORPUS = "doc_id string, label string, text string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["refresh_stored_predictions", "route_confident_docs", "shrink_model"])
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    compare(getattr(M, name)(spark, base), base, getattr(Q, f"{name.upper()}_SQL"))


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(5)
    vocabulary = {"food": "soup bread salt", "sport": "ball goal team", "tech": "chip code ball"}
    rows = []
    for i in range(45):
        label = draw.choice(list(vocabulary))
        for _ in range(draw.choice([1, 1, 1, 3])):
            text = " ".join(draw.choice((vocabulary[draw.choice([label, label, "food"])] + " the a  x\ty").split(" "))
                            for _ in range(draw.randint(0, 7)))
            rows.append((draw.choice([f"d{i}"] * 9 + [None]), draw.choice([label] * 5 + ["food"]), text))
    return [*rows, rows[0], ("only", "single", "the only one"), ("spaces", "food", "  ")]


def test_smoothings_equal_one_model_per_document(spark, documents):
    settings = (0.01, 0.5, 1.0, 3.0)
    right = dict.fromkeys(settings, 0)
    ids = {doc for doc, _, _ in documents if doc}
    for doc in ids:
        others = [row for row in documents if row[0] != doc]
        own = [row for row in documents if row[0] == doc]
        for s in settings:
            found = max(best_class(others, text, s) for _, _, text in own)
            right[s] += found[1] == max(label for _, label, _ in own)
    rows = smoothing_accuracy(spark.createDataFrame(documents, CORPUS), settings).collect()
    assert {row.smoothing: (row.n_total, row.n_correct) for row in rows} == {s: (len(ids), n) for s, n in right.items()}
    best = max(settings, key=lambda s: (right[s], s))
    assert [row.smoothing for row in rows if row.is_best] == [best]


def best_class(rows, text, s):
    """Rounded score and class of a text under a model of ``rows``."""
    tokens = [] if text and not text.strip(" ") else text.rstrip(" ").split(" ")
    found = []
    for label in {row[1] for row in rows}:
        sets = [set(re.findall("[^ \t\n\r\f]+", row[2])) for row in rows if row[1] == label]
        score = math.log(len(sets) / len(rows)) + sum(
            math.log((sum(token in words for words in sets) + s) / (len(sets) + 2 * s)) for token in tokens)
        found.append((round(score, 6), label))
    return max(found)


def test_tuned_model_keeps_its_smoothing(spark, documents):
    out, corpus = work_dir(spark, "tuned"), spark.createDataFrame(documents, CORPUS)
    M.tune_model(spark, corpus, out, [0.25])
    model = load_model(spark, f"{out}/model")
    asked = {"q1": "soup ball ball", "q2": "", "q3": "unknown goal the"}
    found = S.predict(spark.createDataFrame([(k, "", v) for k, v in asked.items()], CORPUS), model).collect()
    assert {row.doc_id: (round(row.score, 6), row.predicted) for row in found} == {
        k: best_class(documents, v, 0.25) for k, v in asked.items()}


def test_one_document_alone_gives_no_settings(spark):
    assert smoothing_accuracy(spark.createDataFrame([("a", "x", "word")], CORPUS)).count() == 0


def test_thresholds_equal_plain_search(spark):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), round(draw.random() * 3, draw.choice([1, 4])), draw.choice("abbb")) for _ in range(400)]
    rows += [("c", 1.0, "a"), ("c", None, "c"), ("b", 3.5, "b")]
    expected = {}
    for name in "abc":
        known = [(margin, label == name) for predicted, margin, label in rows if predicted == name and margin is not None]
        enough = [m for m, _ in known if sum(hit for n, hit in known if n >= m) / sum(n >= m for n, _ in known) >= 0.78]
        if enough:
            expected[name] = min(enough)
    found = trust_thresholds(spark.createDataFrame(rows, "predicted string, margin double, label string"), 0.78)
    assert {row.predicted: row.threshold for row in found.collect()} == expected and expected


@pytest.mark.parametrize("shared", [0, 6])
def test_smoothings_are_compared_with_one_row_per_line(spark, documents, monkeypatch, shared):
    corpus = spark.createDataFrame(documents, CORPUS)
    expected = sorted(map(tuple, smoothing_accuracy(corpus, [0.1, 1.0]).collect()))
    monkeypatch.setattr(line_scores, "SHARED", shared)
    assert sorted(map(tuple, smoothing_accuracy(corpus, [0.1, 1.0]).collect())) == expected
    assert best_without_own(corpus, [0.1]).count() == len({(doc, text) for doc, _, text in documents if doc})
