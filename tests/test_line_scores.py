"""Scores of lines with shared and joined word counts; all rows are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from lexiclass.operators import line_scores
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.plans import lines as L
from lexiclass.plans.model_updates import cross_validate

CORPUS = "doc_id string, label string, text string"
TRAIN = [("1", "food", "soup bread soup"), ("2", "food", "bread salt the"), ("3", "sport", "ball the goal"),
         ("4", "tech", "chip the ball"), ("5", "stray", "the"), ("6", "other", "the")]
TEST = [("a", "food", "soup the  the"), ("b", "tech", "unknown words only"), ("b", "tech", "chip chip"), ("c", "none", ""), ("d", "sport", "  ")]


def plain_scores(text):
    tokens = [] if text and not text.strip(" ") else text.rstrip(" ").split(" ")
    found = {}
    for label in {row[1] for row in TRAIN}:
        texts = [set(row[2].split()) for row in TRAIN if row[1] == label]
        found[label] = math.log(len(texts) / len(TRAIN)) + sum(
            math.log((sum(token in words for words in texts) + 1) / (len(texts) + 2)) for token in tokens)
    return found


@pytest.fixture(params=[0, 4, 1000])
def shared(request, monkeypatch):
    """How many word counts are sent to all tasks: none, some or all."""
    monkeypatch.setattr(line_scores, "SHARED", request.param)


@pytest.mark.parametrize("common", [0, 1, 2, 9])
def test_words_of_most_classes_are_multiplied_as_a_matrix(common, monkeypatch):
    monkeypatch.setattr(line_scores, "COMMON", common)
    # Word 0 is known to classes 0 to 2, word 1 to class 1 and word 2 to classes 0 and 2; there are two models.
    words = line_scores.Words(np.array([0, 3, 4, 6]), np.array([0, 1, 2, 1, 0, 2]), np.array([[1, 4], [2, 5], [3, 6], [7, 8], [9, 1], [2, 3]]))
    gains = line_scores.common_gains(words, 3, 1.0)
    assert (gains.places[:3] >= 0).tolist() == [common > 0, common > 2, common > 1]
    later = words.extended(pa.array([[3]]), pa.array([[5, 6]]))
    scores = np.zeros((2, 3))
    line, word, tf, model = np.array([0, 0, 1, 1]), np.array([0, 2, 1, 3]), np.array([2, 1, 3, 1]), np.array([1, 0])
    line_scores.add_gains(scores, line, word, tf, model, later, gains, 1.0)
    log = np.log
    assert scores == pytest.approx(np.array([[2 * log(5) + log(2), 2 * log(6), 2 * log(7) + log(4)], [0, 3 * log(8), log(6)]]))


def test_posteriors_count_the_corpus_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    corpus = spark.createDataFrame(TRAIN, CORPUS).mapInArrow(count, CORPUS)
    S.posterior_probabilities(spark.createDataFrame(TEST, CORPUS), T.fit(corpus)).collect()
    # Once for the classes, once for their total and once for the words.
    assert seen.value <= 3 * len(TRAIN)


def test_best_classes_of_lines_equal_plain_scores(spark, shared):
    model, test = T.fit(spark.createDataFrame(TRAIN, CORPUS)), spark.createDataFrame(TEST, CORPUS)
    lines = S.scoring_lines(test)
    found = S.best_line_scores(lines, model, 2).join(lines, S.LINE_KEY).collect()
    expected = {(doc, text, label, round(score, 6)) for doc, _, text in TEST for label, score in
                sorted(plain_scores(text).items(), key=lambda item: (round(item[1], 6), item[0]))[-2:]}
    assert len(found) == 2 * len(TEST)
    assert {(r.doc_id, r.text, r.label, round(r.score, 6)) for r in found} == expected


def test_named_class_is_scored_besides_the_best(spark, shared):
    model = T.fit(spark.createDataFrame(TRAIN, CORPUS))
    lines = S.scoring_lines(spark.createDataFrame([("a", "", "soup")], CORPUS)).selectExpr("*", "'tech' AS also")
    found = {r.label: r.score for r in S.best_line_scores(lines, model, 1).collect()}
    assert found == pytest.approx({label: plain_scores("soup")[label] for label in ("food", "tech")})


def test_posteriors_follow_from_the_scores(spark, shared):
    model = T.fit(spark.createDataFrame(TRAIN, CORPUS))
    found = {r.label: r.posterior for r in S.posterior_probabilities(spark.createDataFrame(TEST[:1], CORPUS), model).collect()}
    weights = {label: math.exp(score) for label, score in plain_scores(TEST[0][2]).items()}
    assert found == pytest.approx({label: w / sum(weights.values()) for label, w in weights.items()})


def test_cross_validation_brings_one_row_per_line_out_of_scoring(spark, shared, monkeypatch):
    from lexiclass.plans import model_updates

    kept = []
    monkeypatch.setattr(model_updates, "score_lines", lambda *a, **k: kept.append(line_scores.score_lines(*a, **k)) or kept[-1])
    assert sum(r.n_total for r in cross_validate(spark.createDataFrame(TRAIN, CORPUS)).collect()) == len(TRAIN)
    assert kept[0].count() == len(TRAIN)


def test_margins_and_top_classes_need_few_scores(spark, tmp_path):
    for name, rows in (("train_lines", TRAIN), ("test_lines", TEST)):
        spark.createDataFrame([(f"{i}:{label},{text}",) for i, label, text in rows], "value string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert L._line_scores(spark, str(tmp_path), 3).count() == 3 * len(TEST)
    wrong = {r.doc_id: r.true_score for r in L.misclassified_docs(spark, str(tmp_path)).collect()}
    assert "c" in wrong and wrong["c"] is None
