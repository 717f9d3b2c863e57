"""Hand-worked cases for parsing, tokenizing, training, scoring and evaluation.

All lines here are made up for the tests; the first training set is the
worked example of Manning, Raghavan and Schütze, Introduction to Information
Retrieval (2008), chapter 13.
"""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexiclass.functions.text import scoring_tokens, training_words
from lexiclass.operators import corpus as C
from lexiclass.operators import evaluation as E
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


TRAIN = ["1:yes,Chinese Beijing Chinese", "2:yes,Chinese Chinese Shanghai",
         "3:yes,Chinese Macao", "4:no,Tokyo Japan Chinese"]
TEST = {
    "5:yes,Chinese Chinese Chinese Tokyo Japan": (-4.175989, -3.413620, "no"),
    "6:yes,Beijing Macao": (-2.120264, -3.583519, "yes"),
    "7:no,Tokyo": (-1.897120, -1.791759, "no"),
    "8:yes,u v w": (-5.115996, -4.682131, "no"),
    "9:yes,": (-1.897120, -2.484907, "yes"),
    "10:yes,   ": (-0.287682, -1.386294, "yes"),
    "11:yes,Beijing\tMacao": (-1.897120, -2.484907, "yes"),
    "12:other,Beijing": (-1.203973, -2.484907, "yes"),
    "13:yes,Beijing  Macao": (-3.729701, -4.682131, "yes"),
}


def test_textbook_model(spark):
    model = T.fit(C.well_formed(lines(spark, TRAIN)))
    classes = {r.label: r for r in model.classes.collect()}
    assert classes["yes"].n_docs == 3 and classes["no"].n_docs == 1
    assert classes["yes"].prior == 0.75 and classes["no"].prior == 0.25
    assert classes["yes"].unseen_prob == pytest.approx(1 / 5)
    assert classes["no"].unseen_prob == pytest.approx(1 / 3)
    words = {(r.label, r.word): (r.doc_freq, r.prob) for r in model.words.collect()}
    assert words[("yes", "Chinese")] == (3, pytest.approx(4 / 5))
    assert words[("yes", "Beijing")] == (1, pytest.approx(2 / 5))
    assert words[("no", "Japan")] == (1, pytest.approx(2 / 3))
    assert len(words) == 7
    table = T.likelihood_table(T.word_likelihoods(T.class_word_doc_counts(C.well_formed(lines(spark, TRAIN))),
                                                  T.class_doc_counts(C.well_formed(lines(spark, TRAIN)))),
                               T.unseen_likelihoods(T.class_doc_counts(C.well_formed(lines(spark, TRAIN)))))
    assert table.count() == 9
    assert table.where(F.col("word").isNull()).count() == 2


def test_textbook_scores_predictions_and_accuracy(spark):
    model = T.fit(C.well_formed(lines(spark, TRAIN)))
    test = C.well_formed(lines(spark, list(TEST)), require_id=True)
    scores = {(r.doc_id, r.label): r.score for r in S.class_scores(test, model).collect()}
    for line, (yes, no, _) in TEST.items():
        doc = line.split(":")[0]
        assert scores[(doc, "yes")] == pytest.approx(yes, abs=1e-6)
        assert scores[(doc, "no")] == pytest.approx(no, abs=1e-6)
    preds = {r.doc_id: r.predicted for r in S.predict(test, model).collect()}
    assert preds == {line.split(":")[0]: want for line, (_, _, want) in TEST.items()}
    labels = C.true_labels(test)
    acc = E.accuracy(S.predict(test, model), labels).first()
    assert (acc.n_correct, acc.n_total) == (6, 9)
    correct = sorted(r.doc_id for r in E.correct_predictions(S.predict(test, model), labels).collect())
    assert correct == sorted(["6", "7", "9", "10", "11", "13"])


def test_literal_and_rewritten_scores_agree(spark):
    model = T.fit(C.well_formed(lines(spark, TRAIN)))
    test = C.well_formed(lines(spark, list(TEST)), require_id=True)
    literal = (
        S.token_likelihoods(test, model)
        .groupBy("doc_id", "label").agg(F.sum(F.log("prob")).alias("s"))
        .join(model.classes.select("label", F.log("prior").alias("lp")), "label")
        .select("doc_id", "label", (F.col("s") + F.col("lp")).alias("score"))
    )
    lit = {(r.doc_id, r.label): r.score for r in literal.collect()}
    fast = {(r.doc_id, r.label): r.score for r in S.class_scores(test, model).collect()}
    for key, value in lit.items():
        assert fast[key] == pytest.approx(value, abs=1e-9)


TOKEN_CASES = [
    ("a b a", ["a", "b"], ["a", "b", "a"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\fb", ["a", "b"], ["a\fb"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"]),
    ("a b", ["a b"], ["a b"]),
    ("A a, a", ["A", "a,", "a"], ["A", "a,", "a"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    got = df.select("text", training_words("text").alias("w"), scoring_tokens("text").alias("s")).collect()
    by_text = {r.text: (sorted(r.w), list(r.s)) for r in got}
    for text, words, tokens in TOKEN_CASES:
        assert by_text[text] == (sorted(words), tokens), repr(text)


PARSE_CASES = [
    ("d1:a,x y", ("d1", "a", "x y")),
    ("d2:a,x,y z:w", ("d2", "a", "x,y z:w")),
    ("a,x y", (None, "a", "x y")),
    ("d4:,x", ("d4", "", "x")),
    (":a,x", ("", "a", "x")),
    ("d5:a:b,x", ("d5", "a:b", "x")),
    ("d6:a,", ("d6", "a", "")),
    (" d7 : a ,x", (" d7 ", " a ", "x")),
]


def test_parse_records(spark):
    got = C.parse_records(lines(spark, [v for v, _ in PARSE_CASES])).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(want) for _, want in PARSE_CASES)


@pytest.mark.parametrize("bad", ["d3:a x y", "a,x:y", ""])
def test_parse_records_fails_on_malformed(spark, bad):
    with pytest.raises(PySparkException):
        C.parse_records(lines(spark, ["d1:a,x", bad])).collect()


def test_quarantine_reasons(spark):
    df = lines(spark, ["d3:a x y", "a,x:y", "", "a,x y", "d1:a,x"])
    train = {(r.line, r.reason) for r in C.quarantined(df, "train", require_id=False).collect()}
    assert train == {("d3:a x y", "no_comma"), ("a,x:y", "comma_before_colon"), ("", "no_comma")}
    test = {(r.line, r.reason) for r in C.quarantined(df, "test", require_id=True).collect()}
    assert test == train | {("a,x y", "no_id")}
    assert C.well_formed(df, require_id=True).count() + len(test) == 5


def _predict(spark, train, test):
    model = T.fit(C.well_formed(lines(spark, train)))
    return S.predict(C.well_formed(lines(spark, test), require_id=True), model)


def test_tie_goes_to_greatest_label(spark):
    got = {r.doc_id: (r.predicted, r.score) for r in _predict(spark, ["1:a,x", "2:b,y"], ["t1:a,z", "t2:a,x y"]).collect()}
    assert got["t1"][0] == "b" and got["t1"][1] == pytest.approx(-1.791759, abs=1e-6)
    assert got["t2"][0] == "b" and got["t2"][1] == pytest.approx(-2.197225, abs=1e-6)


def test_repeated_ids_are_scored_line_by_line(spark):
    got = _predict(spark, ["1:a,x", "1:a,x", "2:b,y"], ["t:a,x x x x", "t:a,y"]).collect()
    assert len(got) == 1
    assert got[0].predicted == "b" and got[0].score == pytest.approx(-1.504077, abs=1e-6)


def test_wordless_training_line_counts(spark):
    got = _predict(spark, ["1:a,x", "2:a,"], ["t:a,x"]).collect()
    assert got[0].predicted == "a" and got[0].score == pytest.approx(math.log(0.5), abs=1e-6)


def test_no_test_rows_gives_null_accuracy(spark):
    preds = _predict(spark, ["1:a,x"], [])
    acc = E.accuracy(preds, C.true_labels(C.well_formed(lines(spark, []), require_id=True))).first()
    assert (acc.n_correct, acc.n_total, acc.accuracy) == (0, 0, None)


def test_no_training_rows_gives_no_predictions(spark):
    assert _predict(spark, [], ["t:a,x"]).count() == 0


def test_partitioning_does_not_change_results(spark):
    train = C.well_formed(lines(spark, TRAIN))
    test = C.well_formed(lines(spark, list(TEST)), require_id=True)
    one = {tuple(r) for r in S.predict(test.coalesce(1), T.fit(train.coalesce(1))).collect()}
    many = {tuple(r) for r in S.predict(test.repartition(7), T.fit(train.repartition(5))).collect()}
    assert {(a, b, round(c, 9)) for a, b, c in one} == {(a, b, round(c, 9)) for a, b, c in many}


def test_repeating_a_word_in_a_training_line_changes_nothing(spark):
    base = T.fit(C.well_formed(lines(spark, ["1:a,x y", "2:b,y"])))
    doubled = T.fit(C.well_formed(lines(spark, ["1:a,x x y y", "2:b,y"])))
    assert sorted(map(tuple, base.words.collect())) == sorted(map(tuple, doubled.words.collect()))
