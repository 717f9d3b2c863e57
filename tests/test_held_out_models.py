"""Leave-one-out and walk-forward results against models trained one by one, on documents made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from lexiclass.operators.classes import label_classes
from lexiclass.operators.held_out import suspect_labels, walk_forward

CORPUS = "doc_id string, label string, text string"


def trained(rows):
    """Class and word document counts of ``(label, text)`` rows."""
    sizes, words = Counter(), {}
    for label, text in rows:
        sizes[label] += 1
        words.setdefault(label, Counter()).update(set(re.findall("[^ \t\n\r\f]+", text)))
    return sizes, words


def scores(model, text):
    sizes, words = model
    tokens = [] if text and not text.strip(" ") else text.rstrip(" ").split(" ")
    return {label: math.log(n / sizes.total()) + sum(math.log((words[label][t] + 1) / (n + 2)) for t in tokens)
            for label, n in sizes.items()}


def best(found):
    return max(found, key=lambda label: (round(found[label], 6), label))


def common(labels, one_in):
    sizes = Counter(label for label in labels if label)
    return {label for label, n in sizes.items() if n * one_in >= sizes.total()}


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(2)
    vocabulary = {"sport": "ball goal team", "food": "soup bread salt", "tech": "chip code ball"}
    rows = []
    for i in range(70):
        true = draw.choice(list(vocabulary))
        given = true if draw.random() < 0.8 else draw.choice(["sport", "food", "stray", ""])
        text = " ".join(draw.choice((vocabulary[true] + " the a  x\ty").split(" ")) for _ in range(draw.randint(0, 9)))
        rows.append((f"d{i}", draw.choice([given, given.upper(), f" {given} "]), text))
    return rows + [("only", "single", "the only one"), ("copy", "sport", rows[0][2]), ("spaces", "food", "  ")]


@pytest.mark.parametrize("one_in", [1000, 15])
def test_suspects_equal_one_model_per_document(spark, documents, one_in):
    rows = [(doc, label.strip(" ").lower(), text) for doc, label, text in documents]
    kept = common([label for _, label, _ in rows], one_in)
    rows = [row for row in rows if row[1] in kept]
    expected = {}
    for doc, label, text in rows:
        found = scores(trained([(other, words) for name, other, words in rows if name != doc]), text)
        if best(found) != label:
            expected[doc] = label, best(found), found[best(found)], found.get(label)
    result = suspect_labels(spark.createDataFrame(documents, CORPUS), one_in).collect()
    assert {row.doc_id for row in result} == set(expected)
    for row in result:
        assert (row.label, row.predicted) == expected[row.doc_id][:2]
        assert row.score == pytest.approx(expected[row.doc_id][2], abs=1e-9)
        assert row.label_score == (None if expected[row.doc_id][3] is None else pytest.approx(expected[row.doc_id][3], abs=1e-9))


def test_a_lone_document_has_no_suspect(spark):
    assert suspect_labels(spark.createDataFrame([("a", "x", "word")], CORPUS)).count() == 0
    assert suspect_labels(spark.createDataFrame([], CORPUS)).count() == 0


def plain_walk(log, one_in):
    log = sorted(set(log), key=lambda r: (r[3], r[1] is not None, r[1] or "", r[2] or ""))
    first, result = {}, {}
    for doc, label, text, when in log:
        if label is not None:
            first.setdefault(doc, (label.strip(" ").lower(), text or "", when.date()))
    for day in {row[2] for row in first.values()}:
        latest = {doc: (label, text) for doc, label, text, when in log if when < datetime(day.year, day.month, day.day)}
        train = [(label.strip(" ").lower(), text or "") for label, text in latest.values() if label is not None]
        kept = common([label for label, _ in train], one_in)
        train = [row for row in train if row[0] in kept]
        model, tests = trained(train), [row for row in first.values() if row[2] == day]
        right = sum(best(scores(model, text)) == label for label, text, _ in tests) if train else 0
        result[day] = len(train), len(tests), right
    return result


@pytest.mark.parametrize("one_in", [1000, 12])
def test_walking_forward_equals_one_model_per_day(spark, documents, one_in):
    draw = random.Random(4)
    log = []
    for doc, label, text in documents:
        when = datetime(2026, 3, 1) + timedelta(hours=draw.randint(0, 150))
        for _ in range(draw.choice([1, 1, 2, 4])):
            log.append((doc, draw.choice([label, label, None, "food"]), draw.choice([text, text + " more", None]), when))
            when += timedelta(hours=draw.choice([1, 24, 60]))
    log += [("midnight", "food", "soup", datetime(2026, 3, 4)), log[0], log[5]]
    schema = CORPUS + ", revised_at timestamp"
    result = walk_forward(spark.createDataFrame(log, schema), one_in).collect()
    assert {row.day: (row.n_train, row.n_total, row.n_correct) for row in result} == plain_walk(log, one_in)
    # Later revisions leave earlier days as they are.
    end = date(2026, 3, 4)
    early = walk_forward(spark.createDataFrame([row for row in log if row[3].date() < end], schema), one_in).collect()
    assert {tuple(row) for row in early} == {tuple(row) for row in result if row.day < end}


def test_label_table_tells_what_was_set_aside(spark):
    rows = [("Sport",), (" sport",), ("sport",), ("  ",), ("odd",)] + [("food",)] * 6
    table = label_classes(spark.createDataFrame(rows, "label string"), one_in=5)
    assert {(row.label, row["class"], row.n_docs, row.set_aside) for row in table.collect()} == {
        ("Sport", "sport", 1, None), (" sport", "sport", 1, None), ("sport", "sport", 1, None),
        ("  ", "", 1, "empty"), ("odd", "odd", 1, "stray"), ("food", "food", 6, None)}
