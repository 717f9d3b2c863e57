"""Costly steps run once however many results they feed; all rows are made up for the test."""

from __future__ import annotations

import pytest

from lexiclass.operators import evaluation as E
from lexiclass.streaming import jobs as J


@pytest.fixture
def counted(spark):
    """``(frame, seen)``: passes a frame's rows on and counts them in ``seen``."""
    seen = spark.sparkContext.accumulator(0)

    def watch(frame):
        def run(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return frame.mapInArrow(run, frame.schema)

    return watch, seen


def test_label_changes_are_read_once(spark, counted):
    watch, seen = counted
    changes = watch(spark.createDataFrame(
        [(1, "a", "new\ntext", None, None), (2, "b", "text", "a", "old"), (3, None, "text", "b", None)],
        "doc_id bigint, label string, text string, prev_label string, prev_text string").coalesce(1))
    found = {tuple(row) for row in J._label_deltas(changes).collect()}
    assert found == {(1, "a", "new text", 1), (2, "b", "text", 1), (2, "a", "old", -1), (3, "b", "", -1)}
    assert seen.value == 3


def test_macro_metrics_read_predictions_once(spark, counted):
    watch, seen = counted
    rows = watch(spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")], "label string, predicted string").coalesce(1))
    row = E.macro_metrics(E.per_class_metrics(rows)).first()
    assert (row.n_classes, row.accuracy, row.macro_recall) == (3, 0.5, 0.5)
    assert seen.value == 4
    assert E.macro_metrics(E.per_class_metrics(rows.where("false"))).first().accuracy is None
