"""Compaction of the live model, on messages and feedback made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import training as T
from lexiclass.plans.model_updates import feedback_corpus
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import load_model, save_model
from lexiclass.streaming import jobs as J
from lexiclass.streaming import state
from lexiclass.streaming.live_model import compact, live_model
from lexiclass.streaming.sources import read_stream

START = datetime(2026, 3, 1)
MESSAGES = "doc_id bigint, sent_at timestamp, received_at timestamp, channel string, text string"
FEEDBACK = "doc_id bigint, label string, given_at timestamp, annotator string"
# Message 1 is first known by a later delivery, and message 2 changes its class.
MESSAGE_FILES = [
    [(1, 5, "web", "late copy"), (2, 1, "web", "red blue"), (3, 2, "api", None)],
    [(1, 4, "web", "first copy"), (1, 4, "web", None), (4, 6, "web", "green\ngreen")],
    [(2, 9, "web", "redelivered")],
]
FEEDBACK_FILES = [
    [(1, "a", 7), (2, "a", 8), (9, "a", 1)],
    [(2, "b", 9), (2, "c", 3), (3, None, 9)],
    [(4, "new", 9), (3, "a", 2), (1, "b", 7)],
]


def table(messages):
    return [(doc, START, START + timedelta(hours=hours), channel, text) for doc, hours, channel, text in messages]


def labels(feedback):
    return [(doc, label, START + timedelta(hours=hours), "ann") for doc, label, hours in feedback]


@pytest.fixture
def job(spark):
    """``(model folder, changes folder, step)``; ``step(i)`` delivers the i-th files and runs the stream."""
    model_path, out, checkpoint = (work_dir(spark, name) for name in ("model", "changes", "checkpoint"))
    inbox = work_dir(spark, "inbox")
    corpus = spark.createDataFrame([("x", "a", "red red"), ("y", "c", "blue")], "doc_id string, label string, text string")
    save_model(spark, model_path, T.fit(corpus))

    def step(i):
        spark.createDataFrame(table(MESSAGE_FILES[i]), MESSAGES).coalesce(1).write.parquet(f"{inbox}/messages/{i}.parquet")
        spark.createDataFrame(labels(FEEDBACK_FILES[i]), FEEDBACK).coalesce(1).write.parquet(f"{inbox}/feedback/{i}.parquet")
        return J.feedback_model_counts(spark, read_stream(spark, f"{inbox}/messages"), read_stream(spark, f"{inbox}/feedback"), out, checkpoint)

    return corpus, model_path, out, step


def content(model):
    return (sorted(map(tuple, model.classes.select("label", "n_docs", F.round("prior", 9)).collect())),
            sorted(map(tuple, model.words.select("label", "word", "doc_freq", F.round("prob", 9)).collect())))


def retrained(spark, corpus, upto):
    messages = [row for rows in MESSAGE_FILES[:upto] for row in table(rows)]
    feedback = [row for rows in FEEDBACK_FILES[:upto] for row in labels(rows)]
    extra = feedback_corpus(spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(feedback, FEEDBACK))
    return content(T.fit(corpus.unionByName(extra.withColumn("doc_id", F.col("doc_id").cast("string")))))


@pytest.mark.parametrize("every_batch", [True, False])
def test_compaction_equals_retraining(spark, job, every_batch):
    corpus, model_path, out, step = job
    assert content(compact(spark, model_path, out)) == content(load_model(spark, model_path))
    for i in range(3):
        step(i)
        assert content(live_model(spark, model_path, out)) == retrained(spark, corpus, i + 1)
        if every_batch or i == 2:
            assert content(compact(spark, model_path, out)) == retrained(spark, corpus, i + 1)
    version = commit_log.latest_attempt(spark, model_path)
    assert content(compact(spark, model_path, out)) == content(live_model(spark, model_path, out)) == retrained(spark, corpus, 3)
    assert commit_log.latest_attempt(spark, model_path) == version


def test_stopped_compaction_folds_nothing_and_a_rerun_folds_once(spark, job, monkeypatch):
    corpus, model_path, out, step = job
    step(0)
    before = commit_log.latest_attempt(spark, model_path)
    with monkeypatch.context() as patch:
        patch.setattr(commit_log, "COMMITS", "_nowhere\0")
        with pytest.raises(Exception):
            compact(spark, model_path, out)
    assert commit_log.latest_attempt(spark, model_path) == before
    assert content(compact(spark, model_path, out)) == retrained(spark, corpus, 1)


@pytest.mark.parametrize("groups", [1, 2])
def test_ids_that_share_a_row_of_state_stay_apart(spark, job, monkeypatch, groups):
    monkeypatch.setattr(state, "GROUPS", groups)
    corpus, model_path, out, step = job
    for i in range(3):
        query = step(i)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= groups
        assert content(live_model(spark, model_path, out)) == retrained(spark, corpus, i + 1)


def test_ids_leave_a_shared_row_of_state_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(state, "GROUPS", 1)
    inbox, model_path, out, checkpoint = (work_dir(spark, name) for name in ("inbox", "model", "labelled", "checkpoint"))
    save_model(spark, model_path, T.fit(spark.createDataFrame([("x", "a", "red")], "doc_id string, label string, text string")))
    # A message and its label every ten days, in two parts.
    for part in (range(5), range(5, 10)):
        days = [(i, START + timedelta(days=10 * i)) for i in part]
        spark.createDataFrame([(i, day, day, "web", "red") for i, day in days], MESSAGES).coalesce(1).write.parquet(f"{inbox}/messages/{part[0]}.parquet")
        spark.createDataFrame([(i, "a", day, "ann") for i, day in days], FEEDBACK).coalesce(1).write.parquet(f"{inbox}/feedback/{part[0]}.parquet")
        J.feedback_accuracy(spark, read_stream(spark, f"{inbox}/messages"), read_stream(spark, f"{inbox}/feedback"), model_path, out, checkpoint)
    assert sorted(row.doc_id for row in commit_log.read_log(spark, out, "labelled").collect()) == list(range(10))
    # The last message came on day 90; those sent more than 37 days before that can get no more labels.
    (row,) = spark.read.format("statestore").load(checkpoint).select(F.to_json("value").alias("value")).collect()
    assert sorted(found[0] for found in json.loads(ids_of(json.loads(row.value)))) == [6, 7, 8, 9]


def ids_of(value):
    """The list of ids in a row of state, wherever Spark puts it."""
    return value["ids"] if "ids" in value else next(ids_of(part) for part in value.values() if isinstance(part, dict))
