"""Frequent words are split over tasks, and windows that can't change leave the state; rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import save_model
from lexiclass.streaming import jobs as J
from lexiclass.streaming.sources import read_stream

SMALL_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_a_word_in_every_line_is_split(spark):
    corpus = spark.range(20_000).select(
        F.col("id").cast("string").alias("doc_id"), F.concat(F.lit("c"), F.col("id") % 3).alias("label"),
        F.concat(F.lit("the w"), F.col("id") % 5000).alias("text"))
    model = T.fit(corpus)
    lines = S.scoring_lines(corpus)
    old = {name: spark.conf.get(name, None) for name in SMALL_JOINS}
    try:
        for name, value in SMALL_JOINS.items():
            spark.conf.set(name, value)
        found = S.line_class_scores(lines, model)
        assert found.count() == 60_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


MESSAGES = "doc_id bigint, sent_at timestamp, received_at timestamp, channel string, text string"
START = datetime(2026, 3, 1)


def message(doc, sent, received, text="ball"):
    return doc, sent if sent is None else START + timedelta(hours=sent), START + timedelta(hours=received), "web", text


def test_final_windows_leave_the_state_and_late_messages_still_count(spark):
    week = 7 * 24
    days = [[message(100 * day + i, 24 * day + i / 8, 24 * day + i / 8) for i in range(40)] for day in range(1, 24)]
    # Late by six days, too late, without a sent time, from a fast clock, and delivered twice.
    days[9] += [message(1, 24 * 5, 24 * 11, "soup"), message(2, 5, 24 * 11), message(3, None, 24 * 11), message(4, 24 * 30, 24 * 11)]
    days[10] += [message(1, 24 * 5, 24 * 12 - 1, "ball")]
    inbox, out, checkpoint, model = (work_dir(spark, name) for name in ("inbox", "windows", "checkpoint", "model"))
    corpus = spark.createDataFrame([("a", "sport", "ball"), ("b", "food", "soup")], "doc_id string, label string, text string")
    save_model(spark, model, T.fit(corpus))
    sizes, parts = [], [days[:12], days[12:18], days[18:]]
    for number, part in enumerate(parts):
        rows = [row for day in part for row in day]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{inbox}/{number}.parquet")
        query = J.classify_windows(spark, read_stream(spark, inbox), model, out, checkpoint)
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = J.window_volume(spark, out).collect()
    hours = [int(row.window_start.timestamp() - START.timestamp()) // 3600 for row in found]
    assert sum(row.n_docs for row in found) == 40 * 23 + 2
    assert {row.predicted for row, hour in zip(found, hours) if hour == 24 * 5} == {"food", "sport"}
    last = max(row[2] for row in days[-1])
    assert all(row.is_final == (START + timedelta(hours=hour + 1 + week) <= last) for row, hour in zip(found, hours))
    # About eight days of messages and hours stay, however long the stream runs.
    assert sizes[-1] < 9 * (40 + 24) and sizes[-1] <= sizes[0]


def test_messages_leave_the_state_after_their_time_for_feedback(spark):
    inbox, out, checkpoint, model = (work_dir(spark, name) for name in ("inbox", "labelled", "checkpoint", "model"))
    corpus = spark.createDataFrame([("a", "sport", "ball"), ("b", "food", "soup")], "doc_id string, label string, text string")
    save_model(spark, model, T.fit(corpus))
    sizes = []
    for part in range(4):
        # Thirty messages in thirty days, each labelled on its day; one label of the first part comes too late.
        hours = [24 * (30 * part + day) for day in range(30)]
        labels = [(30 * part + i, "sport", START + timedelta(hours=hour + 1), "ann") for i, hour in enumerate(hours)]
        labels += [(3, "food", START + timedelta(days=60), "ann")] if part == 2 else []
        spark.createDataFrame([message(30 * part + i, hour, hour) for i, hour in enumerate(hours)], MESSAGES).coalesce(
            1).write.parquet(f"{inbox}/messages/{part}.parquet")
        spark.createDataFrame(labels, "doc_id bigint, label string, given_at timestamp, annotator string").coalesce(
            1).write.parquet(f"{inbox}/feedback/{part}.parquet")
        query = J.feedback_accuracy(spark, read_stream(spark, f"{inbox}/messages"), read_stream(spark, f"{inbox}/feedback"),
                                    model, out, checkpoint)
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    rows = J.latest_rows(commit_log.read_log(spark, out, "labelled"), ["doc_id"]).collect()
    assert len(rows) == 120 and {row.label for row in rows} == {"sport"}
    assert sizes[-1] <= sizes[1] < 45


def test_redelivered_messages_are_written_once(spark):
    inbox, out, checkpoint = (work_dir(spark, name) for name in ("inbox", "arrivals", "checkpoint"))
    deliveries = [[message(1, 1, 5, "b"), message(2, 1, 2)], [message(1, 1, 5, "b"), message(2, 1, 9)], [message(1, 1, 4, "earlier")]]
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{inbox}/{number}.parquet")
        J.dedup_messages(spark, read_stream(spark, inbox), out, checkpoint)
    written = commit_log.read_log(spark, out, "arrivals").select("batch_id", "doc_id", "text").collect()
    assert sorted(map(tuple, written)) == [(0, 1, "b"), (0, 2, "ball"), (2, 1, "earlier")]
