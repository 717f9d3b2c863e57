"""Structured Streaming jobs over arriving messages and human feedback.

Every job reads its inputs with ``readStream``, keeps its state in the
checkpointed state store and writes each micro-batch through
``foreachBatch`` into a commit log keyed by the batch number (see
:mod:`lexiclass.sources.commit_log`).  A batch replayed after a restart
replaces its own rows, so outputs are exactly-once.  A row that later data
can change is written again by the batch that changes it; readers take the
latest, and counts over such rows follow from them.

``run`` starts a query with an ``availableNow`` trigger, which processes
everything present and stops; with a processing-time trigger the same
queries run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiclass.functions.text import clean_table_text, training_words
from lexiclass.operators import scoring as S
from lexiclass.operators.training import Model
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import load_model
from lexiclass.streaming.live_model import changed_model, changes, live_model
from lexiclass.streaming.sources import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day, utc_hour
from lexiclass.streaming.state import feedback_events, first_arrivals, message_events, track_labels

LATE_LIMIT_US = 7 * MICROS_PER_DAY
FEEDBACK_LIMIT_US = 30 * MICROS_PER_DAY
DISORDER = "7 days"


def run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
        available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` into ``handler(batch, batch_id)``; wait if it is an available-now run."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def lateness_band(received: str, sent: str) -> F.Column:
    late = F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))
    return (F.when(late < 60_000_000, "on_time").when(late < MICROS_PER_HOUR, "minutes")
            .when(late < MICROS_PER_DAY, "hours").otherwise("days"))


# First arrivals -------------------------------------------------------------

def dedup_messages(spark: SparkSession, messages: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of every message id in the part ``arrivals``.

    :func:`current_rows` reads it.  A delivery that turns up late but was received
    earlier than the known one replaces it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_log.commit(spark, out_path, {"arrivals": batch.withColumn("batch_id", F.lit(batch_id))}, batch_id)

    return run(first_arrivals(messages), handle, checkpoint, output_mode="update", available_now=available_now)


def current_rows(spark: SparkSession, out_path: str, part: str) -> DataFrame:
    """The latest row of each ``doc_id`` in ``part``."""
    return latest_rows(commit_log.read_log(spark, out_path, part), ["doc_id"]).drop("batch_id")


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """``(day, band, n_docs)`` of first arrivals with a ``sent_at``."""
    return (arrivals.where(F.col("sent_at").isNotNull())
            .groupBy(utc_day("sent_at").alias("day"), lateness_band("received_at", "sent_at").alias("band"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


# Classification ---------------------------------------------------------------

def classify_rows(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, sent_at, channel, first_received_at, predicted, score)`` of first arrivals."""
    texts = docs.select("doc_id", clean_table_text("text").alias("text"))
    preds = S.predict(texts, model)
    return docs.select("doc_id", "sent_at", "channel", F.col("received_at").alias("first_received_at")).join(
        preds, "doc_id"
    )


def classify_messages(spark: SparkSession, messages: DataFrame, model_path: str, out_path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Classify the first arrival of each message id with the saved model at ``model_path``.

    The part ``predictions`` is read with :func:`current_rows`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the arrivals more than once; written first, the stateful step behind them runs once.
        attempt = commit_log.commit(spark, f"{out_path}/arrivals", {"rows": batch}, batch_id)
        arrivals = commit_log.read_snapshot(spark, f"{out_path}/arrivals", "rows", attempt)
        rows = classify_rows(arrivals, load_model(spark, model_path)).withColumn("batch_id", F.lit(batch_id))
        commit_log.commit(spark, out_path, {"predictions": rows}, batch_id)

    return run(first_arrivals(messages), handle, checkpoint, output_mode="update", available_now=available_now)


def hourly_volume(predictions: DataFrame) -> DataFrame:
    """``(window_start, predicted, n_docs)`` by hour of ``sent_at``.

    Messages without ``sent_at`` or more than 7 days late are left out.
    """
    late = F.unix_micros("first_received_at") - F.unix_micros("sent_at")
    return predictions.where(late <= LATE_LIMIT_US).groupBy(
        utc_hour("sent_at").alias("window_start"), "predicted").agg(F.count(F.lit(1)).alias("n_docs"))


def window_arrivals(messages: DataFrame) -> DataFrame:
    """The first arrival of each message id in each hour of sent time, with bounded state.

    Columns as in :func:`first_arrivals`, plus ``window_start`` and ``latest``.  A row's event
    time is when it was sent, or received if that came first, so a sender's fast clock closes
    no window early.  Every row also gives a clock row without ``doc_id`` at the time it was
    received, whose ``latest`` is the greatest such time of its hour.  The watermark thus
    follows arrival, and a window's state is dropped once nothing on time can reach it.
    """
    received, sent = F.unix_micros("received_at"), F.unix_micros("sent_at")
    first = F.struct((-received).alias("received"), "sent_at", "channel", "text")
    message = F.struct(F.least("sent_at", "received_at").alias("time"), utc_hour("sent_at").alias("window_start"),
                       "doc_id", first.alias("first"), F.col("received_at").alias("latest"))
    clock = F.struct(F.col("received_at").alias("time"), F.lit(None).cast("timestamp").alias("window_start"),
                     F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast(first_type(messages)).alias("first"),
                     F.col("received_at").alias("latest"))
    rows = messages.select(F.inline(F.when(received - sent <= LATE_LIMIT_US, F.array(message, clock)).otherwise(F.array(clock))))
    return (
        rows.withWatermark("time", f"{LATE_LIMIT_US // 1_000_000} seconds")
        .groupBy(F.window("time", "1 hour"), "window_start", "doc_id")
        .agg(F.max("first").alias("r"), F.max("latest").alias("latest"))
        .select("window_start", "doc_id", "r.sent_at", F.timestamp_micros(-F.col("r.received")).alias("received_at"),
                "r.channel", "r.text", "latest")
    )


def first_type(messages: DataFrame) -> str:
    """Type of the struct that orders the deliveries of one message."""
    fields = {"received": "bigint"} | {name: messages.schema[name].dataType.simpleString() for name in ("sent_at", "channel", "text")}
    return f"struct<{','.join(f'{name}:{kind}' for name, kind in fields.items())}>"


def classify_windows(spark: SparkSession, messages: DataFrame, model_path: str, out_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Classify each message once per hour of sent time, for :func:`window_volume`.

    The stream must arrive in order of ``received_at``.  Parts: ``documents`` ``(window_start,
    doc_id, received_at, predicted)`` and ``clock``, the latest time of arrival.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = commit_log.commit(spark, f"{out_path}/arrivals", {"rows": batch}, batch_id)
        rows = commit_log.read_snapshot(spark, f"{out_path}/arrivals", "rows", attempt)
        # One message may count in two hours, with two texts.
        found = rows.where("doc_id IS NOT NULL").select(
            F.struct("window_start", "doc_id").alias("doc_id"), "received_at", clean_table_text("text").alias("text"))
        preds = S.predict(found.select("doc_id", "text"), load_model(spark, model_path))
        commit_log.commit(spark, out_path, {
            "documents": found.join(preds, "doc_id").select("doc_id.*", "received_at", "predicted"),
            "clock": rows.agg(F.max("latest").alias("latest")),
        }, batch_id)

    return run(window_arrivals(messages), handle, checkpoint, output_mode="update", available_now=available_now)


def window_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """``(window_start, predicted, n_docs, is_final)``; no later arrival can change a final window."""
    documents = commit_log.read_log(spark, out_path, "documents").groupBy("window_start", "doc_id").agg(
        F.min_by("predicted", "received_at").alias("predicted"))
    latest = commit_log.read_log(spark, out_path, "clock").select(F.max(F.unix_micros("latest"))).scalar()
    closed = F.unix_micros("window_start") + MICROS_PER_HOUR + LATE_LIMIT_US <= latest
    return documents.groupBy("window_start", "predicted").agg(F.count(F.lit(1)).alias("n_docs")).withColumn(
        "is_final", F.coalesce(closed, F.lit(False)))


def channel_mix(predictions: DataFrame) -> DataFrame:
    """``(channel, predicted, n_docs, share)``: each class's share of its channel."""
    counts = predictions.groupBy("channel", "predicted").agg(F.count(F.lit(1)).alias("n_docs"))
    per_channel = Window.partitionBy("channel")
    return counts.withColumn("share", F.col("n_docs") / F.sum("n_docs").over(per_channel))


# Per-hour distinct ids (sketch state) -------------------------------------------

def hourly_distinct_ids(spark: SparkSession, messages: DataFrame, out_path: str, checkpoint: str,
                        lg_k: int = 14, available_now: bool = True) -> StreamingQuery:
    """Rows and an HLL sketch of ids per UTC hour of ``received_at``.

    A streaming aggregation in update mode: each batch writes the current
    totals of the hours it touched, and the latest row of an hour is final.
    The state per hour is one fixed-size sketch.
    """
    agg = messages.groupBy(utc_hour("received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(F.col("doc_id"), lg_k).alias("sketch"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_log.commit(spark, out_path, {"hours": batch.withColumn("batch_id", F.lit(batch_id))}, batch_id)

    return run(agg, handle, checkpoint, output_mode="update", available_now=available_now)


def latest_rows(frame: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The row with the greatest ``version`` for each key."""
    cols = [c for c in frame.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.col(version))
    return frame.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# Feedback -------------------------------------------------------------------------

def latest_feedback_labels(spark: SparkSession, feedback: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert the current human label of each id as feedback arrives.

    A streaming aggregation in update mode keyed by ``doc_id``; each batch
    appends the new totals of the ids it touched, the latest of which is
    the current row.
    """
    latest = F.max_by(F.struct("label", "given_at"), F.struct("given_at", "label"))
    agg = feedback.where(F.col("label").isNotNull()).groupBy("doc_id").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("n_labels"),
        F.size(F.collect_set("annotator")).cast("bigint").alias("n_annotators"),
    ).select("doc_id", F.col("l.label").alias("label"), F.col("l.given_at").alias("given_at"),
             "n_labels", "n_annotators")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_log.commit(spark, out_path, {"labels": batch.withColumn("batch_id", F.lit(batch_id))}, batch_id)

    return run(agg, handle, checkpoint, output_mode="update", available_now=available_now)


def _label_deltas(changes: DataFrame) -> DataFrame:
    """``(label, text, sign)``: +1 for a message's new label and text, -1 for the previous ones."""
    # One pass, as the stateful step behind the changes would run again for a second one.
    new = F.struct("doc_id", "label", clean_table_text("text").alias("text"), F.lit(1).alias("sign"))
    old = F.struct("doc_id", F.col("prev_label").alias("label"), clean_table_text("prev_text").alias("text"), F.lit(-1).alias("sign"))
    return changes.select(F.inline(F.array(new, old))).where("label IS NOT NULL")


def _count_deltas(deltas: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Class and class/word count deltas of signed documents, tagged with the batch."""
    classes = deltas.groupBy("label").agg(F.sum("sign").cast("bigint").alias("n_docs"))
    words = (
        deltas.select("label", "sign", F.explode(training_words("text")).alias("word"))
        .groupBy("label", "word").agg(F.sum("sign").cast("bigint").alias("doc_freq"))
    )
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    return classes.select("*", tag), words.select("*", tag)


def feedback_model_counts(spark: SparkSession, messages: DataFrame, feedback: DataFrame, out_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain class and class/word counts of feedback-labelled messages.

    A message with a message row and a label is one training document; when
    its label changes it moves from the old class to the new one.  Parts:
    ``classes`` ``(label, n_docs)`` and ``words`` ``(label, word, doc_freq)``
    deltas.
    """
    events = message_events(messages).unionByName(feedback_events(feedback))
    changes = track_labels(events)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = _label_deltas(batch.where(F.col("kind") == "label")).persist()
        classes, words = _count_deltas(deltas, batch_id)
        commit_log.commit(spark, out_path, {"classes": classes, "words": words}, batch_id)
        deltas.unpersist()

    return run(changes, handle, checkpoint, available_now=available_now)


def counted_model(spark: SparkSession, out_path: str) -> Model:
    """The model of the feedback-labelled messages alone."""
    return changed_model(None, changes(spark, out_path))


def feedback_accuracy(spark: SparkSession, messages: DataFrame, feedback: DataFrame, model_path: str,
                      out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Join messages with the feedback that arrives for them, within 30 days of ``sent_at``.

    Each time a message's true label is set or changes, the message is
    classified with the saved model and ``(doc_id, day, label, predicted,
    batch_id)`` is written; the latest row of an id replaces earlier ones.
    Messages leave the state when their 30 days are over.  Each stream may deliver rows
    up to :data:`DISORDER` out of order.
    """
    events = message_events(messages).withWatermark("at", DISORDER).unionByName(
        feedback_events(feedback).withWatermark("at", DISORDER))
    changes = track_labels(events, max_delay_us=FEEDBACK_LIMIT_US, require_sent_at=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.where(F.col("kind") == "label").persist()
        # A batch that only drops old state has nothing to write.
        if batch_id and labelled.isEmpty():
            return
        model = load_model(spark, model_path)
        preds = S.predict(labelled.select("doc_id", clean_table_text("text").alias("text")), model)
        rows = labelled.select(
            "doc_id", F.date_from_unix_date(F.floor(F.col("sent_us") / MICROS_PER_DAY).cast("int")).alias("day"),
            "label",
        ).join(preds.select("doc_id", "predicted"), "doc_id").withColumn("batch_id", F.lit(batch_id))
        commit_log.commit(spark, out_path, {"labelled": rows}, batch_id)
        labelled.unpersist()

    return run(changes, handle, checkpoint, available_now=available_now)


def live_model_classification(spark: SparkSession, messages: DataFrame, feedback: DataFrame,
                              model_path: str, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Classify each arriving message with the model as it stands at that batch.

    The model is the saved one plus the counts of every feedback label received up
    to and including the batch (see :mod:`lexiclass.streaming.live_model`).  Parts: ``classes`` and
    ``words`` count deltas, and ``predictions`` ``(doc_id, sent_at, channel,
    first_received_at, predicted, score, batch_id)``.
    """
    events = message_events(messages).unionByName(feedback_events(feedback))
    changes = track_labels(events, emit_arrivals=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        deltas = _label_deltas(batch.where(F.col("kind") == "label"))
        classes, words = _count_deltas(deltas, batch_id)
        commit_log.commit(spark, out_path, {"classes": classes, "words": words}, batch_id)
        model = live_model(spark, model_path, out_path, upto=batch_id)
        arrivals = batch.where(F.col("kind") == "arrival").select(
            "doc_id", F.timestamp_micros("sent_us").alias("sent_at"), "channel",
            F.timestamp_micros("received_us").alias("received_at"), "text")
        preds = classify_rows(arrivals, model).withColumn("batch_id", F.lit(batch_id))
        commit_log.commit(spark, out_path, {"predictions": preds}, batch_id)
        batch.unpersist()

    return run(changes, handle, checkpoint, available_now=available_now)
