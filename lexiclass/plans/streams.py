"""Streaming queries over ``doc_stream`` and ``label_feedback``.

Each function runs its streaming job over everything that has arrived
(an available-now trigger), in fresh output and checkpoint folders under
the session's checkpoint folder, and returns the job's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import training as T
from lexiclass.plans.lines import train_records
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.model_store import load_model, save_model
from lexiclass.streaming import jobs as J
from lexiclass.streaming.live_model import compact
from lexiclass.streaming.sources import read_stream

MESSAGES = "doc_stream.parquet"
FEEDBACK = "label_feedback.parquet"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream(spark, base_dir, MESSAGES)


def _feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream(spark, base_dir, FEEDBACK)


def _line_model(spark: SparkSession, base_dir: str) -> str:
    path = work_dir(spark, "line-model")
    save_model(spark, path, T.fit(train_records(spark, base_dir)))
    return path


def _classified(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    model_path = _line_model(spark, base_dir)
    out = work_dir(spark, "stream-classified")
    J.classify_messages(spark, _messages(spark, base_dir), model_path, out, work_dir(spark, "checkpoint"))
    return model_path, out


def stream_classify_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each streamed message id classified once with the line model."""
    _, out = _classified(spark, base_dir)
    return J.current_rows(spark, out, "predictions")


def stream_hourly_class_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per UTC hour of sent time and predicted class."""
    _, out = _classified(spark, base_dir)
    table = work_dir(spark, "hourly-volume")
    commit_log.commit(spark, table, {"windows": J.hourly_volume(J.current_rows(spark, out, "predictions"))})
    return commit_log.read_snapshot(spark, table, "windows")


def stream_hourly_class_volume_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per UTC hour of sent time and predicted class, and which hours are final."""
    out, table = work_dir(spark, "stream-windows"), work_dir(spark, "window-volume")
    J.classify_windows(spark, _messages(spark, base_dir), _line_model(spark, base_dir), out, work_dir(spark, "checkpoint"))
    commit_log.commit(spark, table, {"windows": J.window_volume(spark, out)})
    return commit_log.read_snapshot(spark, table, "windows")


def stream_channel_class_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per channel and predicted class, with the class's share of the channel."""
    _, out = _classified(spark, base_dir)
    return J.channel_mix(J.current_rows(spark, out, "predictions"))


def class_prior_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training prior of each class against its share of streamed predictions."""
    model_path, out = _classified(spark, base_dir)
    classes = load_model(spark, model_path).classes.select("label", "prior")
    predicted = (J.current_rows(spark, out, "predictions").groupBy(F.col("predicted").alias("label"))
                 .agg(F.count(F.lit(1)).alias("n_docs")))
    total = predicted.select(F.sum("n_docs")).scalar()
    return classes.join(predicted, "label", "left").select(
        "label", "prior",
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_predicted"),
    ).select(
        "label", "prior", "n_predicted",
        F.try_divide(F.col("n_predicted").cast("double"), total).alias("stream_share"),
    ).withColumn("drift", F.col("stream_share") - F.col("prior"))


def _deduped(spark: SparkSession, base_dir: str) -> str:
    out = work_dir(spark, "stream-arrivals")
    J.dedup_messages(spark, _messages(spark, base_dir), out, work_dir(spark, "checkpoint"))
    return out


def stream_dedup_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first arrival of every message id."""
    return J.current_rows(spark, _deduped(spark, base_dir), "arrivals")


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per UTC day of sent time and lateness band."""
    return J.late_arrivals(J.current_rows(spark, _deduped(spark, base_dir), "arrivals"))


def approx_stream_distinct_docs_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and estimated distinct ids per UTC hour of arrival."""
    out = work_dir(spark, "stream-hours")
    J.hourly_distinct_ids(spark, _messages(spark, base_dir), out, work_dir(spark, "checkpoint"))
    hours = J.latest_rows(commit_log.read_log(spark, out, "hours"), ["window_start"])
    return hours.select("window_start", "n_rows",
                        F.hll_sketch_estimate("sketch").cast("double").alias("n_ids_est"))


def stream_latest_feedback_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current human label of every id with feedback."""
    out = work_dir(spark, "stream-feedback")
    J.latest_feedback_labels(spark, _feedback(spark, base_dir), out, work_dir(spark, "checkpoint"))
    return J.latest_rows(commit_log.read_log(spark, out, "labels"), ["doc_id"]).drop("batch_id")


def stream_model_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class table of the feedback-labelled streamed documents."""
    out = work_dir(spark, "stream-model")
    J.feedback_model_counts(spark, _messages(spark, base_dir), _feedback(spark, base_dir), out,
                            work_dir(spark, "checkpoint"))
    return J.counted_model(spark, out).classes


def model_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word table of the line model after folding in what streamed feedback changed."""
    model_path, out = _line_model(spark, base_dir), work_dir(spark, "stream-model")
    J.feedback_model_counts(spark, _messages(spark, base_dir), _feedback(spark, base_dir), out,
                            work_dir(spark, "checkpoint"))
    return compact(spark, model_path, out).words


def stream_feedback_accuracy_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live accuracy per UTC day of sent time against later human labels."""
    model_path = _line_model(spark, base_dir)
    out = work_dir(spark, "stream-accuracy")
    J.feedback_accuracy(spark, _messages(spark, base_dir), _feedback(spark, base_dir), model_path, out,
                        work_dir(spark, "checkpoint"))
    rows = J.latest_rows(commit_log.read_log(spark, out, "labelled"), ["doc_id"]).where("label IS NOT NULL")
    hit = F.count_if(F.col("label") == F.col("predicted")).cast("bigint")
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_labelled"), hit.alias("n_correct")).select(
        "day", "n_labelled", "n_correct", (F.col("n_correct") / F.col("n_labelled")).alias("accuracy"))


def stream_classify_live_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arriving message classified with the line model plus all feedback so far."""
    model_path = _line_model(spark, base_dir)
    out = work_dir(spark, "stream-live")
    J.live_model_classification(spark, _messages(spark, base_dir), _feedback(spark, base_dir), model_path,
                                out, work_dir(spark, "checkpoint"))
    return commit_log.read_log(spark, out, "predictions")
