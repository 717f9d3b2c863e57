"""Models that differ from row to row: without the row itself, or of the past only.

Both come from counts taken once.  A document leaves the model by taking one off the
counts of its own class and words, and a day's model is a running sum of daily changes,
so neither trains a model per document or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.text import clean_table_text, scoring_tokens, term_counts, training_words
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.operators.classes import ONE_IN, class_of, common_classes, with_classes
from lexiclass.streaming.sources import utc_day

NEVER = float("-inf")


def leave_one_out_scores(corpus: DataFrame) -> DataFrame:
    """``(doc_id, own, class, score, label)``: every document under the model of all others.

    ``corpus`` has one row per ``doc_id``.  Classes are numbered in label order, ``own``
    is the document's; a class without another document gives no row.
    """
    counts = T.class_doc_counts(corpus)
    numbers = S.numbered_classes(counts)
    classes = counts.join(numbers, "label").agg(
        F.collect_list(F.struct("class", "n_docs")).alias("all"), F.sum("n_docs").alias("total"))
    words = (
        T.class_word_doc_counts(corpus).join(numbers, "label").groupBy("word")
        .agg(F.collect_list(F.struct("class", "doc_freq")).alias("seen"))
    )
    docs = corpus.join(numbers, "label").select("doc_id", F.col("class").alias("own"), "text")

    def others(entry: F.Column, count: str) -> F.Column:
        return entry[count] - F.when(entry["class"] == F.col("own"), 1).otherwise(0)

    def whole(entry: F.Column) -> F.Column:
        n = others(entry, "n_docs")
        score = F.log(n / (F.col("total") - 1)) - F.size(scoring_tokens("text")) * F.log(n + 2)
        return F.when(n > 0, score).otherwise(F.lit(NEVER))

    base = docs.crossJoin(classes).select("doc_id", "own", F.col("all.class").alias("classes"), F.transform("all", whole).alias("parts"))
    terms = docs.select("doc_id", "own", F.inline(term_counts("text")))
    # A scoring token that the own class has seen is also one of the document's training words.
    seen = S.join_words(terms, words, ["word"]).select(
        "doc_id", "own", F.col("seen.class").alias("classes"),
        F.transform("seen", lambda entry: F.col("tf") * F.log(others(entry, "doc_freq") + 1.0)).alias("parts"))
    scores = S.sum_parts(base.unionByName(seen), ["doc_id", "own"]).where(F.col("score") > NEVER)
    return scores.join(numbers, "class")


def suspect_labels(corpus: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``(doc_id, label, predicted, score, label_score)`` of documents that all others put into another class.

    Labels are taken as classes, without empty and stray ones.  The greater
    ``score - label_score``, the more suspect the label; ``label_score`` is NULL if no
    other document has that class.
    """
    named = with_classes(corpus)
    kept = common_classes(T.class_doc_counts(named), one_in)
    scores = leave_one_out_scores(named.join(kept.select("label"), "label", "left_semi"))
    best = S.best_per_id(scores, "label")
    own = scores.groupBy("doc_id").agg(F.max(F.when(F.col("class") == F.col("own"), F.col("score"))).alias("label_score"))
    return named.select("doc_id", "label").join(best, "doc_id").where("label != predicted").join(own, "doc_id").select(
        "doc_id", "label", "predicted", "score", "label_score")


def _sparse_sum(changes: str | F.Column) -> F.Column:
    """The sum of the ``(day, n)`` entries up to the row's own day."""
    return F.aggregate(F.filter(changes, lambda c: c["day"] <= F.col("day")), F.lit(0).cast("bigint"), lambda a, c: a + c["n"])


def walk_forward(log: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``(day, n_train, n_total, n_correct, accuracy)``: each day's first labels under the model of the days before.

    ``log`` holds revisions ``(doc_id, label, text, revised_at)``.  A day's training rows are
    each document's latest revision before that UTC day, if labelled, and its test rows the
    documents first labelled on it.  Empty and stray classes are set aside day by day.
    """
    order = F.struct("revised_at", "label", "text")
    # Only the last revision of a day is ever trained on, which bounds the rows of a document.
    daily = log.groupBy("doc_id", utc_day("revised_at").alias("day")).agg(F.max_by(F.struct("label", "text"), order).alias("r"))
    until = F.lead("day").over(Window.partitionBy("doc_id").orderBy("day"))
    spans = daily.withColumn("until", until).where("r.label IS NOT NULL").select(
        "doc_id", class_of("r.label").alias("label"), clean_table_text("r.text").alias("text"),
        F.array(F.struct(F.date_add("day", 1).alias("day"), F.lit(1).alias("n")),
                F.struct(F.date_add("until", 1).alias("day"), F.lit(-1).alias("n"))).alias("changes")).where("label != ''")
    first = log.where("label IS NOT NULL").groupBy("doc_id").agg(
        F.min_by(F.struct("label", "text", "revised_at"), order).alias("r"))
    tests = first.select("doc_id", class_of("r.label").alias("label"), clean_table_text("r.text").alias("text"),
                         utc_day("r.revised_at").alias("day"))
    days = tests.select("day").distinct()

    def per_day(frame: DataFrame, keys: list[str]) -> DataFrame:
        """Daily changes of the count of ``keys``."""
        return frame.select(*keys, F.inline("changes")).where("day IS NOT NULL").groupBy(*keys, "day").agg(F.sum("n").alias("n"))

    class_changes = per_day(spans, ["label"])
    numbers = S.numbered_classes(class_changes.select("label").distinct())
    by_class = class_changes.groupBy("label").agg(F.collect_list(F.struct("day", "n")).alias("changes"))
    sizes = by_class.join(numbers, "label").crossJoin(days).select("day", "class", _sparse_sum("changes").alias("n"))
    all_of_day = Window.partitionBy("day")
    kept = (F.col("n") > 0) & (F.col("n") * one_in >= F.sum("n").over(all_of_day))
    sizes = sizes.withColumn("n", F.when(kept, F.col("n")))
    classes = sizes.select(
        "day", "class", F.coalesce(F.log(F.col("n") / F.sum("n").over(all_of_day)), F.lit(NEVER)).alias("log_prior"),
        F.log(F.coalesce("n", F.lit(0)) + 2.0).alias("log_denom"))

    # A word's counts are summed once for each day on which a document to classify holds it.
    lines = S.scoring_lines(tests).join(tests.select("doc_id", "day"), "doc_id")
    wanted = lines.select("day", F.explode(F.array_distinct(scoring_tokens("text"))).alias("word")).distinct()
    word_changes = per_day(spans.select("label", "changes", F.explode(training_words("text")).alias("word")), ["label", "word"])
    by_word = word_changes.join(numbers, "label").groupBy("word", "class").agg(
        F.collect_list(F.struct("day", "n")).alias("changes")).groupBy("word").agg(
        F.collect_list(F.struct("class", "changes")).alias("seen"))
    counts = F.transform("seen", lambda entry: F.log(_sparse_sum(entry["changes"]) + 1.0))
    words = wanted.join(by_word, "word").select("word", "day", F.col("seen.class").alias("classes"), counts.alias("log_nums"))

    scores = S.sum_class_parts(lines, classes, words, ["day"]).where(F.col("score") > NEVER)
    best = S.best_per_id(scores, "class").join(numbers, F.col("predicted") == F.col("class")).select(
        "doc_id", F.col("label").alias("predicted"))
    trained = sizes.groupBy("day").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_train"))
    result = tests.join(best, "doc_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("label") == F.col("predicted")).cast("bigint").alias("n_correct"))
    return result.join(trained, "day", "left").select(
        "day", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_total", "n_correct",
        (F.col("n_correct") / F.col("n_total")).alias("accuracy"))
