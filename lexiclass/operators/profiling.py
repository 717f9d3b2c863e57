"""Profiles of the corpus and the trained vocabulary.

These inspect training and test data the way a data team checks a
classifier's inputs: vocabulary sizes and document frequencies, the most
frequent and the most distinctive words of each class, token counts and
out-of-vocabulary rates of the documents to classify, repeated ids and
leakage between the training and test sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.text import scoring_tokens, training_words
from lexiclass.operators.scoring import LINE_KEY, join_words, line_term_frequencies


def digest(col: str) -> F.Column:
    """128-bit MD5 digest of a string, a compact stand-in in distinct counts."""
    return F.unhex(F.md5(F.col(col)))


def vocabulary_doc_freq(word_counts: DataFrame) -> DataFrame:
    """``(word, doc_freq, n_classes)`` from class/word counts.

    Summing the per-class counts avoids a distinct count: each class/word
    pair is one class using the word.
    """
    return word_counts.groupBy("word").agg(
        F.sum("doc_freq").alias("doc_freq"), F.count(F.lit(1)).alias("n_classes")
    )


def class_vocabulary_sizes(corpus: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``(label, n_docs, n_words, n_wordless)`` per class."""
    per_class = corpus.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.size(training_words("text")) == 0).cast("bigint").alias("n_wordless"),
    )
    vocab = word_counts.groupBy("label").agg(F.count(F.lit(1)).alias("n_words"))
    return per_class.join(vocab, "label", "left").select(
        "label", "n_docs", F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"), "n_wordless"
    )


def top_words_per_class(words: DataFrame, k: int = 10) -> DataFrame:
    """``(label, rank, word, doc_freq, prob)``: the ``k`` most frequent words per class.

    The rank filter lets Spark keep only ``k`` rows per class in each task
    before the shuffle, so a class's whole vocabulary never meets in one task.
    """
    order = Window.partitionBy("label").orderBy(F.col("doc_freq").desc(), F.col("word").asc())
    return (
        words.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("label", "rank", "word", "doc_freq", "prob")
    )


def distinctive_words_per_class(words: DataFrame, classes: DataFrame, k: int = 10) -> DataFrame:
    """``(label, rank, word, doc_freq, other_doc_freq, log_odds)``.

    ``log_odds`` compares the smoothed share of the class's lines containing
    the word with the same share over all other classes:
    ``ln((df + 1) / (N_c + 2)) - ln((df_rest + 1) / (N - N_c + 2))``.
    Every class that has words is listed; smoothing keeps one-off words low in
    classes of many lines.
    """
    totals = words.groupBy("word").agg(F.sum("doc_freq").alias("word_total"))
    n_all = classes.select(F.sum("n_docs")).scalar()
    scored = (
        words.join(totals, "word")
        .join(classes.select("label", "n_docs"), "label")
        .select(
            "label", "word", "doc_freq",
            (F.col("word_total") - F.col("doc_freq")).alias("other_doc_freq"),
            (F.log((F.col("doc_freq") + 1) / (F.col("n_docs") + 2))
             - F.log((F.col("word_total") - F.col("doc_freq") + 1) / (n_all - F.col("n_docs") + 2))
             ).alias("log_odds"),
        )
    )
    order = Window.partitionBy("label").orderBy(F.col("log_odds").desc(), F.col("word").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("label", "rank", "word", "doc_freq", "other_doc_freq", "log_odds")
    )


def document_token_counts(lines: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_tokens, n_empty, n_distinct)`` over distinct lines."""
    per_line = lines.select(
        "doc_id",
        F.size(scoring_tokens("text")).alias("n_tokens"),
        F.size(F.filter(scoring_tokens("text"), lambda t: t == "")).alias("n_empty"),
    ).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
    )
    distinct_tokens = (
        line_term_frequencies(lines).select("doc_id", "word").distinct()
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_line.join(distinct_tokens, "doc_id", "left").select(
        "doc_id", "n_lines", "n_tokens", "n_empty",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def doc_term_frequencies(lines: DataFrame) -> DataFrame:
    """``(doc_id, word, tf)``: token counts per id over its distinct lines."""
    return (
        line_term_frequencies(lines)
        .groupBy("doc_id", "word")
        .agg(F.sum("tf").cast("bigint").alias("tf"))
    )


def oov_token_rates(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_oov, oov_rate)`` against a ``(word)`` vocabulary."""
    tf = doc_term_frequencies(lines)
    vocab = vocabulary.select("word", F.lit(True).alias("known"))
    oov = join_words(tf, vocab, ["word"], "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("known").isNull(), F.col("tf")).otherwise(0)).cast("bigint").alias("n_oov")
    )
    sizes = lines.select("doc_id", F.size(scoring_tokens("text")).alias("n")).groupBy("doc_id").agg(
        F.sum("n").cast("bigint").alias("n_tokens")
    )
    return sizes.join(oov, "doc_id", "left").select(
        "doc_id", "n_tokens",
        F.coalesce("n_oov", F.lit(0)).cast("bigint").alias("n_oov"),
        F.try_divide(F.coalesce("n_oov", F.lit(0)).cast("double"), F.col("n_tokens")).alias("oov_rate"),
    )


def repeated_ids(records: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_texts, n_labels)`` for ids on two or more lines."""
    return (
        records.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(digest("text")).alias("n_texts"),
            F.count_distinct("label").alias("n_labels"),
        )
        .where(F.col("n_lines") >= 2)
    )


def id_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(doc_id, n_train, n_test, same_text)`` for ids in both record sets."""
    def keyed(records: DataFrame) -> DataFrame:
        return records.where(F.col("doc_id").isNotNull()).select("doc_id", digest("text").alias("text_key"))

    tr, te = keyed(train), keyed(test)
    n_train = tr.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_train"))
    n_test = te.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_test"))
    shared = (
        tr.distinct().join(te.distinct(), ["doc_id", "text_key"])
        .select("doc_id").distinct().withColumn("same_text", F.lit(True))
    )
    return n_train.join(n_test, "doc_id").join(shared, "doc_id", "left").select(
        "doc_id", "n_train", "n_test", F.coalesce("same_text", F.lit(False)).alias("same_text")
    )


def corpus_class_profile(lines_with_fields: DataFrame) -> DataFrame:
    """``(label, n_lines, n_copies, n_ids, mean_words, max_words)`` per class.

    ``lines_with_fields`` holds the raw ``line`` beside the parsed
    ``doc_id``, ``label`` and ``text`` of each well-formed line.
    """
    return (
        lines_with_fields.select(
            "label", "doc_id", digest("line").alias("line_key"),
            F.size(training_words("text")).alias("n_words"),
        )
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("line_key").alias("n_distinct"),
            F.count_distinct("doc_id").alias("n_ids"),
            F.avg("n_words").alias("mean_words"),
            F.max("n_words").cast("bigint").alias("max_words"),
        )
        .select("label", "n_lines", (F.col("n_lines") - F.col("n_distinct")).alias("n_copies"),
                "n_ids", "mean_words", "max_words")
    )


def unseen_labels(test_records: DataFrame, classes: DataFrame) -> DataFrame:
    """``(label, n_lines, n_ids)`` of test labels that are no trained class."""
    return (
        test_records.where(F.col("doc_id").isNotNull())
        .join(classes.select("label"), "label", "left_anti")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("doc_id").alias("n_ids"))
    )


def line_lengths(lines: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens)``: the largest token count among an id's distinct lines."""
    return lines.groupBy("doc_id").agg(
        F.max(F.size(scoring_tokens("text"))).cast("bigint").alias("n_tokens")
    )


__all__ = [
    "LINE_KEY",
    "class_vocabulary_sizes",
    "corpus_class_profile",
    "distinctive_words_per_class",
    "doc_term_frequencies",
    "document_token_counts",
    "id_overlap",
    "line_lengths",
    "oov_token_rates",
    "repeated_ids",
    "top_words_per_class",
    "unseen_labels",
    "vocabulary_doc_freq",
]
