"""Approximate counts with bounded memory per group.

All sketches are Spark aggregates that merge partial results across tasks,
so every group is summarised in fixed-size state before and after the
shuffle:

* distinct words per class: DataSketches HLL (``hll_sketch_agg``), exact
  for small counts (list mode) and about 0.4% relative error at
  ``lg_k = 16``;
* most frequent words per class: DataSketches frequent items
  (``approx_top_k``), one for each of 64 parts of the vocabulary;
* score quantiles: Greenwald-Khanna (``percentile_approx``), which returns
  actual values;
* class/word document frequencies: a count-min sketch kept as a table of
  ``(label, row, cell, count)``, never larger than ``depth x width`` cells
  per class whatever the vocabulary; estimates never fall below the truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.operators.training import class_doc_counts, training_terms

HLL_LG_K = 16
TOP_K_TRACKED = 1_000_000
TOP_K_PARTS = 64
QUANTILE_ACCURACY = 10_000
CMS_WIDTH = 1 << 20
# Seeds of the count-min hash rows.
CMS_SEEDS = [11, 23, 37, 41]


def approx_class_vocabulary_sizes(corpus: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(label, n_docs, n_words_est)``: distinct training words per class."""
    sizes = training_terms(corpus).groupBy("label").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("n_words_est")
    )
    return class_doc_counts(corpus).join(sizes, "label", "left").select(
        "label", "n_docs", F.coalesce("n_words_est", F.lit(0.0)).alias("n_words_est")
    )


def approx_top_words(corpus: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED, parts: int = TOP_K_PARTS) -> DataFrame:
    """``(label, word, doc_freq_est)``: about the ``k`` most frequent words per class.

    A sketch errs by up to ``3.5 / tracked`` of all words it has read, so each sees only one
    part of the vocabulary, and the best words of all parts compete at the end.  Counts are
    then off by less than a thousandth of a class's lines while these average fewer than
    18,000 distinct words.
    """
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    top = training_terms(corpus).groupBy("label", part.alias("part")).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top")
    )
    found = top.select("label", F.explode("top").alias("t")).select(
        "label", F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("doc_freq_est")
    )
    order = Window.partitionBy("label").orderBy(F.desc("doc_freq_est"), "word")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def approx_score_quantiles(predictions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(predicted, n_docs, q25, q50, q75)`` of winning scores per predicted class."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return predictions.groupBy("predicted").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "predicted", "n_docs", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def _cells(word: str, width: int, seeds: list[int]) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col(word), F.lit(seed)), F.lit(width)).alias("cell"))
        for i, seed in enumerate(seeds)
    ]))


def count_min_sketch(terms: DataFrame, width: int = CMS_WIDTH, seeds: list[int] = CMS_SEEDS) -> DataFrame:
    """``(label, row, cell, count)``: a count-min sketch of words per class."""
    return (
        terms.select("label", _cells("word", width, seeds).alias("c"))
        .groupBy("label", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sketch_estimates(pairs: DataFrame, sketch: DataFrame, width: int = CMS_WIDTH,
                     seeds: list[int] = CMS_SEEDS) -> DataFrame:
    """``(label, word, doc_freq_est)``: the smallest cell over the sketch rows."""
    return (
        pairs.select("label", "word", _cells("word", width, seeds).alias("c"))
        .select("label", "word", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .join(sketch, ["label", "row", "cell"])
        .groupBy("label", "word")
        .agg(F.min("count").alias("doc_freq_est"))
    )


def sketched_word_counts(corpus: DataFrame, width: int = CMS_WIDTH, seeds: list[int] = CMS_SEEDS) -> DataFrame:
    """``(label, word, doc_freq_est, prob_est)`` from a count-min sketch per class."""
    terms = training_terms(corpus).select("label", "word")
    sketch = count_min_sketch(terms, width, seeds)
    estimates = sketch_estimates(terms.distinct(), sketch, width, seeds)
    return estimates.join(class_doc_counts(corpus), "label").select(
        "label", "word", "doc_freq_est",
        ((F.col("doc_freq_est") + 1) / (F.col("n_docs") + 2)).alias("prob_est"),
    )
