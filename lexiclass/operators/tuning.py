"""Fitting the model to its use: smoothing, vocabulary size and how far predictions can be trusted.

Several settings are compared in one pass.  The tokens of a line bring each class one sum
per setting, so neither a smoothing nor a vocabulary size needs a scoring run of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from lexiclass.functions.text import training_words
from lexiclass.operators import scoring as S
from lexiclass.operators import training as T
from lexiclass.operators.line_scores import CHUNK, add_gains, best_places, bring_counts, common_gains, lengths, line_terms, slices
from lexiclass.session import work_dir

SMOOTHINGS = (0.001, 0.01, 0.1, 0.5, 1.0, 2.0)
VOCABULARY_SIZES = (100, 1_000, 10_000, 100_000)
# Margins compare at this many decimals.
DECIMALS = 6


def _line_sums(seen: DataFrame, sums: list[Column]) -> DataFrame:
    """Per line, a map from each class to its ``sums``; ``seen`` has a row per token and class."""
    by_class = seen.repartition(*S.LINE_KEY).groupBy(*S.LINE_KEY, "class").agg(F.array(*sums).alias("sums"))
    return by_class.groupBy(*S.LINE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("class", "sums"))).alias("sums"))


def _sum_of(number: Column, setting: int) -> Column:
    """A class's sum under a setting, 0 if no token brought it one."""
    return F.coalesce(F.get(F.try_element_at("sums", number), F.lit(setting)), F.lit(0.0))


def _best_per_setting(lines: DataFrame, settings: int, score: Callable[[Column, int], Column]) -> DataFrame:
    """``(doc_id, setting, class)``: each id's best class under every setting.

    ``lines`` has an array ``classes``; ``score`` gives an entry's score under a setting, NULL
    if the class takes no part.
    """
    def best(setting: int) -> Column:
        scored = F.transform("classes", lambda c: F.struct(F.round(score(c, setting), 6).alias("score"), c["class"].alias("class")))
        return F.array_max(F.filter(scored, lambda entry: entry["score"].isNotNull()))

    found = lines.select("doc_id", F.posexplode(F.array(*map(best, range(settings)))).alias("setting", "best"))
    return found.where("best IS NOT NULL").groupBy("doc_id", "setting").agg(F.max("best").alias("best")).select(
        "doc_id", "setting", "best.class")


def _own_rows(rows: DataFrame) -> DataFrame:
    """``(doc_id, own, truth, alike)``: an id's rows by class, its greatest class, and whether all rows share one text."""
    text = F.md5("text")
    by_class = rows.groupBy("doc_id", "class").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.min(text).alias("low"), F.max(text).alias("high"))
    return by_class.groupBy("doc_id").agg(
        F.collect_list(F.struct("class", "n")).alias("own"), F.max("class").alias("truth"),
        (F.min("low") == F.max("high")).alias("alike"))


def _own_terms(rows: DataFrame, lines: DataFrame, words: DataFrame) -> DataFrame:
    """``(doc_id, text_key, own_terms)``: for a line's words, how many rows of its id hold them, by class.

    Entries are ``(class, tf, n, doc_freq)``.
    """
    own = rows.select("doc_id", "class", F.explode(training_words("text")).alias("word")).groupBy(
        "doc_id", "word", "class").agg(F.count(F.lit(1)).cast("int").alias("n")).groupBy("doc_id", "word").agg(
        F.collect_list(F.struct("class", "n")).alias("own"))
    terms = S.join_words(S.line_term_frequencies(lines), own, ["doc_id", "word"]).select(*S.LINE_KEY, "word", "tf", F.inline("own"))
    counts = words.select("word", "class", F.col("counts")[0].alias("doc_freq"))
    return S.join_words(terms, counts, ["word", "class"]).groupBy(*S.LINE_KEY).agg(
        F.collect_list(F.struct("class", "tf", "n", "doc_freq")).alias("own_terms"))


def best_without_own(corpus: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    """``(doc_id, truth, setting, class, score)``: each line's best class under a model of all rows but its id's own.

    Lines are scored where they lie by the model of all rows; what the id's own rows
    brought to it is taken off for the few classes that they have.
    """
    spark, path = corpus.sparkSession, work_dir(corpus.sparkSession, "classes")
    # Written first, as the numbers are used several times.
    S.numbered_classes(T.class_doc_counts(corpus), "n_docs").write.parquet(path)
    numbers = spark.read.parquet(path)
    n_docs = numbers.orderBy("class").toPandas()["n_docs"].to_numpy(float)
    number = F.broadcast(numbers.select("label", "class"))
    words = T.class_word_doc_counts(corpus).join(number, "label").select(
        "word", "class", F.array(F.col("doc_freq").cast("int")).alias("counts"))
    rows = corpus.where(F.col("doc_id").isNotNull()).join(number, "label")
    # Written too, so that whole texts aren't shuffled again for each use.
    path = work_dir(spark, "lines")
    S.join_grouped(S.scoring_lines(rows), _own_rows(rows), ["doc_id"], "doc_id").write.parquet(path)
    lines = spark.read.parquet(path)
    several = lines.where(~F.col("alike"))
    own_terms = _own_terms(rows.join(several.select("doc_id").distinct(), "doc_id", "left_semi"), several, words)
    brought, names, known = bring_counts(lines.join(own_terms, S.LINE_KEY, "left"), words)
    sent = spark.sparkContext.broadcast((names, known, n_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, n_docs = sent.value
        size = len(n_docs)
        common = [common_gains(known, size, s) for s in smoothings]
        for batch in slices(batches, max(1, CHUNK // max(1, size))):
            doc_id, truth, own, alike, own_terms, tokens, rare = batch.columns
            line, word, tf, table = line_terms(tokens, rare, names, known)
            # Rows of each id by class, and what is left of each class without them.
            own_line, flat = np.repeat(np.arange(len(own)), lengths(own)), own.flatten()
            own_class, own_n = flat.field("class").to_numpy() - 1, flat.field("n").to_numpy()
            left = n_docs - np.bincount(own_line * size + own_class, own_n, len(own) * size).reshape(-1, size)
            # Own counts of the words: those of the rows themselves if an id has one text only, else as joined.
            first = np.searchsorted(line, own_line)
            n_terms = np.where(alike.to_numpy(zero_copy_only=False)[own_line], np.searchsorted(line, own_line, "right") - first, 0)
            pair = np.repeat(np.arange(len(own_line)), n_terms)
            term = np.arange(len(pair)) + np.repeat(first - (np.cumsum(n_terms) - n_terms), n_terms)
            df = table.count_of(word[term], own_class[pair])
            more, more_line = own_terms.flatten(), np.repeat(np.arange(len(own)), pc.fill_null(pc.list_value_length(own_terms), 0).to_numpy())
            cell = np.concatenate([own_line[pair] * size + own_class[pair], more_line * size + more.field("class").to_numpy() - 1])
            times, n, df = (np.concatenate(parts) for parts in (
                (tf[term], more.field("tf").to_numpy()), (own_n[pair], more.field("n").to_numpy()), (df, more.field("doc_freq").to_numpy())))
            with np.errstate(divide="ignore"):
                prior = np.log(left) - np.log(left.sum(axis=1, keepdims=True))
            prior[left <= 0] = -np.inf
            for setting, s in enumerate(smoothings):
                scores = prior - lengths(tokens)[:, None] * np.log(left / s + 2)
                add_gains(scores, line, word, tf, np.zeros(len(own), int), table, common[setting], s)
                scores += np.bincount(cell, times * (np.log((df - n) / s + 1) - np.log(df / s + 1)), scores.size).reshape(scores.shape)
                at, best = best_places(scores, 1)
                yield pa.RecordBatch.from_arrays(
                    [doc_id.take(pa.array(at)), truth.take(pa.array(at)), pa.array(np.full(len(at), setting, np.int32)),
                     pa.array((best + 1).astype(np.int32)), pa.array(scores[at, best])], ["doc_id", "truth", "setting", "class", "score"])

    schema = StructType([lines.schema["doc_id"], lines.schema["truth"]]).add("setting", IntegerType()).add("class", IntegerType()).add("score", DoubleType())
    return brought.select("doc_id", "truth", "own", "alike", "own_terms", "tokens", "rare").mapInArrow(run, schema)


def smoothing_accuracy(corpus: DataFrame, smoothings: Sequence[float] = SMOOTHINGS) -> DataFrame:
    """``(smoothing, n_total, n_correct, accuracy, is_best)``: accuracy on unseen documents with each smoothing.

    Every document id is classified by a model of all rows but its own, which leave the
    model by taking their counts off.  Its true class is the greatest among its rows.  Rows
    without an id only train; an id without other rows to learn from isn't classified.
    The best smoothing has most documents right, ties go to the greatest.
    """
    best = best_without_own(corpus, smoothings).groupBy("doc_id", "setting").agg(
        F.max(F.struct(F.round("score", 6).alias("score"), "class")).alias("best"), F.max("truth").alias("truth"))
    result = best.groupBy("setting").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("best.class") == F.col("truth")).cast("bigint").alias("n_correct"))
    value = F.element_at(F.array(*[F.lit(float(s)) for s in smoothings]), F.col("setting") + 1)
    place = F.struct("n_correct", "smoothing")
    return result.withColumn("smoothing", value).select(
        "smoothing", "n_total", "n_correct", (F.col("n_correct") / F.col("n_total")).alias("accuracy"),
        (place == F.max(place).over(Window.partitionBy(F.lit(0)))).alias("is_best"))


def word_information(model: T.Model) -> DataFrame:
    """``(word, information)``: what a word's presence in a document tells about its class.

    This is their mutual information in nats, rounded to 12 decimals.
    """
    total = model.classes.select(F.sum("n_docs")).scalar().cast("double")

    def part(n: Column, of: Column) -> Column:
        return F.when(n > 0, n * F.log(n / of)).otherwise(0.0)

    df, size = F.col("doc_freq"), F.col("n_docs")
    # Classes without the word add nothing to the first sum.
    sums = model.word_counts.join(model.classes.select("label", "n_docs"), "label").groupBy("word").agg(
        F.sum(part(df, size) + part(size - df, size)).alias("split"), F.sum("doc_freq").alias("n")).withColumn("total", total)
    whole = part(F.col("n"), F.col("total")) + part(F.col("total") - F.col("n"), F.col("total"))
    return sums.select("word", F.round((F.col("split") - whole) / F.col("total"), 12).alias("information"))


def ranked_words(information: DataFrame) -> DataFrame:
    """``(word, information, rank)``: most informative words first, ties in order of the word.

    The table is sorted over all tasks and written; ranks follow from the sizes of its parts.
    """
    spark, path = information.sparkSession, work_dir(information.sparkSession, "ranked-words")
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    information.orderBy(F.desc("information"), "word").select(
        "word", "information", F.spark_partition_id().alias("part"), within.alias("place")).write.parquet(path)
    ordered = spark.read.parquet(path)
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return ordered.join(before, "part").select("word", "information", (F.col("before") + F.col("place") + 1).alias("rank"))


def vocabulary_accuracy(records: DataFrame, truth: DataFrame, model: T.Model, ranks: DataFrame,
                        sizes: Sequence[int] = VOCABULARY_SIZES) -> DataFrame:
    """``(max_words, n_words, n_total, n_correct, accuracy)`` with only the first words of ``ranks``.

    All other tokens are taken out of ``records`` before scoring; priors and probabilities
    stay those of the full model.  ``truth`` has ``(doc_id, label)``.
    """
    numbers = S.numbered_classes(model.classes, "n_docs", "prior", T.smoothing().alias("s"))
    classes = numbers.agg(F.collect_list(F.struct("class", F.log("prior").alias("log_prior"), S.log_denom())).alias("classes"))
    # Class 0 counts the tokens that stay.
    token = F.array(F.struct(F.lit(0).alias("class"), F.lit(1.0).alias("log_num")))
    words = ranks.where(F.col("rank") <= max(sizes)).select("word", "rank").join(model.word_counts, "word").join(numbers, "label").groupBy(
        "word", "rank").agg(F.concat(F.collect_list(F.struct("class", S.log_num())), token).alias("seen"))
    lines = S.scoring_lines(records)
    seen = S.join_words(S.line_term_frequencies(lines), words, ["word"]).select(*S.LINE_KEY, "tf", "rank", F.inline("seen"))
    sums = _line_sums(seen, [F.sum(F.when(F.col("rank") <= size, F.col("tf") * F.col("log_num")).otherwise(0.0)) for size in sizes])

    def score(entry: Column, setting: int) -> Column:
        return entry["log_prior"] + _sum_of(entry["class"], setting) - _sum_of(F.lit(0), setting) * entry["log_denom"]

    best = _best_per_setting(lines.select(*S.LINE_KEY).join(sums, S.LINE_KEY, "left").crossJoin(classes), len(sizes), score)
    right = best.join(numbers.select("label", "class"), "class").join(truth, ["doc_id", "label"], "left_semi").groupBy(
        "setting").agg(F.count(F.lit(1)).alias("n_correct"))
    every = ranks.agg(F.count(F.lit(1)).alias("n_ranked")).crossJoin(truth.agg(F.count(F.lit(1)).alias("n_total"))).select(
        "n_ranked", "n_total", F.posexplode(F.array(*[F.lit(size).cast("bigint") for size in sizes])).alias("setting", "max_words"))
    correct = F.coalesce("n_correct", F.lit(0)).cast("bigint")
    return every.join(right, "setting", "left").select(
        "max_words", F.least("max_words", "n_ranked").alias("n_words"), "n_total", correct.alias("n_correct"),
        F.try_divide(correct.cast("double"), F.col("n_total")).alias("accuracy"))


def trust_thresholds(rows: DataFrame, share: float = 0.95) -> DataFrame:
    """``(predicted, threshold)``: the least margin from which predictions of a class are reliable.

    ``rows`` has ``(predicted, margin, label)``.  Of those predicted as the class with the
    threshold or a greater margin, at least ``share`` are right.  Classes that never reach
    it are left out.  Margins are counted in buckets first, so no task sorts a whole class.
    """
    counts = rows.where(F.col("margin").isNotNull()).groupBy("predicted", F.round("margin", DECIMALS).alias("margin")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("hits")).withColumn(
        "bucket", F.floor(F.col("margin") * 100))
    higher = Window.partitionBy("predicted").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.groupBy("predicted", "bucket").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "predicted", "bucket", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("n", "hits")])
    inside = Window.partitionBy("predicted", "bucket").orderBy(F.desc("margin"))
    totals = counts.join(above, ["predicted", "bucket"]).select(
        "predicted", "margin", *[(F.sum(c).over(inside) + F.col(f"{c}_above")).alias(c) for c in ("n", "hits")])
    return totals.where(F.col("hits") / F.col("n") >= share).groupBy("predicted").agg(F.min("margin").alias("threshold"))
