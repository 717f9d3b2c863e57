"""Scoring: natural-log class scores, arg-max prediction and rankings.

The score of a line ``d`` under class ``c`` is ``ln P(c)`` plus ``ln p(c, w)``
for every scoring token ``w`` of the line, repeats counted, where an unseen
word (the empty token included) costs ``ln(1 / (N_c + 2))``.  Every
probability of a class shares the denominator ``N_c + 2``, so

    score(d, c) = ln P(c) - T_d * ln(N_c + 2) + sum_w tf(d, w) * ln(df(c, w) + 1)

with ``T_d`` the token count and the sum over the words class ``c`` has seen.
Classes are numbered and the word table holds one row per word, with the
numbers and counts of the classes that saw it.  :mod:`lexiclass.operators.line_scores`
brings these to the lines.  Models that differ from day to day join them to the terms
instead, see :func:`sum_class_parts`.

A line is identified by ``(doc_id, text_key)``, where ``text_key`` is the
MD5 digest of its text: lines sharing an id stay separate and identical
lines are scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.text import scoring_tokens, term_counts
from lexiclass.operators.joins import join_grouped, join_words
from lexiclass.operators.line_scores import score_lines
from lexiclass.operators.training import Model, smoothing
from lexiclass.session import work_dir

LINE_KEY = ["doc_id", "text_key"]


def scoring_token_rows(records: DataFrame) -> DataFrame:
    """``(doc_id, pos, word)`` for every token of every record with an id."""
    return records.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(scoring_tokens("text")).alias("pos", "word")
    )


def scoring_lines(records: DataFrame) -> DataFrame:
    """``(doc_id, text_key, text)``: distinct lines with an id.

    Copies within a task collapse before the shuffle.
    """
    lines = records.where(F.col("doc_id").isNotNull()).select("doc_id", "text").distinct()
    return lines.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")


def line_term_frequencies(lines: DataFrame) -> DataFrame:
    """``(doc_id, text_key, word, tf)`` over scoring tokens of distinct lines."""
    return lines.select(*LINE_KEY, F.inline(term_counts("text")))


def numbered_classes(labels: DataFrame, *columns: str | F.Column) -> DataFrame:
    """``(label, *columns, class)``: classes numbered from 1 in label order.

    One task sorts the class table, which has a row per class only.
    """
    return labels.select("label", *columns, F.row_number().over(Window.orderBy("label")).alias("class"))


def sum_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, class, score)`` from rows ``(*keys, classes, parts)`` with an array entry per class."""
    return (
        parts.repartition(*keys)
        .select(*keys, F.inline(F.arrays_zip("classes", "parts")).alias("class", "part"))
        .where(F.col("part").isNotNull())
        .groupBy(*keys, "class")
        .agg(F.sum("part").alias("score"))
    )


def sum_class_parts(lines: DataFrame, classes: DataFrame, words: DataFrame, keys: list[str] = (),
                    log_nums: str | F.Column = "log_nums") -> DataFrame:
    """``(doc_id, text_key, class, score)`` for every distinct line and class.

    ``classes`` has ``(class, log_prior, log_denom)`` and ``words`` one row
    ``(word, classes, log_nums)`` per word.  With ``keys``, each line meets only
    the classes of its own key values, and the words too if they hold those keys;
    ``log_nums`` may pick the logarithms that belong to them.  A NULL logarithm
    stands for an unseen word.
    """
    keys = list(keys)
    per_key = classes.groupBy(*keys).agg(
        F.collect_list(F.struct("class", "log_prior", "log_denom")).alias("c"))
    sizes = lines.select(*keys, *LINE_KEY, F.size(scoring_tokens("text")).alias("n_tokens"))
    base = (sizes.join(per_key, keys) if keys else sizes.crossJoin(per_key)).select(
        *LINE_KEY, F.col("c.class").alias("classes"),
        F.transform("c", lambda c: c["log_prior"] - F.col("n_tokens") * c["log_denom"]).alias("parts"),
    )
    terms = lines.select(*keys, *LINE_KEY, F.inline(term_counts("text")))
    seen = join_words(terms, words, ["word", *[key for key in keys if key in words.columns]]).select(
        *LINE_KEY, "classes", F.transform(log_nums, lambda log_num: F.col("tf") * log_num).alias("parts"))
    return sum_parts(base.unionByName(seen), LINE_KEY)


def log_denom() -> F.Column:
    """What each token costs a class that hasn't seen it; with smoothing ``s`` other than 1, ``s`` is divided out."""
    return F.log((F.col("n_docs") + 2 * F.col("s")) / F.col("s")).alias("log_denom")


def log_num() -> F.Column:
    """What a token gains in a class that has seen it."""
    return F.log((F.col("doc_freq") + F.col("s")) / F.col("s")).alias("log_num")


def _model_tables(model: Model) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """The ``(label, class)`` table, classes and words as :func:`score_lines` takes them, and the smoothing."""
    spark, path = model.classes.sparkSession, work_dir(model.classes.sparkSession, "classes")
    # Written first, as the numbers are used several times.
    numbered_classes(model.classes, "n_docs", "prior", smoothing().alias("s")).write.parquet(path)
    numbers = spark.read.parquet(path)
    classes = numbers.select(F.lit(0).alias("model"), "class", F.log("prior").alias("log_prior"), log_denom())
    words = model.word_counts.join(F.broadcast(numbers), "label").select(
        "word", "class", F.array(F.col("doc_freq").cast("int")).alias("counts"))
    return numbers.select("label", "class"), classes, words, numbers.agg(F.max("s")).first()[0] or 1.0


def stored(model: Model) -> Model:
    """The model with its counts written to a working folder, so that several scorings count the corpus once."""
    spark, path = model.classes.sparkSession, work_dir(model.classes.sparkSession, "model")
    model.classes.write.parquet(f"{path}/classes")
    model.word_counts.write.parquet(f"{path}/words")
    return Model(spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/words"))


def best_line_scores(lines: DataFrame, model: Model, most: int) -> DataFrame:
    """``(doc_id, text_key, label, score)`` for the ``most`` best classes of every line.

    With a column ``also``, a label, the line's score for that class is returned too.  The
    best classes of an id are among the best ones of its lines.
    """
    numbers, classes, words, s = _model_tables(model)
    if "also" in lines.columns:
        known = numbers.select(F.col("label").alias("also"), "class")
        lines = lines.join(F.broadcast(known), "also", "left").drop("also").withColumnRenamed("class", "also")
    scores = score_lines(lines, classes, words, LINE_KEY, most, s)
    return scores.join(F.broadcast(numbers), "class").select(*LINE_KEY, "label", "score")


def _all_scores(lines: DataFrame, model: Model, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(*keep, scores)`` with an entry per class, and the ``(label, class)`` table."""
    numbers, classes, words, s = _model_tables(model)
    return score_lines(lines, classes, words, keep, s=s), numbers


def _by_label(scores: DataFrame, numbers: DataFrame, keep: list[str], name: str) -> DataFrame:
    rows = scores.select(*keep, F.posexplode("scores").alias("place", name)).withColumn("class", F.col("place") + 1)
    return rows.join(F.broadcast(numbers), "class").select(*keep, "label", name)


def line_class_scores(lines: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, text_key, label, score)`` for every line of :func:`scoring_lines` and class."""
    return _by_label(*_all_scores(lines, model, LINE_KEY), LINE_KEY, "score")


def class_scores(records: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, text, label, score)`` for every distinct line and class."""
    keep = ["doc_id", "text"]
    return _by_label(*_all_scores(scoring_lines(records), model, keep), keep, "score")


def _rank_key(score: str = "score", label: str = "label") -> F.Column:
    """Scores compare at 6 decimals, then the greatest label wins."""
    return F.struct(F.round(F.col(score), 6).alias("r"), F.col(label).alias("l"), F.col(score).alias("s"))


def best_per_id(line_scores: DataFrame, label: str = "label") -> DataFrame:
    """``(doc_id, predicted, score)``: the best (line, class) pair of each id."""
    best = F.max_by(F.struct(F.col(label).alias("label"), F.col("score")), _rank_key(label=label))
    return (
        line_scores.groupBy("doc_id")
        .agg(best.alias("b"))
        .select("doc_id", F.col("b.label").alias("predicted"), F.col("b.score").alias("score"))
    )


def predict(records: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, predicted, score)``, one row per distinct id with a line."""
    return best_per_id(best_line_scores(scoring_lines(records), model, 1))


def token_likelihoods(records: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, pos, word, label, prob)`` for every token and class.

    The literal form of the scoring rule: the class's probability of the
    word if it saw the word, else its fallback.  Tokens meet one row per word,
    which holds the probabilities of all classes, and are expanded after that.
    """
    classes = model.classes.agg(F.collect_list(F.struct("label", F.col("unseen_prob").alias("prob"))).alias("unseen"))
    seen = model.words.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "prob"))).alias("seen"))
    words = seen.crossJoin(classes).select("word", F.transform("unseen", lambda c: F.struct(
        c["label"].alias("label"), F.coalesce(F.try_element_at("seen", c["label"]), c["prob"]).alias("prob"),
    )).alias("probs"))
    return (
        scoring_token_rows(records).join(words, "word", "left").crossJoin(classes)
        .select("doc_id", "pos", "word", F.inline(F.coalesce("probs", "unseen")))
    )


def class_best_scores(line_scores: DataFrame) -> DataFrame:
    """``(doc_id, label, score)``: each class's best score over an id's lines."""
    return line_scores.groupBy("doc_id", "label").agg(F.max("score").alias("score"))


def top_classes(line_scores: DataFrame, k: int) -> DataFrame:
    """``(doc_id, rank, label, score)`` for the ``k`` best classes of each id.

    Classes rank by their best score over the id's lines, rounded to 6
    decimals, ties to the greatest label.  A window holds one id's classes.
    """
    best = class_best_scores(line_scores)
    order = Window.partitionBy("doc_id").orderBy(
        F.round("score", 6).desc(), F.col("label").desc(), F.col("score").desc()
    )
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("doc_id", "rank", "label", "score")
    )


def prediction_margins(line_scores: DataFrame) -> DataFrame:
    """``(doc_id, predicted, margin)``: best minus second-best class score."""
    top2 = top_classes(line_scores, 2)
    return top2.groupBy("doc_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("label"))).alias("predicted"),
        (F.max(F.when(F.col("rank") == 1, F.col("score")))
         - F.max(F.when(F.col("rank") == 2, F.col("score")))).alias("margin"),
    )


def deciding_lines(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """``(doc_id, text_key)``: the line that each id's prediction came from.

    Among an id's lines whose score for the predicted class reaches the
    winning rounded score, the greatest text is chosen.
    """
    place = F.struct(F.round("score", 6).alias("r"), F.col("label").alias("l"), F.col("text").alias("t"))
    return scores.join(lines, LINE_KEY).groupBy("doc_id").agg(F.max_by("text_key", place).alias("text_key"))


def posterior_probabilities(records: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, label, posterior)`` over the line each prediction came from.

    The class scores of the line are normalised with a max-shifted softmax.
    """
    spark, path = records.sparkSession, work_dir(records.sparkSession, "deciding-lines")
    model, lines = stored(model), scoring_lines(records)
    # Written first, as the second scoring reads the lines twice and would find them anew each time.
    lines.join(deciding_lines(lines, best_line_scores(lines, model, 1)), LINE_KEY, "left_semi").write.parquet(path)
    chosen = spark.read.parquet(path)
    scores, numbers = _all_scores(chosen, model, ["doc_id"])
    shifted = F.transform(F.array(F.array_max("scores")), lambda top: F.transform("scores", lambda score: F.exp(score - top)))[0]
    total = F.aggregate("scores", F.lit(0.0), lambda a, w: a + w)
    shares = scores.withColumn("scores", shifted).withColumn("total", total)
    rows = shares.select("doc_id", "total", F.posexplode("scores").alias("place", "w")).withColumn("class", F.col("place") + 1)
    return rows.join(F.broadcast(numbers), "class").select("doc_id", "label", (F.col("w") / F.col("total")).alias("posterior"))


def explanations(records: DataFrame, model: Model, most: int = 10) -> DataFrame:
    """``(doc_id, rank, predicted, runner_up, word, weight)``: the words that decided each prediction.

    A token's weight is what all its occurrences in the deciding line add to the score of
    the predicted class over that of the second-best one.  All weights of a line and the
    difference of the two priors' logarithms add up to the gap between the two scores.
    """
    lines = scoring_lines(records)
    scores = best_line_scores(lines, model, 2)
    chosen = deciding_lines(lines, scores)
    pair = top_classes(scores.join(chosen, LINE_KEY), 2).groupBy("doc_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("label"))).alias("predicted"),
        F.max(F.when(F.col("rank") == 2, F.col("label"))).alias("runner_up")).where("runner_up IS NOT NULL")
    sizes = model.classes.agg(F.map_from_entries(F.collect_list(F.struct("label", "n_docs"))).alias("sizes"), F.max(smoothing()).alias("s"))
    words = model.word_counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "doc_freq"))).alias("counts"))
    terms = lines.join(chosen, LINE_KEY).join(pair, "doc_id").select(
        "doc_id", "predicted", "runner_up", F.inline(term_counts("text")))
    # Words that no class has seen have a weight too, so they join the table as rows without counts.
    unknown = terms.select("word").distinct().select("word", F.lit(None).cast("map<string,bigint>").alias("counts"))
    words = words.unionByName(unknown).groupBy("word").agg(F.first("counts", ignorenulls=True).alias("counts"))

    def log_prob(label: str) -> F.Column:
        seen = F.coalesce(F.try_element_at("counts", F.col(label)), F.lit(0))
        return F.log(seen + F.col("s")) - F.log(F.try_element_at("sizes", F.col(label)) + 2 * F.col("s"))

    weighted = join_words(terms, words, ["word"]).crossJoin(sizes).select(
        "doc_id", "predicted", "runner_up", "word",
        F.round(F.col("tf") * (log_prob("predicted") - log_prob("runner_up")), 6).alias("weight"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("word"))
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "doc_id", "rank", "predicted", "runner_up", "word", "weight")
