"""Class scores of whole lines, with the word counts brought to the lines.

Lines and classes both grow with the data, so a row for each word of a line and class
would fill any disk.  Instead each line is scored where it lies.  The counts of the most
frequent words, at most :data:`SHARED` pairs of a word and a class, are sent to all
tasks.  All other words are rare and seen in few classes: their counts are joined to the
terms of the lines.  Of a line's scores, only those asked for leave the task.

Every line meets every class, and most of what they share are the few words that nearly
all texts hold.  The gains of these :data:`COMMON` words are a matrix product, which takes
a small part of the time of single additions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from lexiclass.functions.text import scoring_tokens, term_counts
from lexiclass.operators.joins import join_words
from lexiclass.session import work_dir

SHARED = 4_000_000
# Words known to most classes, whose gains are multiplied as a matrix.
COMMON = 512
# Scores and counts that a task holds at a time.
CHUNK = 1 << 20


@dataclass(frozen=True)
class Words:
    """Counts of words by class: those of word ``i`` lie from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    classes: np.ndarray  # numbered from 0
    counts: np.ndarray  # one column per model

    def extended(self, classes: pa.Array, counts: pa.Array) -> Words:
        """With more words behind the others, given as list arrays."""
        more = words_of(classes, counts, self.counts.shape[1])
        return Words(np.concatenate([self.starts, self.starts[-1] + more.starts[1:]]),
                     np.concatenate([self.classes, more.classes]), np.concatenate([self.counts, more.counts]))

    def count_of(self, word: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The first model's count of each word in one class; 0 if the class hasn't seen it."""
        low, end = self.starts[word], self.starts[word + 1]
        high = end.copy()
        # A word's classes ascend.
        while (low < high).any():
            middle = (low + high) // 2
            less = (low < high) & (self.classes[np.minimum(middle, len(self.classes) - 1)] < number)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(self.classes) - 1)
        return np.where((low < end) & (self.classes[at] == number), self.counts[at, 0], 0) if len(self.classes) else np.zeros(len(word), int)


def slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` rows."""
    for batch in batches:
        for low in range(0, batch.num_rows, most):
            yield batch.slice(low, most)


def words_of(classes: pa.Array, counts: pa.Array, models: int) -> Words:
    starts = np.concatenate([[0], np.cumsum(lengths(classes))])
    return Words(starts, flat(classes).astype(np.int32) - 1, flat(counts).astype(np.int32).reshape(-1, models))


def lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Common:
    """What the words known to most classes bring to each class."""

    places: np.ndarray  # row of a word in the tables, -1 for all other words
    gains: np.ndarray  # per model, a row for each of these words and a column for each class


def common_gains(words: Words, n_classes: int, s: float) -> Common:
    sizes = np.diff(words.starts)
    chosen = np.argsort(-sizes, kind="stable")[:COMMON]
    places = np.full(len(sizes) + 1, -1)
    places[chosen] = np.arange(len(chosen))
    gains = np.zeros((words.counts.shape[1], len(chosen), n_classes))
    for place, word in enumerate(chosen):
        entries = slice(words.starts[word], words.starts[word + 1])
        gains[:, place, words.classes[entries]] = np.log(words.counts[entries] / s + 1).T
    return Common(places, gains)


def add_gains(scores: np.ndarray, line: np.ndarray, word: np.ndarray, tf: np.ndarray, model: np.ndarray, words: Words,
              common: Common, s: float) -> None:
    """Add what each term ``(line, word, tf)`` brings to the classes that know the word; lines ascend."""
    # Words behind those of the table, which came with the lines, share its last place.
    place = common.places[np.minimum(word, len(common.places) - 1)]
    n_common, known = common.gains.shape[1], place >= 0
    if known.any():
        times = np.bincount(line[known] * n_common + place[known], tf[known], len(scores) * n_common).reshape(-1, n_common)
        for number, gains in enumerate(common.gains):
            rows = np.flatnonzero(model == number) if len(common.gains) > 1 else slice(None)
            scores[rows] += times[rows] @ gains
        line, word, tf = line[~known], word[~known], tf[~known]
    sizes = words.starts[word + 1] - words.starts[word]
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(line)]):
        if low == high:
            continue
        size, first = sizes[low:high], line[low]
        at = np.repeat(np.arange(low, high), size)
        entry = np.arange(len(at)) + np.repeat(words.starts[word[low:high]] - (np.cumsum(size) - size), size)
        gains = tf[at] * np.log(words.counts[entry, model[line[at]]] / s + 1)
        part = scores[first : line[high - 1] + 1]
        cell = (line[at] - first) * scores.shape[1] + words.classes[entry]
        part += np.bincount(cell, gains, part.size).reshape(part.shape)


def best_places(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``most`` best scores at 6 decimals, ties to the last column."""
    rounded, rows = np.rint(scores * 1e6), np.arange(len(scores))
    found = []
    for _ in range(min(most, scores.shape[1])):
        column = scores.shape[1] - 1 - np.argmax(rounded[:, ::-1], axis=1)
        there = rounded[rows, column] > -np.inf
        found.append((rows[there], column[there]))
        rounded[rows, column] = -np.inf
    return tuple(np.concatenate(part) for part in zip(*found))


def share_words(words: DataFrame, most: int) -> tuple[pa.Table, DataFrame | None]:
    """The most frequent words with at most ``most`` counts in all, and the table of the others, if any."""
    grouped = words.groupBy(F.floor(8 * F.log2("total")).alias("level")).agg(F.sum(F.size("classes")).alias("n"))
    levels, held, least = sorted(map(tuple, grouped.collect()), reverse=True), 0, None
    for level, n in levels:
        held += n
        if held > most:
            break
        least = level
    frequent = F.floor(8 * F.log2("total")) >= F.lit(least)
    shared = words.where(frequent if least is not None else F.lit(False)).select("word", "classes", "counts").toArrow()
    if held <= most:
        return shared, None
    return shared, words if least is None else words.where(~frequent)


def bring_counts(lines: DataFrame, words: DataFrame, models: int = 1) -> tuple[DataFrame, pa.Array, Words]:
    """The lines with their ``tokens`` and the counts of their ``rare`` words, and the words and counts for all tasks."""
    spark = lines.sparkSession
    path = work_dir(spark, "word-counts")
    entries = F.sort_array(F.collect_list(F.struct("class", "counts")))
    words.groupBy("word").agg(entries.alias("c"), F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("total")).select(
        "word", "total", F.col("c.class").alias("classes"), F.flatten("c.counts").alias("counts")).where("total > 0").write.parquet(path)
    # A session that allows no broadcast joins gets none here either.
    allowed = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    shared, others = share_words(spark.read.parquet(path), SHARED if allowed else 0)
    shared = shared.sort_by("word").combine_chunks()
    names, lists = shared["word"].combine_chunks(), [shared[c].combine_chunks() for c in ("classes", "counts")]

    key = ["doc_id", "text_key"]
    rows = lines.withColumn("tokens", scoring_tokens("text")).where("tokens IS NOT NULL")
    if others is None:
        rows = rows.withColumn("rare", F.lit(None).cast("array<struct<word:string,tf:int,classes:array<int>,counts:array<int>>>"))
    else:
        terms = lines.select(*key, F.inline(term_counts("text")))
        if len(names):
            terms = terms.join(F.broadcast(spark.read.parquet(path).join(others.select("word"), "word", "left_anti").select("word")), "word", "left_anti")
        rare = join_words(terms, others, ["word"]).groupBy(*key).agg(
            F.sort_array(F.collect_list(F.struct("word", "tf", "classes", "counts"))).alias("rare"))
        rows = rows.join(rare, key, "left")
    return rows, names, words_of(*lists, models)


def line_terms(tokens: pa.Array, rare: pa.Array, names: pa.Array, known: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """``(line, word, tf)`` for each known word of each line, lines ascending, and the counts of these words."""
    found = pc.fill_null(pc.index_in(tokens.flatten(), names), -1).to_numpy()
    line = np.repeat(np.arange(len(tokens)), lengths(tokens))[found >= 0]
    pairs, tf = np.unique(line * max(1, len(names)) + found[found >= 0], return_counts=True)
    line, word = np.divmod(pairs, max(1, len(names)))
    if rare.null_count == len(rare):
        return line, word, tf, known
    more = rare.flatten()
    line = np.concatenate([line, np.repeat(np.arange(len(tokens)), np.nan_to_num(pc.fill_null(pc.list_value_length(rare), 0).to_numpy()))])
    order = np.argsort(line, kind="stable")
    word = np.concatenate([word, len(names) + np.arange(len(more))])[order]
    return line[order], word, np.concatenate([tf, more.field("tf").to_numpy()])[order], known.extended(more.field("classes"), more.field("counts"))


def score_lines(lines: DataFrame, classes: DataFrame, words: DataFrame, keep: Sequence[str], most: int | None = None,
                s: float = 1.0) -> DataFrame:
    """Scores of every line: ``(*keep, class, score)`` for its ``most`` best classes, else ``(*keep, scores)`` for all.

    ``lines`` has ``doc_id``, ``text_key`` and ``text``.  With several models, its column
    ``model`` tells which one scores the line, from 0; a class in its column ``also`` is
    returned besides the best ones.  ``classes`` has ``(model, class, log_prior, log_denom)``, with
    classes numbered from 1.  ``words`` has ``(word, class, counts)`` for each word that a class
    has seen, with a count per model.  Equal scores at 6 decimals go to the last class.
    """
    spark = lines.sparkSession
    table = classes.toPandas()
    models, n_classes = (int(table[c].max()) + add if len(table) else 1 for c, add in (("model", 1), ("class", 0)))
    log_prior, log_denom = np.full((models, n_classes), -np.inf), np.zeros((models, n_classes))
    places = table["model"].to_numpy(int), table["class"].to_numpy(int) - 1
    log_prior[places], log_denom[places] = table["log_prior"].to_numpy(float), table["log_denom"].to_numpy(float)

    rows, names, known = bring_counts(lines, words, models)
    sent = spark.sparkContext.broadcast((names, known, log_prior, log_denom))
    model = F.col("model") if "model" in lines.columns else F.lit(0)
    also = F.col("also") if "also" in lines.columns else F.lit(None)
    rows = rows.select(*keep, model.cast("int").alias("_model"), also.cast("int").alias("_also"), "tokens", "rare")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, log_prior, log_denom = sent.value
        common = common_gains(known, log_prior.shape[1], s)
        for batch in batches:
            *kept, model, also, tokens, rare = batch.columns
            model, n_tokens = model.to_numpy(), lengths(tokens)
            line, word, tf, table = line_terms(tokens, rare, names, known)
            step = max(1, CHUNK // log_prior.shape[1])
            for low in range(0, batch.num_rows, step):
                high = min(low + step, batch.num_rows)
                a, b = np.searchsorted(line, [low, high])
                which = model[low:high]
                scores = log_prior[which] - n_tokens[low:high, None] * log_denom[which]
                if b > a:
                    add_gains(scores, line[a:b] - low, word[a:b], tf[a:b], which, table, common, s)
                columns = [c.slice(low, high - low) for c in kept]
                if most is None:
                    ends = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
                    yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))], [*keep, "scores"])
                    continue
                at, number = best_places(scores, most)
                wanted = pc.fill_null(also.slice(low, high - low), 0).to_numpy()
                if wanted.any():
                    # Once more for a class that is also among the best does no harm to any maximum.
                    named = np.flatnonzero(wanted)
                    at, number = np.concatenate([at, named]), np.concatenate([number, wanted[named] - 1])
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in columns), pa.array((number + 1).astype(np.int32)), pa.array(scores[at, number])],
                    [*keep, "class", "score"])

    schema = StructType([lines.schema[c] for c in keep])
    schema = schema.add("scores", ArrayType(DoubleType())) if most is None else schema.add("class", IntegerType()).add("score", DoubleType())
    return rows.mapInArrow(run, schema)
