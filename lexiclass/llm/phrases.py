"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined by partitioning.  A phrase that occurs ``least`` times in all
texts occurs at least ``least / SHARDS`` times in one of :data:`SHARDS` shards.  So the
first pass mines each shard completely at that lower support, on 64-bit hashes.  The
phrases frequent in any shard are the candidates, and the second pass over the texts
counts them exactly, word by word.  Between the passes the candidates are a bitmap of
fixed size; a phrase that passes it by chance is counted too and then drops out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.llm.common import text_bytes
from lexiclass.session import work_dir

SHARDS = 4
BITMAP_BITS = 28
# Bytes of text that a task works through at once.
BLOCK = 4 << 20
# Bytes of text whose phrases are merged together.
BUCKET = 64 << 20
# Upper case to lower case, tabs to spaces, and characters that end a piece to a byte that UTF-8 never has.
BREAK = b"\xff"
FOLD = bytes.maketrans(b"\t.,;:!?\n\v\f\r", b" " + BREAK * 10)
SPACE = re.compile(rb"[ \xff]")


class Numbers(dict):
    """Numbers the words it is asked for in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """The words of one language in a block of text, as numbers from 1; 0 ends a piece.

    The first ``old`` words repeat the end of the block before, so that phrases across
    the border are whole; a phrase belongs to the block that holds its last word.
    """

    def __init__(self, lang: str, words: list[bytes], old: int):
        self.lang, self.old = lang, old
        numbers = Numbers({BREAK: 0})
        self.numbers = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.words = list(numbers)
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in self.words], np.uint64)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, starts, hashes)`` of all phrases of 2 to ``longest`` words."""
        hashed = self.hashes[self.numbers]
        starts = np.flatnonzero(self.numbers)
        codes = hashed[starts]
        for size in range(2, longest + 1):
            ends = starts + size - 1
            whole = ends < len(self.numbers)
            whole[whole] = self.numbers[ends[whole]] > 0
            starts, ends = starts[whole], ends[whole]
            codes = (codes[whole] ^ (codes[whole] >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashed[ends]
            new = ends >= self.old
            yield size, starts[new], codes[new] ^ (codes[new] >> np.uint64(29))

    def counts(self, starts: np.ndarray, size: int) -> tuple[list[bytes], np.ndarray]:
        """The distinct phrases of ``size`` words at ``starts`` and how often each occurs there."""
        codes = self.numbers[starts]
        for i in range(1, size):
            # Renumbered, codes stay small enough to take in one more word exactly.
            codes = np.unique(codes, return_inverse=True)[1] * len(self.words) + self.numbers[starts + i]
        _, first, counts = np.unique(codes, return_index=True, return_counts=True)
        columns = [[self.words[n] for n in self.numbers[starts[first] + i].tolist()] for i in range(size)]
        return list(map(b" ".join, zip(*columns))), counts


def cut(text: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that end between words."""
    start = 0
    while len(text) - start > size and (found := SPACE.search(text, start + size)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Block]:
    """Blocks of the texts of each language; the batches hold language and text."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    ends: dict[str, list[bytes]] = {}

    def block(lang: str) -> Block:
        end = ends.get(lang, [])
        words = end + b" ".join(held.pop(lang)).replace(BREAK, b" \xff ").split()
        sizes.pop(lang)
        ends[lang] = words[1 - longest :]
        return Block(lang, words, len(end))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            for part in cut(text.lower().translate(FOLD) + BREAK, BLOCK):
                held.setdefault(lang, []).append(part)
                sizes[lang] += len(part) + 64
                if sizes[lang] >= BLOCK:
                    yield block(lang)
        if sizes.total() >= 2 * BLOCK or len(ends) > 1000:
            # Texts of many languages together; every text held so far is complete.
            yield from [block(lang) for lang in list(held)]
            ends.clear()
    yield from [block(lang) for lang in list(held)]


def mined_shards(docs: DataFrame, longest: int, support: int, buckets: int) -> DataFrame:
    """``(bucket, shard, codes)``: the phrase hashes of each block, sorted and cut into ``buckets``.

    A hash keeps 32 bits below those of its bucket, and no more than ``support`` copies.
    """
    shift = 64 - (buckets - 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for block in blocks(batches, longest):
            codes = np.sort(np.concatenate([codes for _, _, codes in block.phrases(longest)]))
            codes = np.concatenate([codes[:support], codes[support:][codes[support:] != codes[:-support]]])
            cuts = np.searchsorted(codes, np.arange(1, buckets, dtype=np.uint64) << np.uint64(shift & 63))
            parts = [part.tobytes() for part in np.split((codes >> np.uint64(shift - 32)).astype("<u4"), cuts)]
            taken = [i for i, part in enumerate(parts) if part]
            yield pa.RecordBatch.from_arrays(
                [pa.array(taken, pa.int32()), pa.array([shard] * len(taken), pa.int8()), pa.array([parts[i] for i in taken], pa.binary())],
                ["bucket", "shard", "codes"])

    return docs.mapInArrow(run, "bucket int, shard tinyint, codes binary")


def candidate_bitmap(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bits of the phrase hashes that reach their share of ``least`` in one shard.

    Its size is fixed, so it can be sent to every task however many candidates there are.
    Hashes are gathered by bucket, and there are more buckets the longer the texts are.
    """
    support = -(-least // SHARDS)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(1, (size * longest // BUCKET).bit_length()))
    length = 1 << (BITMAP_BITS - bits)

    def frequent(parts: list[bytes]) -> np.ndarray:
        codes = np.sort(np.frombuffer(b"".join(parts), "<u4"))
        return codes[support - 1 :][codes[support - 1 :] == codes[: len(codes) - support + 1]]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*key, part) for batch in batches for *key, part in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, own in groupby(rows, lambda row: row[0]):
            found = np.zeros(length, bool)
            for _, shard in groupby(own, lambda row: row[1]):
                found[frequent([row[2] for row in shard]) >> np.uint32(32 + bits - BITMAP_BITS)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())], ["bucket", "bits"])

    gathered = mined_shards(docs, longest, support, 1 << bits).repartition("bucket").sortWithinPartitions("bucket", "shard")
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for bucket, part in gathered.mapInArrow(merge, "bucket int, bits binary").toLocalIterator():
        bitmap[bucket * len(part) : (bucket + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, size, n)``: all words, and the phrases that occur ``least`` times or more."""
    shared = docs.sparkSession.sparkContext.broadcast(candidate_bitmap(docs, longest, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, longest):
            new = np.flatnonzero(block.numbers[block.old :]) + block.old
            found = [(1, new)]
            for size, starts, codes in block.phrases(longest):
                bits = codes >> np.uint64(64 - BITMAP_BITS)
                taken = shared.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
                found.append((size, starts[taken > 0]))
            for size, starts in found:
                phrases, counts = block.counts(starts, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts.astype(np.int64))],
                    ["lang", "phrase", "size", "n"])

    counted = docs.mapInArrow(run, "lang string, phrase string, size int, n bigint")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 1) | (F.col("n") >= least))


def best_per_group(rows: DataFrame, group: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; parts of a group are cut down first."""
    parts = Window.partitionBy(group, F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    short = rows.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    return short.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, most: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words in each language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are left
    out, and repeated rows count as often as they occur.  Letters A-Z count as lower case,
    and phrases don't cross punctuation or line breaks.  A phrase that occurs ``a`` times, at
    least ``least``, is cut in two where ``a * a / (l * r)`` is lowest, ``l`` and ``r`` being
    the counts of the two sides; ``score`` is that ratio in millionths.  A phrase goes if a
    longer one makes up ``absorbed`` percent of its occurrences.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, at most
    ``most`` rows a language.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrases")
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(source, longest, least)
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)

    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Whole numbers of 38 digits keep the products exact.
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
                   "i -> array_join(slice(words, i, m), ' '))))")
    longer = phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = best_per_group(rows, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
