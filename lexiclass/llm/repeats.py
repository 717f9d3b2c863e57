"""Removal of long repeated strings by suffix arrays.

A string of ``length`` bytes that occurs twice has the same smallest hash among
the short strings inside it, wherever it occurs.  These anchors, about one in
eighty bytes, are grouped over all documents; an anchor that occurs once rules
out every string around it.  Surroundings of a repeated anchor that are equal
as a whole are repeats by themselves.  Only surroundings that differ are
fetched as text and go into suffix arrays, in which the intervals of the common
prefix array that can't be extended to the left are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lexiclass.llm.common import slices, text_bytes
from lexiclass.llm.word_windows import MIX, POWERS
from lexiclass.session import work_dir

# Bytes of an anchor, surroundings in one tile of a large group, and bytes in one suffix array.
ANCHOR = 32
TILE = 8_000
ARRAY_BYTES = 1 << 20


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values, from block-wise running minima."""
    size = -(-(len(values) + width) // width) * width
    blocks = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + len(values)]
    return np.minimum(np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: len(values)], ahead)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The strings of ``length`` bytes, gathered by the anchor that each of them chooses.

    Neighbouring strings choose the same anchor, the first of the smallest hashes inside
    them, and so share one row: text number, first byte and end of the stretch that they
    cover, hash of the anchor, hash of the stretch.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    if not len(raw) or sizes.max() < length:
        return (np.zeros(0, np.int64),) * 5
    up, down = POWERS.get(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(MIX[raw] * up[:-1], dtype=np.uint64)])
    n = len(raw) - ANCHOR + 1
    order = (sums[ANCHOR:] - sums[:n]) * down[:n] * np.uint64(0xD6E8FEB86659FD93)
    order &= np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(n, dtype=np.uint64)
    chosen = (smallest(order, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(n, bool)
    for end, size in zip(ends.tolist(), sizes.tolist()):
        whole[max(end - size, end - length + 1) : end] = False
    at = np.flatnonzero(whole)
    chosen = chosen[at]
    turn = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)]))
    start, anchor = at[turn], chosen[turn]
    end = at[np.append(turn[1:], len(at)) - 1] + length
    text = np.searchsorted(ends, start, "right")
    first = ends[text] - sizes[text]
    key = (sums[anchor + ANCHOR] - sums[anchor]) * down[anchor]
    around = (sums[end] - sums[start]) * down[start]
    around ^= (anchor - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (end - start).astype(np.uint64)
    return text, start - first, end - first, key.view(np.int64), around.view(np.int64)


def maximal_repeats(suffixes: list[tuple[bytes, int, int]], length: int) -> Iterator[tuple[int, list[int]]]:
    """Maximal repeats among suffixes that agree on their first ``length`` bytes.

    A suffix is its further bytes, the byte before it and its number.  In sorted order,
    a stack holds the open intervals of the common prefix lengths of neighbours.  An
    interval is maximal, and given out as its size and the numbers of all its
    occurrences, if different bytes come before them.
    """
    suffixes.sort()
    stack: list[tuple[int, int]] = []
    for i in range(1, len(suffixes) + 1):
        size = 0
        if i < len(suffixes):
            a, b = suffixes[i - 1][0], suffixes[i][0]
            least = min(len(a), len(b))
            differ = int.from_bytes(a[:least]) ^ int.from_bytes(b[:least])
            size = length + least - (differ.bit_length() + 7) // 8
        left = i - 1
        while stack and stack[-1][0] > size:
            held, left = stack.pop()
            found = suffixes[left:i]
            if any(f[1] != found[0][1] for f in found):
                yield held, [f[2] for f in found]
        if size and (not stack or stack[-1][0] < size):
            stack.append((size, left))


def covered(contexts: list[tuple[int, int, bytes]], length: int) -> list[list[tuple[int, int]]]:
    """The parts of each context, given as text id, first byte and bytes, that occur elsewhere too.

    The suffixes are ordered by their first ``length`` bytes, of which only equality
    matters; those that stand alone, or all follow the same byte, drop out before
    the rest is sorted in full.  Contexts must not share a starting point.
    """
    data = b"".join(c[2] for c in contexts)
    sizes = np.array([len(c[2]) for c in contexts], np.int64)
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    raw = np.frombuffer(data, np.uint8)
    whole = np.ones(len(raw), bool)
    for end in ends.tolist():
        whole[end - length + 1 : end] = False
    at = np.flatnonzero(whole)
    up, down = POWERS.get(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(MIX[raw] * up[:-1], dtype=np.uint64)])
    prefix = (sums[at + length] - sums[at]) * down[at]
    order = np.argsort(prefix)
    prefix, at = prefix[order], at[order]
    before = np.concatenate([[0], raw[:-1].astype(np.int64)])
    # Nothing that could be compared comes before a context.
    before[firsts] = -1 - np.arange(len(contexts))
    cuts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    varied = np.minimum.reduceat(before[at], cuts) != np.maximum.reduceat(before[at], cuts)
    marks = np.zeros(len(data) + 1, np.int64)
    stops = np.append(cuts[1:], len(at))
    for a, b in zip(cuts[varied].tolist(), stops[varied].tolist()):
        found = at[a:b]
        limits = ends[np.searchsorted(ends, found, "right")].tolist()
        rows = [(data[i + length : end], c, i) for i, end, c in zip(found.tolist(), limits, before[found].tolist())]
        for size, places in maximal_repeats(rows, length):
            for i in places:
                marks[i] += 1
                marks[i + size] -= 1
    inside = np.cumsum(marks)[:-1] > 0
    # Runs end with their context.
    turn = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
    begins = np.union1d(np.flatnonzero(turn == 1), firsts[inside[firsts]])
    closes = np.union1d(np.flatnonzero(turn == -1), ends[inside[ends - 1]])
    result: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for a, b, i in zip(begins.tolist(), closes.tolist(), np.searchsorted(ends, begins, "right").tolist()):
        shift = contexts[i][1] - int(firsts[i])
        result[i].append((a + shift, b + shift))
    return result


@F.pandas_udf(BinaryType())
def packed(text: pd.Series) -> pd.Series:
    """Each text as compressed UTF-8, so that joins move a third of its bytes."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pd.Series([pack((value or "").encode()) for value in text])


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges of each document inside a string of ``length`` bytes that starts elsewhere too.

    Returns ``doc_id`` and ``spans``, which may overlap, for documents that have any.
    Texts are taken as UTF-8; null and short texts have no spans.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeats")
    source = docs.select(F.col("doc_id").cast("long"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            text, start, end, key, around = anchors(text_bytes(batch.column(1)), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(key), pa.array(around)],
                ["doc_id", "start", "end", "key", "around"],
            )

    schema = "doc_id bigint, start int, end int, key bigint, around bigint"
    source.mapInArrow(find, schema).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    twice = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found.join(twice, "key", "left_semi").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    repeated.groupBy("key", "around").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"),
        F.min(F.col("end") - F.col("start")).alias("size"),
    ).write.parquet(f"{folder}/stretches")
    kinds = spark.read.parquet(f"{folder}/stretches")
    # Stretches that occur as a whole more than once are repeats from end to end.
    whole = repeated.join(kinds.where("n > 1").select("key", "around"), ["key", "around"], "left_semi")

    groups = kinds.groupBy("key").agg(F.count("*").alias("m"), F.min("n").alias("least")).where("m > 1 and least = 1")
    wanted = (
        kinds.join(groups, "key")
        .withColumn("tiles", F.ceil(F.col("m") / TILE).cast("int"))
        .select("doc_id", F.struct("start", "size", "key", "tiles", (F.col("n") == 1).alias("single")).alias("place"))
        .groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, 2, 1 << 20):
            rows = []
            for doc_id, places, packed in zip(*(c.to_pylist() for c in batch.columns)):
                text = unpack(packed)
                for p in places:
                    start = p["start"]
                    rows.append((p["key"], doc_id, start, p["tiles"], p["single"], text[start : start + p["size"]]))
            kinds_ = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds_)), ["key", "doc_id", "start", "tiles", "single", "text"])

    texts = wanted.join(source.select("doc_id", packed("text").alias("text")), "doc_id").mapInArrow(
        fetch, "key bigint, doc_id bigint, start int, tiles int, single boolean, text binary"
    )
    tile = F.pmod(F.xxhash64("doc_id", "start"), F.col("tiles")).cast("int")
    tiled = (
        texts.withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                "doc_id", "start", "single", "text")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arrays() -> Iterator[list[tuple]]:
            held: list[tuple] = []
            size = 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    # A new array starts between groups only, and always between two pairs of tiles
                    # of one key, which can hold the same tile.
                    if held and row[:3] != held[-1][:3] and (size > ARRAY_BYTES or row[0] == held[-1][0]):
                        yield held
                        held, size = [], 0
                    held.append(row)
                    size += len(row[6])
            if held:
                yield held

        for rows in arrays():
            spans = covered([(row[3], row[4], row[6]) for row in rows], length)
            out = [(row[3], a, b) for row, found in zip(rows, spans) if row[5] for a, b in found]
            if out:
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, zip(*out), [pa.int64(), pa.int32(), pa.int32()])), ["doc_id", "start", "end"]
                )

    parts = tiled.mapInArrow(compare, "doc_id bigint, start int, end int")

    spans = whole.select("doc_id", "start", "end").unionByName(parts)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


@F.pandas_udf(StructType([StructField("kept", BinaryType()), StructField("n_spans", LongType())]))
def without_spans(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The bytes of each compressed text outside its spans, and how many runs were cut out."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = []
    for value, cuts in zip(text, spans):
        data, at, parts = unpack(value), 0, []
        for start, end in sorted((c["start"], c["end"]) for c in cuts) if cuts is not None else ():
            if start > at or not parts:
                parts.append(data[at:start])
            at = max(at, end)
        rows.append((b"".join(parts) + data[at:], len(parts)))
    return pd.DataFrame(rows, columns=["kept", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without ``text`` but with ``n_bytes``, ``kept`` and ``n_spans``.

    ``kept`` holds the bytes of the text outside its repeated spans, ``n_spans`` counts the
    runs that are gone, ``n_bytes`` is the size of the whole text.  A null text counts
    as empty.
    """
    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("repeat_doc_id"), F.col("spans").alias("repeat_spans"))
    light = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).withColumn("text", packed("text"))
    joined = light.join(spans, F.col("doc_id") == F.col("repeat_doc_id"), "left")
    left = joined.withColumn("left", without_spans("text", "repeat_spans"))
    return left.select(*(c for c in light.columns if c != "text"), "left.kept", "left.n_spans")
