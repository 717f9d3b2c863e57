"""Similarity join of documents on word n-grams by MinHash banding.

A document's set of five-word shingles is reduced to minimum hashes, cut into
bands; documents that agree on a band are candidates.  With 24 bands of 5 rows
a pair at similarity 0.8 is missed with probability below 1 in 10,000.
Candidates are then compared on their full shingle sets.

Documents with equal sets form one class and take part once.  Candidates are
gathered by their connected groups, and a large group is cut into tiles that
are compared two at a time, so no task holds more than two tiles and no list
of pairs is ever written: a tile pair yields link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.common import slices, text_bytes
from lexiclass.llm.components import components
from lexiclass.llm.word_windows import Words
from lexiclass.session import work_dir

TILE = 400


def shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words, but at least one, is a single shingle.
    """
    words = Words(texts)
    runs = words.windows(size)
    found = []
    for first, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= size:
            found.append(np.unique(runs[first : first + count - size + 1]))
        else:
            short = words.span(first, count) if count else b""
            found.append(np.array([xxhash.xxh3_64_intdigest(short)] if count else [], np.uint64))
    return found


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band; the sets must not be empty."""
    draw = np.random.default_rng(3)
    values = np.concatenate(sets)
    values = ((values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for _ in range(rows):
            flip, factor = draw.integers(0, 1 << 32, 2, dtype=np.uint32)
            least = np.minimum.reduceat((values ^ flip) * (factor | np.uint32(1)), starts)
            key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys


def linked(a: list[np.ndarray], b: list[np.ndarray], least: float) -> np.ndarray:
    """Whether each set of ``a`` and each of ``b`` reach the Jaccard similarity ``least``."""
    both = a + b
    sizes = np.array([len(s) for s in both])
    owner = np.repeat(np.arange(len(both)), sizes)
    values = np.concatenate(both)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    # Shingles of one set alone add to no intersection.
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(a), len(b)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        for low in range(0, int(column[-1]) + 1, 8192):
            i, j = np.searchsorted(column, [low, low + 8192])
            held = np.zeros((len(both), 8192), np.float32)
            held[owner[i:j], column[i:j] - low] = 1
            common += held[: len(a)] @ held[len(a) :].T
    whole = sizes[: len(a), None] + sizes[None, len(a) :] - common
    return common >= least * whole - 1e-6


def roots(links: np.ndarray) -> np.ndarray:
    """The smallest position connected to each position of a symmetric link matrix."""
    label = np.arange(len(links))
    while True:
        near = np.minimum(label, np.where(links, label[None, :], len(label)).min(axis=1, initial=len(label)))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def by_key(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """The rows of each run of equal values in the first ``keys`` columns."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[:keys] != held[0][:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def similar_documents(
    docs: DataFrame, least: float = 0.8, size: int = 5, bands: int = 24, rows: int = 5
) -> DataFrame:
    """Near-duplicate class and number of links of every document.

    Returns ``doc_id``, ``class_id`` (smallest id reachable by links), ``n_links``
    (other rows whose similarity is ``least`` or more, copies included) and ``kept``
    (whether the document stands for its class).  Null, empty and wordless texts
    link with nothing.  ``doc_id`` must be unique for ``kept`` to leave one row.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "jaccard")
    source = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            sets = shingles(text_bytes(batch.column(1)), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                for i, row in zip(full, signatures([sets[i] for i in full], bands, rows).view(np.int64)):
                    keys[i] = row
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "digest", "keys"],
            )

    source.mapInArrow(sign, "doc_id bigint, digest binary, keys array<bigint>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    worded = signed.where("digest is not null")
    worded.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # Documents that agree on a band, each linked to the smallest of them.
    banded = signed.join(classes.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    banded = banded.select("doc_id", F.explode("keys").alias("key"))
    heads = banded.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(heads, "key").where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    groups = components(near)

    # Tiles of a group, paired with each other.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = (
        groups.join(sizes, "component")
        .join(classes.select(F.col("first").alias("id"), "copies"), "id")
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    )
    wanted = members.select(F.col("id").alias("doc_id"), "component", "copies", "tile", "tiles")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5, 1 << 20):
            sets = [s.tobytes() for s in shingles(text_bytes(batch.column(5)), size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sets, pa.binary())], names)

    names = ["doc_id", "component", "copies", "tile", "tiles", "shingles"]
    texts = wanted.join(source, "doc_id").select(*names[:5], "text")
    sets = texts.mapInArrow(gather, "doc_id bigint, component bigint, copies bigint, tile int, tiles int, shingles binary")
    pairs = (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                "tile", "doc_id", "copies", "shingles")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, 3):
            low, high = group[0][1:3]
            group.sort(key=lambda row: (row[3], row[4]))
            n = len(group) if low == high else sum(row[3] == low for row in group)
            sets = [np.frombuffer(row[6], np.uint64) for row in group]
            links = np.zeros((len(group), len(group)), bool)
            if low == high:
                links = linked(sets, sets, least)
                np.fill_diagonal(links, False)
            elif 0 < n < len(group):
                links[:n, n:] = linked(sets[:n], sets[n:], least)
                links |= links.T
            ids = np.array([row[4] for row in group], np.int64)
            copies = np.array([row[5] for row in group], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(links @ copies), pa.array(ids[roots(links)])], ["a", "n", "b"]
            )

    pairs.mapInArrow(compare, "a bigint, n bigint, b bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    result = (
        classes.join(counts, "first", "left")
        .join(joined.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("digest", F.coalesce("component", "first").alias("class_id"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        signed.select("doc_id", "digest").join(result, "digest", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )
