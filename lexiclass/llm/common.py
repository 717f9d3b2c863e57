"""Small helpers shared by the operators: table access, folds and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number: crc32 of the key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def text_bytes(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that column ``text`` holds about ``most`` bytes a slice.

    A text longer than that stands alone in its slice, so memory is bounded by
    the longest text rather than by the number of rows in a batch.
    """
    for batch in batches:
        sizes = np.array([len(v) if v else 0 for v in batch.column(text).cast(pa.large_binary()).to_pylist()], np.int64)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` labelled documents of each class (0 and 1), as ``doc_id``, ``text`` and ``label``.

    Rows of the held-out fold and rows without a label are never taken.  The
    choice follows a hash of the id, so it is the same on every run; its size
    bounds what a driver-side fit reads, whatever the size of the tables.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        (fold(F.col("doc_id"), folds) != held_out) & F.col("label").isin(0, 1)
    )
    picked = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)
    ]
    chosen = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
