"""Packing by concatenation and cutting.

All documents form one long stream of token ids, cut every ``length`` ids.  The
first pass writes each task's ids with their place inside the task; the tasks'
totals, one number each, then give every document its place in the whole
stream, and the second pass cuts where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.common import slices
from lexiclass.llm.encoders import encoder
from lexiclass.session import work_dir


def part_starts(table: DataFrame, part: str, size: str) -> dict[int, int]:
    """Sum of ``size`` over all parts before each part; one number per part reaches the driver."""
    totals = sorted(map(tuple, table.groupBy(part).agg(F.sum(size)).collect()))
    return dict(zip((p for p, _ in totals), accumulate((n for _, n in totals), initial=0)))


def padded(length: int, most: int) -> int:
    """Size of a stored sequence: ``most``, unless its length is a power of two already."""
    return length if length & (length - 1) == 0 else most


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Cut all documents into sequences of ``length`` ids, one row per piece of a document.

    ``doc_id``; ``start``, the document's ids before the piece; ``length``; ``ids``, its ids
    as little-endian 32-bit numbers; ``doc_tokens`` with the end id that closes each
    document; ``sequence_id``; ``offset`` in the sequence.  Only the last sequence is
    short.  A null text counts as empty and gives the end id alone.  Repeated rows
    are packed as often as they occur.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, 1, 1 << 20):
            found = [np.append(ids, np.uint32(end)).astype("<u4") for ids in words.encode([t or "" for t in batch.column(1).to_pylist()])]
            sizes = [len(ids) for ids in found]
            starts = list(accumulate(sizes, initial=total))
            total = starts.pop()
            narrow = [ids.astype("<u2").tobytes() if ids.max() < 65536 else ids.tobytes() for ids in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(sizes), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(narrow, pa.binary())],
                ["doc_id", "part", "place", "doc_tokens", "ids"],
            )

    path = work_dir(spark, "packing")
    schema = f"doc_id {kind}, part int, place bigint, doc_tokens bigint, ids binary"
    source.mapInArrow(first, schema).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(part_starts(written, "part", "doc_tokens"))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value
        for batch in slices(batches, 4, 1 << 20):
            rows: list[tuple] = []
            _, parts, places, sizes, blobs = (c.to_pylist() for c in batch.columns)
            for i, (part, place, size, blob) in enumerate(zip(parts, places, sizes, blobs)):
                ids = np.frombuffer(blob, "<u2" if len(blob) == 2 * size else "<u4").astype("<u4").tobytes()
                at, start = before[part] + place, 0
                while start < size:
                    n = min(size - start, length - at % length)
                    rows.append((i, start, n, ids[4 * start : 4 * (start + n)], size, at // length, at % length))
                    start, at = start + n, at + n
            where, *columns = zip(*rows)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(where)), *map(pa.array, columns, kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return written.mapInArrow(second, schema)


def sequences(pieces: DataFrame, length: int = 1024, pad: int = 0) -> DataFrame:
    """Join packed pieces into rows of ``sequence_id``, ``ids`` and ``n_ids``, the ids before padding."""
    joined = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n_ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4")
                rows.append(np.pad(ids, (0, padded(n, length) - n), constant_values=pad).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.int64())), batch.column(2)], ["sequence_id", "ids", "n_ids"]
            )

    return joined.mapInArrow(run, "sequence_id bigint, ids array<bigint>, n_ids bigint")
