"""Benchmark decontamination by a broadcast set of word windows.

The benchmark texts are cut into windows of consecutive words.  Their hashes
go to every task as one sorted array of bounded size; documents are scanned
once, window by window, and every hash hit is verified on the words themselves.
A benchmark with more windows than the bound is split into parts that are
scanned one after another, so memory per task stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.common import slices, text_bytes
from lexiclass.llm.word_windows import Words

FILTER_BITS = 20


def benchmark_windows(rows: list[tuple[str | None, str | None]], size: int) -> dict[int, dict[int, dict[bytes, set]]]:
    """Windows by length, then by hash, then by words, with the items that hold them.

    An item with fewer than ``size`` words, but at least one, is a single window.
    """
    found: dict[int, dict[int, dict[bytes, set]]] = {}
    words = Words([(text or "").encode("utf-8", "replace") for _, text in rows])
    hashes: dict[int, np.ndarray] = {}
    for (item, _), first, count in zip(rows, words.first.tolist(), words.counts.tolist()):
        length = min(size, count)
        if length:
            if length not in hashes:
                hashes[length] = words.windows(length)
            for at in range(first, first + count - length + 1):
                same = found.setdefault(length, {}).setdefault(int(hashes[length][at]), {})
                same.setdefault(words.span(at, length), set()).add(item)
    return found


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], size: int) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``n_words``, hit word positions and item ids."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows(items, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for length, windows in shared.value.items():
            hashes = np.array(sorted(windows), np.uint64)
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[hashes >> np.uint64(64 - FILTER_BITS)] = True
            known[length] = hashes, likely, windows
        for batch in slices(batches, 2, 1 << 20):
            words = Words(text_bytes(batch.column(2)))
            last = np.repeat(words.first[1:], words.counts)
            hits: dict[int, set] = {}
            items_of: dict[int, set] = {}
            for length, (hashes, likely, windows) in known.items():
                found = words.windows(length)
                at = np.flatnonzero(likely[found >> np.uint64(64 - FILTER_BITS)])
                at = at[at + length <= last[at]]
                at = at[np.isin(found[at], hashes)]
                for word in at.tolist():
                    items = windows[int(found[word])].get(words.span(word, length))
                    if items:
                        doc = int(np.searchsorted(words.first, word, "right")) - 1
                        place = word - int(words.first[doc])
                        hits.setdefault(doc, set()).update(range(place, place + length))
                        items_of.setdefault(doc, set()).update(items)
            n = range(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(words.counts, pa.int64()),
                    pa.array([sorted(hits.get(i, ())) for i in n], pa.list_(pa.int32())),
                    pa.array([sorted(x for x in items_of.get(i, ()) if x is not None) for i in n], pa.list_(pa.string())),
                ],
                ["doc_id", "digest", "n_words", "hits", "items"],
            )

    source = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, digest bigint, n_words bigint, hits array<int>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, most_words: int = 1_000_000) -> DataFrame:
    """Benchmark windows found in each document.

    Returns ``doc_id``, ``digest``, ``n_words``, ``hits`` (numbers of the words inside
    a window of the benchmark) and ``items`` (ids of the benchmark texts found, sorted
    as strings).  Null and empty texts have no words.  Rows equal in id and text give
    one row.  Each scan holds the windows of about ``most_words`` benchmark words; a
    larger benchmark takes several scans.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word and its gap take two characters at least.
    parts = max(1, math.ceil(total / 2 / most_words))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for k in range(parts):
        rows = [tuple(row) for row in items.where(part == k).collect()]
        one = _scan(docs, rows, size)
        found = one if found is None else found.unionByName(one)
    return found.groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
