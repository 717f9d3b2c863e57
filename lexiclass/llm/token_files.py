"""Token-id files of independent zstandard frames with a trailing seek table.

Layout of a file: frames of token ids (little-endian 32-bit numbers, whole
documents, about ``FRAME_IDS`` ids each), a skippable frame with the document
index, and a skippable frame with the seek table of the public seekable
format: compressed size, size and checksum of each frame.  Any zstandard tool
can decompress the whole file; a reader that wants some documents reads the
two tables and decompresses only the frames that hold them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.common import slices
from lexiclass.llm.encoders import encoder
from lexiclass.llm.packing import part_starts

FRAME_IDS = 65_536
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("n_tokens", "<u4")])


def checksum(data: bytes) -> int:
    """The lower half of the 64-bit xxHash, as the seekable format asks."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(out: BinaryIO, rows: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents in the order given; returns how many documents and ids there are."""
    pack = zstandard.ZstdCompressor(level=3).compress
    frames: list[tuple[int, int, int]] = []
    documents: list[tuple[int, int, int]] = []
    held: list[np.ndarray] = []
    size = total = 0

    def close() -> None:
        data = np.concatenate(held).astype("<u4").tobytes()
        packed = pack(data)
        out.write(packed)
        frames.append((len(packed), len(data), checksum(data)))
        held.clear()

    for doc_id, ids in rows:
        documents.append((doc_id, len(frames), len(ids)))
        held.append(ids)
        size, total = size + len(ids), total + len(ids)
        if size >= FRAME_IDS:
            close()
            size = 0
    if held:
        close()
    index = np.array(documents, DOCUMENT).tobytes()
    out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
    table = np.array(frames, ENTRY).tobytes()
    # The flag 0x80 says that entries have checksums.
    footer = struct.pack("<IBI", len(frames), 0x80, FOOTER_MAGIC)
    out.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer)
    return len(documents), total


class Reader:
    """Random access to a token-id file by document."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != FOOTER_MAGIC:
            raise ValueError("no seek table at the end of the file")
        at = end - 9 - frames * ENTRY.itemsize
        file.seek(at)
        self.frames = np.frombuffer(file.read(end - 9 - at), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"].astype(np.int64))])
        file.seek(int(self.starts[-1]) + 8)
        self.documents = np.frombuffer(file.read(at - 8 - int(self.starts[-1]) - 8), DOCUMENT)
        # Ids before each document in its own frame.
        sizes = np.concatenate([[0], np.cumsum(self.documents["n_tokens"].astype(np.int64))])
        firsts = np.searchsorted(self.documents["frame"], np.arange(frames))
        self.places = sizes[:-1] - sizes[firsts[self.documents["frame"]]]

    def frame(self, number: int) -> np.ndarray:
        """The ids of one frame, checked against its checksum."""
        self.file.seek(int(self.starts[number]))
        entry = self.frames[number]
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(entry["packed"])), int(entry["size"]))
        if checksum(data) != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(data, "<u4")

    def read(self, positions: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """``doc_id`` and ids of the documents at these positions in the file."""
        held, ids = -1, np.zeros(0, "<u4")
        for i in positions:
            doc_id, frame, n = self.documents[i]
            if frame != held:
                held, ids = frame, self.frame(int(frame))
            yield int(doc_id), ids[self.places[i] : self.places[i] + n]


def write_documents(docs: DataFrame, tokenizer: str, folder: str, end: int = 2) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order as files in ``folder``.

    Returns the table of finished files: ``part`` (their order), ``path``, ``n_docs``,
    ``n_tokens``.  It is written beside them once all tasks are done, so files of lost
    or repeated attempts are never read.  Null texts count as empty and hold only
    the end id; equal ids stand next to each other.  ``folder`` is a path or URI that
    all executors reach, on a file system that Arrow can open.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = source.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        part, name = TaskContext.get().partitionId(), f"{base}/ids-{uuid4().hex}.zst"
        words = encoder(tokenizer)

        def rows() -> Iterator[tuple[int, np.ndarray]]:
            for batch in slices(batches, 1, 1 << 20):
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(texts)):
                    yield doc_id, np.append(ids, np.uint32(end))

        with files.open_output_stream(name, compression=None) as out:
            n_docs, n_tokens = write_file(out, rows())
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    spark = docs.sparkSession
    ordered.mapInArrow(run, "part int, path string, n_docs bigint, n_tokens bigint").write.parquet(f"{folder}/finished")
    return spark.read.parquet(f"{folder}/finished")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the finished files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``."""
    finished = spark.read.parquet(f"{folder}/finished")
    shared = spark.sparkContext.broadcast(part_starts(finished, "part", "n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for part, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with files.open_input_file(path) as file:
                    reader, start = Reader(file), shared.value[part]
                    for a in range(0, len(reader.documents), 512):
                        rows = list(reader.read(range(a, min(a + 512, len(reader.documents)))))
                        sizes = np.array([len(ids) for _, ids in rows], np.int64)
                        places = start + np.concatenate([[0], np.cumsum(sizes)])
                        start = int(places[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([d for d, _ in rows], pa.int64()), pa.array(places[:-1]), pa.array(sizes),
                             pa.array([ids.tobytes() for _, ids in rows], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    spread = finished.select("part", "path").repartitionByRange(max(1, len(shared.value)), "part")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
