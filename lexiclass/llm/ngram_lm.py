"""Language-model scores from a trigram trie in Elias-Fano code.

The first level of the trie is the vocabulary, in order of word hashes.  An entry
of a lower level is coded as its parent's number times the size of the
vocabulary plus its word, so a level is one ascending sequence and a lookup is a
search relative to the context.  Each entry keeps its probability given the
context in two bytes; how far it is trusted against the shorter context depends
on how often and how evenly the context was seen, and is learnt by leaving
each occurrence out once.

Both lower levels are split into shards by the first two words.  Each shard is
one file in the shared work folder that scoring tasks map into memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.common import slices, text_bytes
from lexiclass.llm.elias_fano import Sequence, encode, open_arrays, write_arrays
from lexiclass.session import work_dir

# Stands for the end of a document; no word contains a line break.
END = b"\n"
SHARD_TOKENS = 2_000_000
TRUST = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.995])
PAIR_KINDS = 64
CACHED_WORDS = 600_000


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


def quantise(share: np.ndarray) -> np.ndarray:
    """A share in (0, 1] as two bytes on a logarithmic scale; 0 is kept for none.

    The scale ends near 2^-64, below one part of any count.
    """
    return np.rint(65535 + 1024 * np.log2(share)).astype(np.uint16)


SHARES = np.concatenate([[0], 2.0 ** ((np.arange(1, 65536) - 65535) / 1024)])


def word_kind(count: np.ndarray) -> np.ndarray:
    """Class of a one-word context: the magnitude of its count."""
    return np.minimum(31, np.log2(np.maximum(count, 1)).astype(np.int64))


def pair_kind(count: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Class of a two-word context: magnitude of its count, and how varied its followers are."""
    return np.minimum(15, np.log2(np.maximum(count, 1)).astype(np.int64)) * 4 + np.minimum(3, 4 * distinct // np.maximum(count, 1))


def gains(kind: np.ndarray, kinds: int, weight: np.ndarray, own: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Log-likelihood of each degree of trust for each class of contexts."""
    total = np.zeros((kinds, len(TRUST)))
    for k, trust in enumerate(TRUST):
        total[:, k] = np.bincount(kind, weight * np.log(trust * own + (1 - trust) * short), kinds)
    return total


class Vocabulary:
    """Word numbers from 1 and counts, from the mapped files of the first level."""

    def __init__(self, files: list[tuple[int, int, str]]):
        self.bounds = np.array([low for low, _, _ in files], np.int64)
        self.offsets = np.array([0, *accumulate(n for _, n, _ in files)], np.int64)
        arrays = [open_arrays(path) for _, _, path in files]
        self.levels, self.counts = [Sequence(a) for a in arrays], [a["count"] for a in arrays]
        self._known: dict[bytes, int] = {}

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, 0 for words that training has not seen."""
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        result = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(result < 0)
        if len(missing):
            asked = [words[i] for i in missing.tolist()]
            new = list(set(asked))
            hashes = np.fromiter(map(word_hash, new), np.int64, len(new))
            part = np.maximum(np.searchsorted(self.bounds, hashes, "right") - 1, 0)
            found = np.zeros(len(new), np.int64)
            for k in np.unique(part).tolist() if self.levels else ():
                at = np.flatnonzero(part == k)
                place = self.levels[k].find(hashes[at].astype(np.uint64))
                found[at] = np.where(place >= 0, place + self.offsets[k] + 1, 0)
            known.update(zip(new, found.tolist()))
            result[missing] = np.fromiter(map(known.__getitem__, asked), np.int64, len(asked))
        return result

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often training has seen each word; 0 for number 0."""
        result = np.zeros(len(numbers), np.int64)
        part = np.searchsorted(self.offsets, numbers - 1, "right") - 1
        for k in np.unique(part[numbers > 0]).tolist():
            at = np.flatnonzero((part == k) & (numbers > 0))
            result[at] = self.counts[k][numbers[at] - 1 - self.offsets[k]]
        return result


def in_order(pair: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The order of entries by pair, then by third word."""
    order = np.argsort(pair)
    ordered = pair[order]
    group = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])).astype(np.uint64)
    return order[np.argsort(group << np.uint64(32) | third[order].astype(np.uint64))]


def shard_of(pair: np.ndarray, shards: int) -> np.ndarray:
    return ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % shards


def count_words(docs: DataFrame, folder: str) -> list[tuple[int, int, str]]:
    """Write the first level: one file per range of word hashes, as (lowest hash, words, path)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            hashes = np.fromiter(map(word_hash, seen), np.int64, len(seen))
            batch = pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.fromiter(seen.values(), np.int64, len(seen)))], ["word", "n"])
            seen.clear()
            return batch

        for batch in slices(batches, 0, 4 << 20):
            for text in text_bytes(batch.column(0)):
                seen.update(tokens(text))
            if len(seen) > CACHED_WORDS:
                yield rows()
        if seen:
            yield rows()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if held:
            words, counts = (np.concatenate(x) for x in zip(*held))
            path = f"{folder}/words-{uuid4().hex}"
            write_arrays(path, encode(words.astype(np.uint64)) | {"count": counts})
            yield pa.RecordBatch.from_pydict({"low": [int(words[0])], "n": [len(words)], "path": [path]})

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    ordered = counted.repartitionByRange("word").sortWithinPartitions("word")
    ordered.mapInArrow(write, "low bigint, n bigint, path string").write.parquet(f"{folder}/words")
    return sorted(map(tuple, docs.sparkSession.read.parquet(f"{folder}/words").collect()))


class Model:
    """The trie's files with the learnt trust; small enough to send to every task."""

    def __init__(self, words: list[tuple[int, int, str]], tokens: int, shards: dict[int, str], pair: np.ndarray, triple: np.ndarray):
        self.words, self.tokens, self.shards, self.pair, self.triple = words, tokens, shards, pair, triple
        self.size = sum(n for _, n, _ in words)


def train(docs: DataFrame) -> Model:
    """Count and code all words, pairs and triples of ``docs.text``.

    Null texts count as empty and give an end alone.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-lm")
    words = count_words(docs, folder)
    total = sum(int(open_arrays(path)["count"].sum()) for _, _, path in words)
    size, shards = sum(n for _, n, _ in words), max(1, -(-total // SHARD_TOKENS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pack = Vocabulary(words), zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, 0, 8 << 20):
            texts = [[END, *tokens(text), END] for text in text_bytes(batch.column(0))]
            ids = vocabulary.numbers([word for text in texts for word in text])
            last = np.cumsum([len(text) for text in texts]) - 1
            # The second end only marks that nothing follows; it is no word.
            ids[last] = 0
            pairs = np.ones(len(ids), bool)
            pairs[last] = pairs[last - 1] = False
            at = np.flatnonzero(pairs)
            pair = ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1].astype(np.uint64)
            third = ids[at + 2].astype(np.uint32)
            shard = shard_of(pair, shards)
            order = in_order(pair, third)
            order = order[np.argsort(shard[order].astype(np.uint16 if shards < 65536 else np.int64), kind="stable")]
            pair, third, shard = pair[order], third[order], shard[order]
            fresh = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])]))
            n = np.diff(np.append(fresh, len(pair))).astype(np.uint32)
            pair, third, shard = pair[fresh], third[fresh], shard[fresh]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            rows = []
            for k, a, b in zip(range(shards), cuts.tolist(), cuts[1:].tolist()):
                if b > a:
                    steps = np.diff(pair[a:b], prepend=np.uint64(0))
                    # Byte planes of the steps compress better than the numbers.
                    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()
                    low = np.ascontiguousarray(third[a:b].view(np.uint8).reshape(-1, 4).T).tobytes()
                    rows.append((k, b - a, pack(planes + low + n[a:b].tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), [pa.int32(), pa.int64(), pa.binary()])), ["shard", "n", "data"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unpack = Vocabulary(words), zstandard.ZstdDecompressor().decompress
        held: list[tuple] = []

        def code(shard: int) -> pa.RecordBatch:
            pair, third, n = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = in_order(pair, third)
            pair, third, n = pair[order], third[order], n[order]
            fresh = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])]))
            pair, third, n = pair[fresh], third[fresh], np.add.reduceat(n.astype(np.int64), fresh)
            first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(pair))))
            seen = np.add.reduceat(n, first)
            a, b = (pair[first] >> np.uint64(32)).astype(np.int64), (pair[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            above = vocabulary.count(a)
            base = lambda numbers, less: (np.maximum(vocabulary.count(numbers) - less, 0) + 1) / (total - less + size + 1)
            known = above > 1
            pair_gain = gains(word_kind(above[known] - 1), 32, seen[known], (seen[known] - 1) / (above[known] - 1), base(b[known], 1))
            whole = third > 0
            third, n, parent = third[whole].astype(np.int64), n[whole], parent[whole]
            followed = np.bincount(parent, n, len(first)).astype(np.int64)
            distinct = np.bincount(parent, minlength=len(first))
            context, varied = followed[parent], distinct[parent]
            known = context > 1
            kind = pair_kind(context[known] - 1, varied[known] - (n[known] == 1))
            triple_gain = gains(kind, PAIR_KINDS, n[known], (n[known] - 1) / (context[known] - 1), base(third[known], 1))
            path = f"{folder}/shard-{uuid4().hex}"
            width = np.uint64(size + 1)
            pairs = {f"pair_{k}": v for k, v in encode(a.astype(np.uint64) * width + b.astype(np.uint64)).items()}
            triples = {f"triple_{k}": v for k, v in encode(parent.astype(np.uint64) * width + third.astype(np.uint64)).items()}
            write_arrays(path, pairs | triples | {
                "pair_share": quantise(seen / above), "triple_share": quantise(n / context),
                "kind": np.where(followed > 0, pair_kind(followed, distinct), 255).astype(np.uint8),
            })
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([path]), pa.array([pair_gain.ravel()], pa.list_(pa.float64())), pa.array([triple_gain.ravel()], pa.list_(pa.float64()))],
                ["shard", "path", "pair_gain", "triple_gain"],
            )

        now = -1
        for batch in batches:
            for shard, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                if held and shard != now:
                    yield code(now)
                now, raw = shard, np.frombuffer(unpack(data), np.uint8)
                steps = np.ascontiguousarray(raw[: 8 * n].reshape(8, n).T).view(np.uint64).ravel()
                third = np.ascontiguousarray(raw[8 * n : 12 * n].reshape(4, n).T).view(np.uint32).ravel()
                held.append((np.cumsum(steps, dtype=np.uint64), third, raw[12 * n :].view(np.uint32)))
        if held:
            yield code(now)

    counted = docs.select("text").mapInArrow(count, "shard int, n bigint, data binary")
    spread = counted.repartition(shards, "shard").sortWithinPartitions("shard")
    spread.mapInArrow(build, "shard int, path string, pair_gain array<double>, triple_gain array<double>").write.parquet(f"{folder}/shards")
    rows = spark.read.parquet(f"{folder}/shards").collect()
    best = lambda name, kinds: TRUST[sum((np.array(row[name]) for row in rows), np.zeros(kinds * len(TRUST))).reshape(kinds, -1).argmax(axis=1)]
    return Model(words, total, {row["shard"]: row["path"] for row in rows}, best("pair_gain", 32), best("triple_gain", PAIR_KINDS))


class Scorer:
    """Base and model scores of texts, from the mapped files of a model."""

    def __init__(self, model: Model):
        self.model, self.vocabulary = model, Vocabulary(model.words)
        self.files = {k: open_arrays(path) for k, path in model.shards.items()}
        level = lambda arrays, name: Sequence({k.removeprefix(name): v for k, v in arrays.items() if k.startswith(name)})
        self.levels = {k: (level(a, "pair_"), level(a, "triple_")) for k, a in self.files.items()}

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and model score of each text."""
        model, words = self.model, [[END, *tokens(text)] for text in texts]
        sizes = np.array([len(w) for w in words])
        ids = self.vocabulary.numbers([word for text in words for word in text])
        count = self.vocabulary.count(ids)
        base = (count + 1) / (model.tokens + model.size + 1)
        first = np.cumsum(sizes) - sizes
        own = np.ones(len(ids), bool)
        own[first] = False
        before = np.roll(ids, 1)
        shares = np.zeros((2, len(ids)))
        kind = np.full(len(ids), 255, np.int64)
        ask = np.flatnonzero(own & (ids > 0) & (before > 0))
        pair = before[ask].astype(np.uint64) << np.uint64(32) | ids[ask].astype(np.uint64)
        shard = shard_of(pair, self.shards)
        order = np.argsort(shard.astype(np.uint16 if self.shards < 65536 else np.int64), kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        width = np.uint64(model.size + 1)
        for k, (pairs, triples) in self.levels.items():
            at = ask[order[cuts[k] : cuts[k + 1]]]
            if not len(at):
                continue
            keys = before[at].astype(np.uint64) * width + ids[at].astype(np.uint64)
            place = pairs.find(keys)
            at, place = at[place >= 0], place[place >= 0]
            shares[0, at] = SHARES[self.files[k]["pair_share"][place]]
            # What follows the pair is scored in the pair's own shard.
            inner = at + 1 < len(ids)
            at, place = at[inner], place[inner]
            inner = own[at + 1]
            at, place = at[inner] + 1, place[inner]
            kind[at] = self.files[k]["kind"][place]
            child = triples.find(place.astype(np.uint64) * width + ids[at].astype(np.uint64))
            hit = (child >= 0) & (ids[at] > 0)
            shares[1, at[hit]] = SHARES[self.files[k]["triple_share"][child[hit]]]
        trust = np.where(before > 0, model.pair[word_kind(np.roll(count, 1))], 0)
        chance = (1 - trust) * base + trust * shares[0]
        trust = np.where(kind < 255, model.triple[np.minimum(kind, PAIR_KINDS - 1)], 0)
        chance = (1 - trust) * chance + trust * shares[1]
        total = lambda values: np.add.reduceat(np.where(own, values, 0), first)
        return sizes - 1, total(count > 0), total(np.log10(base)), total(np.log10(chance))

    @property
    def shards(self) -> int:
        return max(1, -(-self.model.tokens // SHARD_TOKENS))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10) of every document.

    The base is an add-one model of single words.  Null texts count as empty: an end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in slices(batches, 1, 8 << 20):
            n, known, base, own = scorer.score(text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
