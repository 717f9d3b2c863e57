"""Elias-Fano coded sequences and the files that hold them, read through memory maps."""

from __future__ import annotations

import json

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as one file at a path or URI."""
    files, name = FileSystem.from_uri(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    head = json.dumps([[k, v.dtype.str, list(v.shape)] for k, v in arrays.items()]).encode()
    head += b" " * (-len(head) % 8)
    with files.open_output_stream(name, compression=None) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for value in arrays.values():
            data = np.ascontiguousarray(value).tobytes()
            out.write(data + bytes(-len(data) % 8))


def open_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the file system is mounted, else read."""
    files, name = FileSystem.from_uri(path)
    if isinstance(files, LocalFileSystem):
        raw = np.asarray(np.memmap(name, np.uint8, "r"))
    else:
        with files.open_input_file(name) as file:
            raw = np.frombuffer(file.read(), np.uint8)
    at = 8 + int.from_bytes(raw[:8].tobytes(), "little")
    found = {}
    for key, kind, shape in json.loads(raw[8:at].tobytes()):
        size = int(np.prod(shape)) * np.dtype(kind).itemsize
        found[key] = raw[at : at + size].view(kind).reshape(shape)
        at += size + -size % 8
    return found


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano code of ascending distinct 64-bit numbers.

    As many low bits as the numbers are apart on average stand side by side in ``low``;
    the rest is written in unary: for each value of the high part one bit per number,
    then a zero.  ``zeros`` counts the zeros before each 64-bit word.
    """
    n = len(values)
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    high = (values >> np.uint64(width)).astype(np.int64)
    bits = np.zeros(-(-((int(high[-1]) if n else 0) + n + 2) // 64) * 64, bool)
    bits[high + np.arange(n)] = True
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])[:-1]
    low = np.zeros(n * width // 64 + 2, np.uint64)
    if width:
        part, at = values & np.uint64((1 << width) - 1), np.arange(n) * width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        low[word[first]] = np.add.reduceat(part << shift, first)
        # At most one number reaches into the next word.
        over = np.flatnonzero(shift > 64 - width)
        low[word[over] + 1] |= part[over] >> (np.uint64(64) - shift[over])
    return {"bits": words, "zeros": zeros.astype(np.int64), "low": low, "width": np.array([width]), "last": values[-1:]}


class Sequence:
    """Search in an encoded sequence, for many numbers at once."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.bits, self.zeros, self.low = arrays["bits"], arrays["zeros"], arrays["low"]
        self.width = int(arrays["width"][0])
        self.last = int(arrays["last"][0]) if len(arrays["last"]) else -1

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Position of the zero with this number, from 0."""
        word = np.searchsorted(self.zeros, number, "right") - 1
        left = number - self.zeros[word]
        rest = ~self.bits[word]
        at = word * 64
        for size in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(rest & np.uint64((1 << size) - 1))
            on = left >= inside
            left = left - on * inside
            rest = np.where(on, rest >> np.uint64(size), rest)
            at = at + on * size
        return at

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each number, -1 where the sequence lacks it.

        Each distinct number is looked up once, in ascending order, which reads mapped files front to back.
        """
        result = np.full(len(values), -1, np.int64)
        ask = np.flatnonzero(values <= np.uint64(max(self.last, 0))) if self.last >= 0 else np.zeros(0, np.int64)
        if not len(ask):
            return result
        ask = ask[np.argsort(values[ask])]
        ordered = values[ask]
        fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        result[ask] = self._places(ordered[fresh])[np.cumsum(fresh) - 1]
        return result

    def _places(self, values: np.ndarray) -> np.ndarray:
        high = (values >> np.uint64(self.width)).astype(np.int64)
        begin = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1, 0)
        # The numbers that share the high part are the ones up to the next zero, mostly in the same word.
        gap = ~self.bits[begin >> 6] >> (begin & 63).astype(np.uint64)
        end = begin + np.bitwise_count((gap & (~gap + np.uint64(1))) - np.uint64(1))
        far = np.flatnonzero(gap == 0)
        end[far] = self._zero(high[far])
        start, stop = begin - high, end - high
        want, end = values & np.uint64((1 << self.width) - 1), stop.copy()
        live = np.flatnonzero(start < end)
        while len(live):
            middle = (start[live] + end[live]) >> 1
            less = self._low(middle) < want[live]
            start[live] = np.where(less, middle + 1, start[live])
            end[live] = np.where(less, end[live], middle)
            live = live[start[live] < end[live]]
        result = np.full(len(values), -1, np.int64)
        inside = np.flatnonzero(start < stop)
        hit = inside[self._low(start[inside]) == want[inside]]
        result[hit] = start[hit]
        return result

    def _low(self, at: np.ndarray) -> np.ndarray:
        at = at * self.width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        value = self.low[word] >> shift | self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return value & np.uint64((1 << self.width) - 1)
