"""Hashes of word windows over many texts at once.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z in lower case.  The texts of a batch share one buffer whose running hash
sums give the hash of any run of words by one subtraction.
"""

from __future__ import annotations

import numpy as np

# Lower-cases A-Z, keeps digits, a-z and all bytes of non-ASCII characters, and
# turns everything else into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
MIX = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            grow = lambda base: np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
            self.up, self.down = grow(BASE), grow(pow(BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


POWERS = Powers()


class Words:
    """The words of many texts in one buffer, with hashes of any run of words."""

    def __init__(self, texts: list[bytes]):
        clean = [b" ".join(text.translate(WORD_BYTES).split()) for text in texts]
        self.data = b" ".join(clean) + b" "
        raw = np.frombuffer(self.data, np.uint8)
        gaps = raw == 32
        self.starts = np.flatnonzero(~gaps & np.concatenate([[True], gaps[:-1]]))
        self.ends = np.flatnonzero(gaps & np.concatenate([[False], ~gaps[:-1]]))
        up, self._down = POWERS.get(len(raw) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(MIX[raw] * up[:-1], dtype=np.uint64)])
        # Number of the first word of each text, then the end; words per text.
        self.first = np.searchsorted(self.starts, np.cumsum([0, *(len(text) + 1 for text in clean)]))
        self.counts = np.diff(self.first)

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; none runs past the buffer."""
        n = max(0, len(self.starts) - length + 1)
        a, b = self.starts[:n], self.ends[length - 1 : length - 1 + n]
        return (self._sums[b] - self._sums[a]) * self._down[a]

    def span(self, word: int, length: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word + length - 1]]
