"""Fast exact tokenizing: each distinct word goes through the tokenizer once.

A tokenizer that splits text into words first gives a word the same ids
wherever it stands.  So a worker process keeps the ids of the words it has met
and joins them; only new words, and texts with unusual white space, reach the
tokenizer.  The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import re
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
MARKS = ",.;:!?|*&#$%()\"-"
SPACE = re.compile(r"\s")
# Python takes these for white space, the tokenizers don't.
NOT_SPACE = re.compile(r"[\x1c-\x1f]")


def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    # The names of special tokens are ordinary text inside a document.
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordCache:
    """Ids of words as little-endian 32-bit bytes, filled in batches."""

    def __init__(self, path: str):
        self.tokenizer, self.known = load(path), {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, equal to those of the tokenizer itself."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = [self.split(text) for text in texts]
        self._learn(set().union(*words).difference(self.known), all(map(self.usual, texts)))
        get, found = self.known.__getitem__, []
        for text, parts in zip(texts, words):
            try:
                found.append(np.frombuffer(b"".join(map(get, parts)), "<u4")[self.skip :])
            except TypeError:  # a word without ids of its own
                found.append(self._whole(text))
        return found

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    @staticmethod
    def usual(text: str) -> bool:
        """Whether lower-casing and composing letters and marks leave all words of a text whole."""
        return text.isascii() or ("Σ" not in text and "İ" not in text and is_normalized("NFC", text))

    def _learn(self, new: set[str], usual: bool) -> None:
        known, shape, rest = self.known, self.stem, []
        plain = set(filter(str.isalpha, new)) if usual else set()
        stems = {word: (stem, "") for word, stem in zip(plain, map(shape, plain)) if stem != word}
        wanted = plain.difference(stems)

        def letters(stem: str) -> bool:
            return self.letters(stem) and (usual or self.usual(stem))

        for word in new.difference(plain):
            if letters(word):
                stem = shape(word)
                if stem == word:
                    wanted.add(word)
                else:
                    stems[word] = stem, ""
            elif self.strange(word):
                known[word] = None
            else:
                stem = word.rstrip(MARKS)
                if letters(stem):
                    stems[word] = shape(stem), word[len(stem) :]
                else:
                    rest.append(word)
        wanted.update({stem for stem, _ in stems.values()}.difference(known))
        if wanted:
            text = self.join(wanted)
            # The fast call leaves out the places of ids in the text.
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            cuts = self.cuts(ids)
            raw = ids.tobytes()
            if len(cuts) != len(wanted) + 1:
                raise ValueError("the tokenizer does not keep words apart")
            known.update((word, raw[4 * a : 4 * b]) for word, a, b in zip(wanted, cuts, cuts[1:]))
        tails = {tail: self._whole(tail).tobytes() for tail in {tail for _, tail in stems.values()} if tail}
        tails[""] = b""
        known.update({word: known[stem] + tails[tail] for word, (stem, tail) in stems.items()})
        for a in range(0, len(rest), 4096):
            part = rest[a : a + 4096]
            encoded = self.tokenizer.encode_batch([self.raw(word) for word in part], add_special_tokens=False)
            known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(part, encoded))


class ByteLevelCache(WordCache):
    """For byte-level tokenizers, where a word includes the space or line break before it."""

    skip = 1

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        # Byte-level vocabularies write a space as U+0120 and a line break as U+010A.
        self.begins[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True

    # Every text is taken with a line break before it, whose one id is skipped.
    split = staticmethod(lambda text: ("\n" + text).replace("\n", " \n").split(" ")[1:] if text else [])
    # White space other than single spaces and line breaks between words leaves such parts.
    strange = staticmethod(lambda word: word in ("", "\n") or bool(SPACE.search(word, 1 if word[0] == "\n" else 0)))
    letters = staticmethod(lambda stem: stem.isalpha() or (stem[:1] == "\n" and stem[1:].isalpha()))
    stem = staticmethod(lambda stem: stem)
    raw = staticmethod(lambda word: word if word[:1] == "\n" else " " + word)
    join = staticmethod(lambda words: "".join(w if w[0] == "\n" else " " + w for w in words))

    def cuts(self, ids: np.ndarray) -> list[int]:
        return [*np.flatnonzero(self.begins[ids]).tolist(), len(ids)]


class WordEndCache(WordCache):
    """For lower-casing tokenizers that drop white space and mark word ends."""

    skip = 0

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    split = staticmethod(lambda text: [text] if NOT_SPACE.search(text) else text.split())
    strange = staticmethod(lambda word: bool(NOT_SPACE.search(word)))
    letters = staticmethod(str.isalpha)
    stem = staticmethod(str.lower)
    raw = staticmethod(lambda word: word)
    join = staticmethod(" ".join)

    def cuts(self, ids: np.ndarray) -> list[int]:
        return [0, *(np.flatnonzero(self.last[ids]) + 1).tolist()]


_loaded: dict[str, WordCache] = {}


def release() -> None:
    """Drop the encoders of this process; workers outlive the step that needed them."""
    _loaded.clear()


def encoder(path: str) -> WordCache:
    """The process's encoder for a tokenizer file of one of the two kinds above."""
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            ends = json.load(file)["model"].get("end_of_word_suffix")
        _loaded[path] = (WordEndCache if ends else ByteLevelCache)(path)
    return _loaded[path]
