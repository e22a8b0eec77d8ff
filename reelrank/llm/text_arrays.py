"""Many texts at once as numpy arrays: code points, words, and hashes of spans.

The operators work on whole batches of texts.  A batch is laid out as one array
of code points in which a boundary follows each text, so words, shingles and
tokenizer pieces are found and hashed without a Python loop over characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, MARK, SPACE, BOUNDARY = range(6)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BASE = 0x9E3779B97F4A7C15
#: Characters handled at once; one longer text is still taken whole.
CHUNK = 1 << 20


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "M": MARK}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of 64-bit integers whose bits all depend on all input bits."""
    h = values + np.uint64((salt * BASE + 1) % (1 << 64))
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def chunks(texts: list[str], size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about `size` characters each, at least one text."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if i > first and total + len(text) > size:
            yield first, i
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class TextArray:
    """Texts as one array of code points with a boundary before, between and after them."""

    def __init__(self, texts: list[str]):
        self.joined = "\n" + "\n".join(texts) + "\n"
        self.points = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        #: Position of the boundary before each text, and of the last one.
        self.boundaries = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.classes = character_classes()[self.points]
        self.classes[self.boundaries] = BOUNDARY

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans of text have equal hashes, wherever they stand."""
        size = max(CHUNK + 4096, 1 << int(len(self.points)).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum((self.points + np.uint64(1)) * powers[: len(self.points)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def first_of_each(self, starts: np.ndarray) -> np.ndarray:
        """For sorted span starts: where each text's spans begin, and their number at the end."""
        return np.searchsorted(starts, self.boundaries)


class Words(TextArray):
    """The lower-case words (runs of letters, marks and digits) of texts, as hashes."""

    def __init__(self, texts: list[str]):
        super().__init__([text.lower() for text in texts])
        inside = (self.classes >= LETTER) & (self.classes <= MARK)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.values = self.hashes(self.starts, self.ends)
        self.offsets = self.first_of_each(self.starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of `size` words, and the text each belongs to.

        A text of fewer words has one shingle of all its words; one without words has none.
        """
        counts = np.diff(self.offsets)
        padded_counts = np.where(counts > 0, np.maximum(counts, size), 0)
        offsets = np.concatenate([[0], np.cumsum(padded_counts)])
        padded = np.zeros(offsets[-1], np.uint64)
        owners = np.repeat(np.arange(len(counts)), counts)
        padded[np.arange(len(self.values)) + (offsets[:-1] - self.offsets[:-1])[owners]] = self.values
        if not len(padded):
            return padded, np.zeros(0, np.int64)
        kept = np.maximum(padded_counts - size + 1, 0)
        owners = np.repeat(np.arange(len(counts)), kept)
        firsts = np.arange(len(owners)) + (offsets[:-1] - np.concatenate([[0], np.cumsum(kept)[:-1]]))[owners]
        rolled = np.zeros(len(firsts), np.uint64)
        for k in range(size):
            rolled = rolled * np.uint64(BASE) + padded[firsts + k]
        return mix(rolled), owners
