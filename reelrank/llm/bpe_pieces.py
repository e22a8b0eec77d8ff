"""The pieces that byte-pair tokenizers split texts into, found for whole batches.

Byte-pair merging never crosses a piece, and most pieces of a corpus repeat, so
a table of pieces already merged answers nearly all of them by array lookups.
Pieces are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reelrank.llm.text_arrays import BOUNDARY, MARK, NUMBER, OTHER, SPACE, TextArray

#: What may follow an apostrophe to form a piece of its own.
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]


class Pieces(TextArray):
    """Pieces of texts: runs of letters, of digits and of other signs.

    joined_spaces=True: a single space belongs to the piece after it, and other
    white space forms pieces (byte-level vocabularies).  False: white space is
    dropped and each digit is a piece (vocabularies with word ends).
    """

    def __init__(self, texts: list[str], joined_spaces: bool):
        super().__init__(texts)
        kinds, points = self.classes, self.points
        kinds[kinds == MARK] = OTHER
        begins = np.zeros(len(kinds), bool)
        begins[1:] = kinds[1:] != kinds[:-1]
        begins[self.boundaries] = True
        quotes = np.flatnonzero(begins & (points == ord("'")))
        if joined_spaces:
            after = np.flatnonzero(begins[1:] & (kinds[1:] < SPACE) & (kinds[:-1] == SPACE)) + 1
            begins[after - 1] = True
            begins[after[points[after - 1] == ord(" ")]] = False
            quotes = quotes[begins[quotes]]
        else:
            begins |= kinds == NUMBER
        for ending in CONTRACTIONS:
            found = quotes[quotes + len(ending) < len(points)]
            for k, letter in enumerate(ending, 1):
                found = found[points[found + k] == ord(letter)]
            begins[found + 1] = False
            begins[found + len(ending) + 1] = True
        marks = np.flatnonzero(begins)
        kept = kinds[marks[:-1]] != BOUNDARY
        if not joined_spaces:
            kept &= kinds[marks[:-1]] != SPACE
        self.starts, self.ends = marks[:-1][kept], marks[1:][kept]
        self.values = self.hashes(self.starts, self.ends)
        self.offsets = self.first_of_each(self.starts)

    def text(self, i: int) -> str:
        return self.joined[self.starts[i] : self.ends[i]]


class PieceTable:
    """A table of bounded size from piece hashes to numbers; newer pieces replace older ones."""

    def __init__(self, bits: int = 20):
        self.mask = np.uint64((1 << bits) - 1)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.numbers = np.zeros(int(self.mask) + 1, np.int64)

    def find(self, pieces: Pieces, solve: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """The number of each piece; `solve` gives those of pieces the table lacks."""
        slots = (pieces.values & self.mask).astype(np.int64)
        numbers = self.numbers[slots]
        lacking = np.flatnonzero(self.keys[slots] != pieces.values)
        if len(lacking):
            keys, first, back = np.unique(pieces.values[lacking], return_index=True, return_inverse=True)
            solved = solve([pieces.text(i) for i in lacking[first]])
            numbers[lacking] = solved[back]
            slots = (keys & self.mask).astype(np.int64)
            self.keys[slots], self.numbers[slots] = keys, solved
        return numbers
