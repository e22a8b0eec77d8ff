"""Longest common extensions of a sequence, answered by its recompression grammar.

The sequence is compressed in rounds until one symbol is left.  A round either
turns each block of equal symbols into one symbol, or, when no neighbours are
equal, halves the alphabet at random and joins each pair whose first symbol is
in one half and whose second is in the other.  Equal stretches of the sequence
are thus compressed equally except at their ends, so two positions are compared
by climbing to larger and larger symbols while these agree, and then going down
where they differ.  A comparison takes a few steps per round, and the number of
rounds grows with the logarithm of the length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd

from reelrank.llm.text_arrays import mix


@dataclass
class Level:
    """The symbols of one round, the next round's symbol that holds each, and where each of those begins."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        """The same round read from right to left."""
        last = len(self.first) - 2
        return Level(self.symbols[::-1], last - self.parent[::-1], (len(self.symbols) - self.first)[::-1], self.blocks)


def _compressed(symbols: np.ndarray, salt: int) -> tuple[Level, np.ndarray]:
    """One round: the level and the symbols of the next one."""
    changes = symbols[1:] != symbols[:-1]
    blocks = not changes.all()
    if blocks:
        heads = np.concatenate([[True], changes])
    else:
        left = (mix(symbols.astype(np.uint64), salt) & np.uint64(1)).astype(bool)
        joined = max(left[:-1] & ~left[1:], ~left[:-1] & left[1:], key=np.count_nonzero)
        heads = np.concatenate([[True], ~joined])
    first = np.flatnonzero(heads)
    bounds = np.append(first, len(symbols))
    sizes = np.diff(bounds)
    second = sizes if blocks else np.where(sizes == 2, symbols[bounds[1:] - 1].astype(np.int64) + 1, 0)
    names, _ = pd.factorize(symbols[first].astype(np.int64) << 32 | second)
    level = Level(symbols, (np.cumsum(heads) - 1).astype(np.int32), bounds.astype(np.int32), blocks)
    return level, names.astype(np.int32)


def _extend(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols from each position of `one` on equal those from the position in `other` on."""
    a, b = one.copy(), other.copy()
    top = np.zeros(len(a), np.int64)
    rising = np.arange(len(a))
    for number, level in enumerate(levels):
        same = level.symbols[a[rising]] == level.symbols[b[rising]]
        top[rising[~same]] = number
        rising = rising[same]
        if not len(rising):
            break
        x, y = a[rising], b[rising]
        p, q = level.parent[x], level.parent[y]
        # Positions inside a larger symbol first step to its end; blocks with different rests part there.
        inside = (level.first[p] != x) | (level.first[q] != y)
        rest_x, rest_y = level.first[p + 1] - x, level.first[q + 1] - y
        step = np.where(inside, np.minimum(rest_x, rest_y), 0)
        a[rising], b[rising] = x + step, y + step
        parted = inside & (rest_x != rest_y)
        top[rising[parted]] = number
        rising = rising[~parted]
        a[rising], b[rising] = level.parent[a[rising]], level.parent[b[rising]]
    for number in range(int(top.max(initial=0)), 0, -1):
        falling = np.flatnonzero(top >= number)
        level, x, y = levels[number - 1], a[falling], b[falling]
        at, beside = level.first[x], level.first[y]
        step = np.minimum(level.first[x + 1] - at, level.first[y + 1] - beside) if level.blocks else 1
        step = np.where(level.symbols[at] == level.symbols[beside], step, 0)
        a[falling], b[falling] = at + step, beside + step
    return a - one


class Grammar:
    """The grammar of a sequence of whole numbers whose first and last symbols occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.levels: list[Level] = []
        symbols = symbols.astype(np.int32)
        for salt in count():
            if len(symbols) <= 1:
                break
            level, shorter = _compressed(symbols, salt)
            if len(shorter) < len(symbols):
                self.levels.append(level)
                symbols = shorter
        self.mirrored = [level.mirrored() for level in self.levels]

    def after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest equal stretches that begin at two different positions."""
        return _extend(self.levels, one, other)

    def before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest equal stretches that end just before two different positions."""
        return _extend(self.mirrored, self.size - one, self.size - other)
