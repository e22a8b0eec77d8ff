"""The most similar rows of two sparse matrices by cosine, exactly, within one task.

Few columns are common: their products are made densely, all others only where
two rows share the column.  Both are added up in single precision for a tile of
rows at a time.  Only rows that may be among the best, given the largest possible
rounding error, are then compared in double precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from reelrank.operators.packed_rows import Rows, pieces, spans

#: Rows compared at once, of the first and of the second matrix.
TILE, OTHER_TILE = 1024, 4096
#: Columns multiplied densely: at most so many, each with entries in at least this share of the rows.
DENSE_COLUMNS, DENSE_SHARE = 512, 0.03
#: Products of entries made at once.
PRODUCTS = 1 << 21
#: Relative rounding error of one operation in single precision.
ROUNDING = 2.0**-24


class _Tile(NamedTuple):
    start: int
    dense: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    values: np.ndarray


def _tiles(rows: Rows, codes: np.ndarray, values: np.ndarray, place: np.ndarray, width: int, height: int):
    ends = np.concatenate([[0], np.cumsum(rows.sizes)])
    for start in range(0, len(rows.ids), height):
        stop = min(start + height, len(rows.ids))
        inside = slice(ends[start], ends[stop])
        row, code, value = np.repeat(np.arange(stop - start), rows.sizes[start:stop]), codes[inside], values[inside]
        common = place[code] >= 0
        dense = np.zeros((stop - start, width), np.float32)
        dense[row[common], place[code[common]]] = value[common]
        yield _Tile(start, dense, row[~common], code[~common], value[~common].astype(np.float32))


class _Best:
    """The candidates of a tile's rows so far, and the score below which a row needs no more."""

    def __init__(self, tile: _Tile, sizes: np.ndarray, k: int, least: np.ndarray):
        self.tile, self.k = tile, k
        # Either of two compared scores can be off by one rounding per product and for each factor.
        self.slack = (2 * ROUNDING * (sizes + 8)).astype(np.float32)
        self.least = np.maximum(least.astype(np.float32) - self.slack, 0)
        self.rows, self.others, self.scores = np.array([], np.int64), np.array([], np.int64), np.array([], np.float32)
        self.settled = 0

    def add(self, scores: np.ndarray, start: int) -> None:
        good = scores > self.least[:, None]
        width = scores.shape[1]
        many = np.flatnonzero(np.count_nonzero(good, axis=1) > 2 * self.k)
        if many.size:
            kth = np.partition(scores[many], width - self.k, axis=1)[:, width - self.k]
            self.least[many] = np.maximum(self.least[many], kth - self.slack[many])
            good[many] = scores[many] > self.least[many, None]
        at = np.flatnonzero(good)
        self.rows = np.concatenate([self.rows, at // width])
        self.others = np.concatenate([self.others, at % width + start])
        self.scores = np.concatenate([self.scores, scores.ravel()[at]])
        if len(self.rows) > 1.5 * self.settled:
            self.settle()

    def settle(self) -> None:
        order = np.lexsort((-self.scores, self.rows))
        rows, scores = self.rows[order], self.scores[order]
        kth = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == self.k - 1)
        self.least[rows[kth]] = np.maximum(self.least[rows[kth]], scores[kth] - self.slack[rows[kth]])
        order = order[scores > self.least[rows]]
        self.rows, self.others, self.scores = self.rows[order], self.others[order], self.scores[order]
        self.settled = len(order)


def _add_shared(scores: np.ndarray, tile: _Tile, rows: np.ndarray, values: np.ndarray, ends: np.ndarray) -> None:
    """Add the products of entries in rare columns; ``rows`` and ``values`` are the other tile's, by column."""
    first = ends[tile.codes]
    sizes = ends[tile.codes + 1] - first
    met = np.flatnonzero(sizes)
    first, sizes, total = first[met], sizes[met], scores.ravel()
    offsets, factors = tile.rows[met] * scores.shape[1], tile.values[met]
    for part in pieces(sizes, PRODUCTS):
        at = spans(first[part], sizes[part])
        np.add.at(total, np.repeat(offsets[part], sizes[part]) + rows[at], np.repeat(factors[part], sizes[part]) * values[at])


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_rows(left: Rows, right: Rows, k: int, dense_columns: int = DENSE_COLUMNS, found: Found | None = None) -> Found:
    """(id, other id, cosine) of the up to k rows of ``right`` most similar to each row of ``left``.

    Values are positive.  A row is not compared with the one of its own id, nor
    returned for rows without a common column.  Of equal cosines (to 9 decimals)
    those of smaller ids are taken.  ``found`` is the result for other rows, which
    the new one then includes.
    """
    before = found or (left.ids[:0], right.ids[:0], np.array([]))
    least = np.zeros(len(left.ids))
    last = np.flatnonzero(np.arange(len(before[0])) - np.searchsorted(before[0], before[0]) == k - 1)
    least[np.searchsorted(left.ids, before[0][last])] = before[2][last]
    codes, names = pd.factorize(np.concatenate([right.columns, left.columns]))
    theirs, ours = codes[: len(right.columns)], codes[len(right.columns):]
    unit = lambda rows: rows.values / np.repeat(
        np.sqrt(np.add.reduceat(rows.values**2, np.cumsum(rows.sizes) - rows.sizes)), rows.sizes
    )
    our_values, their_values = unit(left), unit(right)
    raters = np.bincount(theirs, minlength=len(names))
    common = np.argsort(-raters, kind="stable")[:dense_columns]
    common = common[raters[common] >= DENSE_SHARE * len(right.ids)]
    place = np.full(len(names), -1)
    place[common] = np.arange(len(common))

    own_part = lambda values, tile: values[tile.start: tile.start + len(tile.dense)]
    best = [_Best(tile, own_part(left.sizes, tile), k, own_part(least, tile)) for tile in _tiles(left, ours, our_values, place, len(common), TILE)]
    own = np.searchsorted(right.ids, left.ids)
    own[right.ids[np.minimum(own, len(right.ids) - 1)] != left.ids] = -1
    for other in _tiles(right, theirs, their_values, place, len(common), OTHER_TILE):
        order = np.argsort(other.codes, kind="stable")
        rows, values = other.rows[order], other.values[order]
        ends = np.concatenate([[0], np.cumsum(np.bincount(other.codes, minlength=len(names)))])
        for nearest in best:
            tile = nearest.tile
            scores = tile.dense @ other.dense.T
            _add_shared(scores, tile, rows, values, ends)
            itself = own[tile.start: tile.start + len(scores)] - other.start
            here = np.flatnonzero((itself >= 0) & (itself < scores.shape[1]))
            scores[here, itself[here]] = 0
            nearest.add(scores, other.start)

    for nearest in best:
        nearest.settle()
    one = np.concatenate([nearest.rows + nearest.tile.start for nearest in best])
    other = np.concatenate([nearest.others for nearest in best])
    cosine = _cosines(left, ours, our_values, right, theirs, their_values, one, other, len(names))
    one, other, cosine = (np.concatenate(both) for both in zip(before, (left.ids[one], right.ids[other], cosine)))
    order = np.lexsort((other, -np.round(cosine, 9), one))
    one, other, cosine = one[order], other[order], cosine[order]
    top = np.arange(len(one)) - np.searchsorted(one, one) < k
    return one[top], other[top], cosine[top]


def _cosines(left: Rows, ours: np.ndarray, our_values: np.ndarray, right: Rows, theirs: np.ndarray, their_values: np.ndarray,
             one: np.ndarray, other: np.ndarray, n_columns: int) -> np.ndarray:
    """The cosine of each pair of rows in double precision."""
    keys = np.repeat(np.arange(len(right.ids)), right.sizes) * n_columns + theirs
    order = np.argsort(keys)
    keys, their_values = keys[order], their_values[order]
    starts = np.cumsum(left.sizes) - left.sizes
    near = np.argsort(other, kind="stable")  # looking up one row after another is faster
    out = np.zeros(len(one))
    for part in pieces(left.sizes[one[near]], PRODUCTS):
        pairs = near[part]
        sizes = left.sizes[one[pairs]]
        at = spans(starts[one[pairs]], sizes)
        wanted = np.repeat(other[pairs] * n_columns, sizes) + ours[at]
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        products = np.where(keys[found] == wanted, our_values[at] * their_values[found], 0.0)
        out[pairs] = np.add.reduceat(products, np.cumsum(sizes) - sizes)
    return out
