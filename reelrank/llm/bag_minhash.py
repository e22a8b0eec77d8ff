"""BagMinHash signatures: minimum hashes of multisets.

Two signatures agree in each place with a probability equal to the weighted
Jaccard similarity of their multisets (sum of smaller counts over sum of larger).

Every element owns one Poisson process of points on the weight axis; each point
has a time and a signature place.  An element with weight w contributes its
points below w, and a place keeps its earliest point.  The weight axis is
discretised into whole counts and cut into intervals 0-1, 1-2, 2-4, 4-8, ...,
each with a process of its own, so a large count costs a few processes instead
of one for every occurrence.  Points are generated in order of time and only
until all places are filled, which is a few points for most elements.
"""

from __future__ import annotations

import numpy as np

from reelrank.llm.text_arrays import mix

EMPTY = np.uint64(2**64 - 1)


def multisets(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 48-bit elements of up to 65,536 owners, with owner and count, sorted by owner and element."""
    keys, counts = np.unique((owners.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)), return_counts=True)
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64), counts


def _processes(elements: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Seed, owner, weight, lower end and length of each interval that an element's weight reaches into."""
    parts = []
    for level in range(int(counts.max(initial=0)).bit_length() + 1):
        low, length = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        reach = counts > low
        size = np.count_nonzero(reach)
        parts.append((mix(elements[reach], level), owners[reach], counts[reach], np.full(size, low), np.full(size, length)))
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def signatures(elements: np.ndarray, owners: np.ndarray, counts: np.ndarray, sets: int, places: int) -> np.ndarray:
    """One row of `places` 32-bit marks for each of `sets` multisets; an empty multiset has zeros."""
    weights = np.bincount(owners, counts, sets)
    # A place holds its earliest point: the time as a 32-bit float above the point's mark, so that less is earlier.
    earliest = np.full((sets, places), EMPTY)
    # By this time all places of a set are filled with a probability of 95%; the others get twice the time.
    limits = places * (np.log(places) + 3) / np.maximum(weights, 1)
    while len(elements):
        seed, owner, weight, low, length = _processes(elements, owners, counts)
        time = np.zeros(len(seed))
        while len(seed):
            seed = mix(seed, 1)
            time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) / 2**53) / length
            early = time <= limits[owner]
            seed, owner, weight, low, length, time = (x[early] for x in (seed, owner, weight, low, length, time))
            mark = mix(seed, 2)
            below = low + ((mark >> np.uint64(32)).astype(np.int64) & (length - 1)) < weight
            place = owner * places + (((mix(seed, 3) >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)).astype(np.int64)
            point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mark & np.uint64(0xFFFFFFFF)
            np.minimum.at(earliest.reshape(-1), place[below], point[below])
        unfilled = (earliest == EMPTY).any(axis=1)
        again = unfilled[owners]
        elements, owners, counts = elements[again], owners[again], counts[again]
        limits = limits * 2
    return np.where(weights[:, None] > 0, earliest & np.uint64(0xFFFFFFFF), 0).astype(np.uint32)
