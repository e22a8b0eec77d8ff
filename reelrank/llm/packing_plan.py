"""Which lengths share a sequence: a configuration linear program over a length histogram.

A configuration is a multiset of lengths that fits one sequence.  The program
asks for the fewest configurations that cover all lengths.  Multiplicative
weights solve it nearly: lengths little covered so far are worth more, and a
knapsack dynamic program finds the most valuable configuration at these prices.
Lengths are priced in size classes; the rounding then fills each configuration
with exact lengths, and a best-fit pass packs what the rounding leaves.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np

CLASSES = 256
ROUNDS = 3000
RATE = 0.2


class Configuration(NamedTuple):
    """`sequences` sequences that each hold `copies[L]` documents of length L."""

    sequences: int
    copies: dict[int, int]


def price(values: np.ndarray) -> tuple[np.ndarray, float]:
    """The most valuable multiset of classes whose sizes add up to at most the largest class.

    `values[k]` is the worth of one item of class k (size k), 0 for absent classes.
    """
    best, choice = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for room in range(1, len(values)):
        worth = values[1 : room + 1] + best[room - 1 :: -1][:room]
        k = int(worth.argmax())
        best[room], choice[room] = worth[k], k + 1
    counts, room = np.zeros(len(values), np.int64), len(values) - 1
    while room:
        counts[choice[room]] += values[choice[room]] > 0
        room -= choice[room]
    return counts, best[-1]


def configurations(demand: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """A nearly optimal fractional cover of the classes: (how often, counts by class)."""
    present = demand > 0
    if not present.any():
        return []
    covered, used = np.zeros(len(demand)), Counter()
    safe = np.maximum(demand, 1)
    for _ in range(ROUNDS):
        values = np.where(present, np.exp(-(covered - covered[present].min())) / safe, 0)
        counts, _ = price(values)
        step = RATE * (safe[counts > 0] / counts[counts > 0]).min()
        covered += counts * step / safe
        used[counts.tobytes()] += step
    sizes = np.arange(len(demand)) * demand
    scale = (covered * sizes).sum() / sizes.sum()
    return [(n / scale, np.frombuffer(key, np.int64)) for key, n in used.most_common()]


class _Rest:
    """Lengths not yet packed."""

    def __init__(self, histogram: dict[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def largest(self, most: int, taken: Counter) -> int:
        """The largest length up to `most` that has more documents than taken, or 0."""
        i = bisect_right(self.lengths, most) - 1
        while i >= 0 and self.counts[self.lengths[i]] <= taken[self.lengths[i]]:
            i -= 1
        return self.lengths[i] if i >= 0 else 0

    def fill(self, classes: np.ndarray | None, capacity: int, most: int) -> Configuration | None:
        """One configuration with a document of each class asked for, topped up by best fit."""
        taken, room, width = Counter(), capacity, capacity / min(CLASSES, capacity)
        for k in [] if classes is None else np.repeat(np.arange(len(classes)), classes)[::-1]:
            length = self.largest(min(int(k * width), room), taken)
            if length <= (k - 1) * width:
                return None
            taken[length] += 1
            room -= length
        while length := self.largest(room, taken):
            copies = min(room // length, self.counts[length] - taken[length])
            taken[length] += copies
            room -= copies * length
        if not taken:
            return None
        times = min(most, *(self.counts[length] // n for length, n in taken.items()))
        for length, n in taken.items():
            self.counts[length] -= n * times
        self.lengths = [x for x in self.lengths if self.counts[x]] if any(not self.counts[x] for x in taken) else self.lengths
        return Configuration(times, dict(taken))


def _pack(histogram: dict[int, int], capacity: int, wanted: list[tuple[float, np.ndarray]]) -> list[Configuration]:
    rest, plan = _Rest(histogram), []
    for times, classes in wanted:
        left = int(times)
        while left and (found := rest.fill(classes, capacity, left)):
            plan.append(found)
            left -= found.sequences
    while rest.lengths:
        plan.append(rest.fill(None, capacity, max(rest.counts.values())))
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Configuration]:
    """Configurations that hold exactly the documents of a histogram {length: documents}.

    The rounded linear program is compared with best fit alone, and the plan of
    fewer sequences is returned; on ties the former.
    """
    histogram = {length: n for length, n in histogram.items() if n}
    classes = min(CLASSES, capacity)
    demand = np.zeros(classes + 1)
    for length, n in histogram.items():
        demand[-(-length * classes // capacity)] += n
    plans = [_pack(histogram, capacity, wanted) for wanted in (configurations(demand), [])]
    return min(plans, key=lambda plan: sum(c.sequences for c in plan))
