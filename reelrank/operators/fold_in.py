"""Factors for users who joined after a factor model was trained.

A new user's factors are the non-negative numbers that fit the user's ratings
best while the film factors stay as they are.  For one user this is a small
least-squares problem whose size is the model's rank, however many films the
user rated; Spark gathers each user's sums, and whole batches of users are
solved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schema import ITEM, RATING, USER
from reelrank.session import ship_package

#: Penalty per rating on the squared factors.
PENALTY = 0.1
#: Ratings whose factor products are held at once, and users solved together.
SLICE = 4096
#: Exchanges of all wrong factors at once without progress, before they are exchanged one by one.
TRIES = 3


def solve_nonnegative(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each user, the x >= 0 that minimises x.products.x / 2 - targets.x; products are positive definite.

    Block principal pivoting: a guess says which factors are above zero.  The
    guess is solved exactly, and factors that come out negative, or that would
    improve the fit if they were raised, change sides.  Changing one of them at
    a time always ends at the solution, which is unique.
    """
    users, rank = targets.shape
    free = np.zeros((users, rank), bool)
    found, slope = np.zeros((users, rank)), -targets
    fewest, tries = np.full(users, rank + 1), np.full(users, TRIES)
    tolerance = 1e-12 * np.maximum(np.abs(targets).max(axis=1, initial=0), 1e-300)[:, None]
    open_ = np.arange(users)
    while True:
        wrong = np.where(free[open_], found[open_] < 0, slope[open_] < -tolerance[open_])
        count = wrong.sum(axis=1)
        open_, wrong, count = open_[count > 0], wrong[count > 0], count[count > 0]
        if not len(open_):
            return found
        better = count < fewest[open_]
        fewest[open_] = np.minimum(count, fewest[open_])
        tries[open_] = np.where(better, TRIES, tries[open_] - 1)
        last = rank - 1 - wrong[:, ::-1].argmax(axis=1)
        single = np.arange(rank) == last[:, None]
        free[open_] ^= np.where((tries[open_] >= 0)[:, None], wrong, single)
        at = free[open_]
        # Fixed factors get an equation of their own: x = 0.
        system = np.where(at[:, :, None] & at[:, None, :], products[open_], np.eye(rank))
        found[open_] = np.linalg.solve(system, np.where(at, targets[open_], 0)[:, :, None])[:, :, 0]
        slope[open_] = np.einsum("uij,uj->ui", products[open_], found[open_]) - targets[open_]


class _Sums:
    """Sums over the ratings of users who arrive one after another, perhaps in several parts."""

    def __init__(self, penalty: float):
        self.penalty = penalty
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, rows: pd.DataFrame) -> None:
        users, first = np.unique(rows[USER].to_numpy(), return_index=True)
        features = np.stack(rows["features"].to_numpy()).astype(np.float64)
        n, total = rows["n"].to_numpy(np.float64), rows["total"].to_numpy(np.float64)
        outer = np.einsum("ri,rj,r->rij", features, features, n)
        outer += (self.penalty * n)[:, None, None] * np.eye(features.shape[1])
        products, targets = np.add.reduceat(outer, first), np.add.reduceat(features * total[:, None], first)
        if self.parts and self.parts[-1][0][-1] == users[0]:
            self.parts[-1][1][-1] += products[0]
            self.parts[-1][2][-1] += targets[0]
            users, products, targets = users[1:], products[1:], targets[1:]
        if len(users):
            self.parts.append((users, products, targets))

    def solved(self, last: bool) -> pd.DataFrame:
        """Factors of all users, or of all but the one whose ratings may go on."""
        if not self.parts:
            return pd.DataFrame({"id": [], "features": []})
        users, products, targets = map(np.concatenate, zip(*self.parts, strict=True))
        done = len(users) if last else len(users) - 1
        self.parts = [] if last else [(users[done:], products[done:], targets[done:])]
        return pd.DataFrame({"id": users[:done], "features": list(solve_nonnegative(products[:done], targets[:done]))})


def _solver(penalty: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums(penalty)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                sums.add(batch.iloc[start : start + SLICE])
                if sum(len(part[0]) for part in sums.parts) > SLICE:
                    yield sums.solved(last=False)
        yield sums.solved(last=True)

    return run


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Factors (id, features) of every user with a rating of a film that has factors.

    They minimise the squared errors of the user's ratings, repeats counted,
    plus `penalty` times the number of ratings times the squared factors.
    Repeated ratings of a film are added up first, so a user never has more rows
    than there are films, and a task holds only the sums of a few thousand users.
    """
    ship_package(ratings.sparkSession)
    cells = ratings.groupBy(USER, ITEM).agg(F.count("*").alias("n"), F.sum(RATING).alias("total"))
    rated = cells.join(item_factors.select(F.col("id").alias(ITEM), "features"), ITEM).select(USER, "n", "total", "features")
    return rated.repartition(USER).sortWithinPartitions(USER).mapInPandas(_solver(penalty), "id long, features array<float>")
