"""Factors of new users, exact ranking by bounds, sparse products, and the comparison of recommended lists."""

import itertools

import numpy as np
import pytest

from reelrank.operators import  matrix, sparse_products
from reelrank.operators.fold_in import fold_in_users, solve_nonnegative

RATINGS = "user_id bigint, movie_id bigint, rating double"


def best_of_all_sides(products, targets):
    """The non-negative solution, found by trying every choice of factors above zero."""
    best = (np.inf, None)
    for chosen in itertools.product([False, True], repeat=len(targets)):
        at, x = np.array(chosen), np.zeros(len(targets))
        if at.any():
            x[at] = np.linalg.solve(products[np.ix_(at, at)], targets[at])
        if (x >= 0).all():
            best = min(best, (x @ products @ x / 2 - targets @ x, x.tolist()))
    return best[1]


def test_new_users_get_the_best_nonnegative_factors(spark):
    rng = np.random.default_rng(4)
    films = rng.normal(size=(12, 4)).round(3)
    items = spark.createDataFrame([(m, films[m].tolist()) for m in range(12)], "id bigint, features array<float>")
    rated = [(int(u), int(rng.integers(14)), float(rng.integers(1, 11)) / 2) for u in rng.integers(0, 30, 200)]
    rated += [(7, 3, 4.5)] * 20 + [(99, 13, 4.0)]  # one rating many times over; a user with unknown films only
    found = {r.id: r.features for r in fold_in_users(spark.createDataFrame(rated, RATINGS), items).collect()}
    known = {}
    for user, film, rating in rated:
        if film < 12:
            known.setdefault(user, []).append((np.float32(films[film]).astype(float), rating))
    assert found.keys() == known.keys()
    for user, rows in known.items():
        f, r = np.array([f for f, _ in rows]), np.array([r for _, r in rows])
        wanted = best_of_all_sides(f.T @ f + 0.1 * len(r) * np.eye(4), f.T @ r)
        assert np.allclose(found[user], wanted, rtol=1e-4, atol=1e-5)


def test_solver_handles_many_users_at_once():
    rng = np.random.default_rng(0)
    f = rng.normal(size=(300, 6, 5))
    products, targets = np.einsum("uri,urj->uij", f, f) + 0.05 * np.eye(5), rng.normal(size=(300, 5))
    found = solve_nonnegative(products, targets)
    assert np.allclose(found, [best_of_all_sides(p, t) for p, t in zip(products, targets, strict=True)])


def test_largest_entries_of_a_sparse_product(spark, monkeypatch):
    rng = np.random.default_rng(8)
    a, b = (np.where(rng.random(shape) < 0.3, rng.integers(1, 4, shape), 0) for shape in ((20, 15), (15, 25)))
    out = rng.random((20, 25)) < 0.2
    table = lambda m, names: spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m), strict=True)], names)
    left, right = table(a, "row long, mid long, value double"), table(b, "mid long, column long, value double")
    found = sparse_products.best_products(left, right, table(out, "row long, column long, value double"), 3, 6, 7)
    product = np.where(out, 0, a @ b)
    wanted = {
        (row, rank + 1, column, product[row, column]) for row in range(20)
        for rank, column in enumerate(np.lexsort((np.arange(25), -product[row]))[:3]) if product[row, column]
    }
    assert {(r.row, r["rank"], r.column, r.score) for r in found.collect()} == wanted


def test_user_vectors_hold_each_users_cells(spark):
    cells = spark.createDataFrame([(1, 5, 3.0), (1, 2, 4.0), (2, 5, 0.5)], RATINGS)
    found = {r.user_id: (r.ratings, r.n_items, r.norm) for r in matrix.user_vectors(cells).collect()}
    assert found == {1: ({2: 4.0, 5: 3.0}, 2, 5.0), 2: ({5: 0.5}, 1, 0.5)}
