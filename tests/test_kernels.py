"""Blocked kernels against brute force, with many small blocks, ties and seen films."""

import numpy as np
import pandas as pd

from reelrank.operators.blocks import cosine_top_k, top_unseen_by_score, unseen_pairs


def brute_neighbours(cells: pd.DataFrame, k: int) -> set:
    m = cells.pivot_table(index="user_id", columns="movie_id", values="rating", fill_value=0.0)
    users = m.index.to_numpy()
    x = m.to_numpy()
    norms = np.sqrt((x * x).sum(axis=1))
    dots = x @ x.T
    out = set()
    for a, u in enumerate(users):
        cands = [(-round(dots[a, b] / (norms[a] * norms[b]), 9), v) for b, v in enumerate(users)
                 if v != u and dots[a, b] > 0]
        for rank, (_, v) in enumerate(sorted(cands)[:k], start=1):
            out.add((int(u), rank, int(v)))
    return out


def test_cosine_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = {(int(u), int(i)): float(rng.integers(1, 11)) / 2
            for u, i in zip(rng.integers(0, 60, 900), rng.integers(0, 40, 900))}
    # Two users with proportional vectors (similarity 1) and a user sharing nothing.
    rows.update({(100, 1): 2.0, (100, 2): 4.0, (101, 1): 1.0, (101, 2): 2.0, (102, 999): 3.0})
    cells = pd.DataFrame([(u, i, r) for (u, i), r in rows.items()], columns=["user_id", "movie_id", "rating"])
    df = spark.createDataFrame(cells, "user_id long, movie_id long, rating double")
    got = {(r.user_id, r.rank, r.neighbor_id) for r in cosine_top_k(df, k=5, block=7).collect()}
    assert got == brute_neighbours(cells, 5)


def test_top_unseen_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    uf = rng.integers(0, 3, size=(25, 4)).astype(np.float32)  # small integers: many exact ties
    itf = rng.integers(0, 3, size=(30, 4)).astype(np.float32)
    users = spark.createDataFrame([(int(i), uf[i].tolist()) for i in range(25)], "user_id long, features array<float>")
    items = spark.createDataFrame([(int(100 + j), itf[j].tolist()) for j in range(30)], "movie_id long, features array<float>")
    seen_pairs = {(int(u), int(100 + j)) for u, j in zip(rng.integers(0, 25, 200), rng.integers(0, 30, 200))}
    seen = spark.createDataFrame(sorted(seen_pairs), "user_id long, movie_id long")
    got = {(r.user_id, r["rank"], r.movie_id) for r in top_unseen_by_score(users, items, seen, 4, 6, 7).collect()}
    scores = uf.astype(np.float64) @ itf.astype(np.float64).T
    expected = set()
    for u in range(25):
        cands = sorted((-round(scores[u, j], 9), 100 + j) for j in range(30) if (u, 100 + j) not in seen_pairs)
        expected |= {(u, rank, m) for rank, (_, m) in enumerate(cands[:4], start=1)}
    assert got == expected
    pairs = {(r.user_id, r.movie_id) for r in unseen_pairs(users, items, seen, 6, 7).collect()}
    assert pairs == {(u, 100 + j) for u in range(25) for j in range(30)} - seen_pairs
