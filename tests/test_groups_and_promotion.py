"""Merged films, current ratings, taste groups and model promotion on rows made up for the tests."""

import os
import random
from datetime import datetime, timedelta

import numpy as np
from reelrank.operators.film_merging import merged_films
from reelrank.schema import RATINGS_DDL
from reelrank.streaming.current import current_ratings, latest_ratings, start_current_ratings

START = datetime(2020, 1, 1)
FACTORS = "id long, features array<float>"


def test_titles_of_one_film(spark):
    titles = [
        "Café  Noir (1999)", " café noir (1999) ", "Cafe Noir (1999)", "Noir", "noir", None, None,
        "Noir (1999) again", "CAFÉ NOIR (1999)", "Café Noir (2000)", "Café Noir (٢٠٠٠)",
    ]
    movies = spark.createDataFrame([(20 - i, title) for i, title in enumerate(titles)], "movie_id long, title string")
    assert {tuple(r) for r in merged_films(movies).collect()} == {(20, 12), (19, 12)}


def test_current_ratings_survive_stops_and_repeats(spark, scratch):
    rng = random.Random(2)
    rows = [
        (rng.randrange(4), rng.randrange(4), rng.choice([0.5, 3.0, 5.0, 9.0, None]), rng.choice([None, START, START + timedelta(1)]))
        for _ in range(200)
    ]
    folders = [f"{scratch}/{name}" for name in ("arriving", "table", "invalid", "progress")]
    os.mkdir(folders[0])
    assert current_after(spark, folders) == []
    for part in (rows[:90], rows[90:], rows[50:120]):
        spark.createDataFrame(part, RATINGS_DDL).repartition(3).write.mode("append").parquet(folders[0])
        found = current_after(spark, folders)
    wanted = {}
    for user, film, rating, ts in rows:
        if rating is not None and rating <= 5:
            key = (ts is not None, ts or START, rating)
            wanted[user, film] = max(wanted.get((user, film), key), key)
    assert {(r.user_id, r.movie_id): (r.ts is not None, r.ts or START, r.rating) for r in found} == wanted
    assert len(found) == len(wanted)
    invalid = spark.read.option("recursiveFileLookup", "true").parquet(folders[2]).count()
    assert invalid == sum(r[2] is None or r[2] > 5 for r in rows + rows[50:120])


def current_after(spark, folders):
    start_current_ratings(spark, *folders, max_files_per_trigger=2).awaitTermination()
    return current_ratings(spark, folders[1]).collect()


def test_latest_rating_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 1, 2.0, None), (1, 1, 4.0, None), (1, 2, 5.0, START), (1, 2, 1.0, START + timedelta(1))], RATINGS_DDL)
    assert sorted((r.movie_id, r.rating) for r in latest_ratings(rows.unionAll(rows)).collect()) == [(1, 4.0), (2, 1.0)]


def plain_groups(points, k, tries=100):
    """The smallest sum of squared distances that plain k-means finds."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            squares = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = squares.argmin(axis=1)
            centres = np.stack([points[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best
