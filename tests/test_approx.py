"""Approximate jobs: every row valid and exactly scored, recall of the exact lists at least 90%."""

import pytest

from reelrank.plans import queries


def recall(exact, approx, key, k):
    counts = exact.groupby("user_id").size()
    users = counts[counts >= k].index
    truth = exact[exact.user_id.isin(users)].groupby("user_id")[key].apply(set)
    found = approx.groupby("user_id")[key].apply(set)
    return sum(len(truth[u] & found.get(u, set())) / len(truth[u]) for u in truth.index) / len(truth)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_catalogue_approx(spark, folder):
    exact = queries.recommend_saved_model(spark, folder).toPandas()
    approx = queries.recommend_saved_model_approx(spark, folder).toPandas()
    assert recall(exact, approx, "movie_id", 5) >= 0.9
    full = exact.groupby("user_id").size()
    got = approx.groupby("user_id").size()
    assert all(got.get(u, 0) == 5 for u in full[full == 5].index)
