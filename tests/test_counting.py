"""Quartiles by counting and film neighbours in blocks, against numpy."""

import datetime

import numpy as np
import pytest

from reelrank.operators import profile


@pytest.mark.parametrize("ranges", [3, 10_000])
def test_order_statistics_equal_sorting(spark, monkeypatch, ranges):
    monkeypatch.setattr(profile, "RANGES", ranges)
    rng = np.random.default_rng(1)
    # One value holds a third of the rows, and one lies far from all others.
    values = [7.0] * 100 + rng.integers(0, 1000, 200).astype(float).tolist() + [2.0**31]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    places = [0, 75, 76, 150, 225, 299, 300]
    assert profile.order_statistics(df, "x", places) == {p: sorted(values)[p] for p in places}


def test_quartiles_are_interpolated(spark):
    rows = spark.createDataFrame([(i, 5, float(i)) for i in (1, 2, 3, 4)], "user_id bigint, movie_id bigint, rating double")
    found = {r["column"]: (r.q25, r.q50, r.q75) for r in profile.describe_ratings(rows).collect()}
    assert found == {"user_id": (1.75, 2.5, 3.25), "movie_id": (5, 5, 5), "rating": (1.75, 2.5, 3.25)}
    empty = profile.describe_ratings(rows.limit(0)).collect()
    assert [(r["count"], r.q50) for r in empty] == [(0, None)] * 3


def test_months_are_in_utc_and_keep_ratings_without_a_time(spark):
    utc = datetime.timezone.utc
    times = [datetime.datetime(2020, 1, 31, 23, 59, tzinfo=utc), datetime.datetime(2020, 2, 1, tzinfo=utc), None]
    rows = spark.createDataFrame([(1, 2, 4.0, t) for t in times], "user_id bigint, movie_id bigint, rating double, ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {r.month: r.n_ratings for r in profile.ratings_by_month(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {datetime.date(2020, 1, 1): 1, datetime.date(2020, 2, 1): 1, None: 1}
