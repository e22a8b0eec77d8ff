"""Hand-worked cases: split sizes, the three neighbour scores, the error classes, capping."""

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import evaluation as ev
from reelrank.operators import knn
from reelrank.operators.split import balanced_split, split_balance
from reelrank.sources.ratings import invalid_ratings, valid_ratings

ENRICHED = "user_id bigint, movie_id bigint, rating double, ts timestamp, title string, genres string"


def enriched_rows(spark, per_user: dict[int, int]):
    rows = [
        (u, 1000 + i, float(1 + i % 5), None, f"film {i}", None)
        for u, n in per_user.items()
        for i in range(n)
    ]
    return spark.createDataFrame(rows, ENRICHED)


def test_split_sizes(spark):
    sizes = {1: 232, 5: 44, 7: 152, 15: 135, 17: 105, 20: 1, 21: 2, 22: 3}
    out = split_balance(balanced_split(enriched_rows(spark, sizes))).collect()
    got = {r.user_id: (r.n_train, r.n_test, r.balanced) for r in out}
    assert got == {
        1: (116, 116, True), 5: (22, 22, True), 7: (76, 76, True), 15: (68, 67, True),
        17: (53, 52, True), 20: (1, 0, True), 21: (1, 1, True), 22: (2, 1, True),
    }


def test_split_of_a_dominant_user_and_film(spark):
    from hashlib import md5

    rows = enriched_rows(spark, {1: 500, 2: 40, 3: 7})
    # Many ratings of one film by one user: made-up repeats for the test.
    repeats = rows.where("user_id = 1 AND movie_id = 1001").crossJoin(spark.range(700)).withColumn("rating", F.col("id") % 3 + 1.0)
    rows = rows.unionByName(repeats.drop("id"))
    found = balanced_split(rows).groupBy("user_id", "movie_id", "rating", "split").count().collect()
    wanted = {}
    for user in (1, 2, 3):
        own = [r for r in rows.collect() if r.user_id == user]
        own.sort(key=lambda r: (md5(f"42:{r.user_id}:{r.movie_id}".encode()).hexdigest(), r.movie_id, r.rating))
        for i, r in enumerate(own, 1):
            key = (r.user_id, r.movie_id, r.rating, "train" if 2 * i <= len(own) + 1 else "test")
            wanted[key] = wanted.get(key, 0) + 1
    assert {(r.user_id, r.movie_id, r.rating, r.split): r["count"] for r in found} == wanted


def test_split_does_not_depend_on_partitioning(spark):
    rows = enriched_rows(spark, {1: 60, 2: 33})
    a = balanced_split(rows.repartition(1)).collect()
    b = balanced_split(rows.repartition(7, "movie_id")).collect()
    key = lambda r: (r.user_id, r.movie_id, r.split)
    assert sorted(map(key, a)) == sorted(map(key, b))


KNN_CELLS = [
    (1, 10, 4.0), (1, 20, 3.0),
    (2, 10, 3.0), (2, 30, 4.0),
    (3, 10, 4.0), (3, 20, 2.0), (3, 30, 2.0), (3, 40, 1.0),
    (4, 20, 3.0), (4, 40, 4.0),
    (5, 50, 5.0),
]


@pytest.fixture
def knn_case(spark):
    cells = spark.createDataFrame(KNN_CELLS, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(m, f"film {m}", None) for m in [10, 20, 30, 40, 50]],
                                   "movie_id bigint, title string, genres string")
    neighbors = knn.user_neighbors(cells, k=3)
    return cells, movies, neighbors


def test_neighbours(knn_case):
    _, _, neighbors = knn_case
    got = [(r.user_id, r.rank, r.neighbor_id, round(r.similarity, 6))
           for r in neighbors.where("user_id = 1").orderBy("rank").collect()]
    assert got == [(1, 1, 3, 0.88), (1, 2, 2, 0.48), (1, 3, 4, 0.36)]
    assert neighbors.where("user_id = 5").count() == 0
    assert neighbors.where("user_id = neighbor_id").count() == 0


@pytest.mark.parametrize(
    "score, weighting, expected",
    [
        ("sum", knn.ALIGNED, {30: 6.0, 40: 5.0}),
        ("weighted", knn.ALIGNED, {30: 2.139535, 40: 1.348837}),
        ("weighted", knn.SHIFTED, {30: 2.338983, 40: 1.237288}),
    ],
)
def test_neighbour_recommendations(knn_case, score, weighting, expected):
    cells, movies, neighbors = knn_case
    recs = knn.recommend_knn(neighbors, cells, movies, score, weighting, k=5).where("user_id = 1")
    got = {r.movie_id: round(r.score, 6) for r in recs.collect()}
    assert got == expected


@pytest.mark.parametrize(
    "weighting, expected",
    [(knn.ALIGNED, {30: 2.705882, 40: 1.870968, 50: 0.0}), (knn.SHIFTED, {30: 2.936170, 40: 1.972973, 50: 0.0})],
)
def test_neighbour_predictions(spark, knn_case, weighting, expected):
    cells, _, neighbors = knn_case
    pairs = spark.createDataFrame([(1, 30), (1, 40), (1, 50), (1, 50)], "user_id bigint, movie_id bigint")
    preds = knn.predict_knn(pairs, neighbors, cells, weighting).collect()
    assert {r.movie_id: round(r.KNN_predicted, 6) for r in preds} == expected
    assert {r.movie_id: r.n_neighbors for r in preds} == {30: 2, 40: 2, 50: 0}


ERRORS = [(1, 10, 5.0, 5.5), (1, 20, 2.0, 3.5), (1, 30, 1.0, 3.0), (2, 10, 4.5, 2.0), (2, 20, 3.0, 2.5)]


def test_error_reports(spark):
    rows = spark.createDataFrame(ERRORS, "user_id bigint, movie_id bigint, rating double, prediction double")
    classified = ev.classify_errors(ev.with_error(ev.cap_predictions(rows)))
    outcomes = {(r.user_id, r.movie_id): r.outcome for r in classified.collect()}
    assert outcomes == {
        (1, 10): "true_positive", (1, 20): "true_positive", (1, 30): "false_positive",
        (2, 10): "false_negative", (2, 20): "true_positive",
    }
    per_user = {r.user_id: r for r in ev.user_error_report(classified).collect()}
    u1 = per_user[1]
    assert (u1.n_predictions, u1.true_positives, u1.false_positives, u1.false_negatives) == (3, 2, 1, 0)
    assert u1.error_sum == pytest.approx(3.5) and u1.mae == pytest.approx(1.166667, abs=1e-6)
    assert u1.rmse == pytest.approx(1.443376, abs=1e-6) and u1.accuracy == pytest.approx(2 / 3)
    total = ev.error_report(classified).first()
    assert total.n_predictions == 5 and total.error_sum == pytest.approx(6.5)
    assert total.rmse == pytest.approx(1.596872, abs=1e-6) and total.accuracy == pytest.approx(0.6)
    assert total.significant_errors == total.false_positives + total.false_negatives == 2
    uncapped = ev.rmse_report(ev.cap_predictions(rows)).first()
    assert uncapped.rmse == pytest.approx(1.612452, abs=1e-6)


def test_empty_reports(spark):
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, prediction double")
    classified = ev.classify_errors(ev.with_error(ev.cap_predictions(empty)))
    total = ev.error_report(classified).first()
    assert (total.n_predictions, total.error_sum, total.accuracy) == (0, 0.0, 0.0)
    assert total.mae is None and total.rmse is None
    users = spark.createDataFrame([(7,)], "user_id bigint")
    row = ev.report_for_users(ev.user_error_report(classified), users).first()
    assert (row.user_id, row.n_predictions, row.accuracy, row.mae) == (7, 0, 0.0, None)


def test_cap_keeps_null_and_nan(spark):
    rows = spark.createDataFrame([(1.0, 6.0), (2.0, None), (3.0, float("nan")), (4.0, -1.0)], "rating double, prediction double")
    got = [r.ALS_predicted for r in ev.cap_predictions(rows).orderBy("rating").collect()]
    assert got[0] == 5.0 and got[1] is None and math.isnan(got[2]) and got[3] == -1.0


def test_validation_reasons(spark):
    # Made-up rows, one per rule, plus a valid row with a null timestamp.
    rows = spark.createDataFrame(
        [(None, 1, 3.0), (-1, 1, 3.0), (2**31, 1, 3.0), (1, None, 3.0), (1, 2**31, 3.0),
         (1, 1, None), (1, 1, float("nan")), (1, 1, 0.0), (1, 1, 5.5), (1, 1, 5.0)],
        "user_id bigint, movie_id bigint, rating double",
    ).withColumn("ts", F.lit(None).cast("timestamp"))
    reasons = [r.reason for r in invalid_ratings(rows).collect()]
    assert sorted(reasons) == sorted([
        "null_user", "user_out_of_range", "user_out_of_range", "null_movie", "movie_out_of_range",
        "null_rating", "nan_rating", "rating_out_of_range", "rating_out_of_range",
    ])
    assert valid_ratings(rows).count() == 1
