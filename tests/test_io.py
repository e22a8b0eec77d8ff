"""Round trips: CSV titles and headers, model folders, streaming restarts."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from reelrank.operators.factor_model import FactorModel
from reelrank.sources.files import write_table
from reelrank.sources.movies import read_movies
from reelrank.sources.ratings import ingest_ratings, read_ratings
from reelrank.streaming import start_ratings_stream

# Made-up catalogue rows with the awkward characters real titles carry.
TITLES = [
    (1, 'Say "Hi", Sam (2001)', "Comedy|Drama"),
    (2, "  Leading and trailing  ", None),
    (3, "Ωmega, Мир, 東京 (1999)", "Sci-Fi"),
    (4, None, "Horror"),
    (5, "Apostrophe's, The", ""),
]


def test_csv_titles_round_trip(spark, scratch):
    movies = spark.createDataFrame(TITLES, "movie_id bigint, title string, genres string")
    write_table(movies, f"{scratch}/movies", fmt="csv")
    back = read_movies(spark, f"{scratch}/movies", fmt="csv")
    got = {r.movie_id: (r.title, r.genres) for r in back.collect()}
    assert got[1] == ('Say "Hi", Sam (2001)', "Comedy|Drama")
    assert got[2][0] == "  Leading and trailing  "
    assert got[3][0] == "Ωmega, Мир, 東京 (1999)"
    assert got[4][0] is None


def test_csv_columns_matched_by_name(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as fh:
        fh.write("movie_id,user_id,rating,ts,source\n10,1,4.5,2020-01-01 00:00:00,web\n20,2,3.0,,app\n")
    rows = {(r.user_id, r.movie_id, r.rating) for r in read_ratings(spark, path, fmt="csv").collect()}
    assert rows == {(1, 10, 4.5), (2, 20, 3.0)}


def test_ingest_writes_valid_and_quarantine(spark, scratch):
    raw = spark.createDataFrame(
        [(1, 10, 4.0), (1, 10, 4.0), (2, None, 3.0), (3, 30, 9.0)], "user_id bigint, movie_id bigint, rating double"
    ).withColumn("ts", F.lit(None).cast("timestamp"))
    write_table(raw, f"{scratch}/raw")
    valid, quarantine = ingest_ratings(spark, f"{scratch}/raw", f"{scratch}/out")
    assert valid.count() == 2 and quarantine.count() == 2
    valid, quarantine = ingest_ratings(spark, f"{scratch}/raw", f"{scratch}/out")
    assert valid.count() == 2, "re-running replaces the earlier output"


def test_model_save_overwrites_and_reloads(spark, scratch):
    users = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.25, 0.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(10, [2.0, 1.0])], "id bigint, features array<float>")
    FactorModel(users, items, 2).save(f"{scratch}/model")
    later = FactorModel(users.where("id = 1"), items, 2)
    later.save(f"{scratch}/model")
    back = FactorModel.load(spark, f"{scratch}/model")
    assert [(r.id, list(r.features)) for r in back.user_factors.collect()] == [(1, [0.5, 1.0])]
    pairs = spark.createDataFrame([(1, 10), (2, 10)], "user_id bigint, movie_id bigint")
    assert [r.prediction for r in back.score(pairs).collect()] == [2.0]


def test_stream_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    batches = [
        [(1, 10, 4.0), (1, 10, 4.0), (2, 20, None)],
        [(3, 30, 2.5), (4, None, 1.0)],
        [(5, 50, 5.0), (5, 50, 5.0), (6, 60, 0.0)],
    ]

    def land(i):
        df = spark.createDataFrame(batches[i], "user_id bigint, movie_id bigint, rating double")
        df = df.withColumn("ts", F.lit(None).cast("timestamp"))
        df.coalesce(1).write.parquet(f"{scratch}/staging{i}")
        part = glob.glob(f"{scratch}/staging{i}/part-*.parquet")[0]
        shutil.copy(part, f"{landing}/batch{i}.parquet")

    def run():
        for q in start_ratings_stream(spark, landing, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck"):
            q.awaitTermination()

    land(0)
    land(1)
    run()
    run()  # a restart with nothing new adds nothing
    land(2)
    run()
    table = sorted((r.user_id, r.movie_id, r.rating) for r in spark.read.parquet(f"{scratch}/table").collect())
    assert table == [(1, 10, 4.0), (1, 10, 4.0), (3, 30, 2.5), (5, 50, 5.0), (5, 50, 5.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["null_movie", "null_rating", "rating_out_of_range"]
