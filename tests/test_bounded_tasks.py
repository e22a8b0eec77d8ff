"""What a task holds stays bounded when tables grow."""

import re

import numpy as np
import pytest

from reelrank import session
from reelrank.operators.split import balanced_split
from reelrank.plans import queries


def test_shuffles_get_more_parts_with_more_data(spark, scratch, monkeypatch):
    spark.range(50_000).write.parquet(scratch, mode="overwrite")
    before = spark.conf.get(session.INITIAL_PARTS, None)
    monkeypatch.setattr(session, "SHUFFLED_INPUT", 5_000)
    try:
        session.size_shuffles(spark, scratch)
        assert int(spark.conf.get(session.INITIAL_PARTS)) >= 10
        assert spark.conf.get(session.PART_SIZE) == "8m"
    finally:
        spark.conf.unset(session.PART_SIZE)
        spark.conf.unset(session.INITIAL_PARTS) if before is None else spark.conf.set(session.INITIAL_PARTS, before)


def test_tasks_read_small_parts_of_files_unless_a_size_was_set(spark, scratch):
    spark.range(10).write.parquet(scratch, mode="overwrite")
    before = spark.conf.get(session.READ_SIZE)
    try:
        for given, used in (("128MB", "16m"), ("40m", "40m")):
            spark.conf.set(session.READ_SIZE, given)
            session.size_shuffles(spark, scratch)
            assert spark.conf.get(session.READ_SIZE) == used
    finally:
        spark.conf.set(session.READ_SIZE, before)


def test_the_split_makes_its_hashes_after_the_shuffle(spark):
    ratings = spark.createDataFrame([(1, 2, 3.0, None)], "user_id long, movie_id long, rating double, ts timestamp")
    plan = balanced_split(ratings)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L?, \d+\)", plan.rpartition("md5(")[2])


def test_the_split_shuffles_the_ratings_once(spark, scratch):
    spark.range(1000).selectExpr("id % 7 AS user_id", "id % 50 AS movie_id", "3.0D AS rating", "timestamp_seconds(id) AS ts").write.parquet(scratch, mode="overwrite")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then names reused shuffles before it runs
        ratings = spark.read.parquet(scratch)
        known = ratings.join(spark.range(40).withColumnRenamed("id", "movie_id"), "movie_id", "left_semi")
        plan = balanced_split(known.select(ratings.columns))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"FileScan parquet \[[^\]]*ts#", plan)) == 1


def test_the_split_does_not_sort_all_ratings_of_a_user(spark, scratch):
    rows = spark.range(100_000).selectExpr("id % 7 AS user_id", "id * 37 % 9001 AS movie_id", "id % 5 + 0.5D AS rating", "timestamp_seconds(id) AS ts")
    rows.write.parquet(scratch, mode="overwrite")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the ratings, more than the cuts of 7 users
        plan = balanced_split(spark.read.parquet(scratch))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_the_kept_split_is_written_without_sorting_it(spark, data_dir):
    kept = queries.Workload(spark, f"{data_dir}/sf0.001", keep_split=True).split_ratings
    assert kept.count() and not any("/split=" in file for file in kept.inputFiles())


def test_the_export_computes_the_split_once(spark, data_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(queries, "Workload", lambda *args, made=queries.Workload, **named: kept.append(made(*args, **named)) or kept[-1])
    queries.export_split_and_predictions(spark, f"{data_dir}/sf0.001")
    assert len(kept) == 1 and "Window" not in kept[0].split._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", [queries.mean_baseline_rmse, queries.cold_start_report])
def test_reports_on_both_halves_compute_the_split_once(spark, data_dir, monkeypatch, job):
    kept = []
    monkeypatch.setattr(queries, "Workload", lambda *args, made=queries.Workload, **named: kept.append(made(*args, **named)) or kept[-1])
    job(spark, f"{data_dir}/sf0.001")
    assert len(kept) == 1 and "Window" not in kept[0].split_ratings._jdf.queryExecution().toString()
