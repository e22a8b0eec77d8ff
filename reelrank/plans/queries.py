"""Every job of the library over one data folder, as ``name(spark, folder) -> DataFrame``.

The folder holds ``ratings``, ``movies``, ``item_factors``, ``user_factors``
and ``user_requests`` as Parquet.  Jobs that must write (ingest, export,
model persistence, served answers) write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reelrank.operators import evaluation as ev
from reelrank.operators import knn
from reelrank.operators import profile
from reelrank.operators import reports
from reelrank.operators.blocks import top_unseen_by_score, unseen_pairs
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.film_merging import merged_films, with_merged_films
from reelrank.operators.fold_in import fold_in_users
from reelrank.operators.joins import attach_titles
from reelrank.operators import matrix
from reelrank.operators.promotion import retrain_and_promote
from reelrank.operators.split import split_balance as balance_of
from reelrank.operators.split import split_union_check as union_check_of
from reelrank.operators.split import held_out_rows
from reelrank.plans.workload import Workload
from reelrank.schema import FACTOR_TYPES, ITEM, RATING, SPLIT, TITLE, TS, USER
from reelrank.session import job_folder, run_folder
from reelrank.sources.files import conform, write_table
from reelrank.sources.movies import ingest_movies
from reelrank.sources.ratings import ingest_ratings
from reelrank.sources.ratings import invalid_ratings as invalid_rows_of
from reelrank.streaming.current import current_ratings, start_current_ratings
from reelrank.streaming.ingest import start_ratings_stream

# ------------------------------------------------------------------ sources


def ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the rating log; write valid rows and the quarantine; return the valid table."""
    w = Workload(spark, folder)
    valid, _ = ingest_ratings(spark, w.tables.path("ratings"), run_folder(spark, "ratings-ingest"))
    return valid.select(USER, ITEM, RATING, TS)


def invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows that cannot be used, each with the first rule it breaks."""
    return invalid_rows_of(Workload(spark, folder).tables.ratings)


def movies_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue with titles intact and write it as a table."""
    w = Workload(spark, folder)
    movies = ingest_movies(spark, w.tables.path("movies"), run_folder(spark, "movies-ingest"))
    return movies.select(ITEM, TITLE, "genres")


def ratings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rating files into a ratings table and a quarantine; return the ratings table.

    A later call for the same folder goes on where this one stopped.
    """
    w = Workload(spark, folder)
    out = job_folder(spark, "ratings-stream", w.tables.folder)
    queries = start_ratings_stream(
        spark, f"{w.tables.path('ratings')}*", f"{out}/ratings", f"{out}/quarantine", f"{out}/checkpoints"
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{out}/ratings").select(USER, ITEM, RATING, TS)


def current_ratings_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each user's current rating of every film while rating files arrive; return that table.

    A later call for the same folder goes on where this one stopped.
    """
    w = Workload(spark, folder)
    out = job_folder(spark, "current-ratings", w.tables.folder)
    start_current_ratings(
        spark, f"{w.tables.path('ratings')}*", f"{out}/ratings", f"{out}/quarantine", f"{out}/checkpoint"
    ).awaitTermination()
    return current_ratings(spark, f"{out}/ratings")


def merge_duplicate_films_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save which film ids are the same film, and move all ratings to the id that is kept."""
    t = Workload(spark, folder).tables
    out = run_folder(spark, "merged-films")
    write_table(merged_films(t.movies), out)
    return with_merged_films(t.valid_ratings, t.movies, spark.read.parquet(out))


# ---------------------------------------------------------------- profiles


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings joined to the catalogue, each carrying its film's title and genres."""
    return Workload(spark, folder).enriched


def rated_items(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rated_items(Workload(spark, folder).enriched)


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return profile.active_users(Workload(spark, folder).enriched)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profile.orphan_ratings(w.tables.valid_ratings, w.tables.movies)


def repeated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeated_pairs(Workload(spark, folder).enriched)


def data_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.data_overview(Workload(spark, folder).enriched)


# ------------------------------------------------------------------- split


def balanced_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ratings halved into train and test, reproducibly."""
    return Workload(spark, folder).split


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    return balance_of(Workload(spark, folder).split_ratings)


def split_union_check(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return union_check_of(w.enriched, w.split)


def sparsity(spark: SparkSession, folder: str) -> DataFrame:
    return profile.sparsity(Workload(spark, folder).split_ratings)


def sparsity_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.sparsity(Workload(spark, folder).split_ratings, approximate=True)


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume and mean of the valid ratings, to notice bursts and changes of scale."""
    return profile.ratings_by_month(Workload(spark, folder).tables.valid_ratings)


def describe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_ratings(Workload(spark, folder, keep_split=True).train)


def describe_ratings_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_ratings(Workload(spark, folder).train, approximate=True)


def for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows of the users looked up on the demo pages."""
    w = Workload(spark, folder)
    rows = reports.for_users(w.split, w.requested_users())
    return rows.select(USER, ITEM, RATING, TITLE, SPLIT)


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_rated(Workload(spark, folder).train)


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cold_start_report(Workload(spark, folder, keep_split=True).split_ratings)


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mean_baseline_rmse(Workload(spark, folder, keep_split=True).split_ratings)


# ------------------------------------------------------------------ matrix


def user_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).cells


def user_item_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.user_item_matrix_wide(Workload(spark, folder).cells)


def user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.user_vectors(Workload(spark, folder).cells)


def unrated_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each looked-up user with train rows, the train films they have not rated in train."""
    w = Workload(spark, folder)
    train = w.train.select(USER, ITEM)
    users = w.requested_users().join(train.select(USER).distinct(), USER, "left_semi")
    films = train.select(ITEM).distinct()
    seen = train.join(users, USER, "left_semi").distinct()
    return unseen_pairs(users, films, seen)


# ------------------------------------------------------ saved-model reports


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).saved_scores


def cap_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).capped


def with_error(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).errors


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).classified


def user_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.user_error_report(Workload(spark, folder).counted_errors, times=F.col("n"))


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_report(Workload(spark, folder).counted_errors, times=F.col("n"))


def user_report_page(spark: SparkSession, folder: str) -> DataFrame:
    """Error report of every user looked up on the demo page, with zeros for unscorable users."""
    w = Workload(spark, folder)
    report = ev.user_error_report(w.counted_errors, times=F.col("n"))
    return ev.report_for_users(report, w.requested_users(demo_only=True))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    return ev.rmse_report(Workload(spark, folder).capped)


def mae(spark: SparkSession, folder: str) -> DataFrame:
    return ev.mae_report(Workload(spark, folder).errors)


def top_predicted(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    top = attach_titles(reports.top_predicted(w.counted_errors), w.tables.movies)
    return top.select(USER, "rank", ITEM, TITLE, ev.ALS)


def ranked_predictions(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    ranked = attach_titles(reports.ranked_predictions(w.counted_errors), w.tables.movies)
    return ranked.select(USER, "rank", ITEM, TITLE, RATING, ev.ALS)


def predictions_by_error(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    ranked = attach_titles(reports.predictions_by_error(w.counted_errors), w.tables.movies)
    return ranked.select(USER, "rank", ITEM, TITLE, RATING, ev.ALS, "error")


def recommendation_demo_page(spark: SparkSession, folder: str) -> DataFrame:
    """The demo page of every looked-up user, in long form.

    Sections: 'history' (top five train ratings), 'top_predicted' (five
    best held-out predictions) and 'all_predictions' (every held-out
    prediction, smallest error first); every row also carries the user's
    error statistics.  Users without predictions still get their statistics
    row (section 'summary').
    """
    w = Workload(spark, folder)
    users = w.requested_users(demo_only=True)
    mine = lambda df: reports.for_users(df, users)
    history = reports.top_rated(mine(w.train)).select(
        USER, F.lit("history").alias("section"), "rank", ITEM, TITLE, RATING,
        F.lit(None).cast("double").alias(ev.ALS), F.lit(None).cast("double").alias("error"),
    )
    predictions = mine(w.counted_errors)
    lists = {"top_predicted": reports.top_predicted(predictions), "all_predictions": reports.predictions_by_error(predictions)}
    top, everything = (
        attach_titles(rows, w.tables.movies).select(USER, F.lit(name).alias("section"), "rank", ITEM, TITLE, RATING, ev.ALS, "error")
        for name, rows in lists.items()
    )
    summary = users.select(
        USER, F.lit("summary").alias("section"), F.lit(0).alias("rank"),
        F.lit(None).cast("bigint").alias(ITEM), F.lit(None).cast("string").alias(TITLE),
        F.lit(None).cast("double").alias(RATING), F.lit(None).cast("double").alias(ev.ALS),
        F.lit(None).cast("double").alias("error"),
    )
    stats = ev.report_for_users(ev.user_error_report(predictions, times=F.col("n")), users)
    page = history.unionByName(top).unionByName(everything).unionByName(summary)
    return page.join(stats, USER, "inner")


# -------------------------------------------------------------- neighbours


def user_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder, keep_split=True).neighbors


def predict_knn(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder, keep_split=True).knn_predictions(knn.ALIGNED)


def predict_knn_shifted(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder, keep_split=True).knn_predictions(knn.SHIFTED)


def knn_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return knn.knn_coverage(Workload(spark, folder, keep_split=True).knn_predictions(knn.ALIGNED))


def _recommend_knn(spark, folder, score, weighting):
    w = Workload(spark, folder, keep_split=True)
    return knn.recommend_knn(w.neighbors, w.cells, w.tables.movies, score, weighting)


def recommend_knn_sum(spark: SparkSession, folder: str) -> DataFrame:
    return _recommend_knn(spark, folder, "sum", knn.ALIGNED)


def recommend_knn_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return _recommend_knn(spark, folder, "weighted", knn.ALIGNED)


def recommend_knn_weighted_shifted(spark: SparkSession, folder: str) -> DataFrame:
    return _recommend_knn(spark, folder, "weighted", knn.SHIFTED)


def with_knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder, keep_split=True).model_comparison


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return ev.compare_models(Workload(spark, folder, keep_split=True).model_comparison)


def compare_models_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return ev.compare_models_by_user(Workload(spark, folder, keep_split=True).model_comparison)


def knn_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.knn_error_report(Workload(spark, folder, keep_split=True).model_comparison)


# ------------------------------------------------ whole-catalogue ranking


def _saved_model_candidates(w: Workload):
    """Saved-model users and catalogued films with factors, and the films each user rated."""
    t = w.tables
    users = t.user_factors.select(F.col("id").alias(USER), "features")
    items = t.item_factors.join(t.movies.select(F.col(ITEM).alias("id")), "id", "left_semi").select(
        F.col("id").alias(ITEM), "features"
    )
    seen = t.valid_ratings.select(USER, ITEM).distinct()
    return users, items, seen


def recommend_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Five best catalogue films per saved-model user among films they have not rated."""
    w = Workload(spark, folder)
    users, items, seen = _saved_model_candidates(w)
    top = top_unseen_by_score(users, items, seen, 5)
    return attach_titles(top, w.tables.movies).select(USER, "rank", ITEM, TITLE, "score")


def recommend_users_for_item(spark: SparkSession, folder: str) -> DataFrame:
    """For each catalogue film, the five users without a rating of it whom the saved model expects to like it most."""
    w = Workload(spark, folder)
    users, items, seen = _saved_model_candidates(w)
    # The search for a user's films with the two sides exchanged.
    names = {USER: ITEM, ITEM: USER}
    exchanged = lambda df: df.toDF(*[names.get(c, c) for c in df.columns])
    top = top_unseen_by_score(exchanged(items), exchanged(users), exchanged(seen), 5)
    return attach_titles(exchanged(top), w.tables.movies).select(ITEM, TITLE, "rank", USER, "score")


def recommend_saved_model_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's five best unseen films per user, for catalogues too large to score every pair.

    Score bounds of film groups rule out most films without any loss, so the lists are the exact ones.
    """
    return recommend_saved_model(spark, folder)


def new_user_recommendation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save factors of users whom the saved model doesn't know yet, and list for each five unseen films."""
    w = Workload(spark, folder)
    known = w.tables.user_factors.select(F.col("id").alias(USER))
    ratings = w.tables.valid_ratings.join(known, USER, "left_anti")
    out = job_folder(spark, "new-user-factors", w.tables.folder)
    write_table(conform(fold_in_users(ratings, w.tables.item_factors), FACTOR_TYPES), out)
    users = spark.read.parquet(out).withColumnRenamed("id", USER)
    _, items, _ = _saved_model_candidates(w)
    top = top_unseen_by_score(users, items, ratings.select(USER, ITEM).distinct(), 5)
    return attach_titles(top, w.tables.movies).select(USER, "rank", ITEM, TITLE, "score")


def request_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each demo-page request with its number of unseen films by saved-model score."""
    w = Workload(spark, folder)
    requests = w.tables.user_requests.where(
        F.col(USER).isNotNull() & (F.lower(F.trim(F.col("page"))) == "recommendation demo")
    ).select("request_id", USER, F.coalesce(F.col("n_recs"), F.lit(5)).alias("_n"))
    requests = requests.where(F.col("_n") >= 1)
    wanted = requests.groupBy(USER).agg(F.max("_n").alias("_k"))
    model = FactorModel.load(spark, _save_saved_model(spark, w))
    users = model.user_factors.select(F.col("id").alias(USER), "features").join(wanted, USER)
    items = model.item_factors.join(w.tables.movies.select(F.col(ITEM).alias("id")), "id", "left_semi")
    items = items.select(F.col("id").alias(ITEM), "features")
    seen = w.tables.valid_ratings.select(USER, ITEM).distinct()
    lists = top_unseen_by_score(users, items, seen, "_k")
    answers = requests.join(lists, USER).where(F.col("rank") <= F.col("_n"))
    answers = attach_titles(answers, w.tables.movies).select(
        "request_id", USER, F.col("rank").cast("int").alias("rank"), ITEM, TITLE, "score"
    )
    out = run_folder(spark, "served-requests")
    write_table(answers, out)
    return spark.read.parquet(out)


def _save_saved_model(spark: SparkSession, w: Workload) -> str:
    path = run_folder(spark, "saved-model")
    w.saved_model.save(path)
    return path


def saved_model_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every held-out rating with the saved model, cap at five, and write the predictions."""
    w = Workload(spark, folder)
    model = FactorModel.load(spark, _save_saved_model(spark, w))
    scored = model.score(w.test.select(USER, ITEM, RATING, TITLE))
    predictions = ev.cap_predictions(scored).select(USER, ITEM, RATING, TITLE, ev.ALS)
    out = run_folder(spark, "predictions")
    write_table(predictions, out)
    return spark.read.parquet(out)


def model_save_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the factor tables as a model (twice, to show overwrite), reload, return user factors."""
    w = Workload(spark, folder)
    path = run_folder(spark, "model")
    w.saved_model.save(path)
    w.saved_model.save(path)
    return FactorModel.load(spark, path).user_factors


def export_split_and_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the split partitioned by split, and the capped predictions; return the split read back."""
    w = Workload(spark, folder, keep_split=True)
    out = job_folder(spark, "export", w.tables.folder)
    write_table(w.split, f"{out}/split", partition_by=[SPLIT])
    write_table(w.capped.select(USER, ITEM, RATING, TITLE, ev.ALS), f"{out}/predictions")
    back = spark.read.option("basePath", f"{out}/split").parquet(f"{out}/split")
    return back.select(USER, ITEM, RATING, TS, TITLE, "genres", F.col(SPLIT).cast("string"))


# ------------------------------------------------------------------ genres


# --------------------------------------------------------------------- ALS


def _scorable(w: Workload) -> DataFrame:
    """Test rows whose user and film have train rows, with titles."""
    rows = profile.scorable_test_rows(w.split_ratings)
    return attach_titles(rows, w.tables.movies).select(USER, ITEM, RATING, TITLE)


def retrain_and_promote_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on older ratings, and replace the saved model if the new one predicts the newest year better."""
    w = Workload(spark, folder)
    return retrain_and_promote(w.enriched, w.saved_model, job_folder(spark, "saved-model", w.tables.folder))
