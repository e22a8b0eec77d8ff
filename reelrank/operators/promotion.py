"""Retrain the factor model, and put it in place of the saved one only if it predicts newer ratings better."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.expressions import cap
from reelrank.operators import als
from reelrank.operators.factor_model import FactorModel
from reelrank.schema import ITEM, RATING, TS, USER

#: Age of the newest ratings, on which the models are judged.
DAYS = 365
RESULT = "model string, n_rows bigint, rmse double, in_use boolean"


def by_age(ratings: DataFrame, days: int = DAYS) -> tuple[DataFrame, DataFrame]:
    """Ratings with a time, cut into older ones and those less than `days` days before the latest."""
    dated = ratings.where(F.col(TS).isNotNull())
    latest = dated.agg(F.max(TS)).first()[0]
    recent = F.col(TS) > F.lit(latest).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return dated.where(~recent), dated.where(recent)


def judged_ratings(older: DataFrame, recent: DataFrame, saved: FactorModel) -> DataFrame:
    """Recent ratings whose user and film both models know; equal ones in one row with their number in ``n``."""
    rows = recent.groupBy(USER, ITEM, RATING).agg(F.count("*").alias("n"))
    for key, factors in ((USER, saved.user_factors), (ITEM, saved.item_factors)):
        known = older.select(key).distinct().join(factors.select(F.col("id").alias(key)), key, "left_semi")
        rows = rows.join(known, key, "left_semi")
    return rows


def capped_rmse(model: FactorModel, rows: DataFrame) -> tuple[int, float | None]:
    """Number of ratings and root mean squared error, with predictions capped at five stars."""
    squares = F.pow(F.col(RATING) - cap("prediction"), 2) * F.col("n")
    n, total = model.score(rows).agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum(squares)).first()
    return n, (total / n) ** 0.5 if n else None


def retrain_and_promote(ratings: DataFrame, saved: FactorModel, path: str, preset: als.Preset = als.APP) -> DataFrame:
    """Fit a model on the older ratings, judge both on the newest, and write the new one to `path` if it is better.

    `path` is where the saved model lives; it stays as it is when the new model
    is no better, or when there are no older ratings to learn from.  Returns one
    row per model: model, n_rows, rmse and in_use.
    """
    spark = ratings.sparkSession
    older, recent = by_age(ratings)
    rows = judged_ratings(older, recent, saved)
    n_rows, saved_rmse = capped_rmse(saved, rows)
    new_rmse = None
    if not older.isEmpty():
        fitted = als.fit_als(older, preset)
        new = FactorModel(als.user_factors(fitted), als.item_factors(fitted), preset.rank)
        _, new_rmse = capped_rmse(new, rows)
    better = new_rmse is not None and round(new_rmse, 9) < round(saved_rmse, 9)
    if better:
        new.save(path)
    return spark.createDataFrame([("new", n_rows, new_rmse, better), ("saved", n_rows, saved_rmse, not better)], RESULT)
