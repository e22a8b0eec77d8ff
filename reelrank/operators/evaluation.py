"""Error measures for one model or two: capping, residuals, outcome classes, RMSE/MAE reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.expressions import abs_error, cap, error_outcome, round9, safe_ratio
from reelrank.schema import RATING, USER

ALS = "ALS_predicted"
KNN = "KNN_predicted"
THRESHOLD = 1.5


def cap_predictions(df: DataFrame, source: str = "prediction", target: str = ALS, upper: float = 5.0) -> DataFrame:
    """Add ``target``: ``source`` capped at ``upper`` from above; the uncapped column stays."""
    return df.withColumn(target, cap(source, upper))


def with_error(df: DataFrame, predicted: str = ALS, error_col: str = "error") -> DataFrame:
    return df.withColumn(error_col, abs_error(RATING, predicted))


def classify_errors(
    df: DataFrame, predicted: str = ALS, error_col: str = "error", threshold: float = THRESHOLD
) -> DataFrame:
    """Label rows 'true_positive', 'false_positive' or 'false_negative' against the threshold."""
    return df.withColumn("outcome", error_outcome(error_col, RATING, predicted, threshold))


def _usable(df: DataFrame, predicted: str) -> DataFrame:
    p = F.col(predicted)
    return df.where(p.isNotNull() & ~F.isnan(p))


def error_measures(error: Column, outcome: Column, times: Column | int = 1) -> list[Column]:
    """Aggregates of an error report; zero counts, error_sum 0 and accuracy 0 on no rows.

    A row stands for ``times`` equal predictions.
    """
    times = times if isinstance(times, Column) else F.lit(times)
    count = lambda rows: F.coalesce(F.sum(F.when(rows, times)), F.lit(0)).cast("bigint")
    n = count(F.lit(True))
    tp = count(outcome == "true_positive")
    return [
        n.alias("n_predictions"),
        F.coalesce(F.sum(error * times), F.lit(0.0)).alias("error_sum"),
        safe_ratio(F.sum(error * times), n).alias("mae"),
        F.sqrt(safe_ratio(F.sum(error * error * times), n)).alias("rmse"),
        count(outcome != "true_positive").alias("significant_errors"),
        count(outcome == "false_positive").alias("false_positives"),
        count(outcome == "false_negative").alias("false_negatives"),
        tp.alias("true_positives"),
        F.coalesce(safe_ratio(tp, n), F.lit(0.0)).alias("accuracy"),
    ]


REPORT_COLUMNS = [
    "n_predictions",
    "error_sum",
    "mae",
    "rmse",
    "significant_errors",
    "false_positives",
    "false_negatives",
    "true_positives",
    "accuracy",
]


def user_error_report(classified: DataFrame, predicted: str = ALS, times: Column | int = 1) -> DataFrame:
    """Per user: error sum, MAE, RMSE, outcome counts and accuracy; a row stands for ``times`` predictions."""
    rows = _usable(classified, predicted)
    return rows.groupBy(USER).agg(*error_measures(F.col("error"), F.col("outcome"), times))


def error_report(classified: DataFrame, predicted: str = ALS, times: Column | int = 1) -> DataFrame:
    """The same measures over all rows at once."""
    rows = _usable(classified, predicted)
    return rows.agg(*error_measures(F.col("error"), F.col("outcome"), times))


def report_for_users(report: DataFrame, users: DataFrame) -> DataFrame:
    """One report row per requested user; users without predictions get zeros and NULL errors."""
    zero = {
        "n_predictions": 0,
        "error_sum": 0.0,
        "significant_errors": 0,
        "false_positives": 0,
        "false_negatives": 0,
        "true_positives": 0,
        "accuracy": 0.0,
    }
    joined = users.select(USER).join(report, USER, "left")
    cols = [F.col(USER)]
    for c in REPORT_COLUMNS:
        col = F.coalesce(F.col(c), F.lit(zero[c])) if c in zero else F.col(c)
        cols.append(col.cast(report.schema[c].dataType).alias(c))
    return joined.select(*cols)


def rmse_report(capped: DataFrame, uncapped: str = "prediction", capped_col: str = ALS) -> DataFrame:
    """Row count, RMSE of the uncapped and of the capped prediction."""
    return capped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col(RATING) - F.col(uncapped), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(RATING) - F.col(capped_col), 2))).alias("rmse_capped"),
    )


def mae_report(with_errors: DataFrame, error_col: str = "error") -> DataFrame:
    return with_errors.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(error_col).alias("mae"))


def _better(als_rmse: Column, knn_rmse: Column) -> Column:
    # A tie goes to the second model, as in the original comparison.
    return F.when(round9(als_rmse) < round9(knn_rmse), F.lit("ALS")).otherwise(F.lit("KNN"))


def with_residuals(df: DataFrame) -> DataFrame:
    return df.withColumn("ALS_residual", abs_error(RATING, ALS)).withColumn(
        "KNN_residual", abs_error(RATING, KNN)
    )


def _model_rmses() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("ALS_residual"), 2))).alias("als_rmse"),
        F.sqrt(F.avg(F.pow(F.col("KNN_residual"), 2))).alias("knn_rmse"),
    ]


def compare_models(residuals: DataFrame) -> DataFrame:
    """RMSE of both models on the same rows, and the better one (ties go to KNN)."""
    out = residuals.agg(*_model_rmses())
    return out.withColumn("better_model", _better(F.col("als_rmse"), F.col("knn_rmse")))


def compare_models_by_user(residuals: DataFrame) -> DataFrame:
    out = residuals.groupBy(USER).agg(*_model_rmses())
    return out.withColumn("better_model", _better(F.col("als_rmse"), F.col("knn_rmse")))


def knn_error_report(residuals: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The whole-set error report applied to the neighbour model's predictions."""
    e = F.col("KNN_residual")
    outcome = error_outcome(e, RATING, KNN, threshold)
    measures = error_measures(e, outcome)
    out = residuals.agg(*measures)
    return out.select(
        "n_predictions", "error_sum", "mae", "rmse",
        "false_positives", "false_negatives", "true_positives", "accuracy",
    )
