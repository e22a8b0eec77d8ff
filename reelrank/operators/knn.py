"""User-based nearest neighbours: cosine neighbour lists, recommendations and predictions.

All steps are joins and aggregations over the long cell table
(user_id, movie_id, rating); no dense matrix is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.expressions import safe_ratio
from reelrank.operators.blocks import cosine_top_k
from reelrank.operators.joins import attach_titles
from reelrank.operators.sparse_products import best_products, products_at
from reelrank.schema import ITEM, RATING, TITLE, USER

NEIGHBOURS = 19
ALIGNED = "aligned"
SHIFTED = "shifted"


def user_neighbors(cells: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Up to k other users per user, by cosine of the train rating vectors (exact)."""
    return cosine_top_k(cells, k)


def neighbour_weights(neighbors: DataFrame, weighting: str = ALIGNED) -> DataFrame:
    """(user_id, neighbor_id, weight): the similarity, or with ``shifted`` the previous rank's (1.0 for rank 1)."""
    if weighting == ALIGNED:
        weight = F.col("similarity")
    elif weighting == SHIFTED:
        weight = F.lag("similarity", 1, 1.0).over(Window.partitionBy(USER).orderBy("rank"))
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    return neighbors.select(USER, "neighbor_id", weight.alias("weight"))


def recommend_knn(
    neighbors: DataFrame,
    cells: DataFrame,
    movies: DataFrame,
    score: str = "sum",
    weighting: str = ALIGNED,
    k: int = 5,
) -> DataFrame:
    """Top-k films that a user's neighbours rated and the user did not.

    ``score='sum'``: the plain sum of the neighbours' ratings.
    ``score='weighted'``: sum of weight * rating over the sum of the weights
    of all the user's neighbours (unrated counts as 0).  Short lists stay short.
    """
    if score not in ("sum", "weighted"):
        raise ValueError(f"unknown score {score!r}")
    weights = neighbour_weights(neighbors, weighting)
    share = F.lit(1.0) if score == "sum" else safe_ratio("weight", F.sum("weight").over(Window.partitionBy(USER)))
    left = weights.select(F.col(USER).alias("row"), F.col("neighbor_id").alias("mid"), share.alias("value"))
    right = cells.select(F.col(USER).alias("mid"), F.col(ITEM).alias("column"), F.col(RATING).alias("value"))
    seen = cells.select(F.col(USER).alias("row"), F.col(ITEM).alias("column"))
    top = best_products(left, right, seen, k).withColumnsRenamed({"row": USER, "column": ITEM})
    return attach_titles(top, movies).select(USER, "rank", ITEM, TITLE, "score")


def predict_knn(
    pairs: DataFrame,
    neighbors: DataFrame,
    cells: DataFrame,
    weighting: str = ALIGNED,
    fallback: float | None = 0.0,
) -> DataFrame:
    """Predict each distinct (user, film) pair from the neighbours who rated the film.

    Weighted mean of their cells; ``fallback`` when none did (also for users
    without neighbours).  Films the user rated are not excluded.
    """
    weights = neighbour_weights(neighbors, weighting)
    left = weights.select(F.col(USER).alias("row"), F.col("neighbor_id").alias("mid"), F.col("weight").alias("value"))
    right = cells.select(F.col(USER).alias("mid"), F.col(ITEM).alias("column"), F.col(RATING).alias("value"))
    chosen = pairs.select(F.col(USER).alias("row"), F.col(ITEM).alias("column")).distinct()
    prediction = safe_ratio("total", "weight")
    if fallback is not None:
        prediction = F.coalesce(prediction, F.lit(float(fallback)))
    return products_at(left, right, chosen).select(
        F.col("row").alias(USER), F.col("column").alias(ITEM), prediction.alias("KNN_predicted"), F.col("n").alias("n_neighbors")
    )


def knn_coverage(predictions: DataFrame) -> DataFrame:
    """Share of pairs predicted from at least one neighbour, and their mean neighbour count."""
    covered = F.col("n_neighbors") >= 1
    n = F.count(F.lit(1))
    n_cov = F.count_if(covered)
    return predictions.agg(
        n.alias("n_pairs"),
        n_cov.alias("n_covered"),
        safe_ratio(n_cov, n).alias("coverage"),
        F.avg(F.when(covered, F.col("n_neighbors"))).alias("mean_neighbors"),
    )


def with_knn_predictions(capped: DataFrame, knn: DataFrame) -> DataFrame:
    """Add KNN_predicted (0.0 when missing) and both residuals to every capped ALS row."""
    from reelrank.operators.evaluation import with_residuals

    joined = capped.join(knn.select(USER, ITEM, "KNN_predicted"), [USER, ITEM], "left")
    joined = joined.withColumn("KNN_predicted", F.coalesce(F.col("KNN_predicted"), F.lit(0.0)))
    return with_residuals(joined)
