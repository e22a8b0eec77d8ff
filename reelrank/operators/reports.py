"""Per-user lists shown by the app and the notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.expressions import round9
from reelrank.operators.evaluation import ALS
from reelrank.operators.ranking import rank_repeated, top_k_per_group
from reelrank.schema import ITEM, RATING, TITLE, TS, USER


def for_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of the given users; a user listed many times does not repeat rows."""
    return df.join(users.select(USER).distinct(), USER, "left_semi")


def top_rated(train: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k highest train ratings (rating desc, film, time with nulls first)."""
    order = [F.col(RATING).desc(), F.col(ITEM).asc(), F.col(TS).asc_nulls_first()]
    return top_k_per_group(train, [USER], order, k).select(USER, "rank", ITEM, TITLE, RATING)


def _prediction_order():
    return [round9(ALS).desc(), F.col(ITEM).asc(), F.col(RATING).desc()]


def top_predicted(counted: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k held-out ratings with the highest capped prediction; ``n`` tells how often a row occurs."""
    return rank_repeated(counted, [USER], _prediction_order(), k)


def ranked_predictions(counted: DataFrame) -> DataFrame:
    """All of each user's held-out predictions, highest first; ``n`` tells how often a row occurs."""
    return rank_repeated(counted, [USER], _prediction_order())


def predictions_by_error(counted: DataFrame) -> DataFrame:
    """Each user's predictions, smallest error first; ``n`` tells how often a row occurs."""
    order = [round9("error").asc(), F.col(ITEM).asc(), F.col(RATING).asc()]
    return rank_repeated(counted, [USER], order)
