"""Scoring with a factor model given as two factor tables (id, features)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.expressions import dot
from reelrank.schema import ITEM, USER


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` (factor dot product in double); pairs the model does not know are dropped.

    Film factors grow with the catalogue only, so Spark can mostly broadcast
    them; user factors grow with the user base and are joined by shuffle, where
    adaptive execution splits a hot user's partition.
    """
    users = user_factors.select(F.col("id").alias(USER), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias(ITEM), F.col("features").alias("_if"))
    scored = pairs.join(items, ITEM, "inner").join(users, USER, "inner")
    return scored.withColumn("prediction", dot("_uf", "_if")).drop("_uf", "_if")
