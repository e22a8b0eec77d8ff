"""Joins of ratings and ranked lists to the catalogue.

None of them asks for a broadcast: Spark broadcasts a side whose size in bytes
is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.schema import GENRES, ITEM, RATING, TITLE, TS, USER

def enrich_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of valid ratings to the catalogue; ratings of uncatalogued films are dropped.

    A catalogue small enough to be broadcast leaves the ratings where they are;
    beyond that, adaptive execution splits the partitions of hot films.
    """
    catalogue = movies.select(ITEM, TITLE, GENRES)
    return valid.select(USER, ITEM, RATING, TS).join(catalogue, ITEM, "inner").select(
        USER, ITEM, RATING, TS, TITLE, GENRES
    )


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join titles onto an already ranked (and therefore short) list."""
    return df.join(movies.select(ITEM, TITLE), ITEM, "left")
