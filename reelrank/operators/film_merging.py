"""Films that the catalogue holds twice under different ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.schema import GENRES, ITEM, RATING, TITLE, TS, USER
from reelrank.session import ship_package


def plain_title(title: str | None) -> str | None:
    """The title in one spelling: composed letters, lower case, single blanks."""
    return None if title is None else " ".join(unicodedata.normalize("NFC", title).lower().split())


def _plain_titles(titles: pd.Series) -> pd.Series:
    return titles.map(plain_title, na_action="ignore")


def same_film_key(title: Column | str = TITLE) -> Column:
    """Equal for titles of the same film; null without a year at the end, as such films may be remakes."""
    plain = F.pandas_udf(_plain_titles, T.StringType())(title)
    return F.when(plain.rlike(r"\([0-9]{4}\)$"), plain)


def merged_films(movies: DataFrame) -> DataFrame:
    """Films entered again (movie_id) and the smallest id of the same film (kept_id)."""
    ship_package(movies.sparkSession)
    keyed = movies.select(ITEM, same_film_key().alias("key")).where(F.col("key").isNotNull())
    kept = keyed.groupBy("key").agg(F.min(ITEM).alias("kept_id"))
    return keyed.join(kept, "key").where(F.col(ITEM) != F.col("kept_id")).select(ITEM, "kept_id")


def with_merged_films(valid: DataFrame, movies: DataFrame, merged: DataFrame) -> DataFrame:
    """Valid ratings of catalogued films, each under the kept id, with that film's title and genres.

    ``merged_from`` is the id that was rated, if another one was kept.  All that
    a film id turns into is looked up within the catalogue first, so the ratings
    are joined once.
    """
    target = movies.select(ITEM).join(merged, ITEM, "left").select(
        F.col(ITEM).alias("rated_id"), F.coalesce("kept_id", ITEM).alias(ITEM),
        F.when(F.col("kept_id").isNotNull(), F.col(ITEM)).alias("merged_from"),
    ).join(movies.select(ITEM, TITLE, GENRES), ITEM)
    rows = valid.select(USER, F.col(ITEM).alias("rated_id"), RATING, TS).join(target, "rated_id")
    return rows.select(USER, ITEM, RATING, TS, TITLE, GENRES, "merged_from")
