"""The rating log: typed read, validation rules, quarantine and ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schema import ITEM, MAX_ID, RATING, RATING_TYPES, USER
from reelrank.sources.files import conform, read_table, write_table


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the rating log and cast its four columns by name."""
    return conform(read_table(spark, path, fmt), RATING_TYPES)


def rating_problem() -> Column:
    """The first validation rule a rating row breaks, or NULL for a usable row."""
    user, item, rating = F.col(USER), F.col(ITEM), F.col(RATING)
    return (
        F.when(user.isNull(), "null_user")
        .when((user < 0) | (user > MAX_ID), "user_out_of_range")
        .when(item.isNull(), "null_movie")
        .when((item < 0) | (item > MAX_ID), "movie_out_of_range")
        .when(rating.isNull(), "null_rating")
        .when(F.isnan(rating), "nan_rating")
        .when((rating <= 0) | (rating > 5), "rating_out_of_range")
    )


def is_valid() -> Column:
    """Row-validity as plain comparisons, so that the range checks reach the Parquet scan."""
    user, item, rating = F.col(USER), F.col(ITEM), F.col(RATING)
    return (
        user.isNotNull()
        & (user >= 0)
        & (user <= MAX_ID)
        & item.isNotNull()
        & (item >= 0)
        & (item <= MAX_ID)
        & rating.isNotNull()
        & ~F.isnan(rating)
        & (rating > 0)
        & (rating <= 5)
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that models can use; repeats and null timestamps are kept."""
    return ratings.where(is_valid())


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows set aside, each with the first rule it breaks."""
    return ratings.withColumn("reason", rating_problem()).where(F.col("reason").isNotNull())


def ingest_ratings(
    spark: SparkSession, source: str, out: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Load the raw log, write valid rows to ``out/ratings`` and the rest to ``out/quarantine``.

    Returns both written tables, read back.
    """
    raw = read_ratings(spark, source, fmt)
    write_table(valid_ratings(raw), f"{out}/ratings")
    write_table(invalid_ratings(raw), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings"), spark.read.parquet(f"{out}/quarantine")
