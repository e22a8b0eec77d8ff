"""Typed access to the tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schema import FACTOR_TYPES, REQUEST_TYPES, USER
from reelrank.sources.files import conform
from reelrank.sources.movies import read_movies
from reelrank.sources.ratings import read_ratings, valid_ratings


class Tables:
    """The rating log, catalogue, saved-model factors and request log under one folder.

    Each table is ``<folder>/<name>.parquet``; every property is a lazy read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.path("ratings"))

    @cached_property
    def valid_ratings(self) -> DataFrame:
        return valid_ratings(self.ratings)

    @cached_property
    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.path("movies"))

    @cached_property
    def user_factors(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("user_factors")), FACTOR_TYPES)

    @cached_property
    def item_factors(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("item_factors")), FACTOR_TYPES)

    @cached_property
    def user_requests(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("user_requests")), REQUEST_TYPES)

    def requested_users(self, page: str | None = None) -> DataFrame:
        """Distinct non-null users looked up, optionally on one page (trimmed, any case)."""
        requests = self.user_requests.where(F.col(USER).isNotNull())
        if page is not None:
            requests = requests.where(F.lower(F.trim(F.col("page"))) == page.strip().lower())
        return requests.select(USER).distinct()
