"""Shared intermediate tables of the jobs over one data folder, built lazily and once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import evaluation as ev
from reelrank.operators import knn
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.joins import enrich_ratings
from reelrank.operators.matrix import user_item_matrix
from reelrank.operators.split import balanced_split, held_out_rows, training_rows
from reelrank.schema import ITEM, RATING, SPLIT, TITLE, TS, USER
from reelrank.session import run_folder, shared_folder, size_shuffles
from reelrank.sources.files import write_table
from reelrank.sources.tables import Tables

DEMO_PAGE = "recommendation demo"
SAVED_RANK = 30


class Workload:
    """The tables of one folder and the derived tables most jobs start from."""

    def __init__(self, spark: SparkSession, folder: str, keep_split: bool = False):
        """``keep_split`` writes the split once, for jobs that read it in several stages."""
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.keep_split = keep_split
        size_shuffles(spark, self.tables.path("ratings"))

    # ------------------------------------------------------------ ratings

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_ratings(self.tables.valid_ratings, self.tables.movies)

    @cached_property
    def split_ratings(self) -> DataFrame:
        """The ratings of catalogued films with their half of the split, without titles."""
        catalogued = self.tables.valid_ratings.join(self.tables.movies.select(ITEM), ITEM, "left_semi")
        found = balanced_split(catalogued.select(USER, ITEM, RATING, TS))
        if not self.keep_split:
            return found
        out = run_folder(self.spark, "split")
        # Not in a folder per half, for which every task would sort its rows.
        write_table(found, out)
        return self.spark.read.schema(found.schema).parquet(out)

    @cached_property
    def split(self) -> DataFrame:
        """The split ratings with titles and genres, which are joined last."""
        return split_columns(self.split_ratings.join(self.tables.movies, ITEM))

    @property
    def train(self) -> DataFrame:
        return training_rows(self.split)

    @property
    def test(self) -> DataFrame:
        return held_out_rows(self.split)

    @property
    def train_ratings(self) -> DataFrame:
        """Train rows without titles."""
        return training_rows(self.split_ratings)

    @cached_property
    def cells(self) -> DataFrame:
        """The mean train rating per user and film; written once if the split is, as the same jobs read it often."""
        found = user_item_matrix(self.train_ratings)
        if not self.keep_split:
            return found
        out = run_folder(self.spark, "cells")
        write_table(found, out)
        return self.spark.read.schema(found.schema).parquet(out)

    # --------------------------------------------------------- saved model

    @cached_property
    def saved_model(self) -> FactorModel:
        return FactorModel(self.tables.user_factors, self.tables.item_factors, SAVED_RANK)

    @cached_property
    def saved_scores(self) -> DataFrame:
        """Test rows the saved model knows, with its uncapped prediction."""
        rows = self.test.select(USER, ITEM, RATING, TITLE)
        return self.saved_model.score(rows).select(USER, ITEM, RATING, TITLE, "prediction")

    @cached_property
    def capped(self) -> DataFrame:
        return ev.cap_predictions(self.saved_scores)

    @cached_property
    def errors(self) -> DataFrame:
        return ev.with_error(self.capped.select(USER, ITEM, RATING, TITLE, ev.ALS))

    @cached_property
    def classified(self) -> DataFrame:
        return ev.classify_errors(self.errors.select(USER, ITEM, RATING, ev.ALS, "error"))

    @cached_property
    def counted_errors(self) -> DataFrame:
        """Classified errors with equal held-out ratings in one row and their number in ``n``.

        A user then has at most one row per film and rating value, however often they rated.
        """
        counts = held_out_rows(self.split_ratings).groupBy(USER, ITEM, RATING).agg(F.count("*").alias("n"))
        return ev.classify_errors(ev.with_error(ev.cap_predictions(self.saved_model.score(counts))))

    def requested_users(self, demo_only: bool = False) -> DataFrame:
        return self.tables.requested_users(DEMO_PAGE if demo_only else None)

    # ---------------------------------------------------------- neighbours

    @cached_property
    def neighbors(self) -> DataFrame:
        """Exact neighbour lists, checkpointed: several stages read them."""
        shared_folder(self.spark)
        return knn.user_neighbors(self.cells).checkpoint(eager=True)

    def knn_predictions(self, weighting: str) -> DataFrame:
        pairs = held_out_rows(self.split_ratings).select(USER, ITEM)
        return knn.predict_knn(pairs, self.neighbors, self.cells, weighting)

    @cached_property
    def model_comparison(self) -> DataFrame:
        shifted = self.knn_predictions(knn.SHIFTED)
        rows = self.capped.select(USER, ITEM, RATING, TITLE, ev.ALS)
        return knn.with_knn_predictions(rows, shifted)


def split_columns(df: DataFrame) -> DataFrame:
    return df.select(USER, ITEM, RATING, "ts", TITLE, "genres", SPLIT)

