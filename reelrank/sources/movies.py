"""The film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schema import ITEM, MOVIE_TYPES
from reelrank.sources.files import conform, read_table, write_table


def read_movies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the catalogue; titles and genres stay exactly as stored and extra columns pass through."""
    movies = conform(read_table(spark, path, fmt), MOVIE_TYPES, keep_extra=True)
    return movies.where(F.col(ITEM).isNotNull())


def ingest_movies(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Read the catalogue from ``source`` and write it as a Parquet table at ``out``."""
    write_table(read_movies(spark, source, fmt), out)
    return spark.read.parquet(out)
