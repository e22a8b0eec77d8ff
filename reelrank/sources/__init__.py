"""Readers and writers for the rating log, the catalogue, factor tables and requests."""

from reelrank.sources.files import conform, read_table, write_table
from reelrank.sources.movies import ingest_movies, read_movies
from reelrank.sources.ratings import (
    ingest_ratings,
    invalid_ratings,
    rating_problem,
    read_ratings,
    valid_ratings,
)
from reelrank.sources.tables import Tables

__all__ = [
    "Tables",
    "conform",
    "ingest_movies",
    "ingest_ratings",
    "invalid_ratings",
    "rating_problem",
    "read_movies",
    "read_ratings",
    "read_table",
    "valid_ratings",
    "write_table",
]
