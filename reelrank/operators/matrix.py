"""The user-by-film rating matrix in long, sparse-vector and wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schema import ITEM, RATING, USER

#: Widest pivot produced; wider matrices stay in long or vector form.
MAX_WIDE_COLUMNS = 10_000


def user_item_matrix(train: DataFrame) -> DataFrame:
    """One cell per rated (user, film): the mean of that pair's ratings, repeats counted."""
    return train.groupBy(USER, ITEM).agg(F.avg(RATING).alias(RATING))


def user_vectors(cells: DataFrame) -> DataFrame:
    """Each user's sparse rating vector as a film-to-rating map, with its size and L2 norm."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(ITEM), F.col(RATING))))
    return cells.groupBy(USER).agg(
        F.map_from_entries(entries).alias("ratings"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.sqrt(F.sum(F.col(RATING) * F.col(RATING))).alias("norm"),
    )


def user_item_matrix_wide(cells: DataFrame, max_columns: int = MAX_WIDE_COLUMNS) -> DataFrame:
    """Dense matrix: one row per user, one column per film (named by its id), 0 when unrated.

    The film list is read first (it is bounded by the catalogue) and passed
    to the pivot explicitly, so Spark does not have to discover it.
    """
    films = [r[0] for r in cells.select(ITEM).distinct().orderBy(ITEM).limit(max_columns + 1).collect()]
    if len(films) > max_columns:
        raise ValueError(
            f"more than {max_columns} films: use the long form (user_item_matrix) or user_vectors"
        )
    wide = cells.groupBy(USER).pivot(ITEM, films).agg(F.first(RATING))
    return wide.fillna(0.0, subset=[str(f) for f in films])
