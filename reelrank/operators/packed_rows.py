"""Sparse matrix rows as one record each, to send whole rows to the tasks that need them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rows(NamedTuple):
    """Rows one after another: each row's id and number of entries, and the columns and values of all entries."""

    ids: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def pack_rows(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """(id, columns, values): a record per row of the matrix, from one record per entry."""
    entries = F.collect_list(F.struct(F.col(column).alias("column"), F.col(value).cast("double").alias("value")))
    packed = cells.groupBy(F.col(row).alias("id")).agg(entries.alias("_entries"))
    return packed.select("id", F.col("_entries.column").alias("columns"), F.col("_entries.value").alias("values"))


def read_rows(table: pa.Table) -> Rows:
    """The packed rows of a task, by ascending id."""
    table = table.sort_by("id")
    flat = lambda name: pc.list_flatten(table[name]).to_numpy()
    return Rows(table["id"].to_numpy(), pc.list_value_length(table["columns"]).to_numpy(), flat("columns"), flat("values"))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def pieces(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices whose sizes add up to at most ``limit`` each, or that hold a single larger item."""
    ends, out, start = np.cumsum(sizes), [], 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        out.append(slice(start, stop))
        start = stop
    return out
