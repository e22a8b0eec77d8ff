"""Products of two sparse tables: the largest entries of each row, or chosen entries.

Recommending from neighbours is such a product: users by neighbours times
neighbours by films.  Rows are cut into blocks.  All ratings of a neighbour are
packed into one record, which goes once to each block that needs it; the task of a
block adds up the products of a few rows at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.blocks import block_of, n_blocks
from reelrank.operators.packed_rows import Rows, pack_rows, pieces, read_rows, spans
from reelrank.session import ship_package

#: Rows per block.
ROW_BLOCK = 16_384
#: Products added up at once.
PRODUCTS = 1 << 21


def _terms(left: Rows, right: Rows, codes: np.ndarray, width: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The products' places (row number * width + column code) and both factors, whole rows at a time."""
    row = np.repeat(np.arange(len(left.ids)), left.sizes)
    at = np.minimum(np.searchsorted(right.ids, left.columns), len(right.ids) - 1)
    sizes = np.where(right.ids[at] == left.columns, right.sizes[at], 0)
    starts, ends = np.cumsum(right.sizes) - right.sizes, np.cumsum(left.sizes)
    for rows in pieces(np.add.reduceat(sizes, ends - left.sizes), limit):
        inside = slice(ends[rows.start] - left.sizes[rows.start], ends[rows.stop - 1])
        entries = spans(starts[at[inside]], sizes[inside])
        yield np.repeat(row[inside] * width, sizes[inside]) + codes[entries], np.repeat(left.values[inside], sizes[inside]), right.values[entries]


def largest_products(left: Rows, right: Rows, excluded: Rows, k: int, limit: int = PRODUCTS) -> tuple[np.ndarray, ...]:
    """(row, column, score, rank) of the k largest entries of each row that are not excluded."""
    codes, names = pd.factorize(np.concatenate([right.columns, excluded.columns]))
    width = len(names)
    row = np.minimum(np.searchsorted(left.ids, excluded.ids), len(left.ids) - 1)
    known = np.repeat(left.ids[row] == excluded.ids, excluded.sizes)
    out = np.sort((np.repeat(row * width, excluded.sizes) + codes[len(right.columns):])[known])
    found = [(np.array([], np.int64),) * 2 + (np.array([]), np.array([], np.int32))]
    for places, one, other in _terms(left, right, codes, width, limit):
        if not len(places):
            continue
        order = np.argsort(places, kind="stable")
        places = places[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        scores, places = np.round(np.add.reduceat((one * other)[order], first), 12), places[first]
        if len(out):
            free = out[np.minimum(np.searchsorted(out, places), len(out) - 1)] != places
            scores, places = scores[free], places[free]
        rows, columns = places // width, names[places % width]
        order = np.lexsort((columns, -np.round(scores, 9), rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)  # rows are in order already
        top = order[rank < k]
        found.append((left.ids[rows[top]], columns[top], scores[top], rank[rank < k].astype(np.int32) + 1))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def chosen_products(left: Rows, right: Rows, chosen: Rows, limit: int = PRODUCTS) -> tuple[np.ndarray, ...]:
    """(row, column, total, weight, n) of every chosen entry.

    ``total`` adds up the products, ``weight`` their factors from ``left``, and ``n`` counts them.
    """
    codes, names = pd.factorize(np.concatenate([right.columns, chosen.columns]))
    width = len(names)
    # Chosen rows are numbered as in left; the others, which have no products, come after these.
    row = np.minimum(np.searchsorted(left.ids, chosen.ids), max(len(left.ids) - 1, 0))
    known = left.ids[row] == chosen.ids if len(left.ids) else np.zeros(len(row), bool)
    row = np.where(known, row, len(left.ids) + np.arange(len(row)))
    wanted = np.repeat(row * width, chosen.sizes) + codes[len(right.columns):]
    order = np.argsort(wanted)
    wanted = wanted[order]
    total, weight, n = np.zeros(len(wanted)), np.zeros(len(wanted)), np.zeros(len(wanted), np.int32)
    for places, one, other in _terms(left, right, codes, width, limit) if len(left.ids) and len(right.ids) else ():
        at = np.minimum(np.searchsorted(wanted, places), len(wanted) - 1)
        met = wanted[at] == places
        np.add.at(total, at[met], (one * other)[met])
        np.add.at(weight, at[met], one[met])
        np.add.at(n, at[met], 1)
    return np.repeat(chosen.ids, chosen.sizes)[order], chosen.columns[order], total, weight, n


LEFT, RIGHT, ENTRIES = range(3)


def _by_block(left: DataFrame, right: DataFrame, entries: DataFrame, row_block: int,
              product: Callable[[Rows, Rows, Rows], tuple[np.ndarray, ...]], schema: dict[str, pa.DataType]) -> DataFrame:
    """Apply ``product`` to each block of rows, the rows of ``right`` that it needs, and its rows of ``entries``."""
    spark = left.sparkSession
    ship_package(spark)
    blocks = n_blocks(left, "row", row_block, 2 * spark.sparkContext.defaultParallelism)
    block = block_of("row", blocks).alias("_block")
    needed = left.select(F.col("mid").alias("id"), block).distinct()
    own = lambda rows: rows.withColumn("_block", block_of("id", blocks))
    parts = {
        LEFT: own(pack_rows(left, "row", "mid", "value")),
        RIGHT: pack_rows(right, "mid", "column", "value").join(needed, "id"),
        ENTRIES: own(pack_rows(entries.withColumn("value", F.lit(0.0)), "row", "column", "value")),
    }
    one, two, three = (rows.select("_block", F.lit(part).alias("_part"), "id", "columns", "values") for part, rows in parts.items())

    def run(rows: pa.Table) -> pa.Table:
        found = product(*(read_rows(rows.filter(pc.equal(rows["_part"], part))) for part in (LEFT, RIGHT, ENTRIES)))
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(schema.items(), found)})

    sql = {pa.int64(): "long", pa.int32(): "int", pa.float64(): "double"}
    # More partitions than blocks, so that few of them share a task.
    dealt = one.unionByName(two).unionByName(three).repartition(4 * blocks, "_block")
    return dealt.groupBy("_block").applyInArrow(run, ", ".join(f"{name} {sql[kind]}" for name, kind in schema.items()))


def best_products(left: DataFrame, right: DataFrame, excluded: DataFrame, k: int,
                  row_block: int = ROW_BLOCK, products: int = PRODUCTS) -> DataFrame:
    """The k largest entries of each row: (row, column, score, rank); equal ones go to the smaller column.

    `left` holds (row, mid, value), `right` (mid, column, value), with positive
    values; `excluded` names entries (row, column) that don't take part.
    """

    def best(rows: Rows, others: Rows, out: Rows) -> tuple[np.ndarray, ...]:
        if not len(rows.ids) or not len(others.ids):
            return (np.array([]),) * 4
        return largest_products(rows, others, out, k, products)

    schema = {"row": pa.int64(), "column": pa.int64(), "score": pa.float64(), "rank": pa.int32()}
    return _by_block(left, right, excluded.select("row", "column"), row_block, best, schema)


def products_at(left: DataFrame, right: DataFrame, chosen: DataFrame, row_block: int = ROW_BLOCK) -> DataFrame:
    """The chosen entries (row, column): (row, column, total, weight, n), with zeros where nothing is added up.

    ``weight`` is the sum of the values of `left` whose products ``total`` adds up, and ``n`` their number.
    """
    schema = {"row": pa.int64(), "column": pa.int64(), "total": pa.float64(), "weight": pa.float64(), "n": pa.int32()}
    return _by_block(left, right, chosen.select("row", "column"), row_block, chosen_products, schema)
