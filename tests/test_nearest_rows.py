"""Neighbour search and products on packed rows: exact results, and rows that are sent a few times only."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators.blocks import compare_blocks
from reelrank.operators.nearest_rows import nearest_rows
from reelrank.operators.packed_rows import Rows, pack_rows
from reelrank.operators.sparse_products import products_at

CELLS = "user_id bigint, movie_id bigint, rating double"


def rows_of(table: np.ndarray) -> Rows:
    row, column = np.nonzero(table)
    return Rows(np.unique(row), np.unique(row, return_counts=True)[1], column, table[row, column])


@pytest.mark.parametrize("dense_columns", [0, 5, 512])
def test_nearest_rows_are_exact_with_ties_and_copies(dense_columns):
    rng = np.random.default_rng(5)
    popular = np.linspace(0.9, 0.001, 300)
    table = np.where(rng.random((2500, 300)) < popular, rng.integers(1, 11, (2500, 300)) / 2, 0)
    table[:, 150:] *= rng.random((2500, 1)) < 0.5
    table[1000:1100] = table[0]  # more equal rows than a list holds
    table[0, 0] = table[1000:1100, 0] = 4
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    cosine = (unit @ unit.T).round(9)
    np.fill_diagonal(cosine, 0)
    wanted = np.argsort(-cosine, axis=1, kind="stable")[:, :19]
    some = table.copy()
    some[1300:] = 0
    one, other, found = nearest_rows(rows_of(some), rows_of(table), 19, dense_columns)
    assert (one == np.repeat(np.arange(1300), 19)).all() and (other == wanted[:1300].ravel()).all()
    assert np.allclose(found, cosine[one, other], atol=1e-8)


def test_a_row_is_sent_once_per_block_and_not_rating_by_rating(spark):
    cells = spark.range(400).select((F.col("id") % 40).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"))
    pairs = compare_blocks(pack_rows(cells, "user_id", "movie_id", "rating"), 5, 3)
    sent = pairs.select((F.size("rows") + F.size("others")).alias("n")).collect()
    assert len(sent) == 15 and sum(r.n for r in sent) == 40 * (5 + 3)


def test_comparing_blocks_writes_each_row_once_per_side(spark):
    cells = spark.range(400).select((F.col("id") % 40).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"))
    plan = compare_blocks(pack_rows(cells, "user_id", "movie_id", "rating"), 5, 3)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("CartesianProduct")
    assert "Exchange" not in above and "Generate" not in below


def test_nearest_rows_add_to_those_found_before():
    rng = np.random.default_rng(6)
    table = np.where(rng.random((400, 60)) < 0.2, rng.integers(1, 11, (400, 60)) / 2, 0)
    table[200:260] = table[:60]  # equal cosines on both sides of the cut
    table[:, 0] = 1
    left, right = rows_of(table), table.copy()
    right[200:] = 0
    rest = table.copy()
    rest[:200] = 0
    whole = nearest_rows(left, left, 7)
    for one, other in ((right, rest), (rest, right)):
        found = nearest_rows(left, rows_of(other), 7, found=nearest_rows(left, rows_of(one), 7))
        assert (found[0] == whole[0]).all() and (found[1] == whole[1]).all() and np.allclose(found[2], whole[2])


def test_chosen_entries_include_those_without_products(spark):
    left = spark.createDataFrame([(1, 7, 0.5), (1, 8, 0.25), (2, 9, 1.0)], "row long, mid long, value double")
    right = spark.createDataFrame([(7, 10, 4.0), (8, 10, 2.0), (8, 11, 3.0)], "mid long, column long, value double")
    chosen = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10), (3, 10)], "row long, column long")
    found = {tuple(r) for r in products_at(left, right, chosen, row_block=1).collect()}
    assert found == {(1, 10, 2.5, 0.75, 2), (1, 11, 0.75, 0.25, 1), (1, 12, 0, 0, 0), (2, 10, 0, 0, 0), (3, 10, 0, 0, 0)}
    assert {r.total for r in products_at(left.limit(0), right, chosen).collect()} == {0.0}
