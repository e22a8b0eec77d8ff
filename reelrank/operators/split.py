"""Reproducible per-user train/test split and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.schema import ITEM, RATING, SPLIT, TS, USER
from reelrank.session import run_folder
from reelrank.sources.files import write_table

TRAIN = "train"
TEST = "test"


def split_hash(seed: int = 42):
    """Lowercase hex MD5 of '<seed>:<user>:<item>': a seeded, order-free shuffle key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(USER).cast("string"), F.col(ITEM).cast("string"))
    return F.md5(text)


def _cuts(ratings: DataFrame, seed: int) -> DataFrame:
    """For each user, the film and stars (the cell) that hold the last training row, and how many of its rows train.

    A user has at most one cell per film and stars, however often they rated.  The
    table is written, so that it is made once and Spark knows its size when joining it.
    """
    user = Window.partitionBy(USER)
    order = user.orderBy(split_hash(seed), ITEM, RATING)
    upto = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Dealt out by user alone, the ratings are counted and ordered after a single shuffle.
    dealt = ratings.select(USER, ITEM, RATING).repartition(USER)
    cells = dealt.groupBy(USER, ITEM, RATING).agg(F.count("*").alias("_rows"))
    half = F.ceil(F.sum("_rows").over(user) / 2)
    cells = cells.select("*", upto.alias("_upto"), half.alias("_half"))
    taken = F.col("_half") - F.col("_upto") + F.col("_rows")
    found = cells.where((F.col("_upto") >= F.col("_half")) & (taken > 0)).select(USER, ITEM, RATING, taken.alias("_taken"), "_rows")
    out = run_folder(ratings.sparkSession, "split-cuts")
    write_table(found, out)
    cuts = ratings.sparkSession.read.schema(found.schema).parquet(out)
    return cuts.select(USER, F.struct(split_hash(seed).alias("hash"), ITEM, RATING).alias("_cut"), "_taken", "_rows")


def balanced_split(ratings: DataFrame, seed: int = 42) -> DataFrame:
    """Split each user's rows in halves: ceil(n/2) to train, floor(n/2) to test.

    Rows are ordered within the user by the seeded hash, then item, rating and
    timestamp (nulls first); row r is train when 2r <= n + 1, so a single rating
    goes to train.  Each row is compared with its user's cut.  Rows are numbered
    only where the cut falls among several ratings of one film with the same
    stars.  Columns other than the rating's own are carried along, so join
    titles afterwards.
    """
    place = [split_hash(seed), F.col(ITEM), F.col(RATING)]
    rows = ratings.join(_cuts(ratings, seed), USER)
    # Film and stars tell whether a row is in the cut's cell; only other rows need the hash.
    # An equality would become a key of the join, for which all ratings would be shuffled a second time.
    cut_cell = F.struct(F.col("_cut")[ITEM].alias(ITEM), F.col("_cut")[RATING].alias(RATING))
    own_cell = F.struct(ITEM, RATING).between(cut_cell, cut_cell)
    divides = own_cell & (F.col("_taken") < F.col("_rows"))
    plain = rows.where(~divides)
    plain = plain.withColumn(SPLIT, F.when(F.struct(*place) <= F.col("_cut"), TRAIN).otherwise(TEST))
    number = F.row_number().over(Window.partitionBy(USER).orderBy(F.col(TS).asc_nulls_first()))
    divided = rows.where(divides)
    divided = divided.withColumn(SPLIT, F.when(number <= F.col("_taken"), TRAIN).otherwise(TEST))
    # New names for the first table of a union let Spark see that both read the same shuffled ratings.
    columns = [*ratings.columns, SPLIT]
    return plain.select(*[F.col(name).alias(name) for name in columns]).unionByName(divided.select(columns))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col(SPLIT) == TRAIN)


def held_out_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col(SPLIT) == TEST)


def split_balance(split: DataFrame) -> DataFrame:
    """Per user, train and test counts and whether they differ by 0 or 1."""
    counts = split.groupBy(USER).agg(
        F.count_if(F.col(SPLIT) == TRAIN).alias("n_train"),
        F.count_if(F.col(SPLIT) == TEST).alias("n_test"),
    )
    diff = F.col("n_train") - F.col("n_test")
    return counts.withColumn("balanced", (diff == 0) | (diff == 1))


def split_union_check(enriched: DataFrame, split: DataFrame) -> DataFrame:
    """Compare the split with its input as multisets of rows (all columns but the split).

    Each distinct row is counted on both sides; a null equals a null here,
    because grouping treats nulls as one key.
    """
    cols = enriched.columns
    left = enriched.groupBy(*cols).agg(F.count(F.lit(1)).alias("_in"))
    right = split.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_out"),
        F.count_if(F.col(SPLIT) == TRAIN).alias("_train"),
        F.count_if(F.col(SPLIT) == TEST).alias("_test"),
    )
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    both = left.join(right, cond, "full_outer")
    n_in = F.coalesce(F.col("_in"), F.lit(0))
    n_out = F.coalesce(F.col("_out"), F.lit(0))
    return both.agg(
        F.sum(n_in).cast("bigint").alias("n_input"),
        F.coalesce(F.sum("_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce(F.sum("_test"), F.lit(0)).cast("bigint").alias("n_test"),
        F.sum(F.greatest(n_in - n_out, F.lit(0))).cast("bigint").alias("n_missing"),
        F.sum(F.greatest(n_out - n_in, F.lit(0))).cast("bigint").alias("n_extra"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_input", "n_train", "n_test", "n_missing", "n_extra"]]
    )
