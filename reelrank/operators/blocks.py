"""Blocked all-pairs kernels: exact top-k without a cross join.

Users (and films) are hashed into blocks of bounded size.  Spark groups the
rows of each pair of blocks into one task; the task forms the block's dense
product with numpy and emits only its top-k per row.  A final per-user
top-k over the few candidates of all blocks gives the exact answer.  Each
task holds at most two blocks, whatever the skew of the data: a heavy user
is one row of a block, and a popular film one column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.expressions import round9
from reelrank.operators.bounded_ranking import bounded_lists
from reelrank.operators.nearest_rows import DENSE_COLUMNS, nearest_rows
from reelrank.operators.packed_rows import Rows, pack_rows, read_rows
from reelrank.operators.ranking import top_k_per_group
from reelrank.schema import ITEM, RATING, USER
from reelrank.session import run_folder, ship_package
from reelrank.sources.files import write_table

#: Users per block of a list of pairs.
USER_BLOCK = 2048
#: Users per block when comparing all with all; they meet blocks of twice as many others, so many of them in one task.
COMPARED_USERS, MET_BLOCKS = 16_384, 8
#: Films per block when listing whole catalogues.
ITEM_BLOCK = 4096
#: Users and films per block when ranking by score; large ones, as every block of one side is sent to all of the other.
RANKED_USERS, RANKED_ITEMS = 8192, 32_768
#: Fewest keys for which a block of its own is worthwhile.
SMALL_BLOCK = 256


def n_blocks(df: DataFrame, key: str, block: int, tasks: int = 1) -> int:
    """How many hash blocks keep about ``block`` distinct keys each (from a HyperLogLog estimate).

    With less data than fills ``tasks`` blocks there are up to that many smaller ones.
    """
    estimate = df.agg(F.approx_count_distinct(key, 0.02)).first()[0] or 0
    return max(1, math.ceil(estimate * 1.1 / block), min(tasks, estimate // SMALL_BLOCK))


def block_of(col: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(blocks)).cast("int")


def top_mask(values: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Mask of entries of each row's k largest values > -inf; of equal ones, those in earlier columns."""
    n_rows, n_cols = values.shape
    mask = np.zeros_like(values, dtype=bool)
    if n_cols == 0:
        return mask
    for kk in np.unique(k):
        rows = np.nonzero(k == kk)[0]
        if kk <= 0 or rows.size == 0:
            continue
        sub = values[rows]
        if kk >= n_cols:
            mask[rows] = np.isfinite(sub)
            continue
        kth = -np.partition(-sub, kk - 1, axis=1)[:, kk - 1]
        above, level = sub > kth[:, None], sub == kth[:, None]
        room = kk - above.sum(axis=1, keepdims=True)
        mask[rows] = (above | (level & (level.cumsum(axis=1) <= room))) & np.isfinite(sub)
    return mask


# ---------------------------------------------------------------- neighbours


def _neighbour_kernel(k: int, dense_columns: int):
    def rows(blocks: pa.Array, at: int) -> Rows:
        return read_rows(pa.Table.from_struct_array(blocks[at].values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, mine, found = None, None, None
        for batch in batches:
            for at, p in enumerate(batch["_p"].to_pylist()):
                if p != block:
                    if found:
                        yield pa.record_batch(dict(zip(NEIGHBOUR_TYPES, found)))
                    block, mine, found = p, rows(batch["rows"], at), None
                found = nearest_rows(mine, rows(batch["others"], at), k, dense_columns, found)
        if found:
            yield pa.record_batch(dict(zip(NEIGHBOUR_TYPES, found)))

    return run


NEIGHBOUR_TYPES = {USER: "long", "neighbor_id": "long", "similarity": "double"}


def compare_blocks(packed: DataFrame, users: int, others: int) -> DataFrame:
    """Every pair of blocks, one of ``users`` and one of ``others``: (_p, rows, others), with the packed rows of both.

    A row is written once for each side, however many pairs there are: the tasks
    of a cross join read the blocks that they compare.  One block of users meets
    up to ``MET_BLOCKS`` others in a task, one after another.
    """
    def blocks(n: int, together: int, name: str) -> DataFrame:
        part = F.floor(F.col("_block") / together).cast("int").alias("_part")
        placed = packed.select("*", block_of("id", n).alias("_block")).select("*", part)
        dealt = placed.repartitionById(math.ceil(n / together), F.col("_part"))
        return dealt.groupBy("_part", "_block").agg(F.collect_list(F.struct("id", "columns", "values")).alias(name))

    one, other = blocks(users, 1, "rows"), blocks(others, MET_BLOCKS, "others")
    # The hint keeps Spark from sending one side whole to every task.
    return one.select(F.col("_block").alias("_p"), "rows").hint("shuffle_replicate_nl").crossJoin(other.select("others"))


def cosine_top_k(
    cells: DataFrame, k: int = 19, block: int = COMPARED_USERS, dense_columns: int = DENSE_COLUMNS
) -> DataFrame:
    """Exact top-k other users by cosine of their rating vectors, for every user.

    ``cells`` holds one (user_id, movie_id, rating) row per rated pair.
    Cosine uses the whole vectors (no mean-centring); pairs sharing no film
    are never neighbours; ties rank by neighbour id.  At most ``dense_columns``
    popular films are multiplied densely.
    """
    spark = cells.sparkSession
    ship_package(spark)
    out = run_folder(spark, "packed-ratings")
    write_table(pack_rows(cells, USER, ITEM, RATING), out)
    packed = spark.read.parquet(out)
    n = packed.count()
    others = max(1, math.ceil(n / (2 * block)))
    tasks = math.ceil(3 * spark.sparkContext.defaultParallelism / math.ceil(others / MET_BLOCKS))
    users = max(1, math.ceil(n / block), min(tasks, n // SMALL_BLOCK))
    schema = ", ".join(f"{name} {kind}" for name, kind in NEIGHBOUR_TYPES.items())
    candidates = compare_blocks(packed, users, others).mapInArrow(_neighbour_kernel(k, dense_columns), schema)
    order = [round9("similarity").desc(), F.col("neighbor_id").asc()]
    return top_k_per_group(candidates, [USER], order, k).select(USER, "rank", "neighbor_id", "similarity")


# ------------------------------------------------------- unseen films by score


def _unseen_kernel(with_scores: bool):
    def run(key, factors, seen):
        users = factors[factors["_kind"] == "u"]
        items = factors[factors["_kind"] == "i"]
        if users.empty or items.empty:
            return pd.DataFrame({USER: [], ITEM: [], "score": []})
        uid = users["_id"].to_numpy()
        items = items.sort_values("_id")  # equal scores go to the smaller id
        iid = items["_id"].to_numpy()
        seen_rows = seen_cols = np.array([], dtype=np.int64)
        if len(seen):
            u_pos = pd.Index(uid).get_indexer(seen[USER].to_numpy())
            i_pos = pd.Index(iid).get_indexer(seen[ITEM].to_numpy())
            ok = (u_pos >= 0) & (i_pos >= 0)
            seen_rows, seen_cols = u_pos[ok], i_pos[ok]
        if not with_scores:
            scores = np.zeros((uid.size, iid.size))
            scores[seen_rows, seen_cols] = -np.inf
            rows, cols = np.nonzero(np.isfinite(scores))
            return pd.DataFrame({USER: uid[rows], ITEM: iid[cols], "score": scores[rows, cols]})
        um = np.stack(users["_features"].to_numpy()).astype(np.float64)
        im = np.stack(items["_features"].to_numpy()).astype(np.float64)
        k = users["_k"].to_numpy().astype(np.int64)
        return bounded_lists(uid, um, iid, im, seen_rows, seen_cols, k)

    return run


def _blocked_unseen(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    with_scores: bool,
    user_block: int,
    item_block: int,
) -> DataFrame:
    ship_package(users.sparkSession)
    i_blocks = n_blocks(items, ITEM, item_block)
    # Every film goes to each block of users: no more of these than keep all cores busy.
    tasks = math.ceil(4 * users.sparkSession.sparkContext.defaultParallelism / i_blocks)
    u_blocks = n_blocks(users, USER, user_block, tasks)
    feature = (lambda c: F.col(c)) if with_scores else (lambda c: F.lit(None).cast("array<float>"))
    k_col = F.col("_k").cast("int") if with_scores else F.lit(0)
    u_side = users.select(
        F.lit("u").alias("_kind"),
        F.col(USER).alias("_id"),
        feature("features").alias("_features"),
        k_col.alias("_k"),
        block_of(USER, u_blocks).alias("_ub"),
        F.explode(F.sequence(F.lit(0), F.lit(i_blocks - 1))).alias("_ib"),
    )
    i_side = items.select(
        F.lit("i").alias("_kind"),
        F.col(ITEM).alias("_id"),
        feature("features").alias("_features"),
        F.lit(0).alias("_k"),
        F.explode(F.sequence(F.lit(0), F.lit(u_blocks - 1))).alias("_ub"),
        block_of(ITEM, i_blocks).alias("_ib"),
    )
    seen_b = seen.select(USER, ITEM).withColumn("_ub", block_of(USER, u_blocks)).withColumn(
        "_ib", block_of(ITEM, i_blocks)
    )
    factors = u_side.unionByName(i_side)
    return (
        factors.groupBy("_ub", "_ib")
        .cogroup(seen_b.groupBy("_ub", "_ib"))
        .applyInPandas(_unseen_kernel(with_scores), schema=f"{USER} long, {ITEM} long, score double")
    )


def top_unseen_by_score(
    user_factors: DataFrame,
    item_factors: DataFrame,
    seen: DataFrame,
    k: int | str = 5,
    user_block: int = RANKED_USERS,
    item_block: int = RANKED_ITEMS,
) -> DataFrame:
    """For every user, the k best films by factor dot product that the user has not seen.

    ``user_factors``: (user_id, features); ``item_factors``: (movie_id,
    features); ``seen``: (user_id, movie_id) pairs to exclude.  ``k`` is a
    number or the name of a per-user column of ``user_factors``.  Ranks
    follow the score rounded to 9 decimals, then film id.  The lists are exact,
    though most films of a large catalogue are never scored.
    """
    k_col = F.col(k) if isinstance(k, str) else F.lit(k)
    users = user_factors.select(USER, "features", k_col.alias("_k"))
    candidates = _blocked_unseen(users, item_factors, seen, True, user_block, item_block)
    order = [round9("score").desc(), F.col(ITEM).asc()]
    if isinstance(k, str):
        from pyspark.sql import Window

        w = Window.partitionBy(USER).orderBy(*order)
        limits = users.select(USER, F.col("_k"))
        ranked = candidates.withColumn("rank", F.row_number().over(w))
        return ranked.join(limits, USER).where(F.col("rank") <= F.col("_k")).drop("_k")
    return top_k_per_group(candidates, [USER], order, k)


def unseen_pairs(
    users: DataFrame, items: DataFrame, seen: DataFrame,
    user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """Every (user, film) of the two lists that is not in ``seen``, built block by block."""
    pairs = _blocked_unseen(users.select(USER), items.select(ITEM), seen, False, user_block, item_block)
    return pairs.select(USER, ITEM)
