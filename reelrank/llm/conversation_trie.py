"""The prefix trie of conversations: which openings they share, and what sharing saves.

Conversations are cut into shards of neighbouring ids.  A shard indexes each
(position, turn) by the set of conversations that have this turn there, as a
bitmap.  The members of a node are the bits of its parent that are also set in
the bitmap of the next turn, so the shard's trie is found depth first by
intersections.  Nodes of different shards that stand for the same turns have
the same key and are added up.  However many conversations begin alike, a task
holds one shard only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import saved
from reelrank.session import ship_package

#: Ids per shard.
SHARD = 1000
ROOT = b""
LOCAL = "shard long, node int, up int, path binary, depth long, size long, members long, first long, inner boolean, ends array<long>"
TOTALS = "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def shard_nodes(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> pd.DataFrame:
    """The trie of a few conversations, given by rising id with a key and a size for each turn, in depth-first order."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for at, keys in enumerate(turns):
        bit = 1 << at
        ending[len(keys)] = ending.get(len(keys), 0) | bit
        for place in enumerate(keys):
            postings[place] = postings.get(place, 0) | bit
    rows, todo = [], [((1 << len(ids)) - 1, 0, -1, ROOT)]
    while todo:
        members, depth, up, path = todo.pop()
        lowest = (members & -members).bit_length() - 1
        ends = members & ending.get(depth, 0)
        node, rest, children = len(rows), members ^ ends, []
        ended = [ids[i] for i in range(lowest, ends.bit_length()) if ends >> i & 1] if ends else []
        size = sizes[lowest][depth - 1] if depth else 0
        rows.append((node, up, path, depth, size, members.bit_count(), ids[lowest], rest > 0, ended))
        while rest:
            key = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, key]
            children.append((child, depth + 1, node, hashlib.blake2b(path + key, digest_size=16).digest()))
            rest ^= child
        todo += reversed(children)
    return pd.DataFrame(rows, columns=["node", "up", "path", "depth", "size", "members", "first", "inner", "ends"])


def _local_tries(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["conv_id", "numbered", "turn", "key"], ignore_index=True)
    ids, starts = np.unique(rows["conv_id"].to_numpy(), return_index=True)
    spans = list(zip(starts, [*starts[1:], len(rows)], strict=True))
    keys, sizes = rows["key"].tolist(), rows["size"].tolist()
    # A row without a key only says that the conversation exists.
    known = [[i for i in range(a, b) if keys[i] is not None] for a, b in spans]
    nodes = shard_nodes(ids.tolist(), [[keys[i] for i in at] for at in known], [[sizes[i] for i in at] for at in known])
    return nodes.assign(shard=key[0])


def _subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to each of its nodes; a node counts as new only in the shard of its smallest member."""
    rows = rows.sort_values("node", ignore_index=True)
    up, own = rows["up"].to_numpy(), rows["own"].to_numpy().astype(np.int64)
    leaves = (own * ~rows["inner"].to_numpy(bool)).tolist()
    tokens = ((rows["members"].to_numpy() - own) * rows["size"].to_numpy()).tolist()
    children = np.bincount(up[1:], own[1:], len(rows)).astype(np.int64)
    for node, above in zip(range(len(rows) - 1, 0, -1), up[:0:-1].tolist(), strict=True):
        leaves[above] += leaves[node]
        tokens[above] += tokens[node]
    parents = rows["conv_id"].astype("Int64").take(np.maximum(up, 0)).reset_index(drop=True).mask(up < 0)
    return pd.DataFrame({
        "path": rows["path"], "conv_id": rows["conv_id"], "depth": rows["depth"], "parent_conv_id": parents,
        "n_convs": rows["members"], "n_children": children, "n_leaves": leaves, "saved_tokens": tokens,
    })


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each path's ids, which arrive shard by shard, without holding them together."""
    path, digest = None, None
    for batch in batches:
        done = []
        for here, ids in zip(batch["path"], batch["ends"], strict=True):
            text = ",".join(map(str, ids)).encode()
            if here == path:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((path, digest.hexdigest()))
            path, digest = here, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest:
        yield pd.DataFrame({"path": [path], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct opening (the first d turns, by role and text) of the conversations.

    `turns` has conv_id, turn, role and text; `conversations` may name further
    ids in conv_id, which have no turns.  Turns are ordered by number, null
    first, and equal numbers by a hash of role and text; a null role or text is
    an empty one, each repeated row is a turn, rows without conv_id and other
    columns are ignored.  No conversations give no rows.

    Columns: conv_id, the smallest member; depth; parent_conv_id, that of the
    opening without its last turn (null for the empty one); n_convs, the
    conversations that begin so; n_children, the openings one turn longer;
    n_leaves, the openings at or below this one that nothing continues;
    saved_tokens, the characters saved by keeping every turn at or below this
    one once instead of once per conversation; ends_sha256, the hash of the
    rising ids, joined by commas, of the conversations that end here.

    The turns of one conversation are compared in one task, as 16-byte keys.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        "conv_id", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        key.alias("key"), F.length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        none = F.lit(None).cast("binary")
        rows = rows.union(conversations.select("conv_id", F.lit(False), F.lit(0).cast("long"), none, F.lit(0).cast("long")))
    rows = rows.where("conv_id is not null").withColumn("shard", F.expr(f"conv_id div {shard}"))
    local = saved(rows.groupBy("shard").applyInPandas(_local_tries, LOCAL), "tries")

    merged = local.groupBy("path").agg(F.min("first").alias("conv_id"), F.max("inner").alias("inner"))
    judged = local.drop("inner", "ends").join(merged, "path")
    judged = judged.withColumn("own", F.expr(f"shard = conv_id div {shard}"))
    totals = judged.groupBy("shard").applyInPandas(_subtree_sums, TOTALS)
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = totals.groupBy("path").agg(*[F.min(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")], *sums)

    ends = local.where("size(ends) > 0").select("path", "shard", "ends")
    hashes = ends.repartition("path").sortWithinPartitions("path", "shard").mapInPandas(_hash_ends, "path binary, ends_sha256 string")
    ended = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(hashes, "path", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended)
