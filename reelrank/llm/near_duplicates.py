"""Groups of near-duplicate documents by weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bag_minhash import multisets, signatures
from reelrank.llm.components import connected
from reelrank.llm.tables import saved, whole_text
from reelrank.llm.text_arrays import BASE, Words, chunks, mix
from reelrank.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: 32 bands of 5 places: a pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
#: Bands whose buckets are searched to the end; a pair at similarity 0.8 shares none of them once in 600 times.
SEARCHED = 16
#: Texts of a bucket that are compared with each other; larger buckets are dealt anew by this many further bands each.
BUCKET, FURTHER = 1000, 8


def text_key(column: str = "text") -> Column:
    """A 16-byte key of a text; equal texts have equal keys."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, rows = batch["text"].tolist(), []
        for a, b in chunks(texts):
            marks = signatures(*multisets(*Words(texts[a:b]).shingles(SHINGLE)), b - a, BANDS * ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (b - a, 1))
            for k in range(ROWS):
                keys = keys * np.uint64(BASE) + marks[:, k::ROWS]
            known = marks.any(axis=1)
            rows += [key if some else [] for key, some in zip(mix(keys).view(np.int64), known, strict=True)]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "node": batch["node"], "bands": rows})


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's shingles; the nth occurrence of one is an element of its own, so sets measure multisets."""
    for batch in batches:
        texts, rows = batch["text"].tolist(), []
        for a, b in chunks(texts):
            elements, owners, counts = multisets(*Words(texts[a:b]).shingles(SHINGLE))
            ends = np.cumsum(counts)
            nth = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
            values = (mix(np.repeat(elements, counts) * np.uint64(BASE) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            rows += np.split(values.view(np.int32), np.searchsorted(np.repeat(owners, counts), np.arange(1, b - a)))
        yield pd.DataFrame({"node": batch["node"], "elements": rows})


def _similar(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The pairs (node, other) whose multisets overlap enough."""
    others = elements.select(F.col("node").alias("other"), F.col("elements").alias("others"))
    both = F.size(F.array_intersect("elements", "others"))
    return (
        pairs.join(elements, "node").join(others, "other")
        .where(both >= similarity * (F.size("elements") + F.size("others") - both))
        .select("node", "other")
    )


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that hold several texts."""
    several = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return buckets.join(several, "bucket")


def _beside_leaders(members: DataFrame) -> DataFrame:
    """Each member of a bucket beside the bucket's most central text."""
    leaders = members.groupBy("bucket").agg(F.max(F.struct("central", "node")).alias("first"))
    return members.join(leaders.select("bucket", F.col("first.node").alias("other")), "bucket").where("node != other")


def _across_classes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their class (root) and the bucket's number of texts."""
    named = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = named.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("one"), F.max("root").alias("other"))
    return named.join(several.where("one != other").select("bucket", "size"), "bucket")


def _dealt_anew(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The members by their bucket together with each of the next bands."""
    places = F.sequence(F.lit(1), F.lit(FURTHER))
    further = F.explode(F.transform(places, lambda k: (F.col("band") + k) % BANDS)).alias("next")
    rows = members.join(texts.select("node", "bands"), "node").select("node", "bucket", "bands", further)
    return rows.select("node", F.col("next").alias("band"), F.xxhash64("bucket", F.col("bands")[F.col("next")]).alias("bucket"))


def bucket_links(roots: list, elements: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes of a bucket which similar texts connect, one per joined class."""
    if len(elements) == 2:
        one, other = map(len, elements)
        if min(one, other) < similarity * max(one, other):
            return []
        both = len(np.intersect1d(*elements, assume_unique=True))
        return [(0, 1)] if both >= similarity * (one + other - both) else []
    _, classes = np.unique(np.array(roots, dtype=object), return_inverse=True)
    sizes = np.fromiter(map(len, elements), np.int64, len(elements))
    _, values = np.unique(np.concatenate(elements), return_inverse=True)
    owners = np.repeat(np.arange(len(elements)), sizes)[np.argsort(values, kind="stable")]
    counts = np.bincount(values)
    first, starts = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    found = []
    # Of two texts in different classes, one is outside the largest class.
    for text in np.flatnonzero(classes != np.bincount(classes).argmax()):
        if (classes == classes[0]).all():
            break
        mine = values[starts[text] : starts[text] + sizes[text]]
        at = np.repeat(first[mine] - (np.cumsum(counts[mine]) - counts[mine]), counts[mine])
        both = np.bincount(owners[np.arange(len(at)) + at], minlength=len(elements))
        for other in np.flatnonzero(both >= similarity * (sizes + sizes[text] - both)):
            if classes[other] != classes[text]:
                found.append((int(text), int(other)))
                classes[classes == classes[other]] = classes[text]
    return found


def _links_inside(similarity: float):
    """Links between the texts of each bucket; rows arrive sorted by bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            buckets, nodes, roots, elements = (rows[name].to_numpy() for name in ("bucket", "node", "root", "elements"))
            edges = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(rows)]
            pairs = [
                (nodes[a + one], nodes[a + other]) for a, b in pairwise(edges) if b - a > 1
                for one, other in bucket_links(roots[a:b], elements[a:b], similarity)
            ]
            return pd.DataFrame(pairs, columns=["node", "other"])

        for batch in batches:
            last = batch["bucket"].iloc[-1]
            whole = np.searchsorted(batch["bucket"].to_numpy(), last)
            if whole or (held and held[-1]["bucket"].iloc[-1] != last):
                yield links(pd.concat([*held, batch.iloc[:whole]]))
                held = []
            held.append(batch.iloc[whole:])
        if held:
            yield links(pd.concat(held))

    return run


def _classes(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The class (root) of every text that is similar to another.

    First, in each bucket all texts are compared with one leader, the text that
    shares most bands with others: of an original and its edited copies, that is
    the original.  Texts that differ from the leader are dealt anew by one more
    band and compared with the next leader, until no bucket holds two of them.
    This joins most of each class at little cost.

    Then the buckets of half the bands that still hold several classes are
    searched to the end: all their texts are compared within one task.  Buckets
    too large for that are dealt anew by further bands, of which similar texts
    share some, until they are small enough.  A text is therefore compared with
    a bounded number of others, however many texts are almost similar.
    """
    buckets = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = saved(_shared(buckets), "buckets")
    central = shared.groupBy("node").agg(F.sum("size").alias("central"))
    members = saved(_beside_leaders(shared.drop("size").join(central, "node")), "members")

    compared = central.select("node").join(texts.select("node", "doc_id"), "node")
    found = docs.join(compared, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"]).select("node", "text")
    elements = saved(found.mapInPandas(_elements, "node binary, elements array<int>"), "shingles")
    links = saved(_similar(members.select("node", "other").distinct(), elements, similarity), "links")
    for more in range(1, BANDS):
        rest = members.join(links, ["node", "other"], "left_anti").join(texts.select("node", "bands"), "node")
        next_band = F.col("bands")[(F.col("band") + more) % BANDS]
        rest = rest.select("node", "band", "central", F.xxhash64("bucket", next_band).alias("bucket"))
        members = saved(_beside_leaders(_shared(rest).drop("size")), "members")
        if members.isEmpty():
            break
        links = links.union(saved(_similar(members.select("node", "other").distinct(), elements, similarity), "links"))

    roots = connected(links)
    members = saved(_across_classes(shared.where(F.col("band") < SEARCHED).drop("size"), roots), "members")
    small, large = F.col("size") <= BUCKET, F.col("size") > BUCKET
    searched = members.where(small)
    while not members.where(large).isEmpty():
        members = saved(_across_classes(_dealt_anew(members.where(large), texts), roots), "members")
        searched = searched.union(members.where(small))
    inside = searched.select("bucket", "node", "root").join(elements, "node").repartition("bucket").sortWithinPartitions("bucket")
    found = inside.mapInPandas(_links_inside(similarity), "node binary, other binary")
    return connected(roots.withColumnRenamed("root", "other").union(saved(found, "links")))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Put documents into groups linked by a similarity of at least `similarity`.

    Similarity is the multiset (weighted Jaccard) overlap of five-word shingles;
    a shorter text is one shingle.  Returns for each row its doc_id, text_key,
    group_key and class_id, the smallest doc_id of the group; a document without
    near duplicates has a group of its own.  Equal texts always share a group,
    also null and empty ones, and texts without any word group only with equal
    ones.  Rows are told apart by text, so repeated rows and ids do no harm;
    other columns are ignored.

    Copies are collapsed before anything is compared.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_key().alias("node"), whole_text())
    sketches = saved(rows.mapInPandas(_bands, "doc_id long, node binary, bands array<long>"), "sketches")
    texts = saved(sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands")), "texts")
    roots = saved(texts.select("node", "doc_id").join(_classes(rows, texts, similarity), "node", "left").withColumn("root", F.coalesce("root", "node")), "groups")
    classes = roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = roots.select("node", "root").join(classes, "root")
    return sketches.select("doc_id", "node").join(named, "node").select("doc_id", F.col("node").alias("text_key"), F.col("root").alias("group_key"), "class_id")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one left of each group, the one with the smallest doc_id; all columns stay."""
    groups = near_duplicate_groups(docs, similarity)
    kept = groups.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select(_name("kept.doc_id"), "kept.text_key")
    rows = docs.select(_name("doc_id"), text_key().alias("text_key"), F.struct("*").alias("row"))
    return rows.join(kept, ["name", "text_key"], "left_semi").dropDuplicates(["name", "text_key"]).select("row.*")


def _name(column: str) -> Column:
    """The id as text, so that null ids can be joined."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("name")
