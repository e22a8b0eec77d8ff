"""Fingerprints of documents from their Lempel-Ziv phrases, and likeness to their neighbours."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import whole_text
from reelrank.llm.text_arrays import CHUNK, TextArray, mix
from reelrank.session import shuffle_partitions, ship_package

#: Minimum hashes in a fingerprint, 16 bits each.
PLACES = 128
NO_PHRASE = np.uint16(0xFFFF)


def parse(text: str, root: dict, node: dict, at: int, ends: list[int]) -> tuple[dict, list[dict]]:
    """Cut a text into phrases: each is the shortest string that no earlier phrase equals.

    The dictionary is a tree of characters.  Appends the position after each
    phrase; returns the node reached and the nodes that got a new branch.
    """
    grown = []
    for i, letter in enumerate(text, at + 1):
        following = node.get(letter)
        if following is None:
            node[letter] = {}
            grown.append(node)
            ends.append(i)
            node = root
        else:
            node = following
    return node, grown


def parse_both(text: str, other_end: str) -> tuple[list[int], list[int]]:
    """Phrase ends of a text, and of the text with its end replaced; the common start is parsed once."""
    root: dict = {}
    common, cut = [], len(text) - len(text) // 3
    node, _ = parse(text[:cut], root, root, 0, common)
    ends, edited = list(common), list(common)
    _, grown = parse(text[cut:], root, node, cut, ends)
    for end, branch in zip(ends[len(common) :][::-1], grown[::-1], strict=True):
        del branch[text[end - 1]]
    parse(other_end, root, node, cut, edited)
    return ends, edited


def fingerprints(texts: list[str], phrase_ends: list[list[int]]) -> np.ndarray:
    """One row for each text: the minimum hash of the phrases that fall into each place."""
    array = TextArray(texts)
    sizes = np.array([len(ends) for ends in phrase_ends], np.int64)
    owners = np.repeat(np.arange(len(texts)), sizes)
    ends = np.concatenate([np.zeros(0, np.int64), *(np.array(e, np.int64) for e in phrase_ends)])
    starts = np.append(0, ends[:-1])[: len(ends)]
    starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    first = array.boundaries[owners] + 1
    hashes = mix(array.hashes(first + starts, first + ends), 5)
    result = np.full(len(texts) * PLACES, NO_PHRASE)
    places = owners * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64)
    np.minimum.at(result, places, np.minimum(hashes >> np.uint64(48), np.uint64(NO_PHRASE - 1)).astype(np.uint16))
    return result.reshape(-1, PLACES)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal places among those that either fingerprint fills; 1 if neither fills any."""
    filled = ((one != NO_PHRASE) | (other != NO_PHRASE)).sum(axis=-1)
    equal = ((one == other) & (one != NO_PHRASE)).sum(axis=-1)
    return np.where(filled > 0, equal / np.maximum(filled, 1), 1.0)


def _with_next(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(doc_id, text, next text) of sorted rows (stretch, guest, doc_id, text); a guest only follows others."""
    for _, stretch in groupby(rows, key=lambda row: row[0]):
        before = None
        for row in stretch:
            if before is not None and not before[1]:
                yield before[2], before[3], row[3]
            before = row


def _rows(triples: list[tuple]) -> pd.DataFrame:
    """The result for documents given with their next texts."""
    ids, texts, following = map(list, zip(*triples, strict=True))
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, following, strict=True)]
    parsed = [parse_both(text, after[: len(text) // 3]) for text, after in zip(texts, following, strict=True)]
    extra = [after for after, text in zip(following, [*texts[1:], None], strict=True) if after is not text]
    lone = [parse_both(after, "")[0] for after in extra]
    marks = fingerprints(texts + edited + extra, [p[0] for p in parsed] + [p[1] for p in parsed] + lone)
    own, changed, others = np.split(marks, [len(texts), 2 * len(texts)])
    apart = np.array([after is not text for after, text in zip(following, [*texts[1:], None], strict=True)])
    after = np.roll(own, -1, axis=0)
    after[apart] = others
    return pd.DataFrame({
        "doc_id": ids,
        "n_chars": [len(text) for text in texts],
        "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
        "fingerprint": [row.astype(">u2").tobytes().hex() for row in own],
        "edited_fingerprint": [row.astype(">u2").tobytes().hex() for row in changed],
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, after),
    })


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch[["stretch", "guest", "doc_id", "text"]].itertuples(index=False, name=None))
    held, size = [], 0
    for triple in _with_next(rows):
        held.append(triple)
        size += len(triple[1])
        if size > CHUNK:
            yield _rows(held)
            held, size = [], 0
    if held:
        yield _rows(held)


def in_order(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id, cut into stretches that each end with the first document of the next.

    The last stretch ends with the first document of all.  Each stretch lies in
    one partition, sorted, so its documents meet their successors there after
    one shuffle.  Stretches begin at approximate quantiles of the ids.
    """
    count = 4 * shuffle_partitions(docs.sparkSession)
    shares = F.percentile_approx("doc_id", [i / count for i in range(1, count)], 10 * count)
    found = docs.agg(shares.alias("some"), F.max("doc_id").alias("last")).first()
    heads = np.unique(np.array([*(found["some"] or []), 0 if found["last"] is None else found["last"]], np.int64))

    @F.pandas_udf("array<int>")
    def stretches(ids: pd.Series) -> pd.Series:
        known = ids.fillna(heads[0]).to_numpy(np.int64)
        at = np.minimum(np.searchsorted(heads, known), len(heads) - 1)
        begins = (heads[at] == known) & ids.notna().to_numpy()
        return pd.Series([[a, (a + 1) % len(heads)] if b else [a] for a, b in zip(at.tolist(), begins, strict=True)])

    dealt = docs.select("doc_id", whole_text(), F.posexplode(stretches("doc_id")).alias("guest", "stretch"))
    return dealt.repartition(count, "stretch").sortWithinPartitions("stretch", "guest", F.desc_nulls_last("doc_id"), "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text, and its copy whose last third comes from the next document.

    The next document is the one with the next smaller doc_id, after the last the
    first.  Returns one row per input row: doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (128 minimum hashes of four hexadecimal
    digits), near_edited and near_next (likeness from 0 to 1).  A null text
    counts as empty, and empty texts are fully alike; rows of one doc_id follow
    each other by text; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return in_order(docs).mapInPandas(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
