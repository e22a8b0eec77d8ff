"""Documents that contain benchmark passages, found through spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import saved, whole_text
from reelrank.llm.text_arrays import BASE, Words, chunks, mix
from reelrank.session import ship_package

#: Consecutive words that must agree, up to one in five replaced; items below SHORT words must agree in all.
WINDOW, AGREEMENT, SHORT = 13, 0.8, 8
#: 1 marks a word that counts, 0 one that is ignored.  Of any 13 words with up to two replaced, one of these masks
#: finds a place where all the words that count are unchanged.
MASKS = ("11110111", "1100101111", "10111001011")
#: Size of the filter of benchmark seeds that goes to all tasks, in bits; it does not grow with the benchmark.
FILTER_BITS = 1 << 25


def needed(size: int) -> int:
    """How many words of a passage of this size must agree."""
    return size if size < SHORT else int(np.ceil(AGREEMENT * size))


def masks_for(size: int) -> tuple[str, ...]:
    """Masks that find an item of `size` words wherever it occurs with as many words replaced as may be.

    An item shorter than the window is cut into two parts more than words may be
    replaced.  Each mask ignores as many parts as there may be replaced words, so
    one of them ignores every replaced word.
    """
    if size >= WINDOW:
        return MASKS
    replaced = size - needed(size)
    parts = [k * (replaced + 2) // size for k in range(size)]
    return tuple("".join("0" if part in ignored else "1" for part in parts) for ignored in combinations(range(replaced + 2), replaced))


def seeds(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """The hash of the words that count under the mask, for each place where it fits."""
    size = max(len(words) - len(mask) + 1, 0)
    total = np.zeros(size, np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(BASE) + words[k : k + size]
    return mix(total, salt)


def _text_seeds(values: np.ndarray, offsets: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds that find items of these sizes inside single texts, and the word where each starts."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in sizes:
        for nth, mask in enumerate(masks_for(size)):
            hashes = seeds(values, mask, WINDOW * nth + size)
            ends = np.repeat(offsets[1:], np.diff(offsets))[: len(hashes)]
            inside = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= ends)
            found.append(hashes[inside])
            places.append(inside)
    return np.concatenate(found), np.concatenate(places)


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each seed."""
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64), (hashes >> np.uint64(39)).astype(np.int64)


def short(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"], strict=True):
            words = Words([text])
            hashes, places = _text_seeds(words.values, words.offsets, [min(len(words.values), WINDOW)])
            yield pd.DataFrame({
                "item_id": [item], "item_words": [short(words.values)],
                "seeds": [hashes.view(np.int64)], "places": [places.astype(np.int32)],
            })


def seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds: FILTER_BITS bits whatever the number of seeds."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = np.unique(np.concatenate(_bits(batch["seed"].to_numpy().view(np.uint64))))
            yield pd.DataFrame({"cell": both >> 5, "bits": np.int64(1) << (both & 31)})

    cells = item_seeds.select("seed").mapInPandas(bits, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best agreement of any window along the line that a hit names."""
    for batch in batches:
        best, least = [], []
        for words, item, line in zip(batch["words"], batch["item_words"], batch["line"], strict=True):
            a, b = max(line, 0), max(-line, 0)
            size = min(len(words) - a, len(item) - b)
            equal = np.concatenate([[0], np.cumsum(words[a : a + size] == item[b : b + size])])
            window = min(WINDOW, len(item))
            best.append(int((equal[window:] - equal[:-window]).max()) if size >= window else 0)
            least.append(needed(window))
        batch["matched"] = best
        yield batch.loc[np.array(best, int) >= np.array(least, int), ["doc_id", "item_id", "matched"]]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share a passage with a benchmark item.

    A passage is a run of 13 words of which at least 80% agree in place; of a
    shorter item, the whole item.  Case, punctuation and white space do not
    matter.  An item of fewer than 8 words must occur with all its words, and is
    found wherever it does; leave common phrases out of the benchmark.  Returns one row per doc_id and item: doc_id,
    item_id (the smallest id of equal benchmark texts) and matched (agreeing
    words of the best run).  Null texts contain nothing; repeated rows add
    nothing; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select("item_id", whole_text()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = saved(items.mapInPandas(_item_seeds, "item_id long, item_words array<int>, seeds array<long>, places array<int>"), "benchmark-seeds")
    item_seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    sizes = [row.size for row in items.select(F.least(F.size("item_words"), F.lit(WINDOW)).alias("size")).where("size > 0").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(seed_filter(item_seeds)))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for a, b in chunks(texts):
                words = Words(texts[a:b])
                hashes, places = _text_seeds(words.values, words.offsets, sizes)
                one, two = _bits(hashes)
                kept = np.flatnonzero(known[one])
                kept = kept[known[two[kept]]]
                kept = kept[np.argsort(places[kept], kind="stable")]
                hashes, places = hashes[kept], places[kept]
                owners = np.searchsorted(words.offsets, places, "right") - 1
                cuts = np.flatnonzero((np.diff(places) > 2 * WINDOW) | (np.diff(owners) > 0)) + 1
                for run in np.split(np.arange(len(places)), cuts) if len(places) else []:
                    doc = owners[run[0]]
                    start = max(words.offsets[doc], places[run[0]] - WINDOW)
                    end = min(words.offsets[doc + 1], places[run[-1]] + 2 * WINDOW)
                    own = short(words.values[start:end])
                    rows.append((batch["doc_id"].iloc[a + doc], int(start - words.offsets[doc]), own, hashes[run].view(np.int64), (places[run] - start).astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "words", "seeds", "places"])

    spans = saved(docs.select("doc_id", whole_text()).mapInPandas(hits, "doc_id long, start long, words array<int>, seeds array<long>, places array<int>"), "seed-hits")
    hit = spans.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("doc_id", "start", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    lines = hit.join(item_seeds, "seed").select("doc_id", "start", "item_id", (F.col("place") - F.col("item_place")).alias("line")).distinct()
    pairs = lines.join(spans.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items.select("item_id", "item_words"), "item_id")
    found = pairs.mapInPandas(_verify, "doc_id long, item_id long, matched int")
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark; all columns stay."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
    return docs.alias("docs").join(found.alias("found"), same, "left_anti")
