"""Token counts of documents by byte-pair merging, without producing the tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe_pieces import Pieces, PieceTable
from reelrank.llm.text_arrays import chunks
from reelrank.session import ship_package

LIMIT = 512


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Counts the tokens of texts under one byte-level vocabulary.

    A piece starts as a linked list of its bytes.  A heap holds the adjacent
    pairs that the vocabulary can merge; the pair of lowest rank, leftmost among
    equals, is merged until none is left.  Every merge makes one symbol less.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_alphabet()
        self.bytes = {b: ids[c] for c, b in letters.items()}
        #: The rank of each mergeable pair of symbols, and the symbol it becomes.
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault((ids[left], ids[right]), rank)
            self.merged.append(ids[left + right])
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.table = PieceTable(21)

    def piece(self, text: str) -> int:
        """Number of tokens of one piece."""
        symbols = [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")]
        rank_of, size = self.ranks.get, len(symbols)
        at = [rank_of(pair, -1) for pair in pairwise(symbols)]  # the rank of the pair that starts at each symbol
        at.append(-1)
        heap = [rank * size + i for i, rank in enumerate(at) if rank >= 0]
        heapify(heap)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        count = size
        while heap:
            rank, i = divmod(heappop(heap), size)
            if at[i] != rank:  # one of the pair has been merged otherwise
                continue
            count -= 1
            gone, before = following[i], previous[i]
            symbols[i], after = self.merged[rank], following[gone]
            following[i], at[gone], at[i] = after, -1, -1
            if after < size:
                previous[after] = i
                at[i] = new = rank_of((symbols[i], symbols[after]), -1)
                if new >= 0:
                    heappush(heap, new * size + i)
            if before >= 0:
                at[before] = new = rank_of((symbols[before], symbols[i]), -1)
                if new >= 0:
                    heappush(heap, new * size + before)
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as one."""
        counts = np.zeros(len(texts), np.int64)
        segments, owners = texts, np.arange(len(texts))
        if any(self.special.search(text) for text in texts):
            parts = [self.special.split(text) for text in texts]
            sizes = np.array([len(p) for p in parts])
            counts += sizes - 1
            segments, owners = [s for p in parts for s in p], np.repeat(owners, sizes)
        pieces = Pieces(segments, joined_spaces=True)
        found = self.table.find(pieces, lambda new: np.fromiter(map(self.piece, new), np.int64, len(new)))
        sums = np.concatenate([[0], np.cumsum(found)])[pieces.offsets]
        np.add.at(counts, owners, np.diff(sums))
        return counts


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """UTF-8 bytes and byte-pair tokens of each document's whole text.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens),
    one row per input row; a null text counts as empty, other columns are
    ignored.  `vocabulary_path` names a byte-level vocabulary file readable where
    the job is started; by default byte_bpe_50k.json in TOKENIZER_DIR.  The file
    is sent to the executors.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = batch["text"].tolist()
            found = [counter.count(texts[a:b]) for a, b in chunks(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": np.concatenate([np.zeros(0, np.int64), *found])})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
