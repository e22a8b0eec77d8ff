"""Packing tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.bpe_pieces import Pieces, PieceTable
from reelrank.llm.packing_plan import plan_sequences
from reelrank.llm.tables import saved, whole_text
from reelrank.llm.text_arrays import chunks
from reelrank.session import ship_package

CAPACITY = 4096
END = 1
#: New pieces given to the tokenizer at once, and tokens kept of earlier ones.
BATCH, KEPT = 20_000, 1 << 24


class WordTokenizer:
    """Token ids of texts under a vocabulary with word ends, lower case and no white space.

    Ids are those the tokenizers library gives; each distinct piece is tokenized
    once while the piece table remembers it.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.whole = Tokenizer.from_str(vocabulary)
        self.plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "added_tokens": []}))
        self.table = PieceTable(21)
        self.ids, self.used = np.zeros(KEPT, np.uint32), 0

    @staticmethod
    def normal(text: str) -> str:
        """NFC and lower case, letter by letter (no final sigma)."""
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def solve(self, pieces: list[str]) -> np.ndarray:
        """Tokenize new pieces; the answer holds where their ids stand and how many they are."""
        places = np.zeros(len(pieces), np.int64)
        for a in range(0, len(pieces), BATCH):
            found = self.plain.encode(" ".join(pieces[a : a + BATCH]), add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces[a : a + BATCH]))
            new = np.array(found.ids, np.uint32)
            if self.used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(new)), np.uint32)])
            self.ids[self.used : self.used + len(new)] = new
            places[a : a + BATCH] = (self.used + np.cumsum(sizes) - sizes) << 24 | sizes
            self.used += len(new)
        return places

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.used > KEPT // 2:
            self.table.clear()
            self.ids, self.used = np.zeros(KEPT, np.uint32), 0
        pieces = Pieces([self.normal(text) for text in texts], joined_spaces=False)
        places = self.table.find(pieces, self.solve)
        starts, sizes = places >> 24, places & 0xFFFFFF
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        result = np.split(ids, ends[pieces.offsets[1:-1]])
        for i, text in enumerate(texts):
            if any(token in text for token in self.special):
                result[i] = np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return result


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's tokens and end mark, cut only where longer than a sequence.

    Also numbers the pieces of one length within each task (`task`, `number`).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task = _tokenizer(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for a, b in chunks(texts):
                for doc, ids in zip(batch["doc_id"].iloc[a:b], tokenizer.encode(texts[a:b]), strict=True):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                        seen[len(part)] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return docs.select("doc_id", whole_text()).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    )


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start (the document's tokens before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place in the sequence, without gaps).  A null or
    empty text is its end mark alone; repeated rows are packed each; other
    columns are ignored.  `vocabulary_path` defaults to word_bpe_49k.json in
    TOKENIZER_DIR and is read where the job is started.

    Only the histogram of lengths, at most `capacity` rows, reaches the driver.
    Documents find their places by numbering those of one length across tasks.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = saved(token_pieces(docs, file.read(), capacity), "token-pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, sequence = [], 0  # length, first number, sequences, first sequence, offset
    numbered = dict.fromkeys(histogram, 0)
    for times, copies in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in copies.items():
            slots.append((length, numbered[length], times, sequence, offset))
            numbered[length] += n * times
            offset += n * length
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, firsts, times, sequences, offsets = slots
        begins = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, number = batch["length"].to_numpy(), (batch["before"] + batch["number"]).to_numpy()
            slot = np.zeros(len(batch), np.int64)
            for value in np.unique(length):
                a, b = begins[value], begins[value + 1]
                slot[length == value] = a + np.searchsorted(firsts[a:b], number[length == value], "right") - 1
            copy, nth = np.divmod(number - firsts[slot], times[slot])
            batch["sequence_id"], batch["offset"] = sequences[slot] + nth, offsets[slot] + copy * length
            yield batch[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["task", "length"]).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
