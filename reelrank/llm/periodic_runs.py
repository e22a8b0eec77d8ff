"""Stretches of a text that repeat the same words over and over, and texts without them.

A run is a longest stretch of words in which every word equals the one `period`
words before it.  For each period, positions at even distances are compared with
the word one period on.  The distance is chosen so that no long enough run fits
between two positions; all periods together need few more comparisons than
there are words.  Where the words agree, a recompression grammar tells how far
the agreement reaches on both sides, which gives the run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelrank.llm.recompression import Grammar
from reelrank.llm.tables import whole_text
from reelrank.llm.text_arrays import chunks
from reelrank.session import ship_package

#: Fewest words of a run, and fewest times that its period fits into it.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Candidates whose reach is looked up together.
BATCH = 1 << 18
RUNS = "array<struct<start: long, length: long, period: long>>"


def _candidates(symbols: np.ndarray, lengths: np.ndarray, ends: np.ndarray, words: int, repeats: int) -> Iterator[tuple]:
    """Positions and periods, a batch at a time, at which every run can be found.

    The texts are sorted by falling length, so those that are long enough for a period come first.
    """
    positions, periods, size = [], [], 0
    for period in range(1, int(lengths.max(initial=0)) // repeats + 1):
        shortest = max(words, repeats * period)
        end = ends[np.searchsorted(-lengths, -shortest, side="right") - 1] - period
        at = np.arange(shortest - period, end, shortest - period)
        at = at[symbols[at] == symbols[at + period]]
        positions.append(at)
        periods.append(np.full(len(at), period))
        size += len(at)
        if size > BATCH:
            yield np.concatenate(positions), np.concatenate(periods)
            positions, periods, size = [], [], 0
    if size:
        yield np.concatenate(positions), np.concatenate(periods)


def find_runs(texts: list[list], words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> pd.DataFrame:
    """All runs of texts given as lists of words: text, start, length and period, in this order.

    A run has its smallest period, at least `words` words and at least `repeats` (2 or more) periods.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= max(words, repeats)]
    found = [pd.DataFrame({"start": [], "end": [], "period": []}, dtype=np.int64)]
    lengths = lengths[order]
    # A symbol of its own stands before, between and after the texts.
    ends = np.cumsum(lengths + 1)
    symbols = np.zeros(int(lengths.sum()) + len(order) + 1, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[np.append(0, ends)] = False
    names, distinct = pd.factorize(np.array([word for i in order for word in texts[i]], dtype=object))
    symbols[inside] = names
    symbols[~inside] = len(distinct) + np.arange(len(order) + 1)
    grammar = Grammar(symbols) if len(order) else None
    for at, period in _candidates(symbols, lengths, ends, words, repeats):
        start = at - grammar.before(at, at + period)
        end = at + grammar.after(at, at + period) + period
        kept = end - start >= np.maximum(words, repeats * period)
        runs = pd.DataFrame({"start": start[kept], "end": end[kept], "period": period[kept]})
        # Multiples of a run's period give the same run again; periods come in rising order.
        found.append(runs.drop_duplicates(["start", "end"]))
    runs = pd.concat(found).drop_duplicates(["start", "end"])
    owner = np.searchsorted(ends, runs["start"].to_numpy())
    runs["text"] = order[owner]
    runs["length"] = runs["end"] - runs["start"]
    runs["start"] -= (ends - lengths)[owner]
    return runs[["text", "start", "length", "period"]].sort_values(["text", "start", "period"], ignore_index=True)


def without_repeats(words: list, runs: pd.DataFrame) -> list:
    """The words that no run contains after its first period."""
    if runs.empty:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs["start"] + runs["period"], 1)
    np.add.at(edges, runs["start"] + runs["length"], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _collapse(words: int, repeats: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                split = [text.encode().split() for text in texts[a:b]]
                runs = find_runs(split, words, repeats)
                parts = dict(tuple(runs.groupby("text")))
                none = runs.iloc[:0]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(),
                    "runs": [parts[i][["start", "length", "period"]].to_dict("records") if i in parts else [] for i in range(b - a)],
                    "text": [b" ".join(without_repeats(split[i], parts.get(i, none))).decode() for i in range(b - a)],
                })

    return run


def collapse_runs(docs: DataFrame, words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Each document's runs, and its text with only the first period of each run left.

    Words are stretches without ASCII white space.  Returns one row per row of
    `docs`: doc_id; runs, by start and period, with the number of the first word,
    the number of words and the period; and the text with one space between its
    words.  Null and empty texts have no runs and an empty text; repeated rows
    are handled one by one, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", whole_text())
    return rows.mapInPandas(_collapse(words, repeats), f"doc_id long, runs {RUNS}, text string")
