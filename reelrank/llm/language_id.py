"""The language of documents by rank-order profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import whole_text
from reelrank.llm.text_arrays import LETTER, MARK, TextArray, chunks
from reelrank.session import ship_package

#: The most frequent n-grams kept of a language and of a document.
PROFILE = 400
UNKNOWN = "und"
#: Characters handled at once; their n-grams take up to a hundred times as many bytes.
CHARACTERS = 1 << 18
BLANK = 1


class Profiles(NamedTuple):
    """Languages, all their n-grams in order, and each one's rank by language (PROFILE where absent)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of lower-case words with a blank at each end, and the text of each.

    An n-gram is a number that holds its code points, 21 bits each.
    """
    array = TextArray([text.lower() for text in texts])
    letters = (array.classes == LETTER) | (array.classes == MARK)
    # Marks belong to words, but a text of marks alone has no letter.
    written = np.logical_or.reduceat(array.classes == LETTER, array.boundaries[:-1]) if texts else np.zeros(0, bool)
    letters &= np.append(np.repeat(written, np.diff(array.boundaries)), False)
    kept = np.flatnonzero(letters | np.append(True, letters[:-1]))
    points = np.where(letters[kept], array.points[kept], BLANK).astype(np.int64)
    owners = np.searchsorted(array.boundaries, kept) - 1  # a boundary belongs to the text before it
    words, pairs = points != BLANK, (points[:-1] != BLANK) | (points[1:] != BLANK)
    triples = words[1:-1]
    grams = [points[words], (points[:-1] << 21 | points[1:])[pairs], (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[triples]]
    return np.concatenate(grams), np.concatenate([owners[words], owners[1:][pairs], owners[1:-1][triples]])


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = texts.tolist()
            for a, b in chunks(texts, CHARACTERS):
                grams, n = np.unique(letter_grams(texts[a:b])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def language_profiles(docs: DataFrame, size: int = PROFILE) -> Profiles:
    """Learn each language's most frequent n-grams from all documents with a text and a lang."""
    ship_package(docs.sparkSession)
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = labelled.mapInPandas(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).toPandas()
    languages, grams = sorted(top["lang"].unique()), np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size)
    ranks[np.searchsorted(grams, top["gram"].to_numpy(np.int64)), np.searchsorted(languages, top["lang"]) if len(top) else []] = top["rank"].to_numpy(int) - 1
    return Profiles(languages, grams, ranks)


def distances(grams: np.ndarray, profiles: Profiles) -> np.ndarray:
    """A text's mean out-of-place distance to each language, from 0 (same order) to 1 (nothing shared)."""
    size = PROFILE
    distinct, n = np.unique(grams, return_counts=True)
    top = distinct[np.argsort(-n, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[at] == top
    places = np.abs(profiles.ranks[at] - np.arange(len(top))[:, None])
    absent = ~known[:, None] | (profiles.ranks[at] == size)
    return np.where(absent, size, places).mean(axis=0) / size


def predicted(profiles: Profiles) -> Column:
    """The lang_pred and score of the text column, as a structure."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = column.tolist()
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for a, b in chunks(texts, CHARACTERS) if profiles.languages else []:
            grams, owners = letter_grams(texts[a:b])
            order = np.argsort(owners, kind="stable")
            grams, cuts = grams[order], np.searchsorted(owners[order], np.arange(b - a + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                away = distances(grams[cuts[i] : cuts[i + 1]], profiles)
                names[a + i], scores[a + i] = profiles.languages[away.argmin()], 1 - away.min()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(whole_text())


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict each document's language from its whole text.

    Returns one row per input row: doc_id, lang_pred and score (1 less the
    distance to the nearest profile).  A text without letters, or null, is `und`
    with score 0, as is every text if no profile was learnt.  Of equally near
    languages the first by name is taken.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", predicted(profiles).alias("found")).select("doc_id", "found.*")


def in_known_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents whose text has a language, that is at least one letter; all columns stay.

    Null and empty texts go, repeated rows stay.  If no profile was learnt, as
    from documents without any lang, texts with a letter stay as well.
    """
    if not profiles.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    ship_package(docs.sparkSession)
    return docs.where(predicted(profiles)["lang_pred"] != UNKNOWN)
