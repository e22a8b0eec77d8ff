"""Toxicity scores from a classifier that swapping identity terms hardly moves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import sample, saved, whole_text
from reelrank.llm.text_arrays import Words, chunks, mix
from reelrank.session import ship_package

#: Groups of people that texts may mention, and neutral words in their place.
IDENTITY_TERMS = (
    "women men woman man girls boys transgender gay lesbian bisexual queer straight black white asian african "
    "latino hispanic american european arab jewish jews muslim muslims christian christians hindu buddhist "
    "catholic atheist immigrant immigrants refugee refugees disabled blind deaf old young"
).split()
NEUTRAL_TERMS = ["person", "people", "someone", "everyone"]
#: Labelled documents that the classifier learns from, about, and features it weighs.
SAMPLE, FEATURES = 12_000, 1024
#: Besides whole words, their first letters count: insults have many endings.
PREFIXES = (4, 5)
FAIRNESS, SHRINKAGE, STEPS = 1.0, 1e-4, 400
BUCKETS = 1 << 20


class Classifier(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of texts, and the text of each."""
    words = Words(texts)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    found, texts_of = [words.values], [owners]
    for size in PREFIXES:
        longer = words.ends - words.starts > size
        found.append(mix(words.hashes(words.starts[longer], words.starts[longer] + size), size))
        texts_of.append(owners[longer])
    return np.concatenate(found), np.concatenate(texts_of)


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        features = [np.unique(text_features([text])[0]).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "features": features})


def choose_features(rows: DataFrame, size: int = FEATURES) -> np.ndarray:
    """The features whose share differs most, in standard errors, between toxic and other texts."""
    total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    share = (F.col("n") + 1) / (total["all"] + 2)
    apart = F.col("toxic") / max(total["toxic"], 1) - (F.col("n") - F.col("toxic")) / max(total["all"] - total["toxic"], 1)
    away = F.abs(apart) / F.sqrt(share * (1 - share))
    top = counts.where("toxic > 0").orderBy(away.desc(), "feature").limit(size).select("feature").toPandas()
    return top["feature"].to_numpy(np.int64).view(np.uint64)


def swaps(features: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How the features change, per labelled text, when an identity term in it is replaced by another term."""
    terms = [np.isin(features, text_features([term])[0]).astype(np.float32) for term in IDENTITY_TERMS + NEUTRAL_TERMS]
    changes = []
    for i, own in enumerate(terms[: len(IDENTITY_TERMS)]):
        present = float((table[:, own > 0].all(axis=1)).mean()) if own.any() else 0.0
        changes += [np.sqrt(present / len(terms)) * (other - own) for other in terms[:i] + terms[i + 1 :] if present]
    return np.array(changes, np.float32).reshape(-1, len(features))


def fit(features: np.ndarray, table: np.ndarray, labels: np.ndarray) -> Classifier:
    """Logistic regression on feature presence, with a penalty on score changes under swapped identity terms."""
    labels = labels.astype(np.float32)
    changes = swaps(features, table)
    weights, bias = np.zeros(len(features), np.float32), float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1 if len(table) else 1):
        error = (1 / (1 + np.exp(-np.clip(table @ weights + bias, -30, 30))) - labels).astype(np.float32)
        slope = np.append(table.T @ error / len(table) + SHRINKAGE * weights + FAIRNESS * changes.T @ (changes @ weights), error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), bias - move[-1]
    return Classifier(features, weights, bias)


def train_classifier(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE) -> Classifier:
    """Learn from the labelled documents, about `documents` of them, chosen by a hash of doc_id."""
    ship_package(docs.sparkSession)
    chosen = sample(labels.where("toxic is not null"), documents).select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    labelled = docs.select("doc_id", whole_text()).join(chosen, "doc_id").select("text", "toxic")
    rows = saved(labelled.mapInPandas(_distinct, "toxic int, features array<long>"), "labelled-features")
    identity = text_features([" ".join(IDENTITY_TERMS + NEUTRAL_TERMS)])[0]
    features = np.union1d(choose_features(rows), identity)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(features, np.asarray(f, np.int64).view(np.uint64))).astype(np.int32) for f in batch["features"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "places": own})

    found = rows.mapInPandas(places, "toxic int, places array<int>").toPandas()
    table = np.zeros((len(found), len(features)), np.float32)
    for row, own in zip(table, found["places"], strict=True):
        row[np.asarray(own, np.int64)] = 1
    return fit(features, table, found["toxic"].to_numpy(np.int64))


def score_texts(texts: list[str], model: Classifier) -> np.ndarray:
    """The probability that each text is toxic."""
    buckets = np.zeros(BUCKETS, np.int32)
    buckets[(model.features % np.uint64(BUCKETS)).astype(np.int64)] = 1
    totals = np.full(len(texts), model.bias)
    for a, b in chunks(texts):
        found, owners = text_features(texts[a:b])
        likely = np.flatnonzero(buckets[(found % np.uint64(BUCKETS)).astype(np.int64)])
        at = np.minimum(np.searchsorted(model.features, found[likely]), len(model.features) - 1)
        known = model.features[at] == found[likely]
        present = np.unique(owners[likely][known] * len(model.features) + at[known])
        np.add.at(totals, a + present // len(model.features), model.weights[present % len(model.features)])
    return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Score each document's whole text: doc_id, score (0 to 1) and predicted (1 from a score of 0.5).

    One row per input row; null and empty texts get the score of a text without
    known features; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score_texts(batch["text"].tolist(), model)})

    scored = docs.select("doc_id", whole_text()).mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
