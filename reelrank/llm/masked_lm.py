"""Scores of documents by masked pseudo-likelihood under a small network.

Frequent words are tokens; all others are spelled in pieces of a few letters, so
each has a probability of its own.  Every token is predicted from the two tokens
on either side of it.  The network is trained in numpy on all partitions of the
corpus at once: every task improves a copy of the weights on its own documents,
and Spark averages the copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import whole_text
from reelrank.llm.text_arrays import Words, chunks, mix
from reelrank.session import ship_package

#: Tokens come in GROUPS groups of GROUPS: FREQUENT of them are words, the others pieces of words, by hash.
GROUPS = 64
TOKENS, FREQUENT = GROUPS * GROUPS, 3072
#: Letters in a piece.
PIECE = 4
WIDTH, HIDDEN = 16, 32
AROUND = np.array([-2, -1, 1, 2])
#: Every token is learnt once: each pass trains on every second one, the next pass on those between.
PASSES = 2
BATCH, RATE = 8192, 0.1
#: Tasks that add up the copies of the weights before the driver averages their sums.
ADDERS = 16
SHAPES = {
    "embedding": (TOKENS + 1, WIDTH), "hidden": (len(AROUND) * WIDTH, HIDDEN), "hidden_bias": (HIDDEN,),
    "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,), "token": (GROUPS, HIDDEN, GROUPS), "token_bias": (GROUPS, GROUPS),
}
Network = dict[str, np.ndarray]


def new_network() -> Network:
    rng = np.random.default_rng(0)
    return {k: (0 if k.endswith("bias") else rng.normal(0, 0.1, s)) * np.ones(s, np.float32) for k, s in SHAPES.items()}


def flat(network: Network) -> np.ndarray:
    return np.concatenate([network[k].ravel() for k in SHAPES])


def shaped(values: np.ndarray) -> Network:
    parts = np.split(values.astype(np.float32), np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1])
    return {k: part.reshape(s) for (k, s), part in zip(SHAPES.items(), parts, strict=True)}


def tokens(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of texts and where each text starts; `frequent` holds the hashes of words with their own, in order."""
    at = np.minimum(np.searchsorted(frequent, words.values), max(len(frequent) - 1, 0))
    known = frequent[at] == words.values if len(frequent) else np.zeros(len(at), bool)
    counts = np.where(known, 1, -((words.starts - words.ends) // PIECE))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    owners = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(firsts[-1]) - firsts[owners]
    found = at[owners]
    spelled = np.flatnonzero(~known[owners])
    starts = words.starts[owners[spelled]] + PIECE * nth[spelled]
    pieces = words.hashes(starts, np.minimum(starts + PIECE, words.ends[owners[spelled]]))
    # A piece that goes on with a word is another token than one that starts it.
    pieces = mix(pieces + (nth[spelled] > 0).astype(np.uint64))
    found[spelled] = FREQUENT + (pieces % np.uint64(TOKENS - FREQUENT)).astype(np.int64)
    return found, firsts[words.offsets]


def windows(texts: list[str], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts, the tokens around each (TOKENS beyond a text's ends), and where each text starts."""
    own, offsets = tokens(Words(texts), frequent)
    at = np.arange(len(own)) + 2 * np.repeat(np.arange(len(texts)), np.diff(offsets)) + 2
    padded = np.full(len(own) + 2 * len(texts) + 2, TOKENS)
    padded[at] = own
    return own, padded[at[:, None] + AROUND], offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    chances = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chances / (chances @ np.ones((chances.shape[1], 1), np.float32))


def _by_group(own: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings tokens of one group together, and where each group then lies."""
    order = np.argsort((own % GROUPS).astype(np.uint8), kind="stable")
    cuts = np.searchsorted(own[order] % GROUPS, np.arange(GROUPS + 1))
    return order, [(g, slice(cuts[g], cuts[g + 1])) for g in range(GROUPS) if cuts[g] < cuts[g + 1]]


def _hidden(network: Network, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs = network["embedding"].take(around.ravel(), axis=0).reshape(len(around), -1)
    return inputs, np.tanh(inputs @ network["hidden"] + network["hidden_bias"])


def log_probabilities(network: Network, own: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each token given those around it: of its group, then of the token in the group."""
    result = np.zeros(len(own), np.float32)
    for a in range(0, len(own), BATCH):
        order, groups = _by_group(own[a : a + BATCH])
        mine = own[a + order]
        _, hidden = _hidden(network, around[a + order])
        chances = _softmax(hidden @ network["group"] + network["group_bias"])[np.arange(len(mine)), mine % GROUPS]
        for g, rows in groups:
            within = _softmax(hidden[rows] @ network["token"][g] + network["token_bias"][g])
            chances[rows] *= within[np.arange(len(within)), mine[rows] // GROUPS]
        result[a + order] = np.log(np.maximum(chances, np.finfo(np.float32).tiny))
    return result


def gradients(network: Network, own: np.ndarray, around: np.ndarray) -> Network:
    """Slopes of the mean negative log-probability of the tokens."""
    order, groups = _by_group(own)
    own, around = own[order], around[order]
    inputs, hidden = _hidden(network, around)
    slopes = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
    wrong = _softmax(hidden @ network["group"] + network["group_bias"])
    wrong[np.arange(len(own)), own % GROUPS] -= 1
    slopes["group"], slopes["group_bias"] = hidden.T @ wrong, wrong.sum(axis=0)
    back = wrong @ network["group"].T
    for g, rows in groups:
        wrong = _softmax(hidden[rows] @ network["token"][g] + network["token_bias"][g])
        wrong[np.arange(len(wrong)), own[rows] // GROUPS] -= 1
        slopes["token"][g], slopes["token_bias"][g] = hidden[rows].T @ wrong, wrong.sum(axis=0)
        back[rows] += wrong @ network["token"][g].T
    back *= 1 - hidden**2
    slopes["hidden"], slopes["hidden_bias"] = inputs.T @ back, back.sum(axis=0)
    cells = around.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    weights = (back @ network["hidden"].T).ravel()
    slopes["embedding"] = np.bincount(cells.ravel(), weights, (TOKENS + 1) * WIDTH).reshape(-1, WIDTH).astype(np.float32)
    return {k: slope / np.float32(len(own)) for k, slope in slopes.items()}


def improve(network: Network, squares: Network, own: np.ndarray, around: np.ndarray) -> None:
    """One step of gradient descent (Adagrad) on a batch."""
    for k, slope in gradients(network, own, around).items():
        squares[k] += slope**2
        network[k] -= np.float32(RATE) * slope / (np.sqrt(squares[k]) + np.float32(1e-6))


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of all documents, in order of hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            found = [Words(texts[a:b]).values for a, b in chunks(texts)]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    counts = docs.select(whole_text()).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def _train(batches: Iterator[pd.DataFrame], start: np.ndarray, frequent: np.ndarray, nth: int) -> Iterator[pd.DataFrame]:
    """This task's copy of the weights, times the number of tokens it learnt from."""
    network, squares, learnt = shaped(start), {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}, 0
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in chunks(texts):
            own, around, _ = windows(texts[a:b], frequent)
            chosen = np.random.default_rng(nth).permutation(np.arange(nth, len(own), PASSES))
            for k in range(0, len(chosen), BATCH):
                improve(network, squares, own[chosen[k : k + BATCH]], around[chosen[k : k + BATCH]])
            learnt += len(chosen)
    if learnt:
        yield pd.DataFrame({"total": [flat(network).astype(float) * learnt], "learnt": [learnt]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of all weights and counts that reach this task, in one row."""
    total, learnt = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch["total"], batch["learnt"], strict=True):
            total, learnt = total + weights, learnt + n
    if learnt:
        yield pd.DataFrame({"total": [total], "learnt": [learnt]})


def train_network(docs: DataFrame, frequent: np.ndarray) -> Network:
    """Average the copies that all tasks trained, and start the next pass from there."""
    weights, columns = flat(new_network()), "total array<double>, learnt long"
    for nth in range(PASSES):
        copies = docs.select(whole_text()).mapInPandas(partial(_train, start=weights, frequent=frequent, nth=nth), columns)
        sums = copies.repartition(ADDERS).mapInPandas(_add_up, columns).toPandas()
        if len(sums):
            weights = np.sum(sums["total"].tolist(), axis=0) / sums["learnt"].sum()
    return shaped(weights)


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the documents and score each one's whole text.

    Returns one row per input row: doc_id, n_tokens, log_likelihood (the sum of
    the tokens' log-probabilities) and mean_log_likelihood, by which texts of
    different length compare.  Tokens are frequent words and pieces of the others.  A text without words, or null, has 0 tokens, sum 0
    and no mean.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    frequent = frequent_words(docs)
    network = train_network(docs, frequent)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, sums, counts = batch["text"].tolist(), [np.zeros(0)], [np.zeros(0, np.int64)]
            for a, b in chunks(texts):
                own, around, offsets = windows(texts[a:b], frequent)
                sums.append(np.diff(np.concatenate([[0], np.cumsum(log_probabilities(network, own, around), dtype=float)])[offsets]))
                counts.append(np.diff(offsets))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": np.concatenate(counts), "log_likelihood": np.concatenate(sums)})

    scored = docs.select("doc_id", whole_text()).mapInPandas(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
