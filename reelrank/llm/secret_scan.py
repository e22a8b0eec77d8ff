"""Secrets in texts: known shapes, and strings that look random to character models."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import sample, whole_text
from reelrank.session import ship_package

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE, SHORTEST_ACCESS_KEY, SHORTEST_HEX = 6, 20, 24
#: Strings that the models judge; access keys and long hexadecimal runs always lie inside one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: Documents whose ordinary strings the models learn from, and strings taken of each.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2000, 50
#: A string is random if that is this many times likelier, as a natural logarithm, than an ordinary identifier.
THRESHOLD = 15.0
#: Words of which programs make long names.
NAME_WORDS = (
    "get set is has add remove create update delete find user account session request response handler manager "
    "service factory builder config default value index count total name type list map string number error message "
    "data file path image button view model controller test case result input output start end first last page "
    "content header footer main wrapper container http https www com org net api docs static assets"
).split()


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def random_strings(count: int, rng: np.random.Generator) -> list[str]:
    """Random strings over the alphabets that keys are written in."""
    alphabets = [ALPHABET[:64], ALPHABET[:62], ALPHABET[26:62], ALPHABET[52:62] + "abcdef", ALPHABET[:26] + "234567"]
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(20, 64))) for i in range(count)]


def ordinary_names(count: int, rng: np.random.Generator) -> list[str]:
    """Long identifiers, paths, separators and plain numbers, as programs and addresses have them."""
    names = []
    for i in range(count):
        words = [str(word) for word in rng.choice(NAME_WORDS, rng.integers(3, 8))]
        joined = ("_".join(words), "-".join(words), "/".join(words), words[0] + "".join(w.title() for w in words[1:]), "_".join(words).upper())
        names.append(joined[i % 5])
        if i % 10 == 0:
            names.append(str(rng.choice(list("-_=0123456789"))) * 30)
            names.append("-".join(str(n) for n in rng.integers(1000, 2030, 6)))
    return names


class MarkovModel:
    """Probabilities of each character after the one before it."""

    def __init__(self, samples: Iterable[str]):
        counts = np.full((len(ALPHABET) + 1, len(ALPHABET)), 0.5)
        for codes in map(encode, samples):
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True))


def encode(text: str) -> np.ndarray:
    """Alphabet positions after a start mark; other characters are left out."""
    return np.array([len(ALPHABET), *(i for c in text if (i := ALPHABET.find(c)) >= 0)])


class SecretScanner:
    """Finds spans in single texts; trained from random and ordinary strings."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]):
        self.ratios = MarkovModel(random).logs - MarkovModel(ordinary).logs

    def ratio(self, text: str) -> float:
        """The log-likelihood ratio of random over ordinary."""
        codes = encode(text)
        return float(self.ratios[codes[:-1], codes[1:]].sum())

    def scan(self, text: str) -> list[Span]:
        """All spans by start; `random` ones only where no known shape is."""
        spans = []
        lowered = text.lower()
        if any(word in lowered for word in KEYWORDS):
            spans += [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
        candidates = list(CANDIDATE.finditer(text))
        for kind, pattern, shortest in (("access", ACCESS_KEY, SHORTEST_ACCESS_KEY), ("hex", HEX, SHORTEST_HEX)):
            for c in candidates:
                spans += [Span(kind, *m.span()) for m in pattern.finditer(text, *c.span()) if len(m[0]) >= shortest]
        known = list(spans)
        for c in candidates:
            if all(c.end() <= s.start or c.start() >= s.end for s in known) and self.ratio(c[0]) > THRESHOLD:
                spans.append(Span("random", *c.span()))
        return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def train_scanner(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> SecretScanner:
    """Learn from labelled strings: random keys against names and the documents' own longer words.

    Of the documents, about `documents` are read, chosen by a hash of doc_id;
    their strings with a digit are left out, since these may be secrets.
    """
    words = F.slice(F.regexp_extract_all("text", F.lit("([A-Za-z_-]{8,})"), 1), 1, SAMPLE_STRINGS)
    rows = sample(docs, documents).select(whole_text()).select(words.alias("words")).collect()
    rng = np.random.default_rng(1)
    return SecretScanner(random_strings(5000, rng), [*ordinary_names(5000, rng), *(word for row in rows for word in row.words)])


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """The secrets in each document's whole text.

    Returns one row per input row: doc_id and spans, an array of (kind, start,
    end) by start, in code points with the end exclusive.  Kinds: `assign` (a
    value given to a password, token or key), `access` (an access key id), `hex`
    (a long hexadecimal run) and `random` (a string that the character models
    find random).  A null text has no spans; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scanner = scanner or train_scanner(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[span._asdict() for span in scanner.scan(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select("doc_id", whole_text()).mapInPandas(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def written_spans(kinds: tuple[str, ...] = KINDS):
    """The spans of these kinds as text: kind:start:end, joined by commas."""
    chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(docs: DataFrame, mask: str = "[secret]", scanner: SecretScanner | None = None) -> DataFrame:
    """The documents with every secret replaced by a mask; all columns stay, and n_chars follows the text."""
    ship_package(docs.sparkSession)
    scanner = scanner or train_scanner(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_spans(text, scanner.scan(text), mask), na_action="ignore")

    cleaned = docs.withColumn("text", masked("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mask_spans(text: str, spans: list[Span], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], mask]
        done = max(done, span.end)
    return "".join(parts) + text[done:]

