"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and writes what it
keeps as Parquet.  All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.decontamination import without_benchmark
from reelrank.llm.jobs import read
from reelrank.llm.language_id import in_known_languages, language_profiles
from reelrank.llm.near_duplicates import without_near_duplicates
from reelrank.llm.packing import pack_documents
from reelrank.llm.secret_scan import without_secrets
from reelrank.llm.tables import saved


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return in_known_languages(docs, language_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
