"""Each operator applied to its whole table under one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.decontamination import benchmark_overlaps
from reelrank.llm.language_id import identify_languages, language_profiles
from reelrank.llm.main_text import extract_main_text
from reelrank.llm.masked_lm import score_documents
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.packing import pack_documents
from reelrank.llm.phrase_fingerprints import fingerprint_documents
from reelrank.llm.secret_scan import KINDS, scan_secrets, written_spans
from reelrank.llm.token_counts import count_tokens
from reelrank.llm.toxicity import score_toxicity, train_classifier
from reelrank.llm.warc import archive_pages, read_page_index
from reelrank.session import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """The part of the documents, from 0 to folds - 1, that a doc_id falls into."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair token counts of all documents."""
    return count_tokens(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read(spark, folder, "documents"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_groups(read(spark, folder, "documents")).select("doc_id", "class_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(written_spans(KINDS[:3]), 256).alias("base_sha256"), written_spans().alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = read(spark, folder, "documents"), fold(4) == 2
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of its edited copy."""
    return fingerprint_documents(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document, learnt from four fifths of the labels."""
    docs, held_out = read(spark, folder, "documents"), fold(5) == 0
    model = train_classifier(docs, read(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learnt from all of them."""
    return score_documents(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives into the shared folder; return what the archives hold of each page."""
    out = run_folder(spark, "archives")
    archive_pages(read(spark, folder, "pages"), out)
    return read_page_index(spark, out)
