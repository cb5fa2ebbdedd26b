"""Runnable corpus jobs: each reads the tables it needs from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.bpe import encoded_documents
from geoledger.llm.clustering import cluster_vectors
from geoledger.llm.exact_dedup import exact_duplicates
from geoledger.llm.jaccard_join import jaccard_components
from geoledger.llm.language_id import fit_profiles, predict_languages
from geoledger.llm.licenses import license_notices
from geoledger.llm.main_text import page_texts
from geoledger.llm.packing import packed_documents
from geoledger.llm.prefix_trie import prefix_trie
from geoledger.llm.quality_rules import quality_verdicts
from geoledger.llm.simhash import simhash_components
from geoledger.llm.toxicity import fit_toxicity, toxicity_scores
from geoledger.llm.warc import read_archive, write_archive
from geoledger.session import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out():
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text statistics and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, which is the newest (largest) one."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learnt from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    profiles = fit_profiles(documents.filter(~held_out()))
    return predict_languages(documents, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and again decoded text of every document."""
    return encoded_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packed_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = fit_toxicity(documents, _table(spark, folder, "labels").filter(~held_out()))
    return toxicity_scores(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return jaccard_components(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared folder and report what is read back."""
    archive = job_folder(spark, "web-archive")
    write_archive(_table(spark, folder, "pages"), archive)
    return (read_archive(spark, archive, payloads=False)
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document."""
    return license_notices(_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of fingerprints within four bits that it belongs to."""
    return simhash_components(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of 16 centroids, after three exact rounds."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every prefix that conversations share or hold alone, with the words that sharing it saves."""
    return prefix_trie(_table(spark, folder, "conversations"))
