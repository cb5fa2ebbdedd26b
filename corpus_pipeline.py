"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``: the documents that its predecessor
kept, and the folder of input tables.  ``run`` writes each stage's result as Parquet
below the shared folder and hands it to the next.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.exact_dedup import exact_duplicates
from geoledger.llm.jaccard_join import jaccard_components
from geoledger.llm.jobs import tokenizer_file
from geoledger.llm.packing import packed_documents
from geoledger.llm.quality_rules import quality_verdicts
from geoledger.llm.text import ascii_lower
from geoledger.llm.toxicity import fit_toxicity, toxicity_scores
from geoledger.session import stored


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` returns.

    ``judge`` sees a hash of the row in place of ``doc_id``.  So each row gets its own verdict, also
    where ids are missing or given twice; only repeated rows share one.
    """
    names = ["doc_id", "text", "lang", "source"]
    key = F.xxhash64(*names, *(F.col(c).isNull() for c in names))
    kept = judge(docs.withColumn("doc_id", key)).select(F.col("doc_id").alias("row_key"))
    return docs.withColumn("row_key", key).join(kept, "row_key", "left_semi").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _passing(docs, lambda rows: quality_verdicts(rows).filter("kept"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model learnt from the labelled ones among all input documents."""
    model = fit_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return _passing(docs, lambda rows: toxicity_scores(rows, model).filter("predicted = 0"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the newest document of each group of equal texts, and one row of it if it was delivered repeatedly."""
    kept = exact_duplicates(docs, keep="largest").filter("kept").select(F.concat_ws("/", "text_sha256", "doc_id").alias("copy"))
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    rows = docs.withColumn("copy", F.concat_ws("/", digest, "doc_id")).dropDuplicates(["copy"])
    return rows.join(kept, "copy", "left_semi").select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    def first(rows: DataFrame) -> DataFrame:
        ids = rows.select("doc_id", "own_id")
        order = F.struct(F.col("own_id").isNull(), "own_id", "doc_id")
        return jaccard_components(rows).join(ids, "doc_id").groupBy("component_id").agg(F.min(order)["doc_id"].alias("doc_id"))

    return _passing(docs.withColumn("own_id", F.col("doc_id")), first).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [("quality", quality), ("toxicity", toxicity), ("exact_copies", exact_copies), ("near_copies", near_copies), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
