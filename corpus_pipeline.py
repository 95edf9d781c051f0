"""From raw documents to packed training sequences.

Each stage takes the session, the documents left by the one before and the folder of source tables.
Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from participa.llm.corpus import read_table, stored
from participa.llm.decontamination import drop_leaks
from participa.llm.exact_dedup import drop_exact_duplicates
from participa.llm.minhash_dedup import drop_near_duplicates
from participa.llm.packing import pack_documents
from participa.llm.quality_sampling import keep_sampled
from participa.llm.tokenizing import tokenizer_file


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble the well-rated ones."""
    return keep_sampled(docs, read_table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their tokens and places in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("select_quality", select_quality),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
