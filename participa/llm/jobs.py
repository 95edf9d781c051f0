"""Corpus jobs: each takes a session and the folder of source tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from participa.llm.chat_perspectives import rotate_perspectives
from participa.llm.corpus import read_table
from participa.llm.decontamination import find_leaks
from participa.llm.exact_dedup import exact_duplicates
from participa.llm.language_spans import label_languages, learn_languages
from participa.llm.license_scan import license_report
from participa.llm.minhash_dedup import near_duplicates
from participa.llm.packing import pack_documents
from participa.llm.quality_sampling import sample_by_importance
from participa.llm.simhash_dedup import simhash_groups
from participa.llm.substring_dedup import remove_repeated_passages
from participa.llm.token_files import read_token_files, write_token_files
from participa.llm.tokenizing import tokenizer_file
from participa.session import scratch_path


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because their passage of 20 words starts earlier elsewhere."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the copy that stays of its text, the latest one."""
    return exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=4, percent=80)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from the view of each participant."""
    return rotate_perspectives(read_table(spark, root, "conversations"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_report(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and read back each one's place, size and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each document for a corpus like the well-rated documents, and whether the sample keeps it."""
    good = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return sample_by_importance(read_table(spark, root, "documents"), good)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document, from a model that has not seen the held-out quarter."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labeled = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labeled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash_groups(read_table(spark, root, "documents"), shingle_words=3)
