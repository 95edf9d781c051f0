"""Exact duplicates: documents whose texts are the same byte for byte.

Texts are grouped by a 128-bit content hash and, within a hash, by their
bytes, so two texts that only share the hash stay apart. Copies collapse to one
row per task before anything is shuffled, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, text_of


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", normalize: Column | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document with the copy that stays of its text.

    Returns a row per input row: the id, keep_id, group_size, kept and
    text_sha256 (of the compared text in UTF-8). `keep` is "smallest" or "largest"
    and speaks of ids; `normalize` replaces the text compared. A missing text is
    an empty one, and a missing id counts as the smallest. Of rows that repeat a
    whole row all are marked kept, as they share the id that stays.
    """
    text = text_of(text_column) if normalize is None else F.coalesce(normalize, F.lit(""))
    texts = docs.select(id_of(id_column).alias("id"), text.alias("text"))
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    groups = (
        texts.groupBy(F.unhex(F.md5("text")).alias("hash"), "text")
        .agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        # From here on a second digest stands for the bytes that told colliding texts apart.
        .select("hash", F.unhex(F.sha2("text", 256)).alias("sha256"), "keep_id", "group_size")
    )
    members = texts.select("id", F.unhex(F.md5("text")).alias("hash"), F.unhex(F.sha2("text", 256)).alias("sha256"))
    return members.join(groups, ["hash", "sha256"]).select(
        given_id("id", id_column),
        given_id("keep_id", "keep_id"),
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents left when one row stays of each text, with all their columns.

    The text takes part in one shuffle only: the row that stays travels with
    its group. A missing text counts as an empty one; a row kept has its text as it was
    unless a copy's was missing, when it is empty.
    """
    others = [c for c in docs.columns if c != text_column]
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    rows = docs.select(text_of(text_column).alias("text"), id_of(id_column).alias("id"), F.struct(*(F.col(f"`{c}`") for c in others)).alias("rest"))
    kept = rows.groupBy(F.unhex(F.md5("text")).alias("hash"), "text").agg(chosen("rest", "id").alias("rest"))
    return kept.select(*(F.col("text").alias(text_column) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns))
