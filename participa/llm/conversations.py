"""Conversations as ordered lists of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import id_of


def ordered_turns(turns: DataFrame, values: list[Column], conversations: DataFrame | None, id_column: str, turn_column: str) -> DataFrame:
    """A row per conversation: `id` and `turns`, a list of `turn` and the given values in order of them, nulls first.

    `conversations` can name further conversations by id, which have an empty list unless they have
    turns. A missing id counts as the smallest. A conversation is one record, so its values must fit a row.
    """
    rows = turns.select(id_of(id_column).alias("id"), F.struct(F.col(f"`{turn_column}`").cast("bigint").alias("turn"), *values).alias("one"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(id_of(id_column).alias("id"), F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    return rows.groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
