"""Reading the corpus tables and cutting the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from participa.session import written


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` of the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the session's checkpoint folder and return the written rows.

    Later stages then start from files that all executors share, so losing
    an executor never repeats the work before this point.
    """
    return written(df, name)


def text_of(column: str) -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_of(column: str) -> Column:
    """A row's integer id; a missing id counts as the smallest."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(-(2**63)))


def row_key(id_column: str, text_column: str) -> Column:
    """A number for a row's id and text together, as rows can lack an id or repeat one."""
    return F.xxhash64(id_of(id_column), text_of(text_column))


def given_id(column: str, name: str) -> Column:
    """Undo `id_of`: the smallest id becomes null again."""
    return F.when(F.col(column) != F.lit(-(2**63)), F.col(column)).alias(name)
