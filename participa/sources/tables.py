"""The five source tables of a study, opened from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from participa.sources.extracts import (
    read_authors,
    read_funders,
    read_name_labels,
    read_productions,
    read_programs,
)


@dataclass(frozen=True)
class SourceTables:
    """Raw extracts, typed and bound by name but otherwise as delivered."""

    programs: DataFrame
    productions: DataFrame
    authors: DataFrame
    funders: DataFrame
    name_labels: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, format: str = "parquet") -> "SourceTables":
        """Open `root/<table>.parquet` (or another format) for each table."""
        root = root.rstrip("/")
        ext = format
        return cls(
            programs=read_programs(spark, f"{root}/programs.{ext}", format=format),
            productions=read_productions(spark, f"{root}/productions.{ext}", format=format),
            authors=read_authors(spark, f"{root}/authors.{ext}", format=format),
            funders=read_funders(spark, f"{root}/funders.{ext}", format=format),
            name_labels=read_name_labels(spark, f"{root}/name_labels.{ext}", format=format),
        )
