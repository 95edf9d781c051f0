"""Readers for raw extracts.

Every reader binds columns by name, never by position, fills a column an
extract lacks with NULL, and casts with `try_cast`, so a bad value becomes
NULL instead of failing the job or shifting neighbouring columns. Files that
share a layout are read in one scan; only layouts that differ are unioned.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from participa import schemas

CSV_DEFAULTS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


class MissingColumnError(ValueError):
    """An extract lacks a column the caller marked as required."""


def _key(name: str) -> str:
    return name.strip().lower()


def bind_to_schema(
    df: DataFrame,
    schema: T.StructType,
    required: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the columns of `schema` from `df` by name and cast them.

    `rename` maps extract headers to schema names (case and padding of
    headers never matter). Columns the extract lacks become typed NULLs,
    unless they are `required`.
    """
    lookup = {_key(k): v for k, v in (rename or {}).items()}
    present: dict[str, str] = {}
    for name in df.columns:
        target = lookup.get(_key(name), _key(name))
        present.setdefault(target, name)
    missing = [c for c in required if _key(c) not in present]
    if missing:
        raise MissingColumnError(f"extract lacks required columns: {missing}")
    out = []
    for field in schema.fields:
        source = present.get(_key(field.name))
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            col = col.try_cast(field.dataType) if isinstance(df.schema[source].dataType, T.StringType) else col.cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)


def union_extracts(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack extracts whose columns differ in order or presence, by name."""
    if not frames:
        raise ValueError("no extracts to union")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def _csv_layouts(spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]) -> dict[tuple, list[str]]:
    """Group the CSV files at `paths` (files or folders) by header.

    One job finds the first line of every file, wherever the file lies; only these lines reach the caller.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(list(paths)).select("value", F.monotonically_increasing_id().alias("at"), "_metadata")
    first = lines.where("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min_by("value", "at").alias("line"))
    layouts: dict[tuple, list[str]] = {}
    for row in first.select("path", F.decode(F.col("line").cast("binary"), options["encoding"]).alias("line")).sort("path").collect():
        header = next(csv.reader([row.line.removeprefix("\ufeff")], delimiter=options["sep"], quotechar=options["quote"]))
        layouts.setdefault(tuple(header), []).append(unquote(row.path))
    return layouts


def _filled_text(df: DataFrame) -> DataFrame:
    """Empty texts as missing values, whether they stood in quotes or not."""
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_extracts(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    *,
    format: str = "parquet",
    required: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read one or more extract files into `schema`.

    Parquet files are read in a single scan with schema merging, which binds
    by name. CSV files are read as strings, one scan per distinct header,
    then cast; the defaults are a header row, `;`, ISO-8859-1 and quoted
    fields that may hold line breaks. Texts stay as they are, but for empty ones, which become
    NULL. `options` overrides the defaults: with
    `multiLine='false'` large files without such fields are split across tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    required = list(required)
    if format == "parquet":
        df = spark.read.options(mergeSchema="true", **options).parquet(*paths)
        return bind_to_schema(df, schema, required, rename)
    if format == "csv":
        opts = {**CSV_DEFAULTS, **{k: str(v) for k, v in options.items()}, "inferSchema": "false"}
        frames = [
            bind_to_schema(_filled_text(spark.read.options(**opts).csv(group)), schema, required, rename)
            for group in _csv_layouts(spark, paths, opts).values()
        ]
        return union_extracts(frames)
    df = spark.read.format(format).options(**options).load(paths)
    return bind_to_schema(df, schema, required, rename)


def read_programs(spark: SparkSession, paths, rename=None, format: str = "parquet", **options) -> DataFrame:
    """Typed graduate-program snapshots; program_id and year are required."""
    return read_extracts(spark, paths, schemas.PROGRAMS, format=format, required=("program_id", "year"), rename=rename, **options)


def read_productions(spark: SparkSession, paths, rename=None, format: str = "parquet", **options) -> DataFrame:
    """Typed intellectual outputs; production_id and extracted_at are required."""
    return read_extracts(
        spark, paths, schemas.PRODUCTIONS, format=format, required=("production_id", "extracted_at"), rename=rename, **options
    )


def read_authors(spark: SparkSession, paths, rename=None, format: str = "parquet", **options) -> DataFrame:
    """Typed author rows; production_id is required."""
    return read_extracts(spark, paths, schemas.AUTHORS, format=format, required=("production_id",), rename=rename, **options)


def read_funders(spark: SparkSession, paths, rename=None, format: str = "parquet", **options) -> DataFrame:
    """Typed project funding links."""
    return read_extracts(
        spark, paths, schemas.FUNDERS, format=format, required=("project_id", "program_id", "funder_name"), rename=rename, **options
    )


def read_name_labels(spark: SparkSession, paths, rename=None, format: str = "parquet", **options) -> DataFrame:
    """Gender counts per given name, the training labels of the name model."""
    return read_extracts(spark, paths, schemas.NAME_LABELS, format=format, required=("first_name", "gender", "n"), rename=rename, **options)
