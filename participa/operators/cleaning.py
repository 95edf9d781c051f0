"""Validation, normalization and deduplication of the raw extracts.

Deduplication keeps one row per key with `row_number() = 1` over a window
partitioned by the key. Spark plans this as a partial per-key limit before the
shuffle (`WindowGroupLimit`), so repeated rows are dropped map-side and only
one candidate per key and task crosses the network. Keys here are ids, which
repeat a handful of times at most, so no key concentrates work on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from participa import schemas
from participa.functions.text import (
    issn_canonical,
    issn_check_char,
    normalize_text,
    person_key,
    strip_edges,
)

PROGRAM_CATEGORY_COLUMNS = ("broad_area", "knowledge_area", "subarea", "uf", "region", "capes_grade", "modality")
PRODUCTION_TRIMMED_COLUMNS = ("title", "subtype", "production_type", "issn")
YEAR_BOUNDS = (2000, 2100)


class Ingested(NamedTuple):
    """Rows kept by an ingestion step and the rows it quarantined, with a reason."""

    kept: DataFrame
    quarantine: DataFrame


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under `order`; other columns untouched."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.

    Without an explicit order the winner is the first row when ordered by
    the other columns in table order, ascending, NULLs last. When every
    column is a key this is a plain `distinct`.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return first_per_key(df, keys, list(order or []) + ascending_nulls_last(rest))


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each string column (or the given ones) by its normalized form."""
    targets = set(columns) if columns is not None else set(schemas.string_columns(df.schema))
    return df.select(*[normalize_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def _year_reason(year: Column, upper: Column) -> Column:
    return F.when(year.isNull(), F.lit("null_year")).when((year < YEAR_BOUNDS[0]) | (year > upper), F.lit("bad_year"))


# --- productions -----------------------------------------------------------


def _blank(column: str) -> Column:
    return F.col(column).isNull() | (strip_edges(column) == "")


def production_reason(productions: DataFrame, strict: bool = False) -> Column:
    """First failing validation rule of a production row, or NULL when valid.

    The year rules always apply: a year must be present, at least 2000 and
    not after the calendar year of the extraction. `strict` adds the content
    rules of the quarantine report: a non-blank title and subtype.
    """
    reason = _year_reason(F.col("year"), F.year("extracted_at"))
    if strict:
        reason = reason.when(_blank("title"), F.lit("no_title")).when(_blank("subtype"), F.lit("no_subtype"))
    return reason


def _latest_order(df: DataFrame) -> list[Column]:
    rest = [c for c in df.columns if c not in ("production_id", "extracted_at")]
    return [F.col("extracted_at").desc()] + ascending_nulls_last(rest)


def latest_productions(productions: DataFrame) -> DataFrame:
    """The latest version of each production: greatest extracted_at, ties by the other columns.

    Nothing is validated or quarantined; values are as stored. Applying it
    twice changes nothing.
    """
    return first_per_key(productions, ["production_id"], _latest_order(productions))


def invalid_production_rows(productions: DataFrame) -> DataFrame:
    """Every production row failing validation, repeats included, with the first failing reason."""
    return (
        productions.select("production_id", "year", "extracted_at", production_reason(productions, strict=True).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_valid_productions(productions: DataFrame) -> Ingested:
    """Quarantine rows with a missing or impossible year, keep the latest valid version of each production as extracted."""
    flagged = productions.withColumn("reason", production_reason(productions))
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    return Ingested(latest_productions(valid), flagged.where(F.col("reason").isNotNull()))


def trim_productions(productions: DataFrame) -> DataFrame:
    """Title, subtype, production type and ISSN without leading and trailing white space."""
    return productions.select(*[strip_edges(c).alias(c) if c in PRODUCTION_TRIMMED_COLUMNS else F.col(c) for c in productions.columns])


def ingest_productions(productions: DataFrame) -> Ingested:
    """The latest valid version of each production with trimmed texts, and the rows quarantined for their year."""
    latest, quarantine = latest_valid_productions(productions)
    return Ingested(trim_productions(latest), quarantine)


# --- programs --------------------------------------------------------------


def _program_order(df: DataFrame) -> list[Column]:
    rest = [c for c in df.columns if c not in ("program_id", "year", "capes_grade")]
    return [F.col("capes_grade").asc_nulls_last()] + ascending_nulls_last(rest)


def deduplicate_programs(programs: DataFrame) -> DataFrame:
    """Normalize every string column, then keep one row per (program_id, year).

    Among rows of one program-year that still differ, the first by
    capes_grade and then the remaining columns wins. Any year is kept.
    """
    normalized = normalize_strings(programs)
    return first_per_key(normalized, ["program_id", "year"], _program_order(normalized))


def ingest_programs(programs: DataFrame) -> Ingested:
    """Quarantine years outside 2000-2100, then normalize and deduplicate.

    Running it on its own output changes nothing.
    """
    reason = _year_reason(F.col("year"), F.lit(YEAR_BOUNDS[1]))
    flagged = programs.withColumn("reason", reason)
    kept = deduplicate_programs(flagged.where(F.col("reason").isNull()).drop("reason"))
    return Ingested(kept, flagged.where(F.col("reason").isNotNull()))


def normalize_categories(programs: DataFrame, columns: Sequence[str] = PROGRAM_CATEGORY_COLUMNS) -> DataFrame:
    """Each distinct raw spelling of a program category, its normalized form and row count."""
    stacked = programs.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("c")
    ).select("c.column_name", "c.raw_value")
    return (
        stacked.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("column_name", "raw_value", normalize_text("raw_value").alias("normalized"), "n_rows")
    )


# --- authors ---------------------------------------------------------------


def _author_order(df: DataFrame) -> list[Column]:
    rest = [c for c in df.columns if c not in ("production_id", "person_key", "author_order", "extracted_at")]
    return [F.col("author_order").asc_nulls_last(), F.col("extracted_at").desc_nulls_last()] + ascending_nulls_last(rest)


def with_person_key(authors: DataFrame) -> DataFrame:
    """Add person_key: the person id in decimal, else `N:` and the normalized name."""
    return authors.withColumn("person_key", person_key("person_id", "author_name"))


def deduplicate_authors(authors: DataFrame) -> DataFrame:
    """One author row per (production_id, person_key); orphans kept, rows without identity dropped.

    The winner has the least author_order, then the greatest extracted_at,
    then comes first by the remaining columns. All source columns are kept
    as stored, plus person_key.
    """
    keyed = with_person_key(authors).where(F.col("person_key").isNotNull())
    return first_per_key(keyed, ["production_id", "person_key"], _author_order(keyed.drop("person_key")))


def ingest_authors(authors: DataFrame, productions: DataFrame) -> Ingested:
    """Quarantine rows without identity ('no_identity') or production ('orphan'), then deduplicate.

    `productions` is the kept output of `ingest_productions`; each authorship
    takes year and program_id from its production's kept row, and its name
    is stored normalized. The `reported_` columns and extracted_at hold the
    author row as extracted, to compare it with rows that arrive later.
    """
    keyed = with_person_key(authors)
    parents = productions.select("production_id", F.col("year").alias("_p_year"), F.col("program_id").alias("_p_program"))
    joined = keyed.join(parents, "production_id", "left")
    # A kept production always has a year, so a missing parent year means no parent.
    reason = F.when(F.col("person_key").isNull(), F.lit("no_identity")).when(F.col("_p_year").isNull(), F.lit("orphan"))
    flagged = joined.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(*authors.columns, "reason")
    valid = flagged.where(F.col("reason").isNull())
    winners = first_per_key(valid, ["production_id", "person_key"], _author_order(valid.drop("person_key", "reason", "_p_year", "_p_program")))
    kept = winners.select(
        "production_id",
        "person_key",
        "person_id",
        F.col("_p_year").alias("year"),
        F.col("_p_program").alias("program_id"),
        "author_order",
        normalize_text("author_name").alias("author_name"),
        "link_type",
        "degree_level",
        "author_area",
        F.col("author_name").alias("reported_name"),
        F.col("year").alias("reported_year"),
        F.col("program_id").alias("reported_program"),
        "extracted_at",
    )
    return Ingested(kept, quarantine)


# --- funders ---------------------------------------------------------------


def ingest_funders(funders: DataFrame) -> Ingested:
    """Normalize every string column and keep the distinct funding links.

    Rows that differ only in case, accents or spacing become one; an acronym
    and a full funder name stay distinct. Years outside 2000-2100 are
    quarantined ('bad_year').
    """
    reason = _year_reason(F.col("year"), F.lit(YEAR_BOUNDS[1]))
    flagged = funders.withColumn("reason", reason)
    kept = normalize_strings(flagged.where(F.col("reason").isNull()).drop("reason")).distinct()
    columns = ["project_id", "year", "program_id", "institution", "funder_name", "funding_nature", "funding_program"]
    return Ingested(kept.select(*columns), flagged.where(F.col("reason").isNotNull()))


# --- ISSN ------------------------------------------------------------------


def issn_status(issn: Column | str) -> tuple[Column, Column]:
    """(canonical form, status) of an ISSN: ok, repairable, bad_check or malformed."""
    issn = F.col(issn) if isinstance(issn, str) else issn
    canonical = issn_canonical(issn)
    checks = F.substring(canonical, 9, 1) == issn_check_char(canonical)
    status = (
        F.when(canonical.isNull(), F.lit("malformed"))
        .when(~checks, F.lit("bad_check"))
        .when(issn == canonical, F.lit("ok"))
        .otherwise(F.lit("repairable"))
    )
    return canonical, status


def invalid_issn_report(productions: DataFrame) -> DataFrame:
    """Rows with a malformed ISSN or a wrong check character, with the repaired form where one exists."""
    canonical, status = issn_status("issn")
    return (
        productions.where(F.col("issn").isNotNull())
        .select("production_id", "issn", canonical.alias("canonical"), status.alias("status"))
        .where(F.col("status") != "ok")
    )
