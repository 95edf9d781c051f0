"""Consolidation: productions with their program's attributes, authors with their article.

Each table is reduced to its own grain before it is joined (programs to one
row per program-year, funders to one row per project-year), so no join fans
out. Join strategies are left to Spark: with adaptive execution a side whose
measured size is under the broadcast threshold is broadcast at run time, and
a skewed production key is split by the skew-join rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.functions.text import normalize_text

ARTICLE_COLUMNS = ["production_id", "year", "program_id", "uf", "region", "broad_area", "knowledge_area", "capes_grade", "modality"]
PROGRAM_ATTRIBUTES = ["uf", "region", "broad_area", "knowledge_area", "capes_grade", "modality"]


@dataclass(frozen=True)
class Scope:
    """What the study counts: its years, its STEM broad areas and what an article is.

    Areas and subtypes are compared after normalization, so they are given
    here in normalized form.
    """

    start: int = 2021
    end: int = 2023
    stem_areas: tuple[str, ...] = ("ENGENHARIAS", "CIENCIAS EXATAS E DA TERRA")
    article_subtypes: tuple[str, ...] = ("ARTIGO EM PERIODICO",)

    @property
    def years(self) -> list[int]:
        return list(range(self.start, self.end + 1))


def filter_period(df: DataFrame, start: int = 2021, end: int = 2023) -> DataFrame:
    """Rows whose year lies in the study period; a plain range filter that reaches the scan."""
    return df.where(F.col("year").between(start, end))


def filter_stem(df: DataFrame, areas=Scope.stem_areas, column: str = "broad_area") -> DataFrame:
    """Rows of programs in a STEM broad area, compared after normalization."""
    return df.where(normalize_text(column).isin(list(areas)))


def filter_articles(df: DataFrame, subtypes=Scope.article_subtypes, column: str = "subtype") -> DataFrame:
    """Articles among all production types, compared after normalization."""
    return df.where(normalize_text(column).isin(list(subtypes)))


def slice_by_year(df: DataFrame, years) -> DataFrame:
    """The dashboard's year filter for any set of years; an empty set gives no rows."""
    years = list(years)
    if not years:
        return df.where(F.lit(False))
    return df.where(F.col("year").isin(years))


def stem_program_years(programs: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Deduplicated program-years of the period whose broad area is STEM."""
    return filter_stem(filter_period(programs, scope.start, scope.end), scope.stem_areas)


def article_rows(latest: DataFrame, programs: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """STEM articles of the period with their program-year attributes and the production's own fields.

    `latest` is the latest version of each production and `programs` one
    normalized row per program-year. A production matches its program by the
    normalized program id and the year. The same article reported by two
    programs under two ids counts twice.
    """
    productions = filter_articles(filter_period(latest, scope.start, scope.end), scope.article_subtypes).select(
        "production_id",
        "year",
        normalize_text("program_id").alias("program_key"),
        "project_id",
        "title",
        "issn",
    )
    program_years = stem_program_years(programs, scope).select("program_id", "year", *PROGRAM_ATTRIBUTES)
    joined = productions.join(
        program_years,
        (productions.program_key == program_years.program_id) & (productions.year == program_years.year),
        "inner",
    )
    return joined.select(
        productions.production_id,
        productions.year,
        program_years.program_id,
        *[program_years[c] for c in PROGRAM_ATTRIBUTES],
        productions.project_id,
        productions.title,
        productions.issn,
    )


def stem_articles(latest: DataFrame, programs: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row per STEM article of the period with its program's attributes."""
    return article_rows(latest, programs, scope).select(*ARTICLE_COLUMNS)


def consolidate_authorships(authors: DataFrame, articles: DataFrame) -> DataFrame:
    """Deduplicated author rows of STEM articles with the article's year, program and place.

    Articles are unique per production_id, so the row count is exactly the
    number of author rows joined.
    """
    attrs = articles.select("production_id", "year", "program_id", "uf", "region", "broad_area", "capes_grade", "modality")
    return authors.select("production_id", "person_key", "author_name", "link_type", "degree_level", "author_area").join(
        attrs, "production_id", "inner"
    )


def funders_per_project(funders: DataFrame) -> DataFrame:
    """Distinct normalized funder names per (program_id, year, project_id) of ingested funders."""
    return funders.groupBy("program_id", "year", "project_id").agg(F.count_distinct("funder_name").alias("n_funders"))


def link_funding(articles: DataFrame, funders: DataFrame) -> DataFrame:
    """Each article with the number of distinct funders of its project in that year.

    `articles` carries the production's project_id (see `article_rows`) and
    `funders` is the normalized output of ingestion. Articles without a
    project or without funder rows get 0. One row per article.
    """
    per_project = funders_per_project(funders)
    keyed = articles.withColumn("project_key", normalize_text("project_id"))
    joined = keyed.join(
        per_project,
        (keyed.program_id == per_project.program_id) & (keyed.year == per_project.year) & (keyed.project_key == per_project.project_id),
        "left",
    )
    n_funders = F.coalesce(per_project.n_funders, F.lit(0)).cast("bigint")
    return joined.select(
        keyed.production_id,
        keyed.year,
        keyed.program_id,
        keyed.project_id,
        n_funders.alias("n_funders"),
        (n_funders > 0).alias("is_funded"),
    )


def _orphan_counts(child: DataFrame, parent_keys: DataFrame, condition, key, relation: str) -> DataFrame:
    """n_rows, n_orphans and the smallest orphan key of one child relation, in a single pass."""
    marked = child.join(parent_keys, condition, "left")
    orphan = F.col("_parent").isNull()
    return marked.agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(orphan).alias("n_orphans"),
        F.min(F.when(orphan, key)).cast("string").alias("example_key"),
    )


def orphan_report(latest: DataFrame, programs: DataFrame, authors: DataFrame, productions: DataFrame, funders: DataFrame) -> DataFrame:
    """Rows of each child relation without a parent row.

    production_program: latest productions without a program-year of equal
    normalized program id and year. author_production: deduplicated author
    rows whose production is absent from the productions extract.
    funder_program: ingested funder rows without a program-year.
    """
    program_keys = programs.select(F.col("program_id").alias("_pid"), F.col("year").alias("_pyear"), F.lit(True).alias("_parent"))
    prod = latest.select("production_id", normalize_text("program_id").alias("_key"), "year")
    production_program = _orphan_counts(
        prod,
        program_keys,
        (prod._key == program_keys._pid) & (prod.year == program_keys._pyear),
        prod.production_id,
        "production_program",
    ).select(F.col("relation"), "n_rows", "n_orphans", F.col("example_key"))

    production_ids = productions.select(F.col("production_id").alias("_prod")).distinct().withColumn("_parent", F.lit(True))
    auth = authors.select("production_id")
    author_production = _orphan_counts(auth, production_ids, auth.production_id == production_ids._prod, auth.production_id, "author_production")

    fund = funders.select("program_id", "year")
    funder_program = _orphan_counts(
        fund,
        program_keys,
        (fund.program_id == program_keys._pid) & (fund.year == program_keys._pyear),
        fund.program_id,
        "funder_program",
    )
    return production_program.unionByName(author_production).unionByName(funder_program)


def build_outputs(productions: DataFrame, programs: DataFrame, funders: DataFrame) -> DataFrame:
    """The stored outputs table: kept productions with their program-year attributes and funding.

    A production matches a program-year by its trimmed upper-case program id
    and year; unmatched productions are left out (the orphan report lists
    them). n_funders counts distinct funder names of the same program,
    year and project; subtype is stored normalized.
    """
    prods = productions.select(
        "production_id",
        "year",
        F.upper(F.trim("program_id")).alias("program_key"),
        normalize_text("subtype").alias("subtype"),
        "project_id",
    )
    progs = programs.select("program_id", "year", "institution", *PROGRAM_ATTRIBUTES)
    joined = prods.join(progs, (prods.program_key == progs.program_id) & (prods.year == progs.year), "inner").select(
        prods.production_id, prods.year, progs.program_id, prods.subtype, prods.project_id, *[progs[c] for c in PROGRAM_ATTRIBUTES], progs.institution
    )
    per_project = funders_per_project(funders)
    keyed = joined.withColumn("project_key", normalize_text("project_id"))
    linked = keyed.join(
        per_project,
        (keyed.program_id == per_project.program_id) & (keyed.year == per_project.year) & (keyed.project_key == per_project.project_id),
        "left",
    )
    n_funders = F.coalesce(per_project.n_funders, F.lit(0)).cast("bigint")
    return linked.select(
        keyed.production_id,
        keyed.year,
        keyed.program_id,
        keyed.subtype,
        keyed.project_id,
        *[keyed[c] for c in ["uf", "region", "broad_area", "knowledge_area", "capes_grade", "modality", "institution"]],
        n_funders.alias("n_funders"),
        (n_funders > 0).alias("is_funded"),
    )
