"""The stored repository: ingested tables written as Parquet, partitioned by year.

A load that produces rows for some years replaces exactly those year folders
and leaves every other year as stored. New production rows are appended to
their year as further versions, as extracted; readers get the latest version of
each production (`current_productions`). The cost of a merge thus follows the
batch and not the table. `compact_productions` writes the current versions to
a fresh folder, to be run now and then.

Reloading a year replaces what is current in it. A production that the fresh
extract no longer has leaves a row marked `removed`, so that an older version
in another year doesn't come back; one that it has in an older version takes
the time of the row it replaces as `outranks`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from participa import schemas
from participa.operators import cleaning, consolidate, gender, history
from participa.session import checkpoint_root, only_result

if TYPE_CHECKING:
    from participa.plans.study import Study

PRODUCTION_COLUMNS = [
    "production_id",
    "year",
    "program_id",
    "institution",
    "title",
    "production_type",
    "subtype",
    "concentration_area",
    "research_line",
    "project_id",
    "issn",
    "thesis_linked",
    "extracted_at",
]
PROGRAM_COLUMNS = [
    "program_id",
    "year",
    "program_name",
    "institution",
    "broad_area",
    "knowledge_area",
    "subarea",
    "municipality",
    "uf",
    "region",
    "capes_grade",
    "modality",
]
FUNDER_COLUMNS = ["project_id", "year", "program_id", "institution", "funder_name", "funding_nature", "funding_program"]
AUTHORSHIP_COLUMNS = ["production_id", "person_key", "person_id", "year", "program_id", "author_order", "author_name", "link_type", "degree_level", "author_area"]

OUTPUT_COLUMNS = ["production_id", "year", "program_id", "subtype", "project_id", *consolidate.PROGRAM_ATTRIBUTES, "institution", "n_funders", "is_funded"]


def write_table(df: DataFrame, path: str, partition_by: str | Sequence[str] = "year") -> None:
    """Write `df` under `path`, replacing only the partitions present in `df`."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of `schema` of the stored table; no rows when nothing has been written there yet."""
    stored = try_read_table(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def replace_years(df: DataFrame, path: str, years: Sequence[int]) -> None:
    """Replace the stored rows of exactly `years` by those of `df`, which may read the same table."""
    checkpoint_root(df.sparkSession)
    rows = df.where(F.col("year").isin(list(years))).checkpoint()
    write_table(rows, path)
    filled = {r.year for r in rows.select("year").distinct().collect()}
    for year in set(years) - filled:
        write_year(rows, path, year)


def write_year(df: DataFrame, path: str, year: int) -> None:
    """Replace the stored rows of `year` by those of `df`, also when it has none."""
    df.where(F.col("year") == year).drop("year").write.mode("overwrite").parquet(f"{path}/year={year}")


def append_versions(df: DataFrame, path: str) -> None:
    """Add rows to their years; a repeated append adds equal rows, which readers reduce to one."""
    df.write.mode("append").partitionBy("year").parquet(path)


def write_quarantine(df: DataFrame, path: str, batch: str = "initial") -> None:
    """Store quarantined rows by batch and reason; other batches keep theirs."""
    write_table(df.withColumn("batch", F.lit(batch)), path, ["batch", "reason"])


VERSIONS = T.StructType([*schemas.PRODUCTIONS.fields, T.StructField("outranks", T.TimestampType()), T.StructField("removed", T.BooleanType())])


def production_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row at `path`; none when nothing has been written there yet."""
    try:
        return spark.read.schema(VERSIONS).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS)


def _winning_versions(spark: SparkSession, path: str) -> DataFrame:
    """The row that decides on each production: its latest version, or the mark of its removal."""
    rest = [c for c in PRODUCTION_COLUMNS if c not in ("production_id", "extracted_at")]
    order = [F.coalesce("outranks", "extracted_at").desc(), F.col("outranks").isNull(), *cleaning.ascending_nulls_last(rest)]
    return cleaning.first_per_key(production_versions(spark, path), ["production_id"], order)


def current_productions(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of each production stored at `path`."""
    return cleaning.trim_productions(_winning_versions(spark, path).where("removed is null").select(*PRODUCTION_COLUMNS))


def compact_productions(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the productions of `path` to the new folder `target`, without older versions."""
    write_table(_winning_versions(spark, path), target)
    return current_productions(spark, target)


# --- ingestion jobs --------------------------------------------------------


def store_programs(spark: SparkSession, programs: DataFrame, root: str) -> DataFrame:
    """Validate, normalize and deduplicate programs; store them by year and return the stored table."""
    result = cleaning.ingest_programs(programs)
    write_quarantine(result.quarantine, f"{root}/quarantine/programs")
    write_table(result.kept, f"{root}/programs")
    return read_table(spark, f"{root}/programs", PROGRAM_COLUMNS)


def store_productions(spark: SparkSession, productions: DataFrame, root: str) -> DataFrame:
    """Quarantine invalid rows, store the latest version per production by year and return the current productions."""
    result = cleaning.latest_valid_productions(productions)
    write_quarantine(result.quarantine, f"{root}/quarantine/productions")
    write_table(result.kept, f"{root}/productions")
    return current_productions(spark, f"{root}/productions")


def store_authorships(spark: SparkSession, authors: DataFrame, productions: DataFrame, root: str) -> DataFrame:
    """Quarantine orphan and identity-less rows, deduplicate authorships, store them by the production's year."""
    result = cleaning.ingest_authors(authors, productions)
    write_quarantine(result.quarantine, f"{root}/quarantine/authors")
    write_table(result.kept, f"{root}/authorships")
    return read_table(spark, f"{root}/authorships", AUTHORSHIP_COLUMNS)


def store_funders(spark: SparkSession, funders: DataFrame, root: str) -> DataFrame:
    """Normalize funder rows, keep distinct links, store them by year."""
    result = cleaning.ingest_funders(funders)
    write_quarantine(result.quarantine, f"{root}/quarantine/funders")
    write_table(result.kept, f"{root}/funders")
    return read_table(spark, f"{root}/funders", FUNDER_COLUMNS)


def write_repository(tables: Mapping[str, DataFrame], root: str, years: Sequence[int]) -> None:
    """Replace the rows of exactly `years` in each table `root/<name>`; a year without rows becomes empty."""
    for name, df in tables.items():
        replace_years(df, f"{root}/{name}", years)


def build_repository(
    spark: SparkSession,
    programs: DataFrame,
    productions: DataFrame,
    authors: DataFrame,
    funders: DataFrame,
    root: str,
) -> DataFrame:
    """Ingest the four extracts and store programs, funders, productions, authorships and outputs by year.

    `outputs` is each kept production with its program-year's attributes and
    funding flags; it is returned as stored. Rerunning for some years leaves
    the other years untouched.
    """
    stored_programs = store_programs(spark, programs, root)
    stored_productions = store_productions(spark, productions, root)
    store_authorships(spark, authors, stored_productions, root)
    stored_funders = store_funders(spark, funders, root)
    outputs = consolidate.build_outputs(stored_productions, stored_programs, stored_funders)
    write_table(outputs, f"{root}/outputs")
    return read_table(spark, f"{root}/outputs", OUTPUT_COLUMNS)


def store_author_genders(spark: SparkSession, authors: DataFrame, name_genders: DataFrame, root: str) -> DataFrame:
    """Give author rows the gender of their first name and store them by year as `author_genders`."""
    write_table(gender.assign_author_gender(authors, name_genders), f"{root}/author_genders")
    return read_table(spark, f"{root}/author_genders")


REPOSITORY_TABLES = ("programs", "funders", "productions", "authorships", "author_genders", "gendered_authorships", "outputs")


def query_repository(spark: SparkSession, root: str, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ad hoc SQL over the stored tables, each written as its name in braces (`FROM {outputs}`).

    Parameters are bound by name (`:name` markers), never spliced into the
    text. Filters on year reach the partition folders. The session's own
    views stay as they are.
    """
    tables = {name: try_read_table(spark, f"{root}/{name}") for name in REPOSITORY_TABLES}
    if tables["productions"] is not None:
        tables["productions"] = current_productions(spark, f"{root}/productions")
    named = {name: df for name, df in tables.items() if df is not None and f"{{{name}}}" in sql}
    return spark.sql(sql, args=dict(args or {}), **named)


def reload_year(spark: SparkSession, table_path: str, extract: DataFrame, year: int) -> DataFrame:
    """Replace the stored productions of one year with the valid rows of a fresh extract, and return the current ones.

    Only the folder of that year is rewritten. An extract without valid rows leaves the year empty, and reloading
    the same extract twice gives the same table. Merges and reloads can follow each other in any order.
    """
    checkpoint_root(spark)
    fresh = cleaning.latest_valid_productions(extract.where(F.col("year") == year)).kept
    time = F.coalesce("outranks", "extracted_at")
    held = _winning_versions(spark, table_path).where(F.col("year") == year).select("production_id", time.alias("held"))
    joined = fresh.join(held, "production_id", "full")
    gone = F.col("extracted_at").isNull()
    rows = joined.withColumn("outranks", F.when(gone | (F.col("held") > F.col("extracted_at")), F.col("held"))).withColumn("removed", F.when(gone, True))
    write_year(rows.withColumn("year", F.lit(year)).drop("held").checkpoint(), table_path, year)
    return current_productions(spark, table_path)


def merge_production_revisions(spark: SparkSession, table_path: str, batch: DataFrame, quarantine_path: str, batch_name: str) -> DataFrame:
    """Add newly extracted production rows, so that each production has its latest valid version.

    Invalid rows are quarantined under `batch_name` and change nothing. The
    result equals ingesting all extracts at once, and merging the same batch
    again changes nothing.
    """
    result = cleaning.latest_valid_productions(batch)
    write_quarantine(result.quarantine, quarantine_path, batch_name)
    append_versions(result.kept, table_path)
    return current_productions(spark, table_path)


def merge_grade_history(spark: SparkSession, table_path: str, programs: DataFrame) -> DataFrame:
    """Merge the yearly snapshots in `programs` into the grade history stored at `table_path`.

    The first merge starts the history. The history is small beside the
    extracts (a few rows per program), so it is written anew as a whole, from
    a checkpoint that no longer reads the files it replaces.
    """
    snapshots = cleaning.deduplicate_programs(programs)
    stored = try_read_table(spark, table_path)
    if stored is None:
        merged = history.program_grade_history(snapshots)
    else:
        checkpoint_root(spark)
        merged = history.merge_grade_history(stored, snapshots).checkpoint()
    merged.write.mode("overwrite").parquet(table_path)
    return read_table(spark, table_path, history.HISTORY_COLUMNS)


def repository_tables(spark: SparkSession, root: str, name_labels: DataFrame):
    """The stored tables as source tables of a study (ingestion is idempotent, so deriving again is safe)."""
    from participa.sources.tables import SourceTables

    authorships = read_table(spark, f"{root}/authorships")
    authors = authorships.select(
        "production_id",
        "person_id",
        "year",
        "program_id",
        "author_order",
        F.when(F.col("person_id").isNull(), F.substring("person_key", 3, 1 << 30)).otherwise(F.col("author_name")).alias("author_name"),
        "link_type",
        "degree_level",
        "author_area",
        F.lit(None).cast("timestamp").alias("extracted_at"),
    )
    return SourceTables(
        programs=read_table(spark, f"{root}/programs", PROGRAM_COLUMNS),
        productions=current_productions(spark, f"{root}/productions"),
        authors=authors,
        funders=read_table(spark, f"{root}/funders", FUNDER_COLUMNS),
        name_labels=name_labels,
    )


DASHBOARD_INDICATORS = (
    "state_panel",
    "programs_by_state",
    "articles_by_state",
    "articles_by_state_year",
    "articles_by_year",
    "period_trend",
    "year_over_year",
    "regional_share",
    "region_group_share",
    "map_intensity",
    "state_inequality",
    "programs_vs_articles",
    "programs_articles_fit",
    "rank_states",
    "gender_participation_authorship",
    "gender_participation_person",
    "gender_participation_article",
    "female_share_by_state",
    "female_share_by_region",
    "female_share_by_year",
    "female_share_by_state_year",
    "female_share_extremes",
    "participation_profile",
    "unknown_gender_by_state",
    "output_by_grade",
    "output_by_program_size",
    "dashboard_cube",
)


def refresh_dashboard(spark: SparkSession, root: str, name_labels: DataFrame, out: str, model: PipelineModel | None = None) -> DataFrame:
    """Recompute every dashboard indicator from the repository at `root` and store each under `out/<name>`.

    Returns one row per indicator with the number of rows stored. All
    indicators share one study and its tables, which are derived once. Names
    are scored by `model`, or by one that is fitted for this run.
    """
    from participa.plans.study import Study

    study = Study(spark, repository_tables(spark, root, name_labels), model=model)
    return only_result(lambda: _store_indicators(study, out), "indicators")


def _store_indicators(s: Study, out: str) -> DataFrame:
    """Store each dashboard indicator of a study and count its rows."""
    from participa.operators import indicators

    spark = s.spark
    s.write_shared()
    years = s.scope.years
    by_state_year = indicators.articles_by_state_year(s.articles, s.articles_per_state, years)
    pva = indicators.programs_vs_articles(s.states, s.articles_per_state)
    frames = {
        "state_panel": indicators.state_panel(s.states, s.articles_per_state, s.shares_per_state),
        "programs_by_state": s.states,
        "articles_by_state": s.articles_per_state,
        "articles_by_state_year": by_state_year,
        "articles_by_year": indicators.articles_by_year(s.articles, years),
        "period_trend": indicators.period_trend(by_state_year),
        "year_over_year": indicators.year_over_year(indicators.articles_by_year(s.articles, years), by_state_year),
        "regional_share": indicators.regional_share(s.articles_per_state),
        "region_group_share": indicators.region_group_share(s.articles),
        "map_intensity": indicators.map_intensity(s.articles_per_state),
        "state_inequality": indicators.state_inequality(s.articles_per_state),
        "programs_vs_articles": pva,
        "programs_articles_fit": indicators.programs_articles_fit(pva),
        "rank_states": indicators.rank_states(pva),
        "gender_participation_authorship": indicators.gender_participation(s.authorships, "authorship"),
        "gender_participation_person": indicators.gender_participation(s.authorships, "person"),
        "gender_participation_article": indicators.gender_participation(s.authorships, "article"),
        "female_share_by_state": s.shares_per_state,
        "female_share_by_region": indicators.female_share_by_region(s.authorships, s.articles_per_state),
        "female_share_by_year": indicators.female_share_by_year(s.authorships, years),
        "female_share_by_state_year": indicators.female_share_by_state_year(s.authorships, s.articles_per_state, years),
        "female_share_extremes": indicators.female_share_extremes(s.shares_per_state),
        "participation_profile": indicators.participation_profile(s.authorships),
        "unknown_gender_by_state": indicators.unknown_gender_by_state(s.authorships, s.articles_per_state),
        "output_by_grade": indicators.output_by_grade(s.programs, s.articles, s.scope),
        "output_by_program_size": indicators.output_by_program_size(indicators.program_sizes(s.programs, s.latest, s.authors, s.scope), s.articles),
        "dashboard_cube": indicators.dashboard_cube(s.articles, s.authorships),
    }
    for name in DASHBOARD_INDICATORS:
        frames[name].write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("indicator"), F.count(F.lit(1)).alias("n_rows")) for name in DASHBOARD_INDICATORS]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.groupBy("indicator").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
