"""Continuous ingestion and continuously updated indicators with Structured Streaming.

Extract files arriving in a folder are read with `readStream` and handled
per micro-batch in `foreachBatch`:

* ingestion streams append the batch to the stored versions, and readers
  take the winner of each key, so arrival order never matters: a late row or
  an old revision arriving after a newer one loses on extracted_at. A batch
  costs what its own rows cost, however large the store;
* indicator streams keep a small table of counts. For each batch they
  compare, per key, the stored winner before the batch with the winner
  after it, turn both into counts (+1 new, -1 old) and add the difference
  to the previous counts. A production that stops being an article thus
  leaves its count.

Progress lives in the streaming checkpoint. A batch that is replayed after a
failure finds its counts already written (they are keyed by batch id) and
only appends equal rows again, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from participa import schemas
from participa.functions.text import first_name, normalize_text, person_key
from participa.operators import cleaning
from participa.plans import repository

def _run(query_builder, checkpoint: str) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


_PRODUCTION_REST = [c for c in schemas.PRODUCTIONS.names if c not in ("production_id", "extracted_at")]
_AUTHOR_REST = ["person_id", "year", "program_id", "author_name", "link_type", "degree_level", "author_area"]


def production_order(df: DataFrame) -> list[Column]:
    """Latest version first: greatest extracted_at, then the other columns ascending, NULLs last."""
    return [F.col("extracted_at").desc()] + cleaning.ascending_nulls_last([c for c in _PRODUCTION_REST if c in df.columns])


def author_order_key(df: DataFrame) -> list[Column]:
    """Winning author row first: least author_order, greatest extracted_at, then the other columns."""
    head = [F.col("author_order").asc_nulls_last(), F.col("extracted_at").desc_nulls_last()]
    return head + cleaning.ascending_nulls_last([c for c in _AUTHOR_REST if c in df.columns])


# --- ingestion streams -----------------------------------------------------


def stream_productions(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest production extract files as they arrive and return the current productions once caught up.

    Invalid rows are quarantined per batch (stored under their batch id);
    valid rows are stored as extracted, as further versions of their production.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("reason", cleaning.production_reason(batch))
        repository.write_quarantine(flagged.where(F.col("reason").isNotNull()), quarantine_path, str(batch_id))
        repository.append_versions(flagged.where(F.col("reason").isNull()).drop("reason"), table_path)

    stream = _source(spark, source_dir, schemas.PRODUCTIONS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), checkpoint)
    return repository.current_productions(spark, table_path)


def stream_authorships(
    spark: SparkSession,
    source_dir: str,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Store author rows as they arrive, across batches and restarts.

    No row is judged here, because its production may still arrive:
    `finish_authorships` decides at the end.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        repository.write_table(batch.withColumn("batch_id", F.lit(batch_id)), store_path, "batch_id")

    stream = _source(spark, source_dir, schemas.AUTHORS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), checkpoint)


def finish_authorships(spark: SparkSession, store_path: str, productions: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the authorships of a complete stream by year, each once; rows without identity or production go to quarantine."""
    result = cleaning.ingest_authors(repository.read_or_empty(spark, store_path, schemas.AUTHORS), productions)
    repository.write_quarantine(result.quarantine, quarantine_path)
    repository.write_table(result.kept, table_path)
    return repository.read_table(spark, table_path, result.kept.columns)


# --- indicator streams -----------------------------------------------------


def _counts_written(spark: SparkSession, counts_path: str, batch_id: int) -> bool:
    stored = repository.try_read_table(spark, counts_path)
    return stored is not None and stored.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _previous_counts(spark: SparkSession, counts_path: str, batch_id: int) -> DataFrame | None:
    stored = repository.try_read_table(spark, counts_path)
    if stored is None:
        return None
    earlier = stored.where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return None if last is None else earlier.where(F.col("batch_id") == last).drop("batch_id")


def update_counts(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store_path: str,
    counts_path: str,
    keys: Sequence[str],
    order: Callable[[DataFrame], list[Column]],
    classify: Callable[[DataFrame], DataFrame],
    groups: Sequence[str],
    measures: Sequence[str],
) -> None:
    """Apply one batch: counts of batch `batch_id` = previous counts + (counts of new winners - counts of old winners).

    `classify` maps rows of the store to group columns and 0/1 measures;
    rows that count nowhere are dropped by it. Counts are written before the
    store changes and are skipped on a replay, so the pair is idempotent.
    """
    groups, measures = list(groups), list(measures)
    if not _counts_written(spark, counts_path, batch_id):
        winners = cleaning.first_per_key(batch, keys, order(batch))
        stored = repository.try_read_table(spark, store_path)
        old = None
        if stored is not None:
            versions = stored.select(*batch.columns).join(winners.select(*keys), list(keys), "left_semi")
            old = cleaning.first_per_key(versions, keys, order(versions))
        combined = winners if old is None else old.unionByName(winners)
        new = cleaning.first_per_key(combined, keys, order(combined))
        parts = [classify(new).select(*groups, *measures)]
        if old is not None:
            parts.append(classify(old).select(*groups, *[(-F.col(m)).alias(m) for m in measures]))
        previous = _previous_counts(spark, counts_path, batch_id)
        if previous is not None:
            parts.append(previous.select(*groups, *measures))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        totals = union.groupBy(*groups).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        repository.write_table(totals.withColumn("batch_id", F.lit(batch_id)), counts_path, "batch_id")
    repository.write_table(batch.withColumn("batch_id", F.lit(batch_id)), store_path, "batch_id")


def latest_counts(spark: SparkSession, counts_path: str, group: str, measures: Sequence[str]) -> DataFrame:
    """The counts after the last applied batch; no rows before the first one."""
    columns = [T.StructField(group, T.StringType()), *(T.StructField(m, T.LongType()) for m in [*measures, "batch_id"])]
    stored = repository.read_or_empty(spark, counts_path, T.StructType(columns))
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def stream_articles_by_state(
    spark: SparkSession,
    source_dir: str,
    program_years: DataFrame,
    root: str,
    article_subtypes: Sequence[str] = ("ARTIGO EM PERIODICO",),
    years: tuple[int, int] = (2021, 2023),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """STEM article counts per state, kept current as production rows (and revisions) stream in.

    `program_years` are the deduplicated STEM program-years of the period
    (program_id, year, uf). Each production counts by its latest version.
    """
    store_path, counts_path, checkpoint = f"{root}/latest", f"{root}/counts", f"{root}/checkpoint"
    programs = program_years.select(F.col("program_id").alias("_pid"), F.col("year").alias("_pyear"), "uf")

    def classify(rows: DataFrame) -> DataFrame:
        articles = rows.where(F.col("year").between(*years) & normalize_text("subtype").isin(list(article_subtypes)))
        keyed = articles.select(normalize_text("program_id").alias("_key"), "year")
        joined = keyed.join(programs, (keyed._key == programs._pid) & (keyed.year == programs._pyear))
        return joined.select("uf", F.lit(1).cast("bigint").alias("n_articles"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_counts(batch.sparkSession, batch, batch_id, store_path, counts_path, ["production_id"], production_order, classify, ["uf"], ["n_articles"])

    stream = _source(spark, source_dir, schemas.PRODUCTIONS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), checkpoint)
    return latest_counts(spark, counts_path, "uf", ["n_articles"]).where(F.col("n_articles") > 0).select("uf", "n_articles")


def stream_female_share_by_region(
    spark: SparkSession,
    source_dir: str,
    articles: DataFrame,
    name_genders: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Female, male and unknown authorships per region, kept current as author rows stream in.

    `articles` are the STEM articles (production_id, region) and
    `name_genders` the gender of each first name that has one; every other
    name counts as unknown. Repeated author rows count once per production
    and person.
    """
    store_path, counts_path, checkpoint = f"{root}/authorships", f"{root}/counts", f"{root}/checkpoint"
    regions = articles.select("production_id", "region")
    genders = name_genders.select("first_name", F.col("gender").alias("_gender"))

    def classify(rows: DataFrame) -> DataFrame:
        placed = rows.select("production_id", first_name("author_name").alias("first_name")).join(regions, "production_id")
        gendered = placed.join(genders, "first_name", "left").withColumn("g", F.coalesce("_gender", F.lit("U")))
        return gendered.select(
            "region",
            *[F.when(F.col("g") == g, 1).otherwise(0).cast("bigint").alias(m) for g, m in (("F", "n_female"), ("M", "n_male"), ("U", "n_unknown"))],
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("person_key", person_key("person_id", "author_name")).where(F.col("person_key").isNotNull())
        update_counts(
            batch.sparkSession,
            keyed,
            batch_id,
            store_path,
            counts_path,
            ["production_id", "person_key"],
            author_order_key,
            classify,
            ["region"],
            ["n_female", "n_male", "n_unknown"],
        )

    stream = _source(spark, source_dir, schemas.AUTHORS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), checkpoint)
    counts = latest_counts(spark, counts_path, "region", ["n_female", "n_male", "n_unknown"]).where((F.col("n_female") + F.col("n_male") + F.col("n_unknown")) > 0)
    share = F.try_divide(F.col("n_female"), F.col("n_female") + F.col("n_male")).cast("double")
    return counts.select("region", "n_female", "n_male", "n_unknown", share.alias("female_share"))
