"""The whole study in one run, from raw extracts to stored indicators, with an account of every extract row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from participa.operators.consolidate import Scope
from participa.plans import publication, repository
from participa.plans.study import Study

OUTCOMES = {
    "programs": ["bad_year", "replaced", "stored"],
    "productions": ["null_year", "bad_year", "replaced", "no_program", "out_of_study", "article"],
    "authors": ["no_identity", "orphan", "replaced", "out_of_study", "authorship"],
    "funders": ["bad_year", "replaced", "stored"],
}


def run_study(study: Study, out: str) -> DataFrame:
    """Build the repository at the fresh folder `out`, store authors' genders and all dashboard indicators, and account for all rows.

    Quarantined rows are stored with their reason, and all tables by year. Returns how many rows of each extract had
    each outcome; a row counts for the first one that applies, and a valid row that another one replaced as `replaced`.
    """
    spark, t = study.spark, study.tables
    repository.build_repository(spark, t.programs, t.productions, t.authors, t.funders, out)
    repository.store_author_genders(spark, study.authors, study.name_genders, out)
    repository.refresh_dashboard(spark, out, t.name_labels, f"{out}/indicators", study.gender_model())
    return account(spark, study, out)


def account(spark: SparkSession, study: Study, root: str) -> DataFrame:
    """Rows of each extract by outcome, from the extracts' sizes and the tables stored at `root`."""
    scope: Scope = study.scope
    articles = publication.study_articles(spark, root, scope.years, scope).select("production_id", F.lit("article").alias("kind"))
    outputs = repository.read_table(spark, f"{root}/outputs", ["production_id"]).withColumn("placed", F.lit(True))
    productions = repository.current_productions(spark, f"{root}/productions").select("production_id")
    productions = productions.join(outputs, "production_id", "left").join(articles, "production_id", "left")
    authorships = repository.read_table(spark, f"{root}/authorships", ["production_id"]).join(articles, "production_id", "left")
    stored = [
        _counted("programs", repository.read_table(spark, f"{root}/programs"), F.lit("stored")),
        _counted("funders", repository.read_table(spark, f"{root}/funders"), F.lit("stored")),
        _counted("productions", productions, F.when(F.col("placed").isNull(), "no_program").otherwise(F.coalesce("kind", F.lit("out_of_study")))),
        _counted("authors", authorships, F.when(F.col("kind").isNull(), "out_of_study").otherwise("authorship")),
    ]
    for name, outcomes in OUTCOMES.items():
        quarantined = repository.try_read_table(spark, f"{root}/quarantine/{name}")
        if quarantined is not None:
            reason = F.col("reason")
            stored.append(_counted(name, quarantined, F.when(reason.isin(outcomes), reason).otherwise(outcomes[0])))
    known = stored[0]
    for part in stored[1:]:
        known = known.unionAll(part)
    # What is neither stored nor quarantined was replaced.
    rest = known.select("table_name", F.lit("replaced").alias("outcome"), (-F.col("n_rows")).alias("n_rows"))
    every = known.unionAll(rest)
    for name in OUTCOMES:
        every = every.unionAll(_counted(name, getattr(study.tables, name), F.lit("replaced")))
    none = spark.createDataFrame([(name, outcome, 0) for name, outcomes in OUTCOMES.items() for outcome in outcomes], every.schema)
    return every.unionAll(none).groupBy("table_name", "outcome").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def _counted(name: str, rows: DataFrame, outcome: Column) -> DataFrame:
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "outcome", "n_rows")
