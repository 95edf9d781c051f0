"""A study: the source tables and every frame derived from them, built lazily.

Each derived frame is a logical plan built once per study and shared by the
indicators that need it; nothing is computed until a caller runs an action.
The eager steps are fitting the name model and scoring the distinct first
names with it; both are kept per study (and per source folder within a
process) so that the indicators built on the same tables share one forest
and one table of name genders.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from participa.operators import cleaning, consolidate, gender, indicators
from participa.operators.consolidate import Scope
from participa.session import written
from participa.sources.tables import SourceTables


@dataclass(frozen=True)
class ModelParams:
    """Name model settings: label purity, forest shape and confidence threshold."""

    purity: float = 0.9
    test_percent: int = 20
    num_trees: int = 50
    max_depth: int = 10
    seed: int = 42
    threshold: float = 0.7


_MODELS: dict[tuple, PipelineModel] = {}
_NAME_SCORES: dict[tuple, DataFrame] = {}
_NAME_GENDERS: dict[tuple, DataFrame] = {}


@dataclass
class Study:
    spark: SparkSession
    tables: SourceTables
    scope: Scope = field(default_factory=Scope)
    model_params: ModelParams = field(default_factory=ModelParams)
    source_id: str | None = None
    model: PipelineModel | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, scope: Scope | None = None, model_params: ModelParams | None = None) -> "Study":
        """Study over the tables stored in folder `root`."""
        return cls(spark, SourceTables.from_folder(spark, root), scope or Scope(), model_params or ModelParams(), source_id=root.rstrip("/"))

    def as_of(self, time: str) -> "Study":
        """The same study over only those production and author rows that were extracted before `time` (UTC)."""
        early = F.col("extracted_at") < F.lit(time).cast("timestamp")
        tables = replace(self.tables, productions=self.tables.productions.where(early), authors=self.tables.authors.where(early))
        earlier = Study(self.spark, tables, self.scope, self.model_params)
        earlier.name_genders = self.name_genders
        return earlier

    def beside_earlier(self, time: str) -> tuple["Study", "Study"]:
        """This study and the one `as_of` a time, to be compared by their articles and authorships.

        Both read only the author rows of articles that either of them has, which are picked out once.
        """
        articles = written(self.articles, "articles"), written(self.as_of(time).articles, "articles")
        ids = articles[0].select("production_id").unionAll(articles[1].select("production_id"))
        authors = written(self.tables.authors.join(ids, "production_id", "left_semi"), "authors")
        now = Study(self.spark, replace(self.tables, authors=authors), self.scope, self.model_params)
        now.name_genders = self.name_genders
        then = now.as_of(time)
        now.articles, then.articles = articles
        return now, then

    def write_shared(self) -> None:
        """Write the frames that most indicators share, for runs that derive many of them."""
        for name in ("programs", "latest", "authors", "articles", "authorships", "states", "articles_per_state", "shares_per_state"):
            setattr(self, name, written(getattr(self, name), name))
            if name == "articles":
                self.article_authors = self.authors.join(self.articles.select("production_id"), "production_id", "left_semi")

    # --- cleaned tables ----------------------------------------------------

    @cached_property
    def programs(self) -> DataFrame:
        return cleaning.deduplicate_programs(self.tables.programs)

    @cached_property
    def latest(self) -> DataFrame:
        return cleaning.latest_productions(self.tables.productions)

    @cached_property
    def authors(self) -> DataFrame:
        return cleaning.deduplicate_authors(self.tables.authors)

    @cached_property
    def article_authors(self) -> DataFrame:
        """The rows of `authors` that belong to STEM articles; all others are left out before rows are compared."""
        rows = self.tables.authors.join(self.articles.select("production_id"), "production_id", "left_semi")
        return cleaning.deduplicate_authors(rows)

    @cached_property
    def funders(self) -> DataFrame:
        return cleaning.ingest_funders(self.tables.funders).kept

    # --- consolidated frames -----------------------------------------------

    @cached_property
    def article_rows(self) -> DataFrame:
        return consolidate.article_rows(self.latest, self.programs, self.scope)

    @cached_property
    def articles(self) -> DataFrame:
        return self.article_rows.select(*consolidate.ARTICLE_COLUMNS)

    @cached_property
    def states(self) -> DataFrame:
        return indicators.programs_by_state(self.programs, self.scope)

    @cached_property
    def articles_per_state(self) -> DataFrame:
        return indicators.articles_by_state(self.articles, self.states)

    @cached_property
    def funding(self) -> DataFrame:
        return consolidate.link_funding(self.article_rows, self.funders)

    # --- names and gender --------------------------------------------------

    def stored_version(self, *tables: str) -> int:
        """A number that changes whenever files of these tables in the source folder do; no content is read."""
        paths = [f"{self.source_id}/{table}.parquet" for table in tables]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]

    @cached_property
    def labeled_names(self) -> DataFrame:
        return gender.label_names(self.tables.name_labels, self.model_params.purity)

    @cached_property
    def first_names(self) -> DataFrame:
        return gender.author_first_names(self.authors, self.labeled_names)

    @cached_property
    def name_split(self) -> DataFrame:
        return gender.split_names(self.labeled_names, self.model_params.test_percent)

    def gender_model(self) -> PipelineModel:
        """The fitted name model: given, cached for this source folder, or trained now."""
        if self.model is not None:
            return self.model
        p = self.model_params
        key = (self.source_id, self.stored_version("name_labels"), p) if self.source_id else None
        if key is not None and key in _MODELS:
            self.model = _MODELS[key]
            return self.model
        train = self.name_split.where(F.col("split") == "train")
        self.model = gender.train_gender_model(train, p.num_trees, p.max_depth, p.seed)
        if key is not None:
            _MODELS[key] = self.model
        return self.model

    @cached_property
    def scored_test_names(self) -> DataFrame:
        test = self.name_split.where(F.col("split") == "test")
        return gender.score_names(self.gender_model(), test).join(test.select("first_name", "label"), "first_name")

    @cached_property
    def predictions(self) -> DataFrame:
        unlisted = self.first_names.where(~F.col("listed"))
        return gender.predict_gender(unlisted, self.gender_model(), self.model_params.threshold)

    @cached_property
    def _names_key(self) -> tuple | None:
        """What the genders of names depend on, for a study over a source folder."""
        if not self.source_id:
            return None
        return self.spark.sparkContext.applicationId, self.source_id, self.stored_version("authors", "name_labels"), self.model_params

    @cached_property
    def name_scores(self) -> DataFrame:
        """Scores of all unlisted first names, written once per session and state of the source folder.

        The names come from all author rows as extracted: those kept are among them, and
        finding the names then needs no deduplication of its own. The distinct spellings are
        written first, because Spark would otherwise take the first name of every row.
        """
        if self._names_key in _NAME_SCORES:
            return _NAME_SCORES[self._names_key]
        spellings = written(self.tables.authors.select("author_name").distinct(), "spellings")
        unlisted = gender.author_first_names(spellings, self.labeled_names).where(~F.col("listed"))
        scores = gender.predict_gender(unlisted, self.gender_model(), self.model_params.threshold)
        if self._names_key is not None:
            _NAME_SCORES[self._names_key] = scores
        return scores

    @cached_property
    def name_genders(self) -> DataFrame:
        """Gender per distinct first name, written once per session and state of the source folder.

        The table has one row per distinct first name, so it stays small as
        the author rows grow. Writing it cuts the lineage of name extraction
        and forest scoring, which every gender indicator would otherwise
        repeat, and its true size lets Spark send it to the author rows.
        """
        if self._names_key in _NAME_GENDERS:
            return _NAME_GENDERS[self._names_key]
        table = written(gender.name_genders(self.labeled_names, self.name_scores), "name-genders")
        if self._names_key is not None:
            _NAME_GENDERS[self._names_key] = table
        return table

    @cached_property
    def gendered_authors(self) -> DataFrame:
        """Every deduplicated author row with first_name, gender and gender_source."""
        return gender.assign_author_gender(self.authors, self.name_genders)

    @cached_property
    def authorships(self) -> DataFrame:
        """Author rows of STEM articles with the article's attributes and the author's gender."""
        attrs = self.articles.select(*consolidate.ARTICLE_COLUMNS)
        rows = gender.assign_author_gender(self.article_authors, self.name_genders).select(
            "production_id", "person_key", "author_order", "author_name", "link_type", "degree_level", "author_area", "first_name", "gender", "gender_source"
        )
        return rows.join(attrs, "production_id", "inner")

    @cached_property
    def shares_per_state(self) -> DataFrame:
        return indicators.female_share_by_state(self.authorships, self.articles_per_state)

    @cached_property
    def team_sizes(self) -> DataFrame:
        return indicators.team_sizes(self.articles, consolidate.consolidate_authorships(self.article_authors, self.articles))
