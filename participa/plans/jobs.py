"""Named jobs: each takes a session and the folder of source tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one opens the
tables of `root`, builds its plan from the shared derivations of `Study`
and returns it unevaluated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from participa.operators import cleaning, consolidate, entities, factors, gender, indicators, participation, revisions
from participa.plans.study import Study
from participa.session import only_result, scratch_path, written
from participa.sources.extracts import read_authors, read_funders, read_productions, read_programs

# --- cleaning --------------------------------------------------------------


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw category spellings of the programs table with their normalized form and row count."""
    return cleaning.normalize_categories(Study.open(spark, root).tables.programs)


def deduplicate_programs(spark: SparkSession, root: str) -> DataFrame:
    """One normalized program row per program and year."""
    return Study.open(spark, root).programs.select("program_id", "year", "broad_area", "uf", "region", "capes_grade", "modality")


def latest_productions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every production, whatever its year."""
    return Study.open(spark, root).latest.select("production_id", "year", "program_id", "subtype", "title", "extracted_at")


def deduplicate_authors(spark: SparkSession, root: str) -> DataFrame:
    """One author row per production and person, orphans kept."""
    return Study.open(spark, root).authors.select("production_id", "person_key", "author_order", "author_name", "link_type", "extracted_at")


def invalid_production_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every production row failing validation, with its reason."""
    return cleaning.invalid_production_rows(Study.open(spark, root).tables.productions)


def invalid_issn_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest production rows with a malformed or wrongly checked ISSN."""
    return cleaning.invalid_issn_report(Study.open(spark, root).latest)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each child relation without a parent."""
    s = Study.open(spark, root)
    return consolidate.orphan_report(s.latest, s.programs, s.authors, s.tables.productions, s.funders)


# --- consolidation ---------------------------------------------------------


def stem_articles(spark: SparkSession, root: str) -> DataFrame:
    """STEM articles of the study period with their program's attributes."""
    return Study.open(spark, root).articles


def consolidate_authorships(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated author rows of STEM articles with the article's attributes."""
    s = Study.open(spark, root)
    return consolidate.consolidate_authorships(s.article_authors, s.articles).select(
        "production_id", "person_key", "year", "program_id", "uf", "region", "broad_area", "capes_grade", "link_type"
    )


def link_funding(spark: SparkSession, root: str) -> DataFrame:
    """Each STEM article with the distinct funders of its project in that year."""
    return Study.open(spark, root).funding


def cross_program_duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """STEM articles reported by several programs under different ids (same title and ISSN)."""
    from participa.operators import matching

    return matching.cross_program_duplicates(Study.open(spark, root).article_rows)


# --- gender ----------------------------------------------------------------


def author_first_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct author first names, their row counts and whether they are labeled."""
    return Study.open(spark, root).first_names


def label_names(spark: SparkSession, root: str) -> DataFrame:
    """One label per given name from the gender counts."""
    return Study.open(spark, root).labeled_names


def name_features(spark: SparkSession, root: str) -> DataFrame:
    """Endings, beginnings and length of every labeled or author first name."""
    s = Study.open(spark, root)
    names = s.labeled_names.select("first_name").unionByName(s.first_names.select("first_name"))
    return gender.name_features(names)


def split_names(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable train/test split of the labeled F and M names."""
    return Study.open(spark, root).name_split


def _scoring_study(spark: SparkSession, root: str, model_path: str | None) -> Study:
    """Study that scores names with the model saved at `model_path`, or trains one without it."""
    s = Study.open(spark, root)
    if model_path:
        s.source_id, s.model = None, PipelineModel.load(model_path)
    return s


def train_gender_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train the name model, save it (in a fresh folder by default) and report the saved model's held-out quality."""
    path = model_path or scratch_path(spark, "name-model")
    Study.open(spark, root).gender_model().write().overwrite().save(path)
    return gender.model_quality(_scoring_study(spark, root, path).scored_test_names)


def compare_gender_models(spark: SparkSession, root: str, model_path: str | None = None, folds: int = 5) -> DataFrame:
    """Compare classifiers of given names by cross-validation and save the best one (in a fresh folder by default)."""
    report, model = gender.compare_gender_models(Study.open(spark, root).name_split, folds=folds)
    model.write().overwrite().save(model_path or scratch_path(spark, "name-model"))
    return report


def predict_gender(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores of every distinct unlabeled author first name, by the saved model if one is given."""
    return _scoring_study(spark, root, model_path).predictions


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 on held-out names."""
    return gender.evaluate_predictions(Study.open(spark, root).scored_test_names)


def assign_author_gender(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Store every deduplicated author row with its gender by year in the repository at `out`, and return them."""
    from participa.plans import repository

    s = _scoring_study(spark, root, model_path)
    stored = repository.store_author_genders(spark, s.authors, s.name_genders, _repository_root(spark, out))
    return stored.select("production_id", "person_key", "first_name", "gender", "gender_source")


# --- counts by place and year ----------------------------------------------


def programs_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct STEM programs of the period per state."""
    return Study.open(spark, root).states


def articles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """STEM articles per state, zeros included."""
    return Study.open(spark, root).articles_per_state


def articles_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """STEM articles per state and year, gaps filled with zero."""
    s = Study.open(spark, root)
    return indicators.articles_by_state_year(s.articles, s.articles_per_state, s.scope.years)


def articles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """STEM articles per year of the period."""
    s = Study.open(spark, root)
    return indicators.articles_by_year(s.articles, s.scope.years)


def articles_in_years(spark: SparkSession, root: str, years=(2022,)) -> DataFrame:
    """The dashboard's year filter over STEM articles."""
    return consolidate.slice_by_year(Study.open(spark, root).articles, years).select("production_id", "year", "uf", "region")


def articles_with_gender(spark: SparkSession, root: str, genders=("F",)) -> DataFrame:
    """The dashboard's gender filter: STEM articles with an author of a chosen gender."""
    s = Study.open(spark, root)
    return indicators.articles_with_gender(s.articles, s.authorships, genders).select("production_id", "year", "uf", "region")


def period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of yearly STEM articles per state."""
    s = Study.open(spark, root)
    return indicators.period_trend(indicators.articles_by_state_year(s.articles, s.articles_per_state, s.scope.years))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Change of STEM articles from the previous year, nationally and per state."""
    s = Study.open(spark, root)
    return indicators.year_over_year(
        indicators.articles_by_year(s.articles, s.scope.years),
        indicators.articles_by_state_year(s.articles, s.articles_per_state, s.scope.years),
    )


def region_group_share(spark: SparkSession, root: str, regions=("CENTRO-OESTE", "NORTE")) -> DataFrame:
    """Combined article share of a set of regions."""
    return indicators.region_group_share(Study.open(spark, root).articles, regions)


def regional_share(spark: SparkSession, root: str) -> DataFrame:
    """Articles, share and rank of each region."""
    return indicators.regional_share(Study.open(spark, root).articles_per_state)


def map_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Map shading per state: articles relative to the largest state."""
    return indicators.map_intensity(Study.open(spark, root).articles_per_state)


def state_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Spread of article counts across states, with the Gini coefficient."""
    return indicators.state_inequality(Study.open(spark, root).articles_per_state)


def programs_vs_articles(spark: SparkSession, root: str) -> DataFrame:
    """Programs, articles and articles per program per state."""
    s = Study.open(spark, root)
    return indicators.programs_vs_articles(s.states, s.articles_per_state)


def programs_articles_fit(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and least-squares line of articles on programs across states."""
    s = Study.open(spark, root)
    return indicators.programs_articles_fit(indicators.programs_vs_articles(s.states, s.articles_per_state))


def rank_states(spark: SparkSession, root: str, measure: str = "n_articles", k: int = 10) -> DataFrame:
    """Top states by articles (or programs), ties kept."""
    s = Study.open(spark, root)
    return indicators.rank_states(indicators.programs_vs_articles(s.states, s.articles_per_state), measure, k)


# --- gender participation --------------------------------------------------


def gender_participation_authorship(spark: SparkSession, root: str) -> DataFrame:
    """Women, men and unknown among authorships of STEM articles."""
    return indicators.gender_participation(Study.open(spark, root).authorships, "authorship")


def gender_participation_person(spark: SparkSession, root: str) -> DataFrame:
    """Women, men and unknown among distinct persons authoring STEM articles."""
    return indicators.gender_participation(Study.open(spark, root).authorships, "person")


def gender_participation_article(spark: SparkSession, root: str) -> DataFrame:
    """Articles with at least one woman, one man and one author of unknown gender."""
    return indicators.gender_participation(Study.open(spark, root).authorships, "article")


def female_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Gender counts and female share per state."""
    return Study.open(spark, root).shares_per_state


def female_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Gender counts and female share per region."""
    s = Study.open(spark, root)
    return indicators.female_share_by_region(s.authorships, s.articles_per_state)


def female_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Gender counts and female share per year."""
    s = Study.open(spark, root)
    return indicators.female_share_by_year(s.authorships, s.scope.years)


def female_share_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Gender counts and female share per state and year."""
    s = Study.open(spark, root)
    return indicators.female_share_by_state_year(s.authorships, s.articles_per_state, s.scope.years)


def female_share_extremes(spark: SparkSession, root: str, k: int = 3, min_known: int = 1) -> DataFrame:
    """States with the highest and lowest female share, ties kept."""
    return indicators.female_share_extremes(Study.open(spark, root).shares_per_state, k, min_known)


def female_share_trend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Direction of change of the female share per region over the period."""
    s = Study.open(spark, root)
    return indicators.female_share_trend(s.authorships, s.articles_per_state, "region", s.scope.years)


def participation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Female share by link type, degree, author area, grade and modality."""
    return indicators.participation_profile(Study.open(spark, root).authorships)


def unknown_gender_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of authorships of unknown gender per state, by cause."""
    s = Study.open(spark, root)
    return indicators.unknown_gender_by_state(s.authorships, s.articles_per_state)


def funded_article_female_share(spark: SparkSession, root: str) -> DataFrame:
    """Female share on funded versus unfunded STEM articles per region."""
    s = Study.open(spark, root)
    return indicators.funded_article_female_share(s.funding, s.articles, s.authorships, s.articles_per_state)


def author_retention_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Women and men who begin to publish in a year, and how many still publish in each later one."""
    s = Study.open(spark, root)
    return participation.author_retention(s.authorships, s.scope.years)


def female_authorship_factors(spark: SparkSession, root: str) -> DataFrame:
    """Odds of an authorship being a woman's for each trait of authors and programs, all other traits being equal."""
    return factors.authorship_factors(Study.open(spark, root).authorships)


def female_share_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """The change of the female share over the period, split into changes within groups and shifts between them."""
    s = Study.open(spark, root)
    return participation.share_change_causes(s.authorships, s.scope.start, s.scope.end)


def female_share_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """Expected female share of each state with the margin that names leave."""
    s = Study.open(spark, root)
    return participation.female_share_uncertainty(s.authorships, s.articles_per_state, s.labeled_names, s.name_scores)


def compare_published_figures(spark: SparkSession, root: str, published: str = "2025-01-01 00:00:00") -> DataFrame:
    """Articles, authorships and female share of each state as published at a time, beside those of now."""
    s, then = Study.open(spark, root).beside_earlier(published)
    shares = indicators.female_share_by_state(then.authorships, s.articles_per_state)
    return revisions.changed_figures(s.articles_per_state, then.articles, s.articles, then.tables.productions, shares, s.shares_per_state)


def lead_authorship_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Women among first and last authors per knowledge area, beside the number their share of the teams suggests."""
    return participation.lead_authorship(Study.open(spark, root).authorships)


def state_panel(spark: SparkSession, root: str) -> DataFrame:
    """Flagship panel per state: programs, articles, F/M/U authorships and female share."""
    s = Study.open(spark, root)
    return indicators.state_panel(s.states, s.articles_per_state, s.shares_per_state)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles, persons and authorships for every dashboard filter combination."""
    s = Study.open(spark, root)
    return indicators.dashboard_cube(s.articles, s.authorships)


# --- programs, teams and funding -------------------------------------------


def output_by_program_size(spark: SparkSession, root: str, edges=(1, 3, 6)) -> DataFrame:
    """STEM articles by program size band, with cumulative share from the largest band."""
    s = Study.open(spark, root)
    sizes = indicators.program_sizes(s.programs, s.latest, s.authors, s.scope)
    return indicators.output_by_program_size(sizes, s.articles, edges)


def output_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """STEM programs and articles per evaluation grade."""
    s = Study.open(spark, root)
    return indicators.output_by_grade(s.programs, s.articles, s.scope)


def team_size_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Team size statistics of STEM articles per knowledge area."""
    return indicators.team_size_by_area(Study.open(spark, root).team_sizes, "knowledge_area")


def approx_team_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of team size per broad area."""
    return indicators.approx_team_size_quantiles(Study.open(spark, root).team_sizes, "broad_area")


def approx_distinct_persons_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons authoring STEM articles per state."""
    s = Study.open(spark, root)
    return indicators.approx_distinct_persons(consolidate.consolidate_authorships(s.article_authors, s.articles), "uf")


def funding_summary_by_funder(spark: SparkSession, root: str) -> DataFrame:
    """Projects, programs and institutions funded per funder in STEM programs of the period."""
    s = Study.open(spark, root)
    return indicators.funding_summary(indicators.funders_in_scope(s.funders, s.programs, s.scope), "funder_name")


def funding_summary_by_nature(spark: SparkSession, root: str) -> DataFrame:
    """Projects, programs and funders per nature of funding in STEM programs of the period."""
    s = Study.open(spark, root)
    return indicators.funding_summary(indicators.funders_in_scope(s.funders, s.programs, s.scope), "funding_nature")


# --- stored repository -----------------------------------------------------

ANALYST_SQL = """
SELECT region, year, count(*) AS n_articles, count_if(is_funded) AS n_funded,
       try_divide(count_if(is_funded), count(*)) AS funded_share
FROM {outputs}
WHERE year BETWEEN :start AND :end AND subtype = 'ARTIGO EM PERIODICO'
  AND broad_area IN ('ENGENHARIAS', 'CIENCIAS EXATAS E DA TERRA')
GROUP BY region, year
"""


def _repository_root(spark: SparkSession, out: str | None) -> str:
    return out.rstrip("/") if out else scratch_path(spark, "repository")


def ingest_programs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the program extract into `out` (a fresh folder by default) and return the stored table."""
    from participa.plans import repository

    return repository.store_programs(spark, Study.open(spark, root).tables.programs, _repository_root(spark, out))


def ingest_productions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest production extracts into `out` and return the stored table."""
    from participa.plans import repository

    return repository.store_productions(spark, Study.open(spark, root).tables.productions, _repository_root(spark, out))


def ingest_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest author extracts against the ingested productions and return the stored authorships."""
    from participa.plans import repository

    tables = Study.open(spark, root).tables
    target = _repository_root(spark, out)
    productions = repository.store_productions(spark, tables.productions, target)
    return repository.store_authorships(spark, tables.authors, productions, target)


def ingest_funders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest funder extracts into `out` and return the stored table."""
    from participa.plans import repository

    return repository.store_funders(spark, Study.open(spark, root).tables.funders, _repository_root(spark, out))


def import_csv_extracts(
    spark: SparkSession, root: str, out: str | None = None, renames: Mapping[str, Mapping[str, str]] | None = None, **options: str
) -> DataFrame:
    """Import the CSV files in `root/programs`, `productions`, `authors` and `funders` into typed tables at `out`.

    Each folder can hold any number of files, each with its own order of columns. `renames` gives the columns
    their names for headers that differ, per table, and `options` the separator (`sep`), `encoding` and so
    on. A file without a required column stops the import before anything is written. No row is checked,
    changed or dropped here. Returns the imported productions.
    """
    readers = {"programs": read_programs, "productions": read_productions, "authors": read_authors, "funders": read_funders}
    target = _repository_root(spark, out)
    tables = {name: read(spark, f"{root}/{name}", (renames or {}).get(name), "csv", **options) for name, read in readers.items()}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return spark.read.schema(tables["productions"].schema).parquet(f"{target}/productions.parquet")


def build_repository(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest all extracts of `root` into the repository at `out` and return its outputs table."""
    from participa.plans import repository

    t = Study.open(spark, root).tables
    return repository.build_repository(spark, t.programs, t.productions, t.authors, t.funders, _repository_root(spark, out))


def query_repository(spark: SparkSession, root: str, sql: str = ANALYST_SQL, args=None, out: str | None = None) -> DataFrame:
    """Build the repository from `root`, then run ad hoc SQL over it (by default funded STEM articles per region and year)."""
    from participa.plans import repository

    target = _repository_root(spark, out)
    build_repository(spark, root, target)
    return repository.query_repository(spark, target, sql, args if args is not None else {"start": 2021, "end": 2023})


# --- program history -------------------------------------------------------


def program_grade_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each program's grade and modality."""
    from participa.operators import history

    return history.program_grade_history(Study.open(spark, root).programs)


# --- co-authorship network -------------------------------------------------


def _coauthor_inputs(spark: SparkSession, root: str):
    from participa.operators import network

    s = Study.open(spark, root)
    # Pairs are made from several copies of these rows.
    authorships = written(consolidate.consolidate_authorships(s.article_authors, s.articles), "authorships")
    return s, authorships, network


def coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of persons sharing STEM articles, with how many and since when."""
    _, authorships, network = _coauthor_inputs(spark, root)
    return network.coauthor_edges(authorships)


def coauthor_degree(spark: SparkSession, root: str) -> DataFrame:
    """Distinct co-authors and articles per person."""
    _, authorships, network = _coauthor_inputs(spark, root)
    return network.coauthor_degree(authorships, network.coauthor_edges(authorships))


def coauthor_gender_mix(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship pairs by the genders of the two persons."""
    s, authorships, network = _coauthor_inputs(spark, root)
    return network.coauthor_gender_mix(network.coauthor_edges(authorships), indicators.person_genders(s.authorships))


def coauthor_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank centrality of each person in the co-authorship network."""
    _, authorships, network = _coauthor_inputs(spark, root)
    return network.pagerank(authorships.select("person_key"), network.coauthor_edges(authorships))


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of collaborating persons."""
    _, authorships, network = _coauthor_inputs(spark, root)
    return network.connected_components(authorships.select("person_key"), network.coauthor_edges(authorships))


def coauthor_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of persons who publish more among themselves than with others."""
    from participa.operators import communities

    _, authorships, network = _coauthor_inputs(spark, root)
    edges, programs = network.coauthor_edges(authorships), communities.main_programs(authorships)
    return only_result(lambda: communities.coauthor_communities(authorships, edges, programs), "communities")


def coauthor_closeness(spark: SparkSession, root: str) -> DataFrame:
    """How close each person is to all others in the co-authorship network."""
    from participa.operators import closeness

    _, authorships, _ = _coauthor_inputs(spark, root)
    return only_result(lambda: closeness.coauthor_closeness(authorships), "closeness")


def refresh_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the repository from `root`, then recompute and store every dashboard indicator from it."""
    from participa.plans import repository

    target = _repository_root(spark, out)
    build_repository(spark, root, target)
    labels = Study.open(spark, root).tables.name_labels
    return repository.refresh_dashboard(spark, target, labels, f"{target}/indicators")


def run_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole study from the extracts in `root` to stored indicators at `out`, and account for every extract row."""
    from participa.plans import complete

    return complete.run_study(Study.open(spark, root), _repository_root(spark, out))


# --- record matching -------------------------------------------------------


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of productions whose titles are near copies (word-bigram Jaccard >= threshold)."""
    from participa.operators import matching

    return matching.near_duplicate_titles(Study.open(spark, root).latest, threshold)


# --- entity resolution -----------------------------------------------------


def funder_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every reported funder spelling mapped to one canonical funder."""
    return entities.canonical_funders(Study.open(spark, root).tables.funders)


def author_disambiguation(spark: SparkSession, root: str) -> DataFrame:
    """Every author row without a person id resolved to a known or a new person."""
    return entities.disambiguate_authors(Study.open(spark, root).tables.authors)


def funding_summary_by_canonical_funder(spark: SparkSession, root: str) -> DataFrame:
    """Projects, programs and institutions funded per canonical funder in STEM programs of the period."""
    s = Study.open(spark, root)
    in_scope = indicators.funders_in_scope(s.funders, s.programs, s.scope)
    return entities.funding_by_canonical_funder(in_scope, entities.canonical_funders(s.tables.funders))
