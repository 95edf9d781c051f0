"""Gender indicators over a few made-up programs, articles and authors whose names have fixed genders."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from participa import schemas
from participa.operators import gender, indicators, revisions
from participa.plans import repository
from participa.plans.study import Study
from participa.sources.tables import SourceTables

GENDERS = [("ANA", "F", "label"), ("BIA", "F", "model"), ("RUI", "M", "label"), ("NOA", "U", "label")]
# Program, year, state, region, grade.
PROGRAMS = [("P1", 2021, "PR", "Sul", "5"), ("P1", 2022, "PR", "Sul", "6"), ("P2", 2021, "PR", None, "3"), ("P3", 2022, "BA", "Nordeste", None), ("P4", 2023, "AC", "Norte", "4")]
# Article, year, program, then its authors with their type.
ARTICLES = [
    (1, 2021, "P1", [("Ana Lima", "Docente"), ("Rui Reis", "discente")]),
    (2, 2022, "P1", [("ANA LIMA", "DOCENTE"), ("Bia Sá", None), ("Noa Dias", "DISCENTE")]),
    (3, 2021, "P2", [("Rui Reis", "DOCENTE"), ("Kim", "DOCENTE")]),
    (4, 2022, "P3", [("Rui Dias", "DOCENTE"), ("J. Reis", "EXTERNO")]),
    (5, 2022, "P3", []),
    (6, 2024, "P1", [("Ana Lima", "DOCENTE")]),
]


@pytest.fixture(scope="module")
def study(spark) -> Study:
    at = dt.datetime(2025, 1, 1)
    area, kind = "Engenharias", "Artigo em Periódico"
    made = {
        "programs": [{"program_id": p, "year": y, "uf": uf, "region": r, "capes_grade": g, "broad_area": area, "modality": "ACADÊMICO"} for p, y, uf, r, g in PROGRAMS],
        "productions": [{"production_id": i, "year": y, "program_id": p, "subtype": kind, "extracted_at": at} for i, y, p, _ in ARTICLES],
        "authors": [
            {"production_id": i, "author_order": o, "author_name": n, "link_type": t, "extracted_at": at} for i, _, _, team in ARTICLES for o, (n, t) in enumerate(team)
        ],
        "funders": [],
        "name_labels": [],
    }
    found = Study(spark, SourceTables(**{name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in made.items()}))
    found.name_genders = spark.createDataFrame(GENDERS, "first_name string, gender string, gender_source string")
    return found


def rows(df) -> set[tuple]:
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_state_panel(study):
    panel = indicators.state_panel(study.states, study.articles_per_state, study.shares_per_state)
    assert rows(panel) == {("PR", "SUL", 2, 3, 3, 2, 2, 0.6), ("BA", "NORDESTE", 1, 2, 0, 1, 1, 0.0), ("AC", "NORTE", 1, 0, 0, 0, 0, None)}


def test_participation_by_unit(study):
    assert rows(indicators.gender_participation(study.authorships, "authorship")) == {(3, 3, 3, 0.5, 0.0)}
    # Ana and Bia; Rui Reis and Rui Dias; Noa, Kim and J. Reis.
    assert rows(indicators.gender_participation(study.authorships, "person")) == {(2, 2, 3, 0.5, 0.0)}
    assert rows(indicators.gender_participation(study.authorships, "article")) == {(2, 3, 3, 0.4, 0.2)}


def test_shares_by_place_and_year(study):
    by_state = indicators.female_share_by_state(study.authorships, study.articles_per_state)
    assert rows(by_state) == {("PR", "SUL", 3, 2, 2, 0.6, -0.2), ("BA", "NORDESTE", 0, 1, 1, 0.0, 1.0), ("AC", "NORTE", 0, 0, 0, None, None)}
    # The program without a region counts in that of its state.
    by_region = indicators.female_share_by_region(study.authorships, study.articles_per_state)
    assert rows(by_region) == {("SUL", 3, 2, 2, 0.6, -0.2), ("NORDESTE", 0, 1, 1, 0.0, 1.0), ("NORTE", 0, 0, 0, None, None)}
    assert rows(indicators.female_share_by_year(study.authorships)) == {(2021, 1, 2, 1, 0.333333, 0.333333), (2022, 2, 1, 2, 0.666667, -0.333333), (2023, 0, 0, 0, None, None)}
    assert rows(indicators.female_share_trend(study.authorships, study.articles_per_state)) == {
        ("SUL", 2, 0.666667, "up"), ("NORDESTE", 1, None, None), ("NORTE", 0, None, None)
    }
    extremes = indicators.female_share_extremes(by_state, k=1)
    assert rows(extremes) == {("high", "PR", 0.6, 1), ("low", "BA", 0.0, 1)}


def test_funded_articles_sum_to_the_regions(study):
    got = indicators.funded_article_female_share(study.funding, study.articles, study.authorships, study.articles_per_state)
    assert rows(got) == {("SUL", False, 3, 3, 2, 2, 0.6), ("NORDESTE", False, 2, 0, 1, 1, 0.0)}


def test_profile(study):
    got = rows(indicators.participation_profile(study.authorships, ["link_type", "capes_grade"]))
    assert got == {
        ("link_type", "DOCENTE", 2, 2, 1, 0.5), ("link_type", "DISCENTE", 0, 1, 1, 0.0), ("link_type", "EXTERNO", 0, 0, 1, None), ("link_type", None, 1, 0, 0, 1.0),
        ("capes_grade", "5", 1, 1, 0, 0.5), ("capes_grade", "6", 2, 0, 1, 1.0), ("capes_grade", "3", 0, 1, 1, 0.0), ("capes_grade", None, 0, 1, 1, 0.0),
    }


def test_cube_counts_each_person_once(study):
    cube = {(r.level_place, r.place, None if r.all_years else r.year, "all" if r.all_genders else r.gender): (r.n_articles, r.n_persons, r.n_authorships)
            for r in indicators.dashboard_cube(study.articles, study.authorships).collect()}
    assert cube["all", None, None, "all"] == (5, 7, 9)
    assert cube["all", None, None, None] == (1, 0, 0)  # the article without authors
    assert cube["uf", "PR", None, "F"] == (2, 2, 3) and cube["uf", "PR", None, "M"] == (2, 1, 2)
    assert cube["region", "SUL", 2021, "all"] == (1, 2, 2) and cube["region", None, 2021, "all"] == (1, 2, 2)
    assert cube["all", None, 2022, "M"] == (1, 1, 1) and ("uf", "AC", None, "all") not in cube


def test_articles_with_a_gender(study):
    chosen = lambda *g: {r.production_id for r in indicators.articles_with_gender(study.articles, study.authorships, g).collect()}
    assert chosen("F") == {1, 2} and chosen("M") == {1, 3, 4} and chosen("U") == {2, 3, 4} and chosen() == set()


def test_gender_and_source_of_each_author(study):
    got = {(r.author_name, r.first_name, r.gender, r.gender_source) for r in study.gendered_authors.collect()}
    assert got == {
        ("Ana Lima", "ANA", "F", "label"), ("ANA LIMA", "ANA", "F", "label"), ("Bia Sá", "BIA", "F", "model"), ("Rui Reis", "RUI", "M", "label"),
        ("Rui Dias", "RUI", "M", "label"), ("Noa Dias", "NOA", "U", "label"), ("Kim", "KIM", "U", "none"), ("J. Reis", None, "U", "none"),
    }


def test_limits_of_predictions_and_their_evaluation(spark, monkeypatch):
    scores = {"A": 0.7, "B": 0.69, "C": 0.3, "D": 0.31, "E": 0.5}
    scored = spark.createDataFrame([(n, p, "F" if n in "ACE" else "M") for n, p in scores.items()], "first_name string, p_female double, label string")
    monkeypatch.setattr(gender, "score_names", lambda model, names: names.join(scored.drop("label"), "first_name"))
    assert {r.first_name: r.predicted for r in gender.predict_gender(scored, None).collect()} == {"A": "F", "B": "U", "C": "M", "D": "U", "E": "U"}
    # Women: A and E are found, C is not; B is taken for one.
    assert rows(gender.evaluate_predictions(scored)) == {("F", 2, 1, 1, 0.666667, 0.666667, 0.666667), ("M", 1, 1, 1, 0.5, 0.5, 0.5)}


def test_each_name_is_scored_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def score(name: str) -> float:
        scored.add(1)
        return 0.9

    monkeypatch.setattr(gender, "score_names", lambda model, names: names.select("first_name", F.udf(score, "double")("first_name").alias("p_female")))
    names = spark.createDataFrame([("ANA",), ("LIA",)] * 50, "first_name string")
    labels = spark.createDataFrame([("RUI", "M")], "first_name string, label string")
    found = gender.name_genders(labels, gender.predict_gender(names, None))
    assert rows(found) == {("ANA", "F", "model"), ("LIA", "F", "model"), ("RUI", "M", "label")} and scored.value == 2


def test_dashboard_reads_its_authors_once(spark, study, monkeypatch, tmp_path):
    monkeypatch.setattr(gender, "train_gender_model", lambda *_: None)
    monkeypatch.setattr(gender, "score_names", lambda model, names: names.selectExpr("*", "0.9D AS p_female"))
    read, n = spark.sparkContext.accumulator(0), study.tables.authors.count()

    def link(value: str | None) -> str | None:
        read.add(1)
        return value

    authors = study.tables.authors.withColumn("link_type", F.udf(link)("link_type"))
    monkeypatch.setattr(repository, "repository_tables", lambda *_: replace(study.tables, authors=authors))
    stored = {r.indicator: r.n_rows for r in repository.refresh_dashboard(spark, "", study.tables.name_labels, str(tmp_path)).collect()}
    assert stored.keys() == set(repository.DASHBOARD_INDICATORS) and read.value == n
    shares = spark.read.parquet(f"{tmp_path}/female_share_by_state").select("uf", "n_female", "n_male", "n_unknown")
    assert rows(shares) == {("PR", 7, 0, 0), ("BA", 1, 0, 1), ("AC", 0, 0, 0)}


def test_changes_since_publication(spark):
    """Made-up revisions: article 2 moves to another state, 3 becomes a book, 4 becomes an article and 5 is late."""
    month = lambda m: dt.datetime(2024, m, 1)
    article, book = "ARTIGO EM PERIODICO", "LIVRO"
    versions = [(1, "P1", article, 1), (2, "P1", article, 1), (2, "P2", article, 6), (3, "P1", article, 1), (3, "P1", book, 6), (4, "P2", book, 1), (4, "P2", article, 6), (5, "P1", article, 7)]
    made = {
        "programs": [{"program_id": p, "year": 2022, "uf": uf, "region": "SUL", "broad_area": "ENGENHARIAS"} for p, uf in (("P1", "PR"), ("P2", "SC"), ("P3", "RS"))],
        "productions": [{"production_id": i, "year": 2022, "program_id": p, "subtype": k, "extracted_at": month(m)} for i, p, k, m in versions],
        "authors": [{"production_id": i, "author_order": 1, "author_name": n, "extracted_at": month(m)} for i, n, m in [(1, "Ana", 1), (1, "Rui", 6), (2, "Ana", 1), (5, "Rui", 7)]],
        "funders": [],
        "name_labels": [],
    }
    now = Study(spark, SourceTables(**{name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in made.items()}))
    now.name_genders = spark.createDataFrame(GENDERS, "first_name string, gender string, gender_source string")

    def compare(time: str) -> set[tuple]:
        then = now.as_of(time)
        shares = indicators.female_share_by_state(then.authorships, now.articles_per_state)
        found = rows(revisions.changed_figures(now.articles_per_state, then.articles, now.articles, then.tables.productions, shares, now.shares_per_state))
        both = now.beside_earlier(time)
        shares = [indicators.female_share_by_state(s.authorships, now.articles_per_state) for s in both]
        assert rows(revisions.changed_figures(now.articles_per_state, both[1].articles, both[0].articles, then.tables.productions, shares[1], shares[0])) == found
        return found

    assert compare("2024-03-01") == {
        ("PR", "SUL", 3, 2, 1, 0, 2, 2, 3, 1.0, 0.333333), ("SC", "SUL", 0, 2, 0, 2, 0, 0, 1, None, 1.0), ("RS", "SUL", 0, 0, 0, 0, 0, 0, 0, None, None)
    }
    assert compare("2030-01-01") == {
        ("PR", "SUL", 2, 2, 0, 0, 0, 3, 3, 0.333333, 0.333333), ("SC", "SUL", 2, 2, 0, 0, 0, 1, 1, 1.0, 1.0), ("RS", "SUL", 0, 0, 0, 0, 0, 0, 0, None, None)
    }


def test_only_authors_of_articles_are_compared(study):
    ids = lambda df: sorted(r.production_id for r in df.select("production_id").collect())
    assert ids(study.authors) == [1, 1, 2, 2, 2, 3, 3, 4, 4, 6]
    assert ids(study.article_authors) == [1, 1, 2, 2, 2, 3, 3, 4, 4]
    now, then = study.beside_earlier("2024-01-01")
    assert ids(now.tables.authors) == [1, 1, 2, 2, 2, 3, 3, 4, 4] and ids(then.tables.authors) == []


def test_best_of_several_models_is_chosen_and_saved(spark, tmp_path):
    """Made-up names whose last letter tells the gender, and a candidate that is too shallow to learn it."""
    stems = [a + b + c for a in "BDFGL" for b in "AEIOU" for c in "LMNRST"]
    made = [(f"{s}{end}", g, "test" if i % 5 == 0 else "train") for i, s in enumerate(stems) for end, g in (("A", "F"), ("O", "M"))]
    names = spark.createDataFrame(made, "first_name string, label string, split string")
    candidates = {"blind": LogisticRegression(maxIter=0), "able": LogisticRegression(regParam=0.1), "twin": LogisticRegression(regParam=0.1)}
    report, model = gender.compare_gender_models(names, candidates, folds=3)
    assert rows(report) == {("able", 1.0, 1.0, True), ("blind", 0.5, 0.5, False), ("twin", 1.0, 1.0, False)}
    model.save(f"{tmp_path}/model")
    scores = {r.first_name: r.p_female for r in gender.score_names(PipelineModel.load(f"{tmp_path}/model"), names).collect()}
    assert all((p > 0.5) == name.endswith("A") for name, p in scores.items())


def test_genders_follow_changed_tables(spark, study, monkeypatch, tmp_path):
    monkeypatch.setattr(gender, "train_gender_model", lambda *_: None)
    monkeypatch.setattr(gender, "score_names", lambda model, names: names.selectExpr("*", "0.9D AS p_female"))
    for name in schemas.TABLES:
        getattr(study.tables, name).write.parquet(f"{tmp_path}/{name}.parquet")

    def names() -> set[str]:
        return {r.first_name for r in Study.open(spark, str(tmp_path)).name_genders.collect()}

    before = names()
    study.tables.authors.limit(1).selectExpr("* EXCEPT (author_name)", "'Eva Luz' AS author_name").write.mode("append").parquet(f"{tmp_path}/authors.parquet")
    assert names() == before | {"EVA"} != before


def test_names_of_replaced_author_rows_have_genders(spark, monkeypatch):
    # Made-up author whose given name was corrected in a later extract.
    rows = [{"production_id": 1, "person_id": 7, "author_order": 1, "author_name": n, "extracted_at": dt.datetime(y, 1, 1)} for n, y in [("Eva Sá", 2024), ("Bia Sá", 2025)]]
    made = {name: spark.createDataFrame(rows if name == "authors" else [], schema) for name, schema in schemas.TABLES.items()}
    scores = [F.lit(0.9).alias("p_female"), F.lit("F").alias("predicted")]
    monkeypatch.setattr(gender, "predict_gender", lambda names, model, threshold: names.select("first_name", *scores))
    study = Study(spark, SourceTables(**made), model=PipelineModel([]))
    assert {r.first_name for r in study.name_genders.collect()} == {"BIA", "EVA"}
    assert [r.gender for r in study.as_of("2024-06-01").gendered_authors.collect()] == ["F"]
