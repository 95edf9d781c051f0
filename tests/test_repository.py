"""The stored repository and the ingestion streams, against ingesting all rows at once."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from participa import schemas
from participa.operators import cleaning
from participa.plans import jobs, repository
from participa.sources.extracts import MissingColumnError, read_productions
from participa.streaming import ingest
from tests.compare import spark_rows


def productions(spark, rows):
    """Rows of (production_id, year, title, month of 2024 when extracted)."""
    made = [{"production_id": i, "year": y, "title": t, "extracted_at": dt.datetime(2024, m, 1)} for i, y, t, m in rows]
    return spark.createDataFrame(made, schemas.PRODUCTIONS)


def ingested(df):
    return spark_rows(cleaning.ingest_productions(df).kept)


OLD = [(1, 2021, "alone in its year", 1), (2, 2022, "b", 1), (3, 1900, "bad", 1)]
NEW = [(1, 2022, "moved", 2), (4, 2023, " new ", 2), (5, None, "bad", 2), (2, 2022, "older", 1)]


def test_merge_equals_ingesting_everything(spark, tmp_path):
    table, quarantine = f"{tmp_path}/productions", f"{tmp_path}/quarantine"
    for _ in range(2):
        for name, rows in (("old", OLD), ("new", NEW)):
            merged = repository.merge_production_revisions(spark, table, productions(spark, rows), quarantine, name)
    assert spark_rows(merged) == ingested(productions(spark, OLD + NEW))
    assert spark_rows(repository.compact_productions(spark, table, f"{tmp_path}/compact")) == spark_rows(merged)
    assert {(r.production_id, r.batch, r.reason) for r in spark.read.parquet(quarantine).collect()} == {(3, "old", "bad_year"), (5, "new", "null_year")}


def test_reload_replaces_one_year_even_by_nothing(spark, tmp_path):
    table = f"{tmp_path}/productions"
    merge(spark, tmp_path, OLD)
    fresh = productions(spark, [(7, 2022, "fresh", 3)])
    assert {(r.production_id, r.year) for r in repository.reload_year(spark, table, fresh, 2022).collect()} == {(1, 2021), (7, 2022)}
    assert {(r.production_id, r.year) for r in repository.reload_year(spark, table, fresh.where("false"), 2022).collect()} == {(1, 2021)}


def merge(spark, tmp_path, rows, name="batch"):
    return repository.merge_production_revisions(spark, f"{tmp_path}/productions", productions(spark, rows), f"{tmp_path}/bad", name)


def current(df):
    return {(r.production_id, r.year, r.title) for r in df.collect()}


def test_reload_after_a_move_brings_back_no_old_version(spark, tmp_path):
    merge(spark, tmp_path, [(1, 2021, "old", 1), (2, 2022, "b", 1)])
    merge(spark, tmp_path, [(1, 2022, "moved", 2)])
    table, fresh = f"{tmp_path}/productions", productions(spark, [(2, 2022, "b2", 3)])
    for _ in range(2):
        assert current(repository.reload_year(spark, table, fresh, 2022)) == {(2, 2022, "b2")}
    # What was removed stays so when its batch is merged again, and returns with a newer version.
    assert current(merge(spark, tmp_path, [(1, 2022, "moved", 2)])) == {(2, 2022, "b2")}
    assert current(repository.compact_productions(spark, table, f"{tmp_path}/compact")) == {(2, 2022, "b2")}
    assert current(merge(spark, tmp_path, [(1, 2021, "again", 4)])) == {(2, 2022, "b2"), (1, 2021, "again")}


def test_reload_after_merges_returns_one_version_each(spark, tmp_path):
    merge(spark, tmp_path, [(1, 2021, "a", 1), (2, 2022, "b", 1)])
    merge(spark, tmp_path, [(1, 2021, "a2", 2)])
    fresh = productions(spark, [(2, 2022, "older", 1), (3, 2022, "c", 3)])
    assert current(repository.reload_year(spark, f"{tmp_path}/productions", fresh, 2022)) == {(1, 2021, "a2"), (2, 2022, "older"), (3, 2022, "c")}


def test_reload_can_put_back_an_older_version(spark, tmp_path):
    merge(spark, tmp_path, [(1, 2021, "first", 1), (1, 2022, "third", 3)])
    merge(spark, tmp_path, [(1, 2021, "second", 2)])
    fresh = productions(spark, [(1, 2022, "first of the year", 1)])
    assert current(repository.reload_year(spark, f"{tmp_path}/productions", fresh, 2022)) == {(1, 2022, "first of the year")}


def test_merged_titles_keep_their_order_of_ties(spark, tmp_path):
    merge(spark, tmp_path, [(1, 2022, " B", 1)])
    assert current(merge(spark, tmp_path, [(1, 2022, "A", 1)])) == {(1, 2022, "B")}


def test_production_stream_with_restart_equals_batch(spark, tmp_path):
    # The padded title wins its tie by the order of the text as extracted.
    parts = [NEW, OLD + [(9, 2022, " B", 3)], [(9, 2022, "A", 3)]]
    for part in parts:
        productions(spark, part).write.mode("append").parquet(f"{tmp_path}/in")
        got = ingest.stream_productions(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/progress", f"{tmp_path}/bad", 1)
    assert spark_rows(got) == ingested(productions(spark, [r for part in parts for r in part]))
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_author_stream_holds_rows_until_the_end(spark, tmp_path):
    made = [{"production_id": p, "person_id": i, "author_order": o, "author_name": n} for p, i, o, n in [(1, 5, 2, "Ana"), (1, 5, 1, "Ana"), (8, 6, 1, "Rui"), (2, None, 1, None)]]
    for row in made:
        spark.createDataFrame([row], schemas.AUTHORS).write.mode("append").parquet(f"{tmp_path}/in")
        ingest.stream_authorships(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/progress")
    kept = cleaning.ingest_productions(productions(spark, OLD)).kept
    got = ingest.finish_authorships(spark, f"{tmp_path}/table", kept, f"{tmp_path}/final", f"{tmp_path}/bad")
    assert spark_rows(got) == spark_rows(cleaning.ingest_authors(spark.createDataFrame(made, schemas.AUTHORS), kept).kept)
    assert {(r.production_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == {(8, "orphan"), (2, "no_identity")}


def test_csv_folder_with_other_column_order_and_line_breaks(spark, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    (folder / "2021.csv").write_text('production_id;year;title;extracted_at\n1;2021;"first\nsecond; ""third"" ção";2022-01-01 00:00:00\n', "latin-1")
    (folder / "2022.csv").write_text("extracted_at;title;production_id;program_id;year\n2023-01-01 00:00:00;plain;2;P1;2022\n", "latin-1")
    rows = {(r.production_id, r.year, r.title, r.program_id) for r in read_productions(spark, str(folder), format="csv").collect()}
    assert rows == {(1, 2021, 'first\nsecond; "third" ção', None), (2, 2022, "plain", "P1")}


def test_import_of_csv_folders(spark, tmp_path):
    """Made-up extracts whose headers, order of columns and texts vary."""
    texts = [' "quoted"; with\nbreaks\r\nand spaces ', "a\u0301 \u00e1", "", None, '"', ";", "\\", "# no comment", '""', "long " * 20000]
    columns = ["production_id", "year", "title", "extracted_at"]
    for name, extra in (("programs", "program_id"), ("authors", "production_id"), ("funders", "project_id;program_id;funder_name")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "all.csv").write_text(f"{extra};year\n" + "1;" * (extra.count(";") + 1) + "2022\n", "utf-8")
    (tmp_path / "productions").mkdir()
    for i, text in enumerate(texts):
        row = {"production_id": str(i), "year": "2022", "title": text or "", "extracted_at": "2023-01-02 03:04:05.678901"}
        order = columns[i % 4 :] + columns[: i % 4]
        with (tmp_path / "productions" / f"part {i}%20.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, delimiter=";", lineterminator="\n").writerows([["Titulo" if c == "title" else c.upper() for c in order], [row[c] for c in order]])
    got = jobs.import_csv_extracts(spark, str(tmp_path), f"{tmp_path}/out", {"productions": {"titulo": "title"}}, encoding="UTF-8").collect()
    assert {r.production_id: r.title for r in got} == {i: text or None for i, text in enumerate(texts)}
    assert {(r.year, r.extracted_at.microsecond) for r in got} == {(2022, 678901)}
    assert spark.read.parquet(f"{tmp_path}/out/funders.parquet").first().funder_name == "1"

    (tmp_path / "authors" / "bad.csv").write_text("year\n2022\n", "utf-8")
    with pytest.raises(MissingColumnError, match="production_id"):
        jobs.import_csv_extracts(spark, str(tmp_path), f"{tmp_path}/none", encoding="UTF-8")
    assert not (tmp_path / "none").exists()


@pytest.mark.parametrize("cut", [2021, 2023, 2024])
def test_merged_grade_history_equals_full_history(spark, tmp_path, cut):
    grades = {"A": {2020: "3", 2021: "3", 2022: "4", 2023: "4", 2024: "4"}, "B": {2020: "5", 2022: "5", 2023: None, 2024: None}, "C": {2024: "3"}, "D": {2020: "6"}}
    rows = [{"program_id": p, "year": y, "capes_grade": g} for p, years in grades.items() for y, g in years.items()]
    programs = spark.createDataFrame(rows, schemas.PROGRAMS)
    for condition in (f"year < {cut}", f"year >= {cut}", f"year >= {cut}"):
        merged = repository.merge_grade_history(spark, f"{tmp_path}/grades", programs.where(condition))
    assert {(r.program_id, r.valid_from, r.valid_to, r.capes_grade, r.is_current) for r in merged.collect()} == {
        ("A", 2020, 2021, "3", False),
        ("A", 2022, 2024, "4", True),
        ("B", 2020, 2020, "5", False),
        ("B", 2022, 2022, "5", False),
        ("B", 2023, 2024, None, True),
        ("C", 2024, 2024, "3", True),
        ("D", 2020, 2020, "6", True),
    }


def test_saved_model_and_genders_answer_sql(spark, sf0001, tmp_path):
    quality = {r.metric: r.value for r in jobs.train_gender_model(spark, sf0001, f"{tmp_path}/model").collect()}
    assert quality["accuracy"] >= 0.85 and quality["auc"] >= 0.85
    fresh, saved = jobs.predict_gender(spark, sf0001), jobs.predict_gender(spark, sf0001, f"{tmp_path}/model")
    assert spark_rows(fresh) == spark_rows(saved)
    n = jobs.assign_author_gender(spark, sf0001, str(tmp_path), f"{tmp_path}/model").count()
    counts = repository.query_repository(spark, str(tmp_path), "SELECT gender, count(*) AS n FROM {author_genders} GROUP BY gender").collect()
    assert sum(r.n for r in counts) == n == jobs.deduplicate_authors(spark, sf0001).count()
    assert {r.gender for r in counts} == {"F", "M", "U"}
