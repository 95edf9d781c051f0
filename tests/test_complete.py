"""The account of a study's extract rows, with made-up rows for every outcome."""

from __future__ import annotations

import datetime as dt

from participa import schemas
from participa.plans import complete, repository
from participa.plans.study import Study
from participa.sources.tables import SourceTables


def test_every_row_has_one_outcome(spark, tmp_path):
    at = lambda month: dt.datetime(2024, month, 1)
    article = "Artigo em periódico"
    program = {"program_id": "P1", "year": 2022, "uf": "PR", "broad_area": "Engenharias"}
    productions = [(1, 2022, "P1", article, 1), (1, 2022, "P1", article, 2), (2, 2022, "P1", "Livro", 1), (3, 2022, "P7", article, 1), (4, None, "P1", article, 1), (5, 1900, "P1", article, 1)]
    authors = [(1, "Ana"), (1, "ANA"), (2, "Ana"), (1, None), (9, "Rui"), (4, "Rui")]
    made = {
        "programs": [program, program, program | {"capes_grade": "5"}, program | {"year": 1}],
        "productions": [{"production_id": i, "year": y, "program_id": p, "subtype": k, "extracted_at": at(m)} for i, y, p, k, m in productions],
        "authors": [{"production_id": i, "author_name": n, "author_order": 1, "extracted_at": at(1)} for i, n in authors],
        "funders": [{"project_id": "J", "year": 2022, "program_id": "P1", "funder_name": n} for n in ("One", "ONE", "Two")],
        "name_labels": [],
    }
    study = Study(spark, SourceTables(**{name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in made.items()}))
    t = study.tables
    repository.build_repository(spark, t.programs, t.productions, t.authors, t.funders, str(tmp_path))
    assert {(r.table_name, r.outcome): r.n_rows for r in complete.account(spark, study, str(tmp_path)).collect()} == {
        ("programs", "bad_year"): 1, ("programs", "replaced"): 2, ("programs", "stored"): 1,
        ("productions", "null_year"): 1, ("productions", "bad_year"): 1, ("productions", "replaced"): 1,
        ("productions", "no_program"): 1, ("productions", "out_of_study"): 1, ("productions", "article"): 1,
        ("authors", "no_identity"): 1, ("authors", "orphan"): 2, ("authors", "replaced"): 1, ("authors", "out_of_study"): 1, ("authors", "authorship"): 1,
        ("funders", "bad_year"): 0, ("funders", "replaced"): 1, ("funders", "stored"): 2,
    }
