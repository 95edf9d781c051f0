"""Yearly changes by hand, with a state whose code is missing."""

from __future__ import annotations

from participa.operators.indicators import year_over_year


def test_state_without_code_is_not_the_national_series(spark):
    national = spark.createDataFrame([(2021, 110), (2022, 220)], "year int, n_articles long")
    states = spark.createDataFrame([("SP", 2021, 100), ("SP", 2022, 200), (None, 2021, 10), (None, 2022, 20)], "uf string, year int, n_articles long")
    rows = {(r.uf, r.year, r.n_articles, r.prev_articles, r.abs_change) for r in year_over_year(national, states).collect()}
    assert rows == {
        (None, 2021, 110, None, None),
        (None, 2022, 220, 110, 110),
        ("SP", 2021, 100, None, None),
        ("SP", 2022, 200, 100, 100),
        (None, 2021, 10, None, None),
        (None, 2022, 20, 10, 10),
    }
