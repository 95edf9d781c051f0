"""Each job with reference SQL gives the same rows as that SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from participa.plans import jobs, reference_sql
from tests.compare import assert_same
from tests.conftest import duck

QUERIES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), reference_sql.all_queries()[name])


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), reference_sql.all_queries()[name])
