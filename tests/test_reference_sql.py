"""Every query with reference SQL matches DuckDB on the sample tables."""

from __future__ import annotations

import pytest

from tests.compare import duck_connection, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import sample
from tonearm.plans import jobs
from tonearm.plans.sql import available, query_sql

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return sample(request.param)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    expected_rel = duck_connection(folder).sql(query_sql(name))
    assert list(result.columns) == list(expected_rel.columns)
    got, want = rows_of_spark(result), rows_of_duck(expected_rel)
    assert same_rows(got, want), (name, got[:5], want[:5])
