"""Tests that every job with an SQL definition returns the same result as that definition."""

import pytest

from staycurve.catalog import get_all_jobs
from staycurve.runtime import materialize
from staycurve.sql_definitions import list_definition_names
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_matches_sql_definition,
    run_selected,
    settings,
)

JOBS = get_all_jobs()
SQL_DEFINED_JOBS = [name for name in list_definition_names() if name in JOBS]


@pytest.fixture(scope="module")
def sample_results(request, spark, small_data):
    return run_selected(
        request, lambda name: materialize(JOBS[name](spark, small_data))
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    with settings(
        spark,
        FORCE_SHUFFLE_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"},
    ):
        return run_selected(
            request, lambda name: materialize(JOBS[name](spark, awkward_data))
        )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_sample_data(sample_results, small_data, name):
    assert_matches_sql_definition(sample_results[name].result(), name, small_data)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_edge_cases_with_forced_shuffle(
    awkward_results, awkward_data, name
):
    assert_matches_sql_definition(awkward_results[name].result(), name, awkward_data)
