"""Tests that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pricewright.plans import (
    cleaning_sql,
    evaluation_sql,
    exports_sql,
    features_sql,
    selection_sql,
    streams_sql,
    training_sql,
)
from pricewright.plans.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import as_if_huge

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        cleaning_sql,
        evaluation_sql,
        exports_sql,
        features_sql,
        selection_sql,
        streams_sql,
        training_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since a single query on such small tables underutilises Spark."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with as_if_huge(spark):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_tables(name, sample_results, sample_dir):
    assert_same_rows(
        sample_results[name].result(), run_sql(REFERENCE_SQL[name], sample_dir)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases_with_large_table_settings(
    name, awkward_results, awkward_dir
):
    assert_same_rows(
        awkward_results[name].result(), run_sql(REFERENCE_SQL[name], awkward_dir)
    )
