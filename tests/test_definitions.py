"""Check that every query with an exact result matches its reference SQL run in DuckDB."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.registry import load_reference_sql, named_queries
from tests.support import (
    TIGHT_LIMITS,
    assert_same_rows,
    configured,
    run_cases_concurrently,
    run_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if load_reference_sql(query)
}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_shop):
    return run_cases_concurrently(
        request, lambda name: QUERIES_WITH_SQL[name](spark, small_shop).toArrow()
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_shop):
    with configured(spark, TIGHT_LIMITS):
        return run_cases_concurrently(
            request, lambda name: QUERIES_WITH_SQL[name](spark, awkward_shop).toArrow()
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_shop):
    return run_cases_concurrently(
        request, lambda name: QUERIES_WITH_SQL[name](spark, empty_shop).toArrow()
    )


@pytest.fixture(scope="module")
def empty_shop(awkward_shop, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_shop).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(sample_results, small_shop, name):
    expected = run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), small_shop)
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_dirty_data_with_split_groups(
    awkward_results, awkward_shop, name
):
    expected = run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), awkward_shop)
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_empty_tables(empty_results, empty_shop, name):
    expected = run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), empty_shop)
    assert_same_rows(empty_results[name].result(), expected)
