"""Helpers for comparing query results with each other and with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from larder.settings import MAX_BROADCAST_CELLS, MAX_GROUP_ROWS, MAX_TASK_CELLS

# Limits low enough for small inputs to exercise the code paths for hot keys and large tables.
TIGHT_LIMITS = {
    MAX_GROUP_ROWS.key: 40,
    MAX_TASK_CELLS.key: 5_000,
    MAX_BROADCAST_CELLS.key: 60,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_sql(sql: str, data_dir: str | Path, **results: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir`` and any named Spark results."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path if path.is_file() else path / "*.parquet"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, df in results.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert_rows(actual, collect_tuples(expected))


def assert_rows(actual: pa.Table, expected: list[tuple]) -> None:
    """Assert that the table's sorted rows equal ``expected`` within floating-point tolerance."""
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} != {len(expected)} rows"
    for actual_row, expected_row in zip(collect_tuples(actual), expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` for each selected test using the fixture; return futures by ``name`` param.

    Queries on small tables spend most of their time planning, so concurrent runs are much faster.
    """
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_case, name)
            for name in (item.callspec.params["name"] for item in items)
        }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def configured(spark: SparkSession, options: dict[str, object]) -> Iterator[None]:
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {_type_name(field.type)}" for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_nested(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None else (2,) if value != value else (1, _round_float(value))
        for value in row
    )


def _round_float(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
