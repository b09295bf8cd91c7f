"""Profiling of a load's raw string columns, and audits of the data that casting would lose."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import has_fraction, is_number, parse_number
from larder.functions.rows import explode_records
from larder.operators.frames import union_all
from larder.plans.bronze import find_malformed_lines
from larder.registry import query
from larder.schemas import (
    COLUMN_TYPES,
    INTEGER_TYPES,
    ORDERS_FILE,
    PRIOR_FILE,
    REQUIRED_FILES,
    TRAIN_FILE,
    FileLayout,
)
from larder.sources.dataset import Dataset
from larder.sources.landing import LandingFolder

CAST_OUTCOMES = (
    "null_values",
    "not_numeric",
    "overflowed",
    "truncated",
    "exact_values",
)


def non_numeric_values(text: DataFrame, layout: FileLayout) -> DataFrame:
    """Count the occurrences of each non-numeric value in each numeric column."""
    return (
        _cells(text, layout.numeric_columns)
        .filter(~is_number(F.col("value")))
        .groupBy("column_name", F.col("value").alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def cast_losses(text: DataFrame, layout: FileLayout) -> DataFrame:
    """Count the rows with each of ``CAST_OUTCOMES`` per integer column, in a single pass."""
    columns = [name for name in layout.columns if COLUMN_TYPES[name] in INTEGER_TYPES]
    outcomes = text.select(*(_cast_outcome(name).alias(name) for name in columns))
    totals = outcomes.agg(
        *(
            F.count_if(F.col(c) == o).alias(f"{c}_{o}")
            for c in columns
            for o in CAST_OUTCOMES
        )
    )
    return totals.select(
        explode_records(
            {"column_name": c} | {o: F.col(f"{c}_{o}") for o in CAST_OUTCOMES}
            for c in columns
        )
    )


def profile_columns(text: DataFrame, layout: FileLayout) -> DataFrame:
    """Compute the null count, exact distinct count, length range and mode of each source column."""
    # A zero-count null placeholder keeps every column in the profile even if the table is empty.
    null_value = F.lit(None).cast("string")
    placeholders = text.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {"column_name": name, "value": null_value, "rows": 0}
            for name in layout.columns
        )
    )
    unpivoted = _cells(text, layout.columns)
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    return (
        frequencies.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def report_per_table(
    dataset: Dataset,
    layouts: Iterable[FileLayout],
    build_report: Callable[[DataFrame, FileLayout], DataFrame],
) -> DataFrame:
    """Build a report for each raw table and union them, with the table name as the first column."""
    return union_all(
        build_report(dataset.text(layout), layout).select(
            F.lit(f"raw_{layout.table_name}").alias("table_name"), "*"
        )
        for layout in layouts
    )


def _cells(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    return text.unpivot([], list(columns), "column_name", "value")


def _cast_outcome(column_name: str) -> Column:
    text = F.col(column_name)
    return (
        F.when(text.isNull(), "null_values")
        .when(~is_number(text), "not_numeric")
        .when(parse_number(text, COLUMN_TYPES[column_name]).isNull(), "overflowed")
        .when(has_fraction(text), "truncated")
        .otherwise("exact_values")
    )


@query
def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV lines with too few or too many fields, so they can be fixed upstream."""
    landing = Dataset(spark, data_dir).landing
    malformed_lines = find_malformed_lines(landing.lines())
    if isinstance(landing, LandingFolder):
        return find_malformed_lines(landing.numbered_lines(malformed_lines))
    return malformed_lines


@query
def numeric_text_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every non-numeric value in the load's numeric columns, with its frequency."""
    return report_per_table(
        Dataset(spark, data_dir), REQUIRED_FILES, non_numeric_values
    )


@query
def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast truncations, overflows and parse errors per integer column of orders and lines."""
    layouts = (ORDERS_FILE, PRIOR_FILE, TRAIN_FILE)
    return report_per_table(Dataset(spark, data_dir), layouts, cast_losses)


@query
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column of the load: null count, distinct count, length range and mode."""
    return report_per_table(Dataset(spark, data_dir), REQUIRED_FILES, profile_columns)
