"""Publish validated tables: write valid rows to the table and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import union_all
from larder.operators.gates import SAMPLE_ROWS
from larder.operators.rules import Rule, TableSpec, invalid_rows, valid_rows
from larder.parallel import run_concurrently
from larder.sources.layers import Layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedTable:
    """A table and its quarantined rows, both read back from storage."""

    spec: TableSpec
    rows: DataFrame
    quarantined: DataFrame

    def log_preview(self) -> None:
        """Log row counts and five sample rows. No Spark jobs run unless INFO logging is enabled."""
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows written, %d quarantined", *row_counts([self]).first())
            for row in self.rows.take(SAMPLE_ROWS):
                log.info("  %s", row.asDict())


def publish(
    rows: DataFrame, spec: TableSpec, layer: Layer, rules: Sequence[Rule] | None = None
) -> PublishedTable:
    """Overwrite a table with the rows that pass its rules, and its quarantine with the rest."""
    rules = rules or spec.rules
    return write_with_quarantine(
        valid_rows(rows, rules), invalid_rows(rows, rules), spec, layer
    )


def publish_checked(rows: DataFrame, spec: TableSpec, layer: Layer) -> PublishedTable:
    """Publish rows that have already passed validation, clearing the quarantine without a scan."""
    return write_with_quarantine(
        rows, invalid_rows(rows, spec.rules).limit(0), spec, layer
    )


def write_with_quarantine(
    valid_df: DataFrame, invalid_df: DataFrame, spec: TableSpec, layer: Layer
) -> PublishedTable:
    """Overwrite a table and its quarantine. Only the quarantine keeps columns not in the spec."""
    valid_df = valid_df.select(*spec.columns)
    written, quarantined = run_concurrently(
        layer.spark,
        lambda: layer.write(
            spec.name, valid_df.orderBy(*spec.sort_by) if spec.sort_by else valid_df
        ),
        lambda: layer.quarantine.write(spec.name, invalid_df),
    )
    return PublishedTable(spec, written, quarantined)


def row_counts(tables: Iterable[PublishedTable]) -> DataFrame:
    """Return ``rows_written`` and ``rows_quarantined`` per table, without reading any columns."""

    def flag_rows(table: PublishedTable) -> DataFrame:
        # A placeholder row with a null flag keeps empty tables in the report.
        placeholder = table.rows.sparkSession.range(1, numPartitions=1)
        dfs_by_flag = {
            "true": table.rows,
            "false": table.quarantined,
            "null": placeholder,
        }
        flagged_df = union_all(
            df.selectExpr(f"{flag} AS is_valid") for flag, df in dfs_by_flag.items()
        )
        return flagged_df.withColumn("table_name", F.lit(table.spec.name))

    return (
        union_all(map(flag_rows, tables))
        .groupBy("table_name")
        .agg(
            F.count_if("is_valid").alias("rows_written"),
            F.count_if(~F.col("is_valid")).alias("rows_quarantined"),
        )
    )


def run_timestamp(run_at: datetime | None = None) -> Column:
    """Return a timestamp literal for the whole run, so retried tasks write the same value."""
    return F.lit(run_at or datetime.now(timezone.utc))


class _HasSpec(Protocol):
    spec: TableSpec


Table = TypeVar("Table", bound=_HasSpec)


def select_tables(tables: Sequence[Table], names: Iterable[str] | None) -> list[Table]:
    """Return the named tables in their original order, or all tables if ``names`` is None."""
    available = [table.spec.name for table in tables]
    requested = set(available if names is None else names)
    if unknown := requested.difference(available):
        raise ValueError(f"Unknown tables {sorted(unknown)}; choose from {available}.")
    return [table for table in tables if table.spec.name in requested]
