"""Data quality gates: ordered checks that stop a job or a single delivery at the first failure.

Each check is a DataFrame of *findings*: one row per invalid record, with the table, rule and column
that failed and the record itself as JSON. A gate evaluates all its checks in a single Spark job.
``scope`` lists optional grouping columns; each group passes or fails independently.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.frames import top_per_group, union_all
from larder.operators.rules import (
    Rule,
    first_failed_column,
    first_failed_rule,
    is_valid,
)

SAMPLE_ROWS = 5

_CHECK_ORDER = ("check_no", "rule_no")


class DataQualityError(ValueError):
    """A rule violation, with the failed ``column``, if any, and up to five invalid ``samples``."""

    def __init__(
        self,
        table: str,
        rule: str,
        samples: Sequence[Mapping[str, object]],
        column: str | None = None,
    ):
        self.table = table
        self.rule = rule
        self.column = column
        self.samples = list(samples[:SAMPLE_ROWS])
        location = f" in the column {column}" if column else ""
        super().__init__(
            f"{table} breaks the rule '{rule}'{location}, for example: {self.samples}"
        )


def check_columns(
    rows: DataFrame, expected_schema: Mapping[str, str], table: str
) -> None:
    """Raise a ``DataQualityError`` unless column names, order and types match the schema."""
    if rows.dtypes != list(expected_schema.items()):
        mismatch = {"expected": list(expected_schema.items()), "found": rows.dtypes}
        raise DataQualityError(table, "columns", [mismatch])


def findings(
    invalid_df: DataFrame,
    table: str | Column,
    rule: str | Column,
    scope: Sequence[str] = (),
    rule_no: int | Column = 1,
    failed_column: Column | None = None,
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per invalid row, omitting the ``hidden`` columns from its sample."""
    sample = F.struct(
        *(name for name in invalid_df.columns if name not in (*scope, *hidden))
    )
    return invalid_df.select(
        *scope,
        F.lit(rule_no).alias("rule_no"),
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule_name"),
        F.lit(failed_column).cast("struct<place: int, name: string>").alias("blamed"),
        F.to_json(sample, {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
            "sample"
        ),
    )


def rule_findings(
    rows: DataFrame,
    table: str,
    rules: Sequence[Rule],
    scope: Sequence[str] = (),
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Evaluate all rules in one scan, reporting each invalid row under the first rule it fails."""
    rule_no = first_failed_rule(rules)
    invalid_df = rows.filter(~is_valid(rules))
    rule_name = F.element_at(F.lit([rule.name for rule in rules]), rule_no)
    return findings(
        invalid_df, table, rule_name, scope, rule_no, first_failed_column(rules), hidden
    )


def first_failures(checks: Sequence[DataFrame], scope: Sequence[str]) -> DataFrame:
    """Return the first failed rule per ``scope`` group, with a violation count and samples.

    Findings are first counted and limited within each input partition, so an entirely invalid table
    is neither scanned twice nor shuffled to a single task.
    """
    rule_keys = [*scope, *_CHECK_ORDER, "table_name", "rule_name"]
    partition_window = Window.partitionBy(*rule_keys, "part")
    partition_samples = (
        _union_checks(checks)
        .withColumn("part", F.spark_partition_id())
        .withColumn(
            "place", F.row_number().over(partition_window.orderBy("blamed", "sample"))
        )
        .withColumn("found", F.count("*").over(partition_window))
        .filter(F.col("place") <= SAMPLE_ROWS)
    )
    samples = F.sort_array(F.collect_list(F.struct("blamed", "sample")))["sample"]
    failures = partition_samples.repartition(*scope).groupBy(*rule_keys)
    failures = failures.agg(
        F.min("blamed")["name"].alias("column_name"),
        F.sum(F.when(F.col("place") == 1, F.col("found"))).alias("violations"),
        F.slice(samples, 1, SAMPLE_ROWS).alias("samples"),
    )
    return top_per_group(failures, scope, _CHECK_ORDER, 1).drop(
        "rank_no", *_CHECK_ORDER
    )


def enforce_checks(checks: Sequence[DataFrame]) -> None:
    """Raise a ``DataQualityError`` for the first violated rule of the first failing check."""
    violations = (
        _union_checks(checks)
        .orderBy(*_CHECK_ORDER, "blamed", "sample")
        .take(SAMPLE_ROWS)
    )
    if violations:
        first = violations[0]
        same_rule_rows = (
            row
            for row in violations
            if all(row[name] == first[name] for name in _CHECK_ORDER)
        )
        samples = [json.loads(row.sample) for row in same_rule_rows]
        column = first.blamed.name if first.blamed else None
        raise DataQualityError(first.table_name, first.rule_name, samples, column)


def _union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        check.withColumn("check_no", F.lit(n)) for n, check in enumerate(checks)
    )
