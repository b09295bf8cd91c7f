"""Declarative row-level validation rules and table specifications.

A rule is a SQL condition that marks a row as invalid. A condition that evaluates to null is not a
violation, so a missing value is reported only once, by the rule that requires it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import explode_records

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that identifies invalid rows.

    If the name doesn't identify the column, ``blames`` pairs each column with its failure condition.
    """

    name: str
    broken_when: str
    blames: tuple[tuple[str, str], ...] = ()

    @property
    def is_broken(self) -> Column:
        return F.expr(f"({self.broken_when}) IS TRUE")


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema, key and validation rules, with the rules in evaluation order."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[Rule, ...]
    sort_by: tuple[str, ...] = ()


def required(columns: Iterable[str]) -> Rule:
    """Require all of the columns to be non-null."""
    null_checks = tuple((column, f"{column} IS NULL") for column in columns)
    return Rule(
        "required", " OR ".join(condition for _, condition in null_checks), null_checks
    )


def positive_id(column: str) -> Rule:
    """Require the identifier to be at least 1."""
    return Rule("positive_id", f"{column} < 1", ((column, f"{column} < 1"),))


def one_of(column: str, allowed_values: Iterable[str | int]) -> Rule:
    """Require the column to exactly match one of the allowed values."""
    return Rule(column, f"{column} NOT IN ({', '.join(map(repr, allowed_values))})")


def within(column: str, low: int, high: int | str, name: str | None = None) -> Rule:
    """Require the column to be between ``low`` and ``high``, inclusive. NaN fails the rule."""
    return Rule(name or column, f"{column} NOT BETWEEN {low} AND {high}")


def positive(column: str, name: str | None = None) -> Rule:
    """Require the column to be greater than zero."""
    return Rule(name or column, f"{column} <= 0")


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all rules. The result is never null."""
    return F.expr(" AND ".join(f"({rule.broken_when}) IS NOT TRUE" for rule in rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of all rules that a row fails, in evaluation order."""
    names = ", ".join(f"IF({rule.broken_when}, '{rule.name}', NULL)" for rule in rules)
    return F.expr(f"array_distinct(array_compact(array({names})))")


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the 1-based index of the first rule that a row fails, or null for a valid row."""
    cases = (
        f"WHEN {rule.broken_when} THEN {rule_no}"
        for rule_no, rule in enumerate(rules, 1)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def first_failed_column(rules: Sequence[Rule]) -> Column:
    """Return the first invalid column of a row's first failed rule, as (index in the rule, name)."""
    cases = []
    for rule in rules:
        for index, (column, condition) in enumerate(rule.blames):
            cases.append(f"WHEN {condition} THEN struct({index}, '{column}')")
        if not rule.blames:
            cases.append(f"WHEN {rule.broken_when} THEN NULL")
    return F.expr(f"CASE {' '.join(cases)} END")


def valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all rules."""
    return rows.filter(is_valid(rules))


def invalid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, each with the names of its failed rules."""
    return rows.filter(~is_valid(rules)).withColumn(FAILED_RULES, failed_rules(rules))


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count, in one pass, the rows that fail each rule and those for which it is the first failure."""
    numbered = list(enumerate(rules, 1))
    totals = rows.withColumn("first_rule", first_failed_rule(rules)).agg(
        *(F.count_if(rule.is_broken).alias(f"bad_{n}") for n, rule in numbered),
        *(
            F.count_if(F.col("first_rule") == n).alias(f"first_{n}")
            for n, _ in numbered
        ),
    )
    return totals.select(
        explode_records(
            {
                "rule_no": n,
                "rule_name": rule.name,
                "bad_rows": F.col(f"bad_{n}"),
                "first_failures": F.col(f"first_{n}"),
            }
            for n, rule in numbered
        )
    )
