"""Primary and foreign key checks that the silver tables must pass before any mart is built."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import explode_records
from larder.operators.gates import findings
from larder.operators.keys import KEY_ROW_COUNT, duplicate_keys
from larder.operators.rules import TableSpec
from larder.plans.baskets import count_lines_per_key
from larder.plans.silver import CATALOG, HISTORY_TABLES, LINES, ORDERS
from larder.schemas import LOADED_AT, get_key_prefix


@dataclass(frozen=True)
class KeyCheck:
    """A foreign key check against ``parent``, or a key uniqueness check if no parent is set."""

    name: str
    table: TableSpec
    parent: TableSpec | None = None


# Listed in report order.
KEY_CHECKS = (
    KeyCheck("duplicate_orders", ORDERS),
    KeyCheck("duplicate_products", CATALOG),
    KeyCheck("duplicate_lines", LINES),
    KeyCheck("orphan_orders", LINES, parent=ORDERS),
    KeyCheck("orphan_products", LINES, parent=CATALOG),
)


def build_relationship_report(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per check with the counts of rows checked and duplicate keys or orphans.

    Each table is read once, with no joins: an id's parent rows and referencing lines are counted
    in one aggregation, so hot keys are partially aggregated before the shuffle.
    """
    key_prefix = get_key_prefix(lines)

    def build_counts_sql(
        parent: TableSpec,
        parent_count: int,
        reference_count: str = "0",
        is_duplicate: str = "0",
    ) -> str:
        counts = f"{parent_count} AS own, bigint({reference_count}) AS referring, int({is_duplicate}) AS repeated"
        return (
            f"struct({parent is ORDERS} AS is_order, {parent.key[0]} AS id, {counts})"
        )

    def explode_structs(df: DataFrame, *structs: str) -> DataFrame:
        return df.selectExpr(*key_prefix, f"inline(array({', '.join(structs)}))")

    line_structs = build_counts_sql(
        ORDERS, 0, KEY_ROW_COUNT, f"{KEY_ROW_COUNT} > 1"
    ), build_counts_sql(CATALOG, 0, KEY_ROW_COUNT)
    counts_by_id = (
        explode_structs(
            count_lines_per_key(lines, [*key_prefix, *LINES.key]), *line_structs
        )
        .union(explode_structs(orders, build_counts_sql(ORDERS, 1)))
        .union(explode_structs(catalog, build_counts_sql(CATALOG, 1)))
        .groupBy(*key_prefix, "is_order", "id")
        .agg(*(F.sum(name).alias(name) for name in ("own", "referring", "repeated")))
    )
    agg_exprs, records = [], []
    for check_no, check in enumerate(KEY_CHECKS, 1):
        filter_clause = (
            f"FILTER (WHERE is_order = {CATALOG not in (check.table, check.parent)})"
        )
        count_column = "referring" if check.table is LINES else "own"
        duplicates_sql = "repeated" if check.table is LINES else "int(own > 1)"
        violations_sql = "IF(own = 0, referring, 0)" if check.parent else duplicates_sql
        agg_exprs += [
            F.expr(
                f"coalesce(sum({count_column}) {filter_clause}, 0) AS rows_{check_no}"
            ),
            F.expr(
                f"coalesce(sum({violations_sql}) {filter_clause}, 0) AS faults_{check_no}"
            ),
        ]
        records.append(
            {
                "check_no": check_no,
                "check_name": check.name,
                "rows_checked": F.col(f"rows_{check_no}"),
                "violations": F.col(f"faults_{check_no}"),
                "passed": F.col(f"faults_{check_no}") == 0,
            }
        )
    return (
        counts_by_id.groupBy(*key_prefix)
        .agg(*agg_exprs)
        .select(*key_prefix, explode_records(records))
    )


def find_key_violations(
    tables: Sequence[DataFrame], check_names: Collection[str]
) -> list[DataFrame]:
    """Return quality gate findings for the named checks: duplicate keys or full orphan lines."""
    tables_by_name = {spec.name: table for spec, table in zip(HISTORY_TABLES, tables)}
    key_prefix = get_key_prefix(tables[0])
    hidden_columns = (KEY_ROW_COUNT, LOADED_AT)

    def find_violations(check: KeyCheck) -> DataFrame:
        df = tables_by_name[check.table.name]
        if check.parent is None:
            return duplicate_keys(df, [*key_prefix, *check.table.key])
        orphans = df.join(
            tables_by_name[check.parent.name],
            [*key_prefix, *check.parent.key],
            "left_anti",
        )
        return orphans.select(*df.columns)

    return [
        findings(
            find_violations(check),
            check.table.name,
            check.name,
            key_prefix,
            hidden=hidden_columns,
        )
        for check in KEY_CHECKS
        if check.name in check_names
    ]
