"""Silver job: cast and validate the bronze tables, write them, and audit the output."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.publishing import (
    PublishedTable,
    select_tables,
    publish,
    publish_checked,
    row_counts,
    write_with_quarantine,
)
from larder.operators.frames import collect_distinct_values, union_all
from larder.operators.gates import check_columns, enforce_checks, rule_findings
from larder.operators.keys import KEY_ROW_COUNT, flag_orphans, count_rows_per_key
from larder.operators.rules import FAILED_RULES, TableSpec, invalid_rows, valid_rows
from larder.parallel import map_concurrently
from larder.plans.relationships import find_key_violations, build_relationship_report
from larder.plans.silver import (
    CATALOG,
    HISTORY_TABLES,
    LINE_SOURCES,
    LINES,
    ORDERS,
    SILVER_TABLES,
    SOURCE_TEXT,
    SilverTable,
    combine_sources,
    combined_lines,
    count_lines_per_source,
    clear_valid_source_text,
    typed_orders,
)
from larder.registry import query
from larder.schemas import (
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    SOURCE_SETS,
    TRAIN_FILE,
    FileLayout,
)
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

# This marker never matches a delivery fingerprint, so a refresh never reuses this job's tables.
_COMPLETION_MARKER = "silver-job"


def run_silver(bronze: Layer, silver: Layer, *, strict: bool = False) -> DataFrame:
    """Build all five tables, then read them back and count duplicate keys and orphan lines.

    In strict mode, row rule violations raise before any write, and key violations after the writes.

    If ``bronze`` is scoped to one delivery, only that delivery is overwritten. It is released to
    downstream jobs unless it has duplicate order or product ids, which would cause join fan-out.
    """
    silver = silver.for_delivery(bronze.delivery)
    delivery = bronze.delivery
    tables = build_silver(bronze, silver, strict=strict)
    tables[CATALOG.name].log_preview()
    if log.isEnabledFor(logging.INFO):
        counts = count_lines_per_source(tables[LINES.name].rows).take(len(SOURCE_SETS))
        log.info("%s: lines per source %s", LINES.name, dict(sorted(counts)))
    if strict:
        audit_silver(silver, strict=True)
    report = (
        row_counts(tables.values())
        .join(_count_key_violations(tables), "table_name", "left")
        .fillna(0)
    )
    if delivery is not None:
        report = materialize(report)
        parent_report = report.filter(
            F.col("table_name").isin(ORDERS.name, CATALOG.name)
        )
        if parent_report.filter("duplicate_keys > 0").isEmpty():
            silver.release({delivery: _COMPLETION_MARKER})
        else:
            log.warning(
                "Delivery %d is not released: order or product ids repeat", delivery
            )
    return report


def build_silver(
    bronze: Layer,
    silver: Layer,
    names: Collection[str] | None = None,
    *,
    strict: bool = False,
) -> dict[str, PublishedTable]:
    """Overwrite the named silver tables (all by default) from the bronze tables of one load.

    Invalid rows are quarantined with their raw values and the rules they fail. In strict mode the
    first failed rule raises instead, and nothing is written. Selecting the combined lines table
    also builds its two source tables.
    """
    include_lines = names is None or LINES.name in names
    if names and include_lines:
        names = {*names, *(spec.name for spec in LINE_SOURCES)} - {LINES.name}
    selected_tables = select_tables(SILVER_TABLES, names)
    layouts = [layout for table in selected_tables for layout in table.sources]
    raw_dfs = map_concurrently(
        bronze.spark, lambda layout: read_text_table(bronze, layout), layouts
    )
    with parsed_once(selected_tables, dict(zip(layouts, raw_dfs))) as parsed:
        for df, spec in parsed:
            check_columns(df.drop(SOURCE_TEXT), spec.columns, spec.name)
        if strict:
            enforce_checks(
                [rule_findings(df, spec.name, spec.rules) for df, spec in parsed]
            )
        if silver.delivery is not None:
            silver.withdraw([silver.delivery])
        write = publish_checked if strict else publish
        published = map_concurrently(
            silver.spark, lambda table: write(*table, silver), parsed
        )

    tables = {table.spec.name: table for table in published}
    if include_lines:
        prior, train = (tables[spec.name] for spec in LINE_SOURCES)
        valid_df = combine_sources(prior.rows, train.rows)
        invalid_df = combine_sources(prior.quarantined, train.quarantined)
        tables[LINES.name] = write_with_quarantine(valid_df, invalid_df, LINES, silver)
    if silver.delivery is not None:
        for name in tables:
            silver.seal(name, {silver.delivery: _COMPLETION_MARKER})
    return tables


@contextmanager
def parsed_once(
    tables: Sequence[SilverTable], raw_dfs: Mapping[FileLayout, DataFrame]
) -> Iterator[list[tuple[DataFrame, TableSpec]]]:
    """Yield each table's typed DataFrame and spec, cached so checks and writes parse only once."""

    def parse(table: SilverTable) -> tuple[DataFrame, TableSpec]:
        df = table.build(*(raw_dfs[layout] for layout in table.sources))
        return (
            stack.enter_context(cached(clear_valid_source_text(df, table.spec))),
            table.spec,
        )

    with ExitStack() as stack:
        yield [parse(table) for table in tables]


def audit_silver(silver: Layer, *, strict: bool = False) -> DataFrame:
    """Check the stored tables' keys and foreign keys. Strict mode raises on the first failure."""
    tables = [silver.read(spec.name) for spec in HISTORY_TABLES]
    report = build_relationship_report(*tables)
    if strict:
        report = materialize(report)
        if failed_checks := collect_distinct_values(
            report.filter("NOT passed"), "check_name"
        ):
            enforce_checks(find_key_violations(tables, failed_checks))
    return report


def read_text_table(bronze: Layer, layout: FileLayout) -> DataFrame:
    """Read a bronze table, raising unless it has exactly the source and audit columns."""
    raw_df = bronze.read(layout.table_name)
    check_columns(raw_df, layout.bronze_columns, layout.table_name)
    return raw_df


def _count_key_violations(tables: Mapping[str, PublishedTable]) -> DataFrame:
    """Count duplicate keys and orphan lines for each non-empty table.

    A single pass over the combined lines covers all three line tables.
    """
    orders, lines, catalog = (tables[spec.name].rows for spec in HISTORY_TABLES)
    line_keys = flag_orphans(
        count_rows_per_key(lines, LINES.key), catalog, CATALOG.key, "no_product"
    )
    line_keys = flag_orphans(line_keys, orders, ORDERS.key, "no_order")
    table_names = F.array(
        F.lit(LINES.name), F.concat_ws("_", F.lit(LINES.name), "source_set")
    )
    key_counts = [
        line_keys.select(
            F.explode(table_names), KEY_ROW_COUNT, F.expr("no_order OR no_product")
        ),
        count_rows_per_key(orders, ORDERS.key).select(
            F.lit(ORDERS.name), KEY_ROW_COUNT, F.lit(False)
        ),
        count_rows_per_key(catalog, CATALOG.key).select(
            F.lit(CATALOG.name), KEY_ROW_COUNT, F.lit(False)
        ),
    ]
    return (
        union_all(df.toDF("table_name", "rows", "is_orphan") for df in key_counts)
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
            F.sum(F.when(F.col("is_orphan"), F.col("rows"))).alias("orphan_rows"),
        )
    )


@query
def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new silver layer from the bronze tables, and report on each of its five tables."""
    return run_silver(Dataset(spark, data_dir).bronze, Layer.scratch(spark, "silver"))


@query
def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, valid orders and return them."""
    return _build(spark, data_dir, ORDERS.name)


@query
def silver_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, valid lines per source and combined, and return the combined table."""
    return _build(spark, data_dir, LINES.name)


@query
def silver_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines that each source file would contribute to the combined table."""
    dataset = Dataset(spark, data_dir)
    lines = combined_lines(dataset.text(PRIOR_FILE), dataset.text(TRAIN_FILE))
    return count_lines_per_source(valid_rows(lines, LINES.rules))


@query
def silver_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid products with their aisle and department names, and return them."""
    return _build(spark, data_dir, CATALOG.name)


@query
def silver_relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and orphan lines in the silver history tables."""
    return audit_silver(Dataset(spark, data_dir).unaudited_silver)


@query
def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid orders, and return their raw values with every rule they fail."""
    orders = typed_orders(read_text_table(Dataset(spark, data_dir).bronze, ORDERS_FILE))
    quarantine = Layer.scratch(spark, "silver").quarantine
    quarantined_df = quarantine.write(ORDERS.name, invalid_rows(orders, ORDERS.rules))
    return quarantined_df.select(f"{SOURCE_TEXT}.*", LOADED_AT, FAILED_RULES)


@query
def lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order lines, and return their raw values with every rule they fail."""
    bronze = Dataset(spark, data_dir).bronze
    quarantine = Layer.scratch(spark, "silver").quarantine
    lines = combined_lines(
        *(read_text_table(bronze, file) for file in (PRIOR_FILE, TRAIN_FILE))
    )
    quarantined_df = quarantine.write(LINES.name, invalid_rows(lines, LINES.rules))
    return quarantined_df.select(
        f"{SOURCE_TEXT}.*", "source_set", LOADED_AT, FAILED_RULES
    )


def _build(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bronze = Dataset(spark, data_dir).bronze
    silver = Layer.scratch(spark, "silver")
    return build_silver(bronze, silver, [name])[name].rows
