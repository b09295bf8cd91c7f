"""Silver layer: parse column types, union the order lines and join products to their lookups.

Tables with a ``delivery_id`` keep it and include it in their join keys, so a single plan processes
all deliveries without mixing them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_number
from larder.functions.rows import explode_records
from larder.operators.rules import (
    Rule,
    TableSpec,
    is_valid,
    one_of,
    positive,
    positive_id,
    required,
    within,
)
from larder.schemas import (
    AISLES_FILE,
    AUDIT_COLUMNS,
    COLUMN_TYPES,
    DEPARTMENTS_FILE,
    EVAL_SETS,
    GAP_CAP_DAYS,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    SOURCE_SETS,
    TRAIN_FILE,
    FileLayout,
    get_key_prefix,
    typed_columns,
)

# Struct column holding a row's raw field values. Only quarantine tables store it.
SOURCE_TEXT = "source_text"

_ORDER_COLUMNS = typed_columns(*ORDER_COLUMNS, *AUDIT_COLUMNS)
ORDERS = TableSpec(
    name="orders",
    columns=_ORDER_COLUMNS,
    key=("order_id",),
    rules=(
        required(name for name in _ORDER_COLUMNS if name != "days_since_prior_order"),
        one_of("eval_set", EVAL_SETS),
        positive("order_number"),
        within("order_dow", 0, 6),
        within("order_hour_of_day", 0, 23, name="order_hour"),
        within("days_since_prior_order", 0, GAP_CAP_DAYS, name="days_range"),
        Rule("days_missing", "days_since_prior_order IS NULL AND order_number != 1"),
    ),
)

_LINE_RULES = (
    positive("add_to_cart_order", name="cart_position"),
    one_of("reordered", (0, 1)),
)
_LINE_COLUMNS = typed_columns(*LINE_COLUMNS, *AUDIT_COLUMNS)
PRIOR_LINES = TableSpec(
    name="order_products_prior",
    columns=_LINE_COLUMNS,
    key=("order_id", "product_id"),
    rules=(required(_LINE_COLUMNS), *_LINE_RULES),
)
TRAIN_LINES = replace(PRIOR_LINES, name="order_products_train")
LINE_SOURCES = (PRIOR_LINES, TRAIN_LINES)

_COMBINED_COLUMNS = typed_columns(*LINE_COLUMNS, "source_set", *AUDIT_COLUMNS)
LINES = TableSpec(
    name="order_products",
    columns=_COMBINED_COLUMNS,
    key=("order_id", "product_id", "source_set"),
    rules=(
        required(_COMBINED_COLUMNS),
        *_LINE_RULES,
        one_of("source_set", SOURCE_SETS),
    ),
)

_CATALOG_COLUMNS = typed_columns(
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
    *AUDIT_COLUMNS,
)
PRODUCT_ID_RULES = tuple(map(positive_id, PRODUCTS_FILE.numeric_columns))
CATALOG = TableSpec(
    name="product_catalog",
    columns=_CATALOG_COLUMNS,
    key=("product_id",),
    rules=(*(required([name]) for name in _CATALOG_COLUMNS), *PRODUCT_ID_RULES),
)
# The tables that marts, audits and models read.
HISTORY_TABLES = (ORDERS, LINES, CATALOG)


def parse_numeric_columns(bronze_table: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse a bronze table's numeric columns, keeping the raw fields in ``SOURCE_TEXT``.

    The parsed values come from a single-row generator, which blocks predicate pushdown. Each value
    is therefore parsed once, rather than again for every rule that references it.
    """
    parsed_columns = {
        name: parse_number(F.col(SOURCE_TEXT)[name], COLUMN_TYPES[name])
        for name in layout.numeric_columns
    }
    return (
        bronze_table.withColumn(SOURCE_TEXT, F.struct(*layout.columns))
        .drop(*parsed_columns)
        .select("*", explode_records([parsed_columns]))
        .select(*bronze_table.columns, SOURCE_TEXT)
    )


def clear_valid_source_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Null out ``SOURCE_TEXT`` on valid rows to shrink the cache; only quarantined rows need it."""
    return df.withColumn(SOURCE_TEXT, F.when(~is_valid(spec.rules), F.col(SOURCE_TEXT)))


def typed_orders(orders: DataFrame) -> DataFrame:
    """Parse bronze orders into typed columns without validating them."""
    return parse_numeric_columns(orders, ORDERS_FILE)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse one source's bronze order lines into typed columns without validating them."""
    return parse_numeric_columns(lines, PRIOR_FILE)


def combine_sources(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Union prior and train lines, adding ``source_set`` to distinguish history from labels."""
    combined = prior.withColumn("source_set", F.lit("prior")).unionByName(
        train.withColumn("source_set", F.lit("train"))
    )
    leading_columns = [*get_key_prefix(combined), *LINES.columns]
    return combined.select(
        *leading_columns,
        *(name for name in combined.columns if name not in leading_columns),
    )


def combined_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Union and parse the bronze prior and train lines without validating them."""
    return typed_lines(combine_sources(prior, train))


def count_lines_per_source(lines: DataFrame) -> DataFrame:
    """Count order lines per ``source_set``."""
    return lines.groupBy("source_set").agg(F.count("*").alias("line_count"))


def product_catalog(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Left join typed products to aisles and departments, leaving nulls for validation to flag."""
    key_prefix = get_key_prefix(products)
    catalog = parse_numeric_columns(products, PRODUCTS_FILE)
    for lookup, layout in ((aisles, AISLES_FILE), (departments, DEPARTMENTS_FILE)):
        typed_lookup = parse_numeric_columns(lookup, layout).select(
            *key_prefix, *layout.columns
        )
        catalog = catalog.join(
            typed_lookup, [*key_prefix, *layout.numeric_columns], "left"
        )
    return catalog.select(*key_prefix, *CATALOG.columns, SOURCE_TEXT)


@dataclass(frozen=True)
class SilverTable:
    """A silver table's spec, source files and the function that builds it from bronze tables."""

    spec: TableSpec
    sources: tuple[FileLayout, ...]
    build: Callable[..., DataFrame]


# The fifth table, ``LINES``, is a union of the stored ``LINE_SOURCES`` tables, which avoids
# parsing the bulk of a load twice.
SILVER_TABLES = (
    SilverTable(ORDERS, (ORDERS_FILE,), typed_orders),
    SilverTable(PRIOR_LINES, (PRIOR_FILE,), typed_lines),
    SilverTable(TRAIN_LINES, (TRAIN_FILE,), typed_lines),
    SilverTable(
        CATALOG, (PRODUCTS_FILE, AISLES_FILE, DEPARTMENTS_FILE), product_catalog
    ),
)
