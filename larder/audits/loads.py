"""Pre-write audits of an incoming load: rule violations, duplicate keys, orphans and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.audits.text import report_per_table
from larder.functions.rows import explode_records
from larder.operators.frames import top_per_group
from larder.operators.gates import SAMPLE_ROWS
from larder.operators.keys import KEY_ROW_COUNT, flag_orphans, count_rows_per_key
from larder.operators.rules import FAILED_RULES, count_violations, invalid_rows
from larder.plans.silver import (
    CATALOG,
    LINES,
    ORDERS,
    PRIOR_LINES,
    SOURCE_TEXT,
    TRAIN_LINES,
    combined_lines,
    product_catalog,
    parse_numeric_columns,
    typed_orders,
)
from larder.registry import query
from larder.schemas import (
    AISLES_FILE,
    DEPARTMENTS_FILE,
    GAP_CAP_DAYS,
    LINE_COLUMNS,
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    TRAIN_FILE,
)
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# Order columns monitored for drift, mapped to their maximum valid value.
DRIFT_COLUMNS = {
    "order_dow": 6,
    "order_hour_of_day": 23,
    "days_since_prior_order": GAP_CAP_DAYS,
}
_OTHER_BIN = -1


def sample_line_violations(lines: DataFrame) -> DataFrame:
    """Return the invalid line count and up to five raw samples per source and violated rule.

    Samples are taken in ascending order of their raw text, so the report is deterministic.
    """
    keys = ["source_set", "rule_name"]
    violations = materialize(
        invalid_rows(lines, LINES.rules).select(
            "source_set", F.explode(FAILED_RULES).alias("rule_name"), f"{SOURCE_TEXT}.*"
        )
    )
    totals = violations.groupBy(*keys).agg(F.count("*").alias("bad_rows"))
    samples = top_per_group(violations, keys, LINE_COLUMNS, SAMPLE_ROWS, "sample_no")
    return samples.join(totals, keys).select(
        *keys, "sample_no", "bad_rows", *LINE_COLUMNS
    )


def catalog_rule_violations(catalog: DataFrame) -> DataFrame:
    """Run ``count_violations`` on a joined catalog, adding the one column each rule checks."""
    rule_columns = F.lit(
        [column for rule in CATALOG.rules for column, _ in rule.blames]
    )
    column = F.element_at(rule_columns, F.col("rule_no")).alias("column_name")
    counts = count_violations(catalog, CATALOG.rules)
    return counts.select("rule_no", "rule_name", column, "bad_rows", "first_failures")


def repeated_line_keys(lines: DataFrame) -> DataFrame:
    """Find duplicate line keys. One version means exact duplicates; more indicate a conflict."""
    return (
        count_rows_per_key(lines, [*LINES.key, "add_to_cart_order", "reordered"])
        .groupBy(*LINES.key)
        .agg(F.sum(KEY_ROW_COUNT).alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def lines_without_parents(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Find lines with no matching order or product, and flag which parent is missing."""
    flagged = flag_orphans(lines, products, ["product_id"], "missing_product")
    return (
        flag_orphans(flagged, orders, ["order_id"], "missing_order")
        .filter(F.col("missing_order") | F.col("missing_product"))
        .select(*LINES.key, LOADED_AT, "missing_order", "missing_product")
    )


def timing_drift(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the population stability index of each of ``DRIFT_COLUMNS`` between two order tables.

    There is one bin per integer in range and one for all other values. Add-one smoothing keeps the
    logarithm finite for empty bins.
    """
    bins = (
        history.sparkSession.range(1, numPartitions=1)
        .select(
            explode_records(
                {"column_name": c, "top": upper} for c, upper in DRIFT_COLUMNS.items()
            )
        )
        .select(
            "column_name", F.explode(F.sequence(F.lit(_OTHER_BIN), "top")).alias("bin")
        )
    )
    for source, orders in (("history", history), ("load", incoming)):
        smoothed_count = F.coalesce(source, F.lit(0)) + 1
        share = smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("column_name")
        )
        histogram = bins.join(
            _bin_counts(orders, source), ["column_name", "bin"], "left"
        )
        bins = histogram.withColumn(f"{source}_share", share)
    expected = F.col("history_share")
    actual = F.col("load_share")
    return bins.groupBy("column_name").agg(
        F.coalesce(F.sum("history"), F.lit(0)).alias("history_rows"),
        F.coalesce(F.sum("load"), F.lit(0)).alias("load_rows"),
        F.sum((actual - expected) * F.log(actual / expected)).alias("stability_index"),
        F.max(F.abs(actual - expected)).alias("max_share_gap"),
    )


def _bin_counts(orders: DataFrame, count_column: str) -> DataFrame:
    bin_records = explode_records(
        {
            "column_name": column,
            "bin": F.when(
                (F.col(column) >= 0) & (F.col(column) < upper + 1), F.floor(column)
            ),
        }
        for column, upper in DRIFT_COLUMNS.items()
    )
    binned = orders.select(bin_records).fillna({"bin": _OTHER_BIN})
    return binned.groupBy("column_name", "bin").agg(F.count("*").alias(count_column))


def _load_lines(dataset: Dataset) -> DataFrame:
    return combined_lines(dataset.text(PRIOR_FILE), dataset.text(TRAIN_FILE))


@query
def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming orders and lines that violate each silver rule."""
    specs = {ORDERS_FILE: ORDERS, PRIOR_FILE: PRIOR_LINES, TRAIN_FILE: TRAIN_LINES}
    return report_per_table(
        Dataset(spark, data_dir),
        specs,
        lambda text, layout: count_violations(
            parse_numeric_columns(text, layout), specs[layout].rules
        ),
    )


@query
def catalog_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule and column in the load's joined product catalog."""
    raw_tables = map(
        Dataset(spark, data_dir).text, (PRODUCTS_FILE, AISLES_FILE, DEPARTMENTS_FILE)
    )
    return catalog_rule_violations(product_catalog(*raw_tables))


@query
def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report up to five sample lines for each line rule that the load violates."""
    return sample_line_violations(_load_lines(Dataset(spark, data_dir)))


@query
def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load's duplicate line keys, distinguishing exact duplicates from conflicts."""
    return repeated_line_keys(_load_lines(Dataset(spark, data_dir)))


@query
def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming lines whose order or product is missing from the same load."""
    dataset = Dataset(spark, data_dir)
    products = parse_numeric_columns(dataset.text(PRODUCTS_FILE), PRODUCTS_FILE)
    return lines_without_parents(
        _load_lines(dataset), typed_orders(dataset.text(ORDERS_FILE)), products
    )


@query
def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in order timing between the incoming load and the history."""
    dataset = Dataset(spark, data_dir)
    return timing_drift(dataset.orders, typed_orders(dataset.text(ORDERS_FILE)))
