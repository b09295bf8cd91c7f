"""Cross-row data quality audits of the silver history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.times import DAY_SECONDS, period_number
from larder.jobs.gold import UNIQUE_KEY
from larder.operators.frames import (
    shuffle_hash_join,
    estimate_partition_count,
    union_all,
)
from larder.operators.keys import KEY_ROW_COUNT, count_rows_per_key
from larder.operators.rules import count_violations
from larder.plans.baskets import (
    UserSequences,
    count_lines_per_key,
    prior_lines,
    with_product_hierarchy,
)
from larder.plans.gold import MARTS, Mart
from larder.plans.silver import HISTORY_TABLES
from larder.registry import query
from larder.schemas import GAP_CAP_DAYS, LOADED_AT, SOURCE_SETS
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer


def invalid_order_sequences(orders: DataFrame) -> DataFrame:
    """Find users with missing or duplicate order numbers, or weekdays inconsistent with order gaps.

    The weekday is checked only between consecutive order numbers, and only if the gap is a whole
    number of days below the cap.
    """
    order_number = F.col("order_number").cast("bigint")
    days = F.col("days_since_prior_order")
    is_new_number = ~order_number.eqNullSafe(F.col("previous_number"))
    exact_gap = F.when(
        days.between(0, GAP_CAP_DAYS - 1) & (days % 1 == 0), days.cast("bigint")
    )
    has_weekday_conflict = (order_number - F.col("previous_number") == 1) & (
        (exact_gap + F.col("previous_dow") - F.col("order_dow")) % 7 != 0
    )
    return (
        UserSequences.of(orders)
        .all_orders("order_dow", "days_since_prior_order")
        .with_previous(previous_number="order_number", previous_dow="order_dow")
        .rows()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            _count_missing_numbers(order_number, is_new_number).alias(
                "missing_numbers"
            ),
            F.count_if(~is_new_number).alias("repeated_numbers"),
            F.count_if(has_weekday_conflict).alias("weekday_conflicts"),
        )
        .filter(
            F.greatest("missing_numbers", "repeated_numbers", "weekday_conflicts") > 0
        )
    )


def inconsistent_reorder_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find distinct lines whose reordered flag contradicts the user's purchase history."""
    flags = lines.select("order_id", "product_id", "reordered").distinct()
    purchases = flags.join(
        orders.select("order_id", "user_id", "order_number"), "order_id"
    )
    is_reorder = F.col("order_number") > F.col("first_order_number")
    return (
        UserSequences.of(orders)
        .with_values(
            purchases,
            ["user_id", "product_id"],
            first_order_number=F.min("order_number"),
        )
        .withColumn("expected_flag", is_reorder.cast("int"))
        .filter(F.col("reordered") != F.col("expected_flag"))
    )


def invalid_carts(lines: DataFrame) -> DataFrame:
    """Find carts whose positions are not exactly 1 through their line count.

    Positions are tracked in a bitmap of 64-bit words, so a typical cart aggregates to one row.
    """
    cart_key = ["order_id", "source_set"]
    position = F.col("add_to_cart_order")
    bitmap = F.bit_or(F.expr("shiftleft(1L, add_to_cart_order & 63)"))
    positive_count = F.sum(F.when(F.col("word") >= 0, F.col("positions")).otherwise(0))
    return (
        lines.withColumn("word", F.shiftright(position.cast("bigint") - 1, 6))
        .repartition(estimate_partition_count(lines), *cart_key, "word")
        .groupBy(*cart_key, "word")
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.bit_count(bitmap), F.lit(1)).alias("positions"),
            F.min(position).alias("lowest"),
            F.max(position).alias("highest"),
        )
        .groupBy(*cart_key)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("positions").alias("distinct_positions"),
            F.min("lowest").alias("min_position"),
            F.max("highest").alias("max_position"),
            (F.greatest(F.max("highest"), F.lit(0)) - positive_count).alias(
                "missing_positions"
            ),
        )
        .filter(
            "min_position < 1 OR missing_positions > 0 OR distinct_positions < line_count"
        )
    )


def split_leaks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders that violate the history/target split, with the first failed check for each."""
    counts = {
        f"{name}_lines": F.count_if(F.col("source_set") == name) for name in SOURCE_SETS
    }
    line_counts = lines.groupBy("order_id").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    is_prior, is_train, is_test = (
        F.col("eval_set") == s for s in ("prior", "train", "test")
    )
    has_prior = F.col("prior_lines") > 0
    has_train = F.col("train_lines") > 0
    problem = (
        F.when(is_test & (has_prior | has_train), "test_has_lines")
        .when((is_prior & has_train) | (is_train & has_prior), "wrong_source")
        .when(
            is_prior & (F.col("order_number") >= F.col("first_target")),
            "history_after_target",
        )
        .when((is_prior | is_train) & ~has_prior & ~has_train, "no_lines")
    )
    first_target = F.min(F.when(is_train | is_test, F.col("order_number")))
    return (
        UserSequences.of(orders)
        .with_values(orders, ["user_id"], first_target=first_target)
        .join(line_counts, "order_id", "left")
        .fillna(dict.fromkeys(counts, 0))
        .select("order_id", "user_id", "eval_set", *counts, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def mart_differences(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find users whose totals differ between marts, with the order and line counts that explain it.

    The retention mart counts prior orders, while the user mart counts orders with prior lines. The
    product mart excludes uncataloged products and also reports distinct order counts.
    """
    order_products = count_lines_per_key(prior_lines(lines), ["order_id", "product_id"])
    row_count = F.col(KEY_ROW_COUNT)
    line_counts = {
        "line_count": row_count,
        "repeated_lines": row_count - 1,
        "uncataloged_lines": F.when(F.col("aisle_id").isNull(), row_count),
    }
    per_order = (
        with_product_hierarchy(order_products, catalog, "left")
        .groupBy("order_id")
        .agg(*(F.sum(count).alias(name) for name, count in line_counts.items()))
    )
    is_prior = F.col("eval_set") == "prior"
    has_lines = F.col("line_count").isNotNull()
    mismatch_columns = (
        "empty_orders",
        "foreign_orders",
        "repeated_lines",
        "uncataloged_lines",
    )
    return (
        shuffle_hash_join(
            orders,
            per_order,
            ["order_id"],
            estimate_partition_count(orders, lines),
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_prior).alias("retention_orders"),
            F.count_if(has_lines).alias("behavior_orders"),
            F.count_if(is_prior & ~has_lines).alias("empty_orders"),
            F.count_if(~is_prior & has_lines).alias("foreign_orders"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in line_counts),
        )
        .filter(F.greatest(*mismatch_columns) > 0)
    )


def mart_rule_violations(silver: Layer) -> DataFrame:
    """Count the rows that would violate each mart rule, and those for which it is the first failure.

    Rules are evaluated in the gold job's order: nulls, key uniqueness, then value ranges.
    """
    sources = {spec.name: silver.read(spec.name) for spec in HISTORY_TABLES}

    def count_mart_violations(mart: Mart) -> DataFrame:
        is_duplicate = F.count("*").over(Window.partitionBy(*mart.spec.key)) > 1
        audit_columns = {
            LOADED_AT: F.current_timestamp(),
            UNIQUE_KEY.broken_when: is_duplicate,
        }
        not_null_rule, *range_rules = mart.spec.rules
        mart_df = mart.of(sources).withColumns(audit_columns)
        counts = count_violations(mart_df, [not_null_rule, UNIQUE_KEY, *range_rules])
        return counts.select(F.lit(mart.spec.name).alias("mart"), "*")

    return union_all(map(count_mart_violations, MARTS))


def line_delays(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distribution of delays, in UTC days, between loading an order and its lines.

    The delay is negative for lines loaded before their order. ``arrived_share`` is the cumulative
    fraction of all lines with a matching order. The windows run over one row per distinct delay.
    """
    load_day = period_number(F.col(LOADED_AT), DAY_SECONDS)
    arrivals = count_rows_per_key(
        lines.withColumn("line_day", load_day), ["order_id", "line_day"]
    )
    running_total = F.sum("line_count").over(Window.orderBy("delay_days"))
    return (
        arrivals.join(orders, "order_id")
        .groupBy((F.col("line_day") - load_day).alias("delay_days"))
        .agg(
            F.count("*").alias("order_count"), F.sum(KEY_ROW_COUNT).alias("line_count")
        )
        .withColumn(
            "arrived_share",
            running_total / F.sum("line_count").over(Window.partitionBy()),
        )
    )


def _count_missing_numbers(number: Column, is_first_occurrence: Column) -> Column:
    """Build an aggregate that counts the integers missing between 1 and the maximum value."""
    return F.greatest(F.max(number), F.lit(0)) - F.count_if(
        is_first_occurrence & (number >= 1)
    )


@query
def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with missing or duplicate order numbers, or inconsistent order weekdays."""
    return invalid_order_sequences(Dataset(spark, data_dir).orders)


@query
def reordered_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines whose reordered flag contradicts the user's purchase history."""
    dataset = Dataset(spark, data_dir)
    return inconsistent_reorder_flags(dataset.orders, dataset.lines)


@query
def cart_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carts with missing or duplicate positions, a sign of dropped or duplicated lines."""
    return invalid_carts(Dataset(spark, data_dir).lines)


@query
def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that would cause target leakage in model features."""
    dataset = Dataset(spark, data_dir)
    return split_leaks(dataset.orders, dataset.lines)


@query
def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order and line totals across the marts, reporting differences per user."""
    dataset = Dataset(spark, data_dir)
    return mart_differences(dataset.orders, dataset.lines, dataset.catalog)


@query
def mart_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the gold checks and count the violating rows per mart and rule."""
    return mart_rule_violations(Dataset(spark, data_dir).silver)


@query
def line_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days lines arrive after their order, to determine when a basket is final."""
    dataset = Dataset(spark, data_dir)
    return line_delays(dataset.orders, dataset.lines)
