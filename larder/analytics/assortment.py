"""Sales reports by product, aisle, department, day of week and cart position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.orders import is_weekend
from larder.operators.frames import top_per_group
from larder.operators.histograms import FREQUENCY, VALUE, with_cumulative_frequencies
from larder.operators.ordered import with_running_totals
from larder.plans.baskets import (
    count_baskets_per_product,
    build_basket_pages,
    is_reorder,
    prior_lines,
    purchases,
    partition_enriched_lines_by_user,
    with_product_hierarchy,
)
from larder.registry import query
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# Cumulative sales thresholds, in percent. A product gets the first class whose threshold exceeds
# the combined sales share of all higher-ranked products.
CLASS_LIMITS = {"A": 80, "B": 95}


def product_hierarchy_rollup(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Roll up lines, orders, buyers and reorder share by aisle, department and grand total.

    Lines are partitioned by user and aggregated locally, first by order and then by user. That
    leaves one row per buyer and group, so the final aggregation only shuffles partial sums.
    """
    levels = ["department_id", "aisle_id"]
    user_totals = (
        partition_enriched_lines_by_user(orders, lines, catalog)
        .withColumn("depth", F.explode(F.lit([0, 1, 2])))
        .withColumns(
            {
                key: F.when(F.col("depth") > i, F.col(key))
                for i, key in enumerate(levels)
            }
        )
        .groupBy("user_id", "order_id", "depth", *levels)
        .agg(F.count("*").alias("lines"), F.count_if(is_reorder()).alias("reorders"))
        .groupBy("user_id", *levels)
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(c).alias(c) for c in ("lines", "reorders")),
        )
    )
    grain = (
        F.when(F.col("department_id").isNull(), "total")
        .when(F.col("aisle_id").isNull(), "department")
        .otherwise("aisle")
    )
    return (
        user_totals.groupBy(*levels)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("orders").alias("order_count"),
            F.count("user_id").alias("buyer_count"),
            (F.sum("reorders") / F.sum("lines")).alias("reorder_share"),
        )
        .select(grain.alias("grain"), "*")
    )


def aisle_best_sellers(
    lines: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each aisle's top products by basket count, with their share of aisle purchases."""
    products = catalog.select("product_id", "product_name", "aisle_id")
    sales = materialize(
        count_baskets_per_product(build_basket_pages(lines)).join(
            products, "product_id"
        )
    )
    aisle_totals = sales.groupBy("aisle_id").agg(
        F.sum("basket_count").alias("aisle_total")
    )
    top_products = top_per_group(
        sales, ["aisle_id"], [F.desc("basket_count"), "product_id"], top_n
    )
    return top_products.join(aisle_totals, "aisle_id").select(
        "aisle_id",
        "rank_no",
        "product_id",
        "product_name",
        "basket_count",
        (F.col("basket_count") / F.col("aisle_total")).alias("aisle_share"),
    )


def abc_classification(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalog product's sales rank, cumulative share and class (see CLASS_LIMITS)."""
    product_counts = count_baskets_per_product(build_basket_pages(lines))
    sales = catalog.select("product_id").join(product_counts, "product_id", "left")
    basket_count = F.col("basket_count")
    ranked = with_running_totals(
        sales.fillna({"basket_count": 0}),
        keys=[],
        order_by=[basket_count.desc(), "product_id"],
        rank_no=F.lit(1),
        so_far=basket_count,
    )
    total = F.col("total")
    preceding_total = F.col("so_far") - basket_count
    abc_class = F.when(basket_count == 0, "unsold")
    for label, threshold_pct in CLASS_LIMITS.items():
        abc_class = abc_class.when(preceding_total * 100 < total * threshold_pct, label)
    return ranked.withColumn("total", ranked.agg(F.sum(basket_count)).scalar()).select(
        "product_id",
        "basket_count",
        "rank_no",
        F.try_divide("so_far", total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def reorders_along_cart(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute line count and reorder share by department and cart position.

    Each row also includes the department's overall reorder share for comparison.
    """
    position = F.col("add_to_cart_order").cast("bigint").alias(VALUE)
    position_counts = materialize(
        with_product_hierarchy(prior_lines(lines), catalog)
        .groupBy("department_id", position)
        .agg(F.count("*").alias(FREQUENCY), F.count_if(is_reorder()).alias("reorders"))
    )
    department_share = (F.sum("reorders") / F.sum(FREQUENCY)).alias(
        "department_reorder_share"
    )
    return (
        with_cumulative_frequencies(position_counts, ["department_id"])
        .join(
            position_counts.groupBy("department_id").agg(department_share),
            "department_id",
        )
        .select(
            "department_id",
            F.col(VALUE).cast("int").alias("add_to_cart_order"),
            F.col(FREQUENCY).alias("line_count"),
            (F.col("reorders") / F.col(FREQUENCY)).alias("reorder_share"),
            "department_reorder_share",
            ((F.col("below") + F.col(FREQUENCY)) / F.col("total")).alias(
                "cumulative_line_share"
            ),
        )
    )


def weekly_demand(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each department's purchases by day of week, weekend share, and peak day and hour."""
    day = F.col("order_dow")
    hour = F.col("order_hour_of_day")
    count = F.col("count")
    valid_orders = orders.filter(day.between(0, 6) & hour.between(0, 23))
    peak = F.min(F.struct(-count, day, hour))
    return (
        with_product_hierarchy(purchases(valid_orders, lines), catalog)
        .groupBy("department_id", day, hour)
        .count()
        .groupBy("department_id")
        .agg(
            *(
                F.sum(F.when(day == n, count).otherwise(0)).alias(f"dow_{n}")
                for n in range(7)
            ),
            (F.sum(F.when(is_weekend(), count).otherwise(0)) / F.sum(count)).alias(
                "weekend_share"
            ),
            peak["order_dow"].alias("peak_dow"),
            peak["order_hour_of_day"].alias("peak_hour"),
        )
    )


def cart_moves(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute aisle transition counts and probabilities between consecutive products in a cart.

    Products are deduplicated per order, so each order's window is bounded by the catalog size.
    """
    cart_window = Window.partitionBy("order_id").orderBy("position", "product_id")
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_aisle_id"))
    first_positions = (
        prior_lines(lines)
        .groupBy("order_id", "product_id")
        .agg(F.min("add_to_cart_order").alias("position"))
    )
    return (
        with_product_hierarchy(first_positions, catalog)
        .withColumn("to_aisle_id", F.lead("aisle_id").over(cart_window))
        .filter(F.col("to_aisle_id").isNotNull())
        .groupBy(F.col("aisle_id").alias("from_aisle_id"), "to_aisle_id")
        .agg(F.count("*").alias("move_count"))
        .withColumn("probability", F.col("move_count") / outgoing_total)
    )


@query
def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, orders, buyers and reorder share by aisle, by department and overall."""
    data = Dataset(spark, data_dir)
    return product_hierarchy_rollup(data.orders, data.lines, data.catalog)


@query
def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products in each aisle."""
    data = Dataset(spark, data_dir)
    return aisle_best_sellers(data.lines, data.catalog)


@query
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by cumulative share of sales and flag unsold products."""
    data = Dataset(spark, data_dir)
    return abc_classification(data.lines, data.catalog)


@query
def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reorder share by department and cart position."""
    data = Dataset(spark, data_dir)
    return reorders_along_cart(data.lines, data.catalog)


@query
def department_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report department demand by day of week, for staffing and inventory planning."""
    data = Dataset(spark, data_dir)
    return weekly_demand(data.orders, data.lines, data.catalog)


@query
def aisle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aisle-to-aisle transition probabilities based on add-to-cart order."""
    data = Dataset(spark, data_dir)
    return cart_moves(data.lines, data.catalog)
