"""Basket-to-basket analysis: purchase habits, repurchase cycles and substitutions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.orders import valid_gap_days
from larder.functions.rows import explode_records
from larder.operators.frames import estimate_partition_count
from larder.operators.histograms import (
    FREQUENCY,
    VALUE,
    ranked_median,
    with_cumulative_frequencies,
)
from larder.plans.baskets import (
    UserSequences,
    build_basket_pages,
    is_reorder,
    prior_lines,
    purchases,
    with_product_hierarchy,
)
from larder.registry import query
from larder.settings import MAX_GROUP_ROWS, get_shuffle_partitions
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

MIN_SWITCHING_USERS = 2
# Split an aisle's dropped products into slices of at most this size and generate pairs per slice.
DROPS_PER_SLICE = 64
# Partition each user's basket transitions into blocks of this size to reduce skew from heavy users.
STEPS_PER_BLOCK = 64


def basket_diffs(
    baskets: DataFrame, pages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Diff each user's consecutive numbered baskets.

    Returns one row per transition (``step``) and page present in either basket. ``dropped`` and
    ``added`` are product arrays, and ``kept`` counts the products in both. ``earlier`` and
    ``later`` are the two order IDs, each null if that order does not have the page.

    Transitions are grouped into blocks, so a page is shuffled only once unless its two transitions
    fall in different blocks. If ``num_partitions`` is set, aggregations within a user's ``block``
    need no further shuffle.
    """
    basket_no = F.col("basket_no")
    order_id = F.col("order_id")
    products = F.col("products")
    block_ids = F.sequence(_step_block_id(basket_no - 1), _step_block_id(basket_no))
    basket_pages = pages.join(baskets, "order_id").withColumn(
        "block", F.explode(block_ids)
    )
    if num_partitions:
        basket_pages = basket_pages.repartition(num_partitions, "user_id", "block")

    page_window = Window.partitionBy("user_id", "block", "page").orderBy(basket_no)
    has_previous = F.isnotnull("user_id") & (
        F.lag(basket_no).over(page_window) == basket_no - 1
    )
    has_next = F.isnotnull("user_id") & (
        F.lead(basket_no).over(page_window) == basket_no + 1
    )
    window_columns = {
        "last_order": F.when(has_previous, F.lag(order_id).over(page_window)),
        "last_products": F.when(has_previous, F.lag(products).over(page_window)),
        "gone_at": F.when(has_next, None).otherwise(basket_no),
    }
    # Emit each page's incoming transition, plus the outgoing one if the next basket lacks the page.
    fields = ("step", "earlier", "earlier_products", "later", "later_products")
    incoming = (
        basket_no - 1,
        F.col("last_order"),
        F.col("last_products"),
        order_id,
        products,
    )
    outgoing = (F.col("gone_at"), order_id, products, None, None)
    transitions = explode_records(
        dict(zip(fields, values)) for values in (incoming, outgoing)
    )

    before, after = (
        F.coalesce(f"{side}_products", F.array()) for side in ("earlier", "later")
    )
    return (
        basket_pages.withColumns(window_columns)
        .select("user_id", "block", "page", "user_baskets", transitions)
        .filter("step BETWEEN 1 AND user_baskets - 1")
        .filter(_step_block_id(F.col("step")) == F.col("block"))
        .withColumn("dropped", F.array_except(before, after))
        .withColumn("added", F.array_except(after, before))
        .withColumn("kept", F.size(before) - F.size("dropped"))
        .drop("earlier_products", "later_products", "user_baskets")
    )


def _step_block_id(step: Column) -> Column:
    return F.floor(step / STEPS_PER_BLOCK)


def basket_overlaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute kept, added and dropped counts and Jaccard similarity between consecutive baskets."""
    kept = F.sum("kept")
    added = F.sum(F.size("added"))
    dropped = F.sum(F.size("dropped"))
    metrics = {
        "previous_order_id": F.max("earlier"),
        "kept_products": kept,
        "added_products": added,
        "dropped_products": dropped,
        "overlap": kept / (kept + added + dropped),
    }
    return (
        basket_diffs(UserSequences.of(orders).baskets(lines), build_basket_pages(lines))
        .groupBy("user_id", "step")
        .agg(
            F.max("later").alias("order_id"),
            *(c.alias(name) for name, c in metrics.items()),
        )
        .select("order_id", "user_id", *metrics)
    )


def aisle_switches(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find same-aisle product pairs where multiple users dropped the first and added the second.

    Baskets are shuffled as arrays, and only their diffs are grouped by aisle. If the catalog has
    too many products for one array, aisles are hashed into multiple pages.
    """
    spark = orders.sparkSession
    page_count = math.ceil(catalog.count() / MAX_GROUP_ROWS.get(spark))
    page = (
        F.pmod(F.xxhash64("aisle_id"), F.lit(page_count))
        if page_count > 1
        else F.lit(0)
    )
    lines_by_page = with_product_hierarchy(prior_lines(lines), catalog).groupBy(
        "order_id", page.alias("page")
    )
    pages = lines_by_page.agg(F.collect_set("product_id").alias("products"))
    # Double the partition count because each line can produce two changes: an add and a drop.
    diffs = basket_diffs(
        UserSequences.of(orders).baskets(lines),
        pages,
        2 * estimate_partition_count(lines),
    )
    slice_starts = F.sequence(F.lit(1), F.size("dropped"), F.lit(DROPS_PER_SLICE))
    return (
        _changes_by_aisle(diffs, catalog, page)
        .withColumn("start", F.explode(slice_starts))
        .withColumn("dropped", F.slice("dropped", F.col("start"), DROPS_PER_SLICE))
        .repartition(
            get_shuffle_partitions(spark), "user_id", "step", "aisle_id", "start"
        )
        .withColumn("from_product_id", F.explode("dropped"))
        .withColumn("to_product_id", F.explode("added"))
        .groupBy("from_product_id", "to_product_id", "aisle_id")
        .agg(
            F.count("*").alias("switch_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .filter(F.col("user_count") >= MIN_SWITCHING_USERS)
    )


def _changes_by_aisle(
    diffs: DataFrame, catalog: DataFrame, aisle_page: Column
) -> DataFrame:
    """Group ``dropped`` and ``added`` products by step and aisle, keeping groups that have both."""
    exploded_products = F.posexplode(F.concat("dropped", "added")).alias(
        "place", "product_id"
    )
    changes = diffs.withColumn("drops", F.size("dropped")).select(
        "*", exploded_products
    )
    keys = ("user_id", "block", "step", "aisle_id")
    product_id = F.col("product_id")
    is_dropped = F.col("is_dropped")
    window = Window.partitionBy(*keys)
    return (
        with_product_hierarchy(changes, catalog)
        .filter("user_id IS NOT NULL AND aisle_id IS NOT NULL")
        .filter(F.col("page") == aisle_page)
        .select(
            *keys, product_id, (F.col("place") < F.col("drops")).alias("is_dropped")
        )
        .withColumn(
            "has_both", F.min(is_dropped).over(window) != F.max(is_dropped).over(window)
        )
        .filter("has_both")
        .groupBy(*keys)
        .agg(
            F.collect_set(F.when(is_dropped, product_id)).alias("dropped"),
            F.collect_set(F.when(~is_dropped, product_id)).alias("added"),
        )
    )


def purchase_streaks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive baskets containing the same product.

    Uses the gaps-and-islands pattern: ``basket_no`` and ``purchase_no`` increase together within a
    streak, so their difference identifies it.
    """
    sequences = UserSequences.of(orders)
    user_purchases = sequences.purchases(lines)
    streak_length = F.col("length")
    return (
        sequences.per_product(user_purchases, "basket_no")
        .rows()
        .groupBy("user_id", "product_id", F.col("basket_no") - F.col("purchase_no"))
        .agg(
            F.count("*").alias("length"),
            F.bool_or(F.col("basket_no") == F.col("user_baskets")).alias("is_current"),
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(streak_length).alias("basket_count"),
            F.count("*").alias("streak_count"),
            F.max(streak_length).alias("longest_streak"),
            F.max(F.when(F.col("is_current"), streak_length).otherwise(0)).alias(
                "current_streak"
            ),
        )
    )


def repurchase_cycles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's mean and exact median days between purchases by the same user."""
    sequences = UserSequences.of(orders)
    user_purchases = purchases(sequences.timeline().rows(), lines)
    histogram = materialize(
        sequences.per_product(user_purchases, "sequence_no")
        .with_previous(previous_day="user_day")
        .rows()
        .filter(F.col("purchase_no") > 1)
        .groupBy("product_id", (F.col("user_day") - F.col("previous_day")).alias(VALUE))
        .agg(
            F.count("*").alias(FREQUENCY),
            F.count_if(F.col("purchase_no") == 2).alias("first_intervals"),
        )
    )
    return (
        with_cumulative_frequencies(histogram, ["product_id"])
        .groupBy("product_id")
        .agg(
            F.sum(FREQUENCY).alias("interval_count"),
            F.sum("first_intervals").alias("user_count"),
            (F.sum(F.col(VALUE) * F.col(FREQUENCY)) / F.sum(FREQUENCY)).alias(
                "mean_days"
            ),
            ranked_median().alias("median_days"),
        )
    )


def repeat_conversion(
    orders: DataFrame, lines: DataFrame, horizon: int = 3
) -> DataFrame:
    """Compute each product's repeat rate within ``horizon`` baskets of a user's first purchase.

    Only users with at least ``horizon`` baskets after that purchase are included. Otherwise recent
    first purchases would bias the rate downward.
    """
    sequences = UserSequences.of(orders)
    purchase_history = sequences.per_product(sequences.purchases(lines), "basket_no")
    is_first = F.col("purchase_no") == 1
    first_basket_no = F.coalesce("previous_no", "basket_no")
    trial_count = F.count_if(is_first)
    repeat_count = F.count_if(
        ~is_first & (F.col("basket_no") - first_basket_no <= horizon)
    )
    return (
        purchase_history.with_previous(previous_no="basket_no")
        .rows()
        .filter(
            (F.col("purchase_no") <= 2)
            & (F.col("user_baskets") - first_basket_no >= horizon)
        )
        .groupBy("product_id")
        .agg(
            trial_count.alias("triers"),
            repeat_count.alias("repeaters"),
            (repeat_count / trial_count).alias("repeat_rate"),
        )
    )


def reorders_by_gap(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute mean order size and reorder share by whole days since the previous order."""
    lines_by_order = prior_lines(lines).groupBy("order_id")
    totals = lines_by_order.agg(
        F.count("*").alias("lines"), F.count_if(is_reorder()).alias("reorders")
    )
    return (
        orders.select(
            "order_id", F.floor(valid_gap_days()).cast("int").alias("gap_days")
        )
        .dropna()
        .join(totals, "order_id")
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("lines").alias("mean_lines"),
            (F.sum("reorders") / F.sum("lines")).alias("reorder_share"),
            F.avg((F.col("reorders") == F.col("lines")).cast("int")).alias(
                "only_reorders_share"
            ),
        )
    )


@query
def consecutive_basket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products kept, added and dropped in each basket versus the user's previous one."""
    data = Dataset(spark, data_dir)
    return basket_overlaps(data.orders, data.lines)


@query
def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes from same-aisle product switches between consecutive baskets."""
    data = Dataset(spark, data_dir)
    return aisle_switches(data.orders, data.lines, data.catalog)


@query
def user_product_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's streaks of consecutive baskets containing the same product."""
    data = Dataset(spark, data_dir)
    return purchase_streaks(data.orders, data.lines)


@query
def product_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's repurchase interval in days."""
    data = Dataset(spark, data_dir)
    return repurchase_cycles(data.orders, data.lines)


@query
def product_repeat_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's repeat rate within three baskets of the first purchase."""
    data = Dataset(spark, data_dir)
    return repeat_conversion(data.orders, data.lines)


@query
def reorder_rate_by_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order size and reorder share by days since the previous order."""
    data = Dataset(spark, data_dir)
    return reorders_by_gap(data.orders, data.lines)
