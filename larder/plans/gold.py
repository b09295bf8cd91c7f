"""Gold layer: five marts built from the silver orders, lines and catalog tables.

Inputs must have passed the relationship audit's uniqueness checks on order and product ids. If
they have a ``delivery_id`` column, each mart is computed per delivery within one DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.orders import SEGMENT_MIN_ORDERS, is_weekend, retention_segment
from larder.operators.frames import (
    shuffle_hash_join,
    estimate_partition_count,
    union_all,
)
from larder.operators.key_filter import KeyFilter
from larder.operators.partitions import pack_adjacent_rows
from larder.operators.rules import Rule, TableSpec, one_of, positive, required, within
from larder.plans.baskets import repartition_by_user, compute_cart_totals, prior_lines
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.schemas import (
    AUDIT_COLUMNS,
    EVAL_SETS,
    GAP_CAP_DAYS,
    LOADED_AT,
    NUMERIC_TYPES,
    get_key_prefix,
    typed_columns,
)

TIME_SLOT = ("order_dow", "order_hour_of_day")
USER_PRODUCT_KEY = ("user_id", "product_id")

_ORDER_ATTRIBUTES = ("order_id", "days_since_prior_order", *TIME_SLOT)

# Callback that saves the product totals for incremental updates and returns the stored DataFrame.
StoreTotals = Callable[[DataFrame], DataFrame]


def _mart_spec(
    name: str,
    key: tuple[str, ...],
    measures: Mapping[str, str],
    rules: list[Rule],
    sort_by: tuple[str, ...] = (),
) -> TableSpec:
    """Build a mart spec with key, measure and build timestamp columns, all non-nullable."""
    columns = {**typed_columns(*key), **measures, **typed_columns(LOADED_AT)}
    return TableSpec(name, columns, key, (required(columns), *rules), sort_by)


USER_BEHAVIOR = _mart_spec(
    "user_behavior",
    key=("user_id",),
    measures={
        "total_orders": "bigint",
        "total_products": "bigint",
        "unique_products": "bigint",
        "reorder_rate": "double",
        "avg_days_between_orders": "double",
        "avg_order_dow": "double",
        "avg_order_hour": "double",
        "weekend_order_ratio": "double",
        "avg_basket_size": "double",
    },
    rules=[
        *map(
            positive,
            ("total_orders", "total_products", "unique_products", "avg_basket_size"),
        ),
        within("reorder_rate", 0, 1),
        within("weekend_order_ratio", 0, 1),
        within("avg_order_dow", 0, 6),
        within("avg_order_hour", 0, 23),
        within("avg_days_between_orders", 0, GAP_CAP_DAYS),
    ],
)


def user_behavior(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute volume, reorder rate and timing metrics per user over orders with prior lines.

    Lines are joined to orders once, then aggregated both per order and per product, so every order
    has equal weight in the timing averages regardless of size. The order's ``eval_set`` is ignored.
    """
    order_key = [*get_key_prefix(orders), "order_id"]
    user_key = [*get_key_prefix(orders), "user_id"]
    num_partitions = estimate_partition_count(orders, lines)
    is_order = F.col("is_order")
    partial_aggs = (
        shuffle_hash_join(prior_lines(lines), orders, order_key, num_partitions)
        .withColumn("is_order", F.explode(F.lit([True, False])))
        .withColumn("product_id", F.when(~is_order, F.col("product_id")))
        .groupBy(*user_key, *_ORDER_ATTRIBUTES, "is_order", "product_id")
        .agg(F.count("*").alias("size"), F.sum("reordered").alias("repeats"))
        .select(
            *user_key,
            "product_id",
            *(
                F.when(is_order, F.col(c)).alias(c)
                for c in (*_ORDER_ATTRIBUTES, "size", "repeats")
            ),
        )
    )
    deduplicated = repartition_by_user(
        partial_aggs, orders, num_partitions, "order_id", "product_id"
    ).distinct()
    return _aggregate_user_behavior(deduplicated, F.count("product_id"))


def user_behavior_beside(
    orders: DataFrame, lines: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute ``user_behavior`` by reusing the ``reorder_features`` of the same tables.

    The features already list each user's products, so only one row per order is shuffled.
    """
    order_key = [*get_key_prefix(orders), "order_id"]
    user_key = [*get_key_prefix(orders), "user_id"]
    num_partitions = estimate_partition_count(orders)
    carts = shuffle_hash_join(
        compute_cart_totals(lines), orders, order_key, num_partitions
    )
    product_counts = features.groupBy(*user_key).agg(
        F.count("product_id").alias("products")
    )
    partial_aggs = (
        repartition_by_user(
            carts.unionByName(product_counts, allowMissingColumns=True),
            orders,
            num_partitions,
            "order_id",
        )
        .groupBy(*user_key, *_ORDER_ATTRIBUTES)
        .agg(*(F.sum(name).alias(name) for name in ("size", "repeats", "products")))
    )
    return _aggregate_user_behavior(partial_aggs, F.sum("products"))


def _aggregate_user_behavior(
    partial_aggs: DataFrame, unique_products: Column
) -> DataFrame:
    """Aggregate the user mart from one row per order, plus separate rows for the product count."""
    basket_size = F.col("size")
    reorder_count = F.col("repeats")
    user_metrics = partial_aggs.groupBy(*get_key_prefix(partial_aggs), "user_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum(basket_size).alias("total_products"),
        unique_products.alias("unique_products"),
        F.avg(basket_size).alias("avg_basket_size"),
        (F.sum(reorder_count) / F.sum(basket_size)).alias("reorder_rate"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
        F.avg("order_dow").alias("avg_order_dow"),
        F.avg("order_hour_of_day").alias("avg_order_hour"),
        F.avg(is_weekend().cast("int")).alias("weekend_order_ratio"),
    )
    return _select_mart_columns(user_metrics, USER_BEHAVIOR)


REORDER_FEATURES = _mart_spec(
    "reorder_features",
    key=USER_PRODUCT_KEY,
    measures={
        "times_ordered": "bigint",
        "times_reordered": "bigint",
        "avg_cart_position": "double",
        "last_order_number": "int",
        "reorder_ratio": "double",
    },
    rules=[
        *map(positive, ("times_ordered", "avg_cart_position", "last_order_number")),
        within("times_reordered", 0, "times_ordered"),
        within("reorder_ratio", 0, 1),
    ],
)


def reorder_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute purchase frequency, average cart position and recency per user and product."""
    return _select_mart_columns(
        with_reorder_ratios(reorder_totals(orders, lines)), REORDER_FEATURES
    )


def reorder_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the totals for the reorder features. Unlike averages, they merge across loads."""
    key_prefix = get_key_prefix(orders)
    num_partitions = estimate_partition_count(orders, lines)
    purchases = shuffle_hash_join(
        prior_lines(lines), orders, [*key_prefix, "order_id"], num_partitions
    )
    return (
        repartition_by_user(purchases, orders, num_partitions, "product_id")
        .groupBy(*key_prefix, *USER_PRODUCT_KEY)
        .agg(
            F.count("*").alias("times_ordered"),
            F.sum("reordered").alias("times_reordered"),
            F.sum("add_to_cart_order").alias("cart_position_sum"),
            F.max("order_number").alias("last_order_number"),
        )
    )


def with_reorder_ratios(totals: DataFrame) -> DataFrame:
    """Add the average cart position and reorder ratio to the output of ``reorder_totals``."""
    times_ordered = F.col("times_ordered")
    return totals.withColumns(
        {
            "avg_cart_position": F.col("cart_position_sum") / times_ordered,
            "reorder_ratio": F.col("times_reordered") / times_ordered,
        }
    )


PRODUCT_PERFORMANCE = _mart_spec(
    "product_performance",
    key=("product_id",),
    measures={
        **typed_columns(
            "product_name", "aisle_id", "aisle", "department_id", "department"
        ),
        "total_orders": "bigint",
        "unique_orders": "bigint",
        "reorder_rate": "double",
        "avg_cart_position": "double",
    },
    rules=[
        *map(positive, ("total_orders", "unique_orders", "avg_cart_position")),
        within("reorder_rate", 0, 1),
    ],
)


def product_performance(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute metrics per sold catalog product. ``total_orders`` counts lines, even duplicates."""
    return _build_product_mart(_compute_product_totals(lines), catalog)


def screened_product_performance(
    lines: DataFrame, catalog: DataFrame, store: StoreTotals = lambda totals: totals
) -> DataFrame:
    """Compute ``product_performance``, shuffling only orders that may have duplicate products.

    Finding those orders requires extra scans, one of them in Python, and a bounded-size broadcast.
    """
    key = [*get_key_prefix(lines), "product_id", "order_id"]
    sales_lines = prior_lines(lines)
    num_partitions = estimate_partition_count(lines)
    duplicate_filter = _find_orders_with_possible_duplicates(
        sales_lines, num_partitions
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("order_id"))
    numbered_lines = (
        duplicate_filter.candidates(sales_lines)
        .repartition(num_partitions, *key)
        .withColumn("copy_no", row_number)
    )
    unique_lines = duplicate_filter.ruled_out(sales_lines).withColumn(
        "copy_no", F.lit(1)
    )
    unique_orders = F.count(F.when(F.col("copy_no") == 1, F.col("order_id")))
    return _build_product_mart(
        store(_sum_sales(numbered_lines.union(unique_lines), unique_orders)), catalog
    )


def update_product_performance(
    totals: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    catalog: DataFrame,
    store: StoreTotals,
) -> DataFrame:
    """Update ``product_performance`` from stored totals and the full baskets replaced since then.

    Assumes the ``added`` baskets have no duplicate products, which the merge guarantees.
    """
    product_key = [*get_key_prefix(totals), "product_id"]
    measure_columns = totals.drop(*product_key).columns
    removed_delta = _compute_product_totals(removed).withColumns(
        {name: -F.col(name) for name in measure_columns}
    )
    added_delta = _sum_sales(prior_lines(added), F.count("order_id"))
    updated_totals = (
        union_all([totals, removed_delta, added_delta])
        .groupBy(*product_key)
        .agg(*(F.sum(name).alias(name) for name in measure_columns))
        .filter(F.col("total_orders") > 0)
    )
    return _build_product_mart(store(updated_totals), catalog)


def _compute_product_totals(lines: DataFrame) -> DataFrame:
    """Compute product totals, shuffling by product and order to avoid distinct-count skew."""
    product_key = [*get_key_prefix(lines), "product_id"]
    sales_lines = prior_lines(lines).repartition(
        estimate_partition_count(lines), *product_key, "order_id"
    )
    return _sum_sales(sales_lines, F.count_distinct("order_id"))


def _sum_sales(sales_lines: DataFrame, unique_orders: Column) -> DataFrame:
    """Aggregate sales per product, including products that may only be cataloged later."""
    return sales_lines.groupBy(*get_key_prefix(sales_lines), "product_id").agg(
        F.count("*").alias("total_orders"),
        unique_orders.alias("unique_orders"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_count"),
        F.sum("add_to_cart_order").alias("cart_position_sum"),
        F.count("add_to_cart_order").alias("cart_position_count"),
    )


def _build_product_mart(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    product_key = [*get_key_prefix(totals), "product_id"]
    sales = totals.withColumns(
        {
            "reorder_rate": F.try_divide("reordered_sum", "reordered_count"),
            "avg_cart_position": F.try_divide(
                "cart_position_sum", "cart_position_count"
            ),
        }
    )
    return _select_mart_columns(
        catalog.drop(*AUDIT_COLUMNS).join(sales, product_key), PRODUCT_PERFORMANCE
    )


def _find_orders_with_possible_duplicates(
    lines: DataFrame, num_partitions: int
) -> KeyFilter:
    """Build a key filter for orders whose lines are non-contiguous or have duplicate products."""
    is_distinct = F.size(F.array_distinct("product_id")) == F.size("product_id")
    order_flags = (
        pack_adjacent_rows(lines, ["order_id"], ["product_id"])
        .select("order_id", is_distinct.alias("is_distinct"))
        .repartition(num_partitions, "order_id")
        .groupBy("order_id")
        .agg(((F.count("*") == 1) & F.bool_and("is_distinct")).alias("is_plain"))
    )
    return KeyFilter(order_flags.filter("NOT is_plain"), "order_id")


RETENTION_METRICS = _mart_spec(
    "retention_metrics",
    key=("user_id",),
    measures={"total_orders": "bigint", "retention_segment": "string"},
    rules=[positive("total_orders"), one_of("retention_segment", SEGMENT_MIN_ORDERS)],
)


def retention_metrics(orders: DataFrame) -> DataFrame:
    """Count each user's prior orders, with or without lines, and assign a retention segment."""
    order_count = F.count("*")
    return (
        orders.filter(F.col("eval_set") == "prior")
        .groupBy(*get_key_prefix(orders), "user_id")
        .agg(
            order_count.alias("total_orders"),
            retention_segment(order_count).alias("retention_segment"),
        )
    )


TEMPORAL_VOLUME = _mart_spec(
    "temporal_volume",
    key=TIME_SLOT,
    measures={"order_count": "bigint"},
    rules=[
        within("order_dow", 0, 6),
        within("order_hour_of_day", 0, 23),
        positive("order_count"),
    ],
    sort_by=TIME_SLOT,
)


def temporal_volume(orders: DataFrame) -> DataFrame:
    """Count the orders in ``EVAL_SETS`` for each observed day of week and hour."""
    orders_by_slot = orders.filter(F.col("eval_set").isin(*EVAL_SETS)).groupBy(
        *get_key_prefix(orders), *TIME_SLOT
    )
    return orders_by_slot.agg(F.count("*").alias("order_count"))


def get_additive_measures(spec: TableSpec) -> list[str]:
    """Return a mart's numeric columns, excluding keys and ids, with its primary count first."""
    numeric_columns = (
        name for name, data_type in spec.columns.items() if data_type in NUMERIC_TYPES
    )
    return [
        name
        for name in numeric_columns
        if name not in spec.key and not name.endswith("_id")
    ]


def _select_mart_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the mart's columns in order, except the build timestamp, which the job adds."""
    return rows.select(
        *get_key_prefix(rows), *(name for name in spec.columns if name != LOADED_AT)
    )


@dataclass(frozen=True)
class Mart:
    """A gold table's spec, silver source tables and build function."""

    spec: TableSpec
    sources: tuple[TableSpec, ...]
    build: Callable[..., DataFrame]

    def of(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the mart from silver tables keyed by name, without the build timestamp."""
        return self.build(*(tables[source.name] for source in self.sources))


MARTS = (
    Mart(USER_BEHAVIOR, (ORDERS, LINES), user_behavior),
    Mart(REORDER_FEATURES, (ORDERS, LINES), reorder_features),
    Mart(PRODUCT_PERFORMANCE, (LINES, CATALOG), product_performance),
    Mart(RETENTION_METRICS, (ORDERS,), retention_metrics),
    Mart(TEMPORAL_VOLUME, (ORDERS,), temporal_volume),
)
