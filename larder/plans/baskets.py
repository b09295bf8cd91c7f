"""Views of the order history shared by analyses and models.

A *basket* is the set of products on an order's prior lines, and a *purchase* is one product in one
basket. Baskets are shuffled and joined as *pages*: arrays of the products within one range of ids.
A typical basket is a single small page, and the id range bounds page size however large the order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.orders import valid_gap_days
from larder.operators.frames import shuffle_hash_join, estimate_partition_count
from larder.operators.hot_keys import find_hot_keys, split_by_hot_keys
from larder.operators.keys import count_rows_per_key
from larder.operators.ordered import OrderedGroups, with_group_aggregates
from larder.schemas import get_key_prefix
from larder.sources.scratch import materialize

# Sort key for a user's orders. The id breaks ties between duplicate order numbers.
ORDER_SORT_COLUMNS = ("order_number", "order_id")
# Product ids in the same page differ only in this many low-order bits.
PAGE_BITS = 16


def prior_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of prior orders. Train lines are labels and must not leak into features."""
    return lines.filter(F.col("source_set") == "prior")


def compute_cart_totals(lines: DataFrame) -> DataFrame:
    """Aggregate prior lines per order: ``size`` counts them and ``repeats`` sums ``reordered``."""
    carts = prior_lines(lines).groupBy(*get_key_prefix(lines), "order_id")
    return carts.agg(F.count("*").alias("size"), F.sum("reordered").alias("repeats"))


def build_basket_pages(lines: DataFrame) -> DataFrame:
    """Collect the distinct ``products`` on prior lines per order and page, cataloged or not."""
    page = F.shiftright("product_id", PAGE_BITS).alias("page")
    pages = prior_lines(lines).groupBy("order_id", page)
    return pages.agg(F.collect_set("product_id").alias("products"))


def count_lines_per_key(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply ``count_rows_per_key`` to a key that includes order and product.

    Lines are first repartitioned by order and page to a target partition size. Such keys are nearly
    all distinct, so partial aggregation before the shuffle would only waste memory.
    """
    paged = lines.withColumn("page", F.shiftright("product_id", PAGE_BITS))
    partitioned = paged.repartition(estimate_partition_count(lines), "order_id", "page")
    return count_rows_per_key(partitioned, [*key, "page"]).drop("page")


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per product, keeping its other columns."""
    return pages.withColumn("product_id", F.explode("products")).drop(
        "page", "products"
    )


def compute_basket_sizes(pages: DataFrame) -> DataFrame:
    """Count the products in each order, given the output of ``build_basket_pages``."""
    return pages.groupBy("order_id").agg(F.sum(F.size("products")).alias("basket_size"))


def count_baskets_per_product(pages: DataFrame) -> DataFrame:
    """Count the baskets that contain each product, given the output of ``build_basket_pages``."""
    return (
        explode_pages(pages)
        .groupBy("product_id")
        .agg(F.count("*").alias("basket_count"))
    )


def assemble_baskets(pages: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Assemble materialized ``build_basket_pages`` output for algorithms that need whole baskets.

    Return the regular baskets with all their ``products`` in one array, and any baskets too large
    for that as rows of ``order_id``, ``product_id`` and ``basket_size`` (None if there are none).
    """
    regular_df, hot_df = split_by_hot_keys(
        pages, find_hot_keys(explode_pages(pages), ["order_id"])
    )
    products = F.flatten(F.collect_list("products")).alias("products")
    if hot_df is not None:
        with_sizes = explode_pages(hot_df).join(
            materialize(compute_basket_sizes(hot_df)), "order_id"
        )
        hot_df = materialize(with_sizes.select("order_id", "product_id", "basket_size"))
    return materialize(regular_df.groupBy("order_id").agg(products)), hot_df


def filter_orders_with_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that have at least one prior line."""
    return orders.join(
        prior_lines(lines).select("order_id").distinct(), "order_id", "left_semi"
    )


def purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per basket and product for the given orders, with the order's columns."""
    return explode_pages(build_basket_pages(lines).join(orders, "order_id"))


def get_distinct_user_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per user and purchased product."""
    num_partitions = estimate_partition_count(orders, lines)
    products = prior_lines(lines).select("order_id", "product_id")
    purchases_df = shuffle_hash_join(
        products, orders.select("order_id", "user_id"), ["order_id"], num_partitions
    )
    return repartition_by_user(
        purchases_df.select("user_id", "product_id"),
        orders,
        num_partitions,
        "product_id",
    ).distinct()


def with_product_hierarchy(
    df: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each product's aisle and department ids. By default, uncataloged products are dropped."""
    return df.join(
        catalog.select("product_id", "aisle_id", "department_id"), "product_id", how
    )


def enrich_prior_lines(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add user, aisle and department ids to the prior lines of known orders and products.

    Duplicate lines are kept.
    """
    order_users = orders.select("order_id", "user_id")
    return with_product_hierarchy(prior_lines(lines), catalog).join(
        order_users, "order_id"
    )


def repartition_by_user(
    df: DataFrame, orders: DataFrame, num_partitions: int, *extra_keys: str
) -> DataFrame:
    """Repartition rows derived from ``orders`` so that per-user aggregates need no further shuffle.

    If any user has too many orders for one task, also partition by ``extra_keys`` to reduce skew.
    """
    user_keys = [*get_key_prefix(orders), "user_id"]
    keys = (
        user_keys
        if find_hot_keys(orders, user_keys) is None
        else [*user_keys, *extra_keys]
    )
    return df.repartition(num_partitions, *keys)


def partition_purchases_by_user(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``purchases`` of materialized orders, partitioned with ``repartition_by_user``.

    The partition count is derived from the input size.
    """
    num_partitions = estimate_partition_count(orders, lines)
    products = prior_lines(lines).select("order_id", "product_id")
    purchases_df = shuffle_hash_join(products, orders, ["order_id"], num_partitions)
    return repartition_by_user(
        purchases_df, orders, num_partitions, "order_id", "product_id"
    ).distinct()


def partition_enriched_lines_by_user(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the rows of ``enrich_prior_lines``, partitioned with ``repartition_by_user``.

    The partition count is derived from the input size.
    """
    num_partitions = estimate_partition_count(orders, lines)
    order_users = orders.select("order_id", "user_id")
    enriched = shuffle_hash_join(
        with_product_hierarchy(prior_lines(lines), catalog),
        order_users,
        ["order_id"],
        num_partitions,
    )
    return repartition_by_user(enriched, order_users, num_partitions, "order_id")


def count_department_purchases(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count purchases per user and department."""
    enriched = with_product_hierarchy(purchases(orders, lines), catalog)
    return enriched.groupBy("user_id", "department_id").agg(
        F.count("*").alias("purchases")
    )


def is_reorder() -> Column:
    """Return whether a line is flagged as a reorder. Stored flags are not necessarily 0 or 1."""
    return F.col("reordered") == 1


@dataclass(frozen=True)
class UserSequences:
    """Sorts each user's orders and purchases chronologically.

    ``busy_users`` holds the hot keys: users with too many orders for one task, such as a shared
    guest account. They are detected once, and every window over users or their products then
    distributes their rows across tasks.
    """

    orders: DataFrame
    busy_users: DataFrame | None

    @classmethod
    def of(cls, orders: DataFrame) -> UserSequences:
        return cls(orders, find_hot_keys(orders, ["user_id"]))

    def all_orders(self, *columns: str) -> OrderedGroups:
        """Return every order with the given columns and its per-user ``sequence_no``."""
        return self._per_user(self.orders, "sequence_no", columns)

    def timeline(self, *columns: str) -> OrderedGroups:
        """Return ``all_orders`` with ``user_day``, the whole days since the user's first order."""
        gap_days = F.when(F.col("sequence_no") > 1, F.floor(valid_gap_days()))
        ordered = self.all_orders("days_since_prior_order", *columns)
        return ordered.with_totals(user_day=F.coalesce(gap_days, F.lit(0)))

    def baskets(self, lines: DataFrame) -> DataFrame:
        """Return orders that have a basket, with ``basket_no`` and the user's total ``user_baskets``."""
        numbered = self._per_user(
            filter_orders_with_baskets(self.orders, lines), "basket_no", ()
        )
        with_counts = numbered.with_values(user_baskets=F.count("*")).rows()
        return with_counts.select("order_id", "user_id", "basket_no", "user_baskets")

    def purchases(self, lines: DataFrame) -> DataFrame:
        """Return one row per product in each of the ``baskets``."""
        return purchases(self.baskets(lines), lines)

    def per_product(self, purchases_df: DataFrame, sequence_col: str) -> OrderedGroups:
        """Number distinct purchases within each user and product as ``purchase_no``."""
        keys = ["user_id", "product_id"]
        return OrderedGroups.along(
            purchases_df, keys, sequence_col, "purchase_no", self.busy_users
        )

    def with_values(
        self, df: DataFrame, keys: list[str], **aggregates: Column
    ) -> DataFrame:
        """Add group aggregates. Each group must have at most a few rows per order of its user."""
        return with_group_aggregates(df, keys, self.busy_users, **aggregates)

    def _per_user(
        self, orders: DataFrame, position_col: str, columns: Sequence[str]
    ) -> OrderedGroups:
        projected = orders.select("user_id", *ORDER_SORT_COLUMNS, *columns)
        return OrderedGroups.of(
            projected, ["user_id"], ORDER_SORT_COLUMNS, position_col, self.busy_users
        )
