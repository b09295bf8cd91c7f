"""Store-wide basket data, materialized once for mining algorithms that make multiple passes."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.cooccurrence import Cooccurrence
from larder.plans.baskets import (
    count_baskets_per_product,
    build_basket_pages,
    compute_basket_sizes,
)
from larder.sources.scratch import materialize


def support_threshold(total: int, min_count: int, min_fraction: Fraction) -> int:
    """Return the smallest count that meets both ``min_count`` and ``min_fraction`` of ``total``."""
    return max(min_count, math.ceil(total * min_fraction))


class MarketBaskets:
    """Baskets built from all prior order lines, including those with unknown orders or products."""

    def __init__(self, lines: DataFrame):
        self.pages = materialize(build_basket_pages(lines))

    @cached_property
    def product_counts(self) -> DataFrame:
        """The ``basket_count`` of each product."""
        return materialize(count_baskets_per_product(self.pages))

    @cached_property
    def basket_total(self) -> int:
        return compute_basket_sizes(self.pages).count()

    def frequent_baskets(self, min_baskets: int) -> DataFrame:
        """Materialize the baskets, keeping only products in at least ``min_baskets`` baskets.

        An itemset's support cannot exceed that of its items, so no frequent itemset is lost.
        """
        return materialize(
            self._frequent(min_baskets, "order_id").filter(F.size("products") > 1)
        )

    def cooccurrence(self, min_baskets: int) -> Cooccurrence:
        """Return co-occurrence counts for products in at least ``min_baskets`` baskets."""
        pages = materialize(self._frequent(min_baskets, "order_id", "page"))
        return Cooccurrence(pages, "order_id", "products")

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs with ``product_a < product_b`` and ``pair_baskets >= min_baskets``.

        ``baskets_a`` and ``baskets_b`` are the basket counts of the individual products.
        """
        return (
            self.cooccurrence(min_baskets)
            .pairs(min_baskets)
            .toDF("product_a", "product_b", "pair_baskets")
            .join(self.product_counts.toDF("product_a", "baskets_a"), "product_a")
            .join(self.product_counts.toDF("product_b", "baskets_b"), "product_b")
        )

    def _frequent(self, min_baskets: int, *keys: str) -> DataFrame:
        frequent_products = self.product_counts.filter(
            F.col("basket_count") >= min_baskets
        )
        items = self.pages.select(*keys, F.explode("products").alias("product_id"))
        frequent_items = items.join(frequent_products, "product_id", "left_semi")
        return frequent_items.groupBy(*keys).agg(
            F.collect_list("product_id").alias("products")
        )
