"""Star schema export for a data warehouse: an order fact table with user and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.orders import retention_segment
from larder.operators.frames import union_all
from larder.parallel import map_concurrently
from larder.plans.baskets import is_reorder, with_product_hierarchy
from larder.registry import query
from larder.schemas import AUDIT_COLUMNS
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer

ORDER_FACTS = "fact_orders"
USER_DIMENSION = "dim_users"
PRODUCT_DIMENSION = "dim_products"
MANIFEST = "manifest"


def order_facts(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per order, aggregating lines from either source; counts default to zero."""
    order_products = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("lines"),
        F.bool_or(is_reorder()).alias("is_reorder"),
        F.min("add_to_cart_order").alias("position"),
    )
    count_exprs = {
        "line_count": F.sum("lines"),
        "product_count": F.count("*"),
        "reordered_products": F.count_if("is_reorder"),
        # These sets are bounded by the number of aisles and departments in the catalog.
        "aisle_count": F.size(F.collect_set("aisle_id")),
        "department_count": F.size(F.collect_set("department_id")),
    }
    measures = (
        with_product_hierarchy(order_products, catalog, "left")
        .groupBy("order_id")
        .agg(
            *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
            F.min(F.struct("position", "product_id"))["product_id"].alias(
                "first_product_id"
            ),
        )
    )
    facts = orders.drop("days_since_prior_order", *AUDIT_COLUMNS).join(
        measures, "order_id", "left"
    )
    return facts.fillna(dict.fromkeys(count_exprs, 0))


def user_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per user in the fact table. Users without prior orders have no segment."""
    prior_orders = F.count_if(F.col("eval_set") == "prior")
    return orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"),
        prior_orders.alias("prior_orders"),
        retention_segment(prior_orders).alias("retention_segment"),
    )


def export_star_schema(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame, target: Layer
) -> dict[str, DataFrame]:
    """Overwrite the three star schema tables and the manifest, and return all four as stored.

    The manifest lists each table's row count. It is truncated first and written last, so a loader
    that relies on it never reads a partially overwritten export.
    """
    tables = {
        ORDER_FACTS: order_facts(orders, lines, catalog),
        USER_DIMENSION: user_dimension(orders),
        PRODUCT_DIMENSION: catalog.drop(*AUDIT_COLUMNS),
    }
    target.write(MANIFEST, _build_manifest(tables).limit(0))
    written_dfs = map_concurrently(
        target.spark, lambda table: target.write(*table), tables.items()
    )
    stored_tables = dict(zip(tables, written_dfs))
    return stored_tables | {
        MANIFEST: target.write(MANIFEST, _build_manifest(stored_tables))
    }


def _build_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


@query
def warehouse_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to a new folder, and return the order fact table."""
    dataset = Dataset(spark, data_dir)
    target = Layer.scratch(spark, "export")
    return export_star_schema(dataset.orders, dataset.lines, dataset.catalog, target)[
        ORDER_FACTS
    ]
