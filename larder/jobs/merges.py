"""Jobs that merge a new load into existing tables.

Each job writes a new snapshot without modifying its inputs, so an interrupted run has no effect on
readers. ``initial`` is the base table to use when no snapshot has been committed yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.operators.rules import TableSpec, invalid_rows, required, valid_rows
from larder.parallel import run_concurrently
from larder.plans.merges import (
    PRODUCT_TRACKED_COLUMNS,
    merge_orders,
    product_observations,
    replace_baskets,
    build_scd2_history,
)
from larder.plans.silver import (
    LINES,
    ORDERS,
    PRODUCT_ID_RULES,
    combined_lines,
    parse_numeric_columns,
    typed_orders,
)
from larder.registry import query
from larder.schemas import (
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    SOURCE_FILE,
    TRAIN_FILE,
)
from larder.sources.dataset import Dataset
from larder.sources.snapshots import Snapshots

PRODUCT_OBSERVATIONS = "product_observations"
PRODUCT_VERSIONS = "product_versions"


def read_current_table(snapshots: Snapshots, spec: TableSpec) -> DataFrame | None:
    """Read a merged table from the latest snapshot, if any, without its change-tracking columns."""
    latest = snapshots.latest()
    return latest.read(spec.name).select(*spec.columns) if latest else None


def upsert_orders(
    snapshots: Snapshots, text: DataFrame, initial: DataFrame
) -> DataFrame:
    """Upsert raw orders into the stored table and return all orders with their ``change_type``."""
    return _merge(snapshots, ORDERS, merge_orders, typed_orders(text), initial)


def merge_baskets(
    snapshots: Snapshots, prior: DataFrame, train: DataFrame, initial: DataFrame
) -> DataFrame:
    """Replace every basket present in the raw lines and return all lines with their origin."""
    return _merge(
        snapshots, LINES, replace_baskets, combined_lines(prior, train), initial
    )


def track_products(
    snapshots: Snapshots, text: DataFrame, initial: DataFrame
) -> DataFrame:
    """Merge raw products into the SCD Type 2 product dimension and return it.

    Observations are stored alongside the dimension so that a late-arriving record can still split
    the version whose validity period contains it.
    """
    latest = snapshots.latest()
    existing = latest.read(PRODUCT_OBSERVATIONS) if latest else initial
    rules = (required(PRODUCTS_FILE.columns), *PRODUCT_ID_RULES)
    columns = ("product_id", LOADED_AT, *PRODUCT_TRACKED_COLUMNS)
    incoming = valid_rows(parse_numeric_columns(text, PRODUCTS_FILE), rules).select(
        *columns
    )
    observations = product_observations(existing.select(*columns).unionByName(incoming))
    with snapshots.next() as snapshot:
        observations = snapshot.write(PRODUCT_OBSERVATIONS, observations)
        return snapshot.write(PRODUCT_VERSIONS, build_scd2_history(observations))


def _merge(
    snapshots: Snapshots,
    spec: TableSpec,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    incoming: DataFrame,
    initial: DataFrame,
) -> DataFrame:
    existing = read_current_table(snapshots, spec)
    merged = merge_fn(
        initial if existing is None else existing, valid_rows(incoming, spec.rules)
    )
    with snapshots.next() as snapshot:
        written, _ = run_concurrently(
            snapshots.spark,
            lambda: snapshot.write(spec.name, merged),
            lambda: snapshot.quarantine.write(
                spec.name, invalid_rows(incoming, spec.rules)
            ),
        )
    return written


@query
def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the load's new and corrected orders into the history, keeping the latest version."""
    data = Dataset(spark, data_dir)
    merged = upsert_orders(
        Snapshots.scratch(spark, "orders"), data.text(ORDERS_FILE), data.orders
    )
    return merged.drop(SOURCE_FILE)


@query
def basket_replace_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load's baskets into the history, deleting products removed from a resent basket."""
    data = Dataset(spark, data_dir)
    snapshots = Snapshots.scratch(spark, "lines")
    merged = merge_baskets(
        snapshots, data.text(PRIOR_FILE), data.text(TRAIN_FILE), data.lines
    )
    return merged.drop(SOURCE_FILE)


@query
def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name and aisle changes as SCD Type 2 versions with validity periods."""
    data = Dataset(spark, data_dir)
    snapshots = Snapshots.scratch(spark, "products")
    return track_products(snapshots, data.text(PRODUCTS_FILE), data.catalog)
