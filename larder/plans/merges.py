"""Merge a new load into stored tables. Reapplying the same load is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import (
    shuffle_hash_join,
    estimate_partition_count,
    top_per_group,
)
from larder.operators.hot_keys import find_hot_keys
from larder.operators.key_filter import KeyFilter
from larder.operators.keys import flag_orphans
from larder.operators.ordered import OrderedGroups
from larder.operators.rules import TableSpec
from larder.plans.baskets import PAGE_BITS
from larder.plans.gold import USER_PRODUCT_KEY, get_additive_measures
from larder.schemas import LINE_COLUMNS, LOADED_AT, ORDER_COLUMNS, SOURCE_FILE
from larder.sources.scratch import materialize

CHANGE_TYPE = "change_type"
ORIGIN = "origin"
PRODUCT_TRACKED_COLUMNS = ("product_name", "aisle_id", "department_id")

_ORDER_VALUE_COLUMNS = ORDER_COLUMNS[1:]
# Tolerance for floating-point differences in averages caused by summation order.
_MEAN_TOLERANCE = 1e-9


def merge_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert orders, keeping the latest loaded version of each and adding its change type.

    Incoming versions with the same load timestamp are tie-broken by value, so the result doesn't
    depend on row order. An incoming row replaces a stored row with the same timestamp.
    """
    version = F.struct(
        LOADED_AT, F.struct(*_ORDER_VALUE_COLUMNS).alias("values"), SOURCE_FILE
    )
    latest_incoming = incoming.groupBy("order_id").agg(F.max(version).alias("new"))
    old, new = F.col("old"), F.col("new")
    merged_row = F.when(old[LOADED_AT] > new[LOADED_AT], old).otherwise(
        F.coalesce(new, old)
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(merged_row["values"] == old["values"], "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select("order_id", version.alias("old"))
        .join(latest_incoming, "order_id", "full")
        .select("order_id", merged_row.alias("row"), change_type.alias(CHANGE_TYPE))
        .select(
            "order_id",
            "row.values.*",
            f"row.{LOADED_AT}",
            f"row.{SOURCE_FILE}",
            CHANGE_TYPE,
        )
    )


def replace_baskets(
    stored: DataFrame, incoming: DataFrame, *, as_changes: bool = False
) -> DataFrame:
    """Merge order lines, replacing all lines of each resent order, and tag each with its origin.

    Incoming lines are deduplicated per order and product, preferring the latest load, then train
    over prior, then the greatest values. With ``as_changes``, all deduplicated incoming lines are
    tagged ``added``, and the lines they replace are also returned, tagged ``removed``.
    """
    version = F.struct(
        LOADED_AT, "source_set", "add_to_cart_order", "reordered", SOURCE_FILE
    )
    paged = incoming.withColumn("page", F.shiftright("product_id", PAGE_BITS))
    repartitioned = paged.repartition(
        estimate_partition_count(incoming), "order_id", "page"
    )
    latest_versions = repartitioned.groupBy("order_id", "page", "product_id").agg(
        F.max(version).alias("line")
    )
    deduplicated = latest_versions.select("*", "line.*")
    incoming_filter = KeyFilter(incoming, "order_id")
    candidates = materialize(incoming_filter.candidates(stored))
    superseded = incoming_filter.matching(stored, candidates)
    unchanged = incoming_filter.others(stored, candidates)

    def with_origin(lines: DataFrame, origin: Column | str) -> DataFrame:
        columns = (*LINE_COLUMNS, "source_set", LOADED_AT, SOURCE_FILE)
        return lines.select(*columns, F.lit(origin).alias(ORIGIN))

    if as_changes:
        changes = with_origin(deduplicated, "added").unionByName(
            with_origin(superseded, "removed")
        )
    else:
        origin = F.when(F.col("is_new"), "new").otherwise("replaced")
        changes = with_origin(
            flag_orphans(deduplicated, superseded, ["order_id"], "is_new"), origin
        )
    return with_origin(unchanged, "kept").unionByName(changes)


def merge_catalog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert products, keeping the latest loaded row and breaking ties by the greatest values."""
    sort_order = [
        F.desc(name)
        for name in (LOADED_AT, *PRODUCT_TRACKED_COLUMNS, "aisle", "department")
    ]
    combined = stored.unionByName(incoming.select(*stored.columns))
    return top_per_group(combined, ["product_id"], [*sort_order, SOURCE_FILE], 1).drop(
        "rank_no"
    )


def product_observations(products: DataFrame) -> DataFrame:
    """Deduplicate to one state per product and load timestamp, keeping the greatest values."""
    state = F.max(F.struct(*PRODUCT_TRACKED_COLUMNS)).alias("state")
    return (
        products.groupBy("product_id", LOADED_AT)
        .agg(state)
        .select("*", "state.*")
        .drop("state")
    )


def build_scd2_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per run of consecutive identical product states."""
    product_key = ["product_id"]
    hot_keys = find_hot_keys(observations, product_key)
    states = observations.select(
        *product_key,
        F.col(LOADED_AT).alias("valid_from"),
        F.struct(*PRODUCT_TRACKED_COLUMNS).alias("state"),
    )
    is_new_version = ~F.col("state").eqNullSafe(F.col("previous"))
    versions = (
        OrderedGroups.of(
            states, product_key, ["valid_from"], "observation_no", hot_keys
        )
        .with_previous(previous="state")
        .with_totals(version_no=is_new_version.cast("int"))
        .rows()
        .filter(is_new_version)
    )
    newest_first = OrderedGroups.of(
        versions, product_key, [F.desc("valid_from")], "age", hot_keys
    )
    return (
        newest_first.with_previous(valid_to="valid_from")
        .rows()
        .select(
            *product_key,
            F.col("version_no").cast("int"),
            "state.*",
            "valid_from",
            "valid_to",
            (F.col("age") == 1).alias("is_current"),
        )
    )


def add_reorder_totals(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge two ``reorder_totals`` tables by re-aggregating per user and product."""
    combined = stored.unionByName(increment)
    return combined.groupBy(*USER_PRODUCT_KEY).agg(
        *(
            F.sum(c).alias(c)
            for c in ("times_ordered", "times_reordered", "cart_position_sum")
        ),
        F.max("last_order_number").alias("last_order_number"),
    )


def with_change_type(totals: DataFrame, before: DataFrame) -> DataFrame:
    """Tag each ``reorder_totals`` row as inserted, updated or unchanged relative to ``before``."""
    values = F.struct(*totals.drop(*USER_PRODUCT_KEY).columns)
    old = before.select(*USER_PRODUCT_KEY, values.alias("old"))
    change_type = F.when(F.isnull("old"), "inserted").when(
        F.col("old") != values, "updated"
    )
    joined = totals.join(old, list(USER_PRODUCT_KEY), "left")
    return joined.withColumn(CHANGE_TYPE, change_type.otherwise("unchanged")).drop(
        "old"
    )


def mart_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff two snapshots of a mart, returning each changed key with its new values as JSON."""
    value_columns = [name for name in after.columns if name not in spec.key]

    def build_equality_sql(name: str) -> str:
        is_equal = f"old.{name} <=> new.{name}"
        is_close = f"(abs(old.{name} - new.{name}) <= {_MEAN_TOLERANCE}) IS TRUE"
        return (
            f"({is_equal} OR {is_close})"
            if spec.columns[name] == "double"
            else is_equal
        )

    old = before.select(*spec.key, F.struct(*value_columns).alias("old"))
    new = after.select(*spec.key, F.struct(*value_columns).alias("new"))
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    count_column = get_additive_measures(spec)[0]
    return (
        shuffle_hash_join(
            new, old, spec.key, estimate_partition_count(before, after), "full"
        )
        .filter(f"NOT ({' AND '.join(map(build_equality_sql, value_columns))})")
        .select(
            F.lit(spec.name).alias("mart"),
            F.array(*spec.key).cast("array<bigint>").alias("mart_key"),
            change_type.otherwise("updated").alias(CHANGE_TYPE),
            F.col("old")[count_column].alias("old_count"),
            F.col("new")[count_column].alias("new_count"),
            F.to_json("new", {"ignoreNullFields": "false"}).alias("new_values"),
        )
    )
