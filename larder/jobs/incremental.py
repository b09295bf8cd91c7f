"""Incrementally update the reorder features from newly loaded rows.

Only rows affected by an increment are joined and aggregated. Its keys are counted and broadcast if
the set is small, so the order history and the mart can be filtered without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import utc_month
from larder.operators.frames import build_key_set, top_per_group
from larder.parallel import map_concurrently
from larder.plans.baskets import prior_lines
from larder.plans.gold import (
    REORDER_FEATURES,
    USER_PRODUCT_KEY,
    reorder_totals,
    with_reorder_ratios,
)
from larder.plans.merges import CHANGE_TYPE, add_reorder_totals, with_change_type
from larder.registry import query
from larder.schemas import LINE_COLUMNS, LOADED_AT
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize
from larder.sources.snapshots import Snapshots

# In addition to the mart, each snapshot stores its increment's orders and lines, plus all lines
# whose order has not arrived yet.
NEW_ORDERS = "new_orders"
NEW_LINES = "new_lines"
PENDING_LINES = "waiting_lines"

_ORDER_COLUMNS = ("order_id", "user_id", "order_number")


def apply_increment(
    snapshots: Snapshots, increment_id: str, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Apply newly loaded orders and lines to the stored mart and return the updated mart.

    A line is counted once both it and its order have arrived, whichever comes first. If an order is
    resent, the latest version also applies to its existing lines. All tables are committed together
    under ``increment_id``. Already committed IDs are skipped, so reruns are idempotent.
    """
    if not snapshots.has_label(increment_id):
        load_no = len(snapshots.committed())
        orders = _latest_orders(
            orders.select(*_ORDER_COLUMNS, LOADED_AT, F.lit(load_no).alias("load_no"))
        )
        lines = prior_lines(lines).select(*LINE_COLUMNS, "source_set")
        with snapshots.next(increment_id) as snapshot:
            orders = snapshot.write(NEW_ORDERS, orders)
            totals, pending = (
                _update_totals(snapshots, orders, lines)
                if load_no
                else _start(orders, lines)
            )
            mart = with_reorder_ratios(totals)
            tables = {
                REORDER_FEATURES.name: mart,
                PENDING_LINES: pending,
                NEW_LINES: lines,
            }
            map_concurrently(
                snapshots.spark, lambda table: snapshot.write(*table), tables.items()
            )
    mart = snapshots.latest().read(REORDER_FEATURES.name)
    return mart.select(
        *(c for c in REORDER_FEATURES.columns if c != LOADED_AT), CHANGE_TYPE
    )


def _start(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the totals and pending lines after the first increment."""
    totals = reorder_totals(orders, lines).withColumn(CHANGE_TYPE, F.lit("inserted"))
    return totals, lines.join(orders, "order_id", "left_anti")


def _update_totals(
    snapshots: Snapshots, orders: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the totals and pending lines after a subsequent increment."""
    previous_snapshot = snapshots.latest()
    order_history = snapshots.read_all(NEW_ORDERS)
    unprocessed_lines = lines.unionByName(previous_snapshot.read(PENDING_LINES))
    order_ids = build_key_set(
        orders.select("order_id").union(unprocessed_lines.select("order_id"))
    )
    previous_orders = materialize(
        _latest_orders(order_history.join(order_ids, "order_id", "left_semi"))
    )
    current_orders = materialize(_latest_orders(previous_orders.unionByName(orders)))
    delta_totals = materialize(reorder_totals(current_orders, unprocessed_lines))
    stored_totals = previous_snapshot.read(REORDER_FEATURES.name).select(
        *delta_totals.columns
    )

    keys = build_key_set(delta_totals.select(*USER_PRODUCT_KEY))
    affected, unchanged = (
        stored_totals.join(keys, keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    totals = with_change_type(add_reorder_totals(affected, delta_totals), affected)
    totals = totals.unionByName(unchanged.withColumn(CHANGE_TYPE, F.lit("unchanged")))

    # A max order number can't be retracted incrementally, so recompute users with amended orders.
    users = build_key_set(_users_of_amended_orders(previous_orders, current_orders))
    if not users.isEmpty():
        all_lines = snapshots.read_all(NEW_LINES).unionByName(lines)
        recomputed = _totals_for_users(
            users, order_history.unionByName(orders), all_lines
        )
        recomputed = with_change_type(
            recomputed, stored_totals.join(users, "user_id", "left_semi")
        )
        totals = totals.join(users, "user_id", "left_anti").unionByName(recomputed)
    return totals, unprocessed_lines.join(current_orders, "order_id", "left_anti")


def _latest_orders(order_versions: DataFrame) -> DataFrame:
    newest_first = [
        F.desc(name) for name in (LOADED_AT, "load_no", "user_id", "order_number")
    ]
    return top_per_group(order_versions, ["order_id"], newest_first, 1).drop("rank_no")


def _users_of_amended_orders(
    previous_orders: DataFrame, current_orders: DataFrame
) -> DataFrame:
    joined = previous_orders.alias("was").join(current_orders.alias("now"), "order_id")
    amended = joined.filter(
        "was.user_id != now.user_id OR was.order_number != now.order_number"
    )
    return amended.selectExpr("explode(array(was.user_id, now.user_id)) AS user_id")


def _totals_for_users(
    users: DataFrame, order_versions: DataFrame, lines: DataFrame
) -> DataFrame:
    order_ids = build_key_set(
        order_versions.join(users, "user_id", "left_semi").select("order_id")
    )
    orders, lines = (
        df.join(order_ids, "order_id", "left_semi") for df in (order_versions, lines)
    )
    return reorder_totals(
        _latest_orders(orders).join(users, "user_id", "left_semi"), lines
    )


@query
def reorder_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reorder mart without the latest load month, then apply that month incrementally."""
    data = Dataset(spark, data_dir)
    load_times = data.orders.select(LOADED_AT).unionByName(data.lines.select(LOADED_AT))
    last_month = load_times.agg(utc_month(F.max(LOADED_AT))).first()[0]
    month_start = F.lit(last_month and f"{last_month}T00:00:00Z").cast("timestamp")
    is_base = F.col(LOADED_AT) < month_start

    snapshots = Snapshots.scratch(spark, "reorder-features")
    apply_increment(
        snapshots, "base", data.orders.filter(is_base), data.lines.filter(is_base)
    )
    return apply_increment(
        snapshots,
        str(last_month),
        data.orders.filter(~is_base),
        data.lines.filter(~is_base),
    )
