"""Test that larger inputs increase task count rather than task size. The dataset is synthetic."""

import re
from types import SimpleNamespace

import pytest

from larder.analytics.assortment import product_hierarchy_rollup
from larder.analytics.estimates import reorder_share_intervals
from larder.audits.history import invalid_carts, mart_differences, mart_rule_violations
from larder.mining.pairs import recommend_products
from larder.models import forecasts
from larder.operators import itemsets
from larder.plans import gold
from larder.plans.relationships import build_relationship_report
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.settings import MAX_GROUP_ROWS, MAX_TASK_CELLS, MAX_TASK_ROWS
from tests.builders import make_typed_df
from tests.support import configured, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def shop(spark):
    """Build data for 20 users, each with four prior orders and one train order of five lines each."""
    eval_sets = {order: "train" if order % 5 == 4 else "prior" for order in range(100)}
    orders = [
        (order, order // 5, name, order % 5 + 1, 0, 8, 3.0)
        for order, name in eval_sets.items()
    ]
    lines = [
        (o, (o + 7 * n) % 40, n + 1, n % 2, eval_sets[o])
        for o in eval_sets
        for n in range(5)
    ]
    id_exprs = (
        "id AS product_id",
        "id % 8 AS aisle_id",
        "int(id % 2) AS department_id",
    )
    name_exprs = (
        f"'name' AS {column}" for column in ("product_name", "aisle", "department")
    )
    return SimpleNamespace(
        orders=make_typed_df(spark, ORDERS, *orders),
        lines=make_typed_df(spark, LINES, *lines),
        catalog=spark.range(40).selectExpr(*id_exprs, *name_exprs),
    )


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limit so that the order lines require at least ten tasks."""
    with configured(spark, {MAX_TASK_ROWS.key: 40}):
        yield


def max_shuffle_partitions(df, *keys):
    """Return the largest partition count of any hash shuffle on exactly these keys, or 0 if none."""
    key_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({key_pattern}(\d+)\)", physical_plan(df)
    )
    return max(map(int, partition_counts), default=0)


def test_recommendation_scoring_partitions_scale_with_workload(spark, shop):
    with configured(spark, {MAX_TASK_CELLS.key: 3_000}):
        assert (
            max_shuffle_partitions(
                recommend_products(shop.orders, shop.lines), "user_id"
            )
            >= 10
        )


def test_basket_block_size_accounts_for_index_memory(spark, monkeypatch):
    count_extensions = itemsets._count_extensions

    def count_with_memory_limit(block, frequent):
        if block.num_rows * 2 * 8 > 3_200:
            raise MemoryError(f"{block.num_rows} baskets in one block")
        return count_extensions(block, frequent)

    monkeypatch.setattr(itemsets, "_count_extensions", count_with_memory_limit)
    baskets_df = spark.range(1_000).selectExpr("id AS owner", "array(0L, 1L) AS items")
    item_counts_df = spark.range(2).selectExpr("id AS item", "1000L AS count")
    with configured(spark, {MAX_TASK_CELLS.key: 3_200}):
        actual = collect_tuples(
            itemsets.find_frequent_itemsets(baskets_df, item_counts_df, 10)
        )
    assert actual == [([0], 1_000), ([0, 1], 1_000), ([1], 1_000)]


def test_cart_audit_partitions_scale_with_line_count(spark, shop, small_tasks):
    cart_positions = {-1: range(1, 131), -2: [-64, 0, 1, 64, 64, 65, 129]}
    extra_lines = [
        (order, 1, n, 0, "prior")
        for order, positions in cart_positions.items()
        for n in positions
    ]
    invalid_df = invalid_carts(
        shop.lines.union(make_typed_df(spark, LINES, *extra_lines))
    )
    assert max_shuffle_partitions(invalid_df, "order_id", "source_set", "word") >= 10
    assert collect_tuples(invalid_df) == [(-2, "prior", 7, 6, -64, 129, 125)]


def test_rollup_avoids_shuffle_by_aisle_and_user(shop, small_tasks):
    rollup_df = product_hierarchy_rollup(shop.orders, shop.lines, shop.catalog)
    assert max_shuffle_partitions(rollup_df, "user_id") >= 10
    assert (
        max_shuffle_partitions(rollup_df, "department_id", "aisle_id", "user_id") == 0
    )
    assert collect_tuples(rollup_df)[-1] == ("total", None, None, 400, 80, 20, 0.4)


def test_skewed_user_is_split_across_partitions_and_counted_once(
    spark, shop, small_tasks
):
    with configured(spark, {MAX_GROUP_ROWS.key: 2}):
        rollup_df = product_hierarchy_rollup(shop.orders, shop.lines, shop.catalog)
    assert max_shuffle_partitions(rollup_df, "user_id", "order_id") >= 10
    assert collect_tuples(rollup_df)[-1] == ("total", None, None, 400, 80, 20, 0.4)


def test_mart_reconciliation_partitions_scale_with_line_count(shop, small_tasks):
    lines_df = shop.lines.union(shop.lines.filter("order_id = 0"))
    diff_df = mart_differences(shop.orders, lines_df, shop.catalog)
    assert (
        min(
            max_shuffle_partitions(diff_df, "order_id", "page"),
            max_shuffle_partitions(diff_df, "order_id"),
        )
        >= 10
    )
    assert collect_tuples(diff_df) == [(0, 4, 4, 0, 0, 25, 5, 0)]


def test_line_key_audit_partitions_scale_with_line_count(shop, small_tasks):
    lines_df = shop.lines.union(shop.lines.filter("order_id = 0"))
    report_df = build_relationship_report(shop.orders, lines_df, shop.catalog)
    assert max_shuffle_partitions(report_df, "order_id", "page") >= 10
    assert collect_tuples(report_df.filter("NOT passed")) == [
        (3, "duplicate_lines", 505, 5, False)
    ]


def test_user_mart_partitions_scale_with_line_count(shop, small_tasks):
    users_df = gold.user_behavior(shop.orders, shop.lines)
    assert (
        min(
            max_shuffle_partitions(users_df, "order_id"),
            max_shuffle_partitions(users_df, "user_id"),
        )
        >= 10
    )
    assert collect_tuples(users_df)[0] == (0, 4, 20, 20, 0.4, 3.0, 0.0, 8.0, 1.0, 5.0)


def test_product_mart_partitions_scale_with_line_count(shop, small_tasks):
    assert (
        max_shuffle_partitions(
            gold.reorder_features(shop.orders, shop.lines), "user_id"
        )
        >= 10
    )
    products_df = gold.product_performance(shop.lines, shop.catalog)
    assert max_shuffle_partitions(products_df, "product_id", "order_id") >= 10


def test_dry_run_key_checks_reuse_mart_partitioning(shop, small_tasks, layer):
    silver = layer("silver")
    for spec, df in (
        (ORDERS, shop.orders),
        (LINES, shop.lines),
        (CATALOG, shop.catalog),
    ):
        silver.write(spec.name, df)
    violations_df = mart_rule_violations(silver)
    assert max_shuffle_partitions(violations_df, "user_id") >= 10
    assert max_shuffle_partitions(violations_df, "user_id", "product_id") == 0


def test_bootstrap_input_partitions_scale_with_line_count(shop, small_tasks):
    intervals_df = reorder_share_intervals(shop.orders, shop.lines, shop.catalog)
    assert (
        min(
            max_shuffle_partitions(intervals_df, "order_id"),
            max_shuffle_partitions(intervals_df, "user_id"),
        )
        >= 10
    )


def test_aisle_rate_aggregation_and_join_partitions_scale_with_line_count(
    shop, small_tasks, monkeypatch
):
    captured_dfs = []
    materialize = forecasts.materialize
    monkeypatch.setattr(
        forecasts, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    demand_df = forecasts.forecast_aisle_demand(shop.orders, shop.lines, shop.catalog)
    for keys in (["user_id"], ["user_id", "aisle_id"]):
        assert (
            max(
                max_shuffle_partitions(captured_df, *keys)
                for captured_df in captured_dfs
            )
            >= 10
        )
    assert sum(row.actual_units for row in demand_df.collect()) == 20
