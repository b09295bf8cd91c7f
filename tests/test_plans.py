"""Test the query plan properties that determine scalability on large tables."""

import re

import pytest

from larder.jobs.raw_audit import audit_raw_files
from larder.jobs.silver import parsed_once
from larder.operators.frames import top_per_group
from larder.operators.rules import count_violations, invalid_rows, valid_rows
from larder.plans import gold
from larder.plans.relationships import build_relationship_report
from larder.plans.silver import ORDERS, SILVER_TABLES, typed_orders
from larder.schemas import ORDERS_FILE
from larder.sources.dataset import Dataset
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def data(spark, small_shop):
    return Dataset(spark, small_shop)


def count_plan_operators(df, pattern):
    return len(re.findall(rf"^\(\d+\) {pattern}", physical_plan(df), re.MULTILINE))


def test_marts_use_predicate_pushdown_and_column_pruning(data):
    for mart_df in (
        gold.user_behavior(data.orders, data.lines),
        gold.reorder_features(data.orders, data.lines),
        gold.product_performance(data.lines, data.catalog),
    ):
        plan = physical_plan(mart_df)
        assert "EqualTo(source_set,prior)" in plan
        assert not re.search(
            "_source_file|Python|SinglePartition|Broadcast|Cartesian", plan
        )


def test_user_mart_joins_lines_and_orders_once(data):
    users_df = gold.user_behavior(data.orders, data.lines)
    assert (
        count_plan_operators(users_df, "Scan parquet"),
        count_plan_operators(users_df, r"\w+Join"),
    ) == (2, 1)


def test_relationship_audit_scans_order_lines_once(data):
    plan = physical_plan(
        build_relationship_report(data.orders, data.lines, data.catalog)
    )
    assert plan.count("order_products.parquet") == 1


def test_silver_table_and_quarantine_reuse_cached_parsed_rows(data):
    with parsed_once(SILVER_TABLES[:1], {ORDERS_FILE: data.text(ORDERS_FILE)}) as (
        (df, spec),
    ):
        for row_filter in (valid_rows, invalid_rows):
            assert (
                count_plan_operators(row_filter(df, spec.rules), "InMemoryTableScan")
                == 1
            )


def test_all_rule_violations_are_counted_in_one_scan(data):
    counts_df = count_violations(typed_orders(data.text(ORDERS_FILE)), ORDERS.rules)
    assert count_plan_operators(counts_df, "Scan parquet") == 1


def test_casting_avoids_shuffle_and_parses_each_field_once(data):
    orders_df = valid_rows(typed_orders(data.text(ORDERS_FILE)), ORDERS.rules)
    assert count_plan_operators(orders_df, "Exchange") == 0
    assert physical_plan(orders_df).count("RLIKE") == len(ORDERS_FILE.numeric_columns)


def test_raw_audit_scans_once_without_sorting(data):
    report_df = audit_raw_files(data.landing)
    assert count_plan_operators(report_df, "Scan parquet") == 1
    assert count_plan_operators(report_df, "(Sort|Window)") == 0


def test_top_per_group_applies_limit_before_shuffle(data):
    top_df = top_per_group(data.lines, ["product_id"], ["order_id"], 3)
    assert count_plan_operators(top_df, "WindowGroupLimit") == 2
