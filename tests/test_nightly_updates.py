"""Check that incremental loads process only affected rows and the marts match a full rebuild.

The test data is synthetic.
"""

import re
from threading import Lock

import pytest

from larder.jobs import nightly
from larder.jobs.gold import read_mart_with_quarantine
from larder.operators.key_filter import KeyFilter
from larder.operators.partitions import pack_adjacent_rows
from larder.plans import gold
from larder.plans.silver import CATALOG, HISTORY_TABLES, LINES, ORDERS
from larder.schemas import ORDERS_FILE, PRIOR_FILE, TRAIN_FILE
from larder.settings import MAX_BROADCAST_CELLS
from larder.sources.layers import Layer
from larder.sources.snapshots import Snapshots
from tests.builders import at, populate_bronze, make_df, make_typed_df
from tests.support import configured, physical_plan, collect_tuples


@pytest.mark.parametrize("cells, most_candidates", [(2, 1_001), (1_000, 150)])
def test_key_filter_splits_rows_exactly_even_when_saturated(
    spark, cells, most_candidates
):
    df = make_df(spark, [(None,), *((n,) for n in range(1_000))], key="int")
    with configured(spark, {MAX_BROADCAST_CELLS.key: cells}):
        key_filter = KeyFilter(df.filter("key % 10 = 0 OR key IS NULL"), "key")
    assert collect_tuples(key_filter.matching(df)) == [
        (n,) for n in range(0, 1_000, 10)
    ]
    assert collect_tuples(key_filter.others(df)) == [
        (None,),
        *((n,) for n in range(1_000) if n % 10),
    ]
    assert 101 <= key_filter.candidates(df).count() <= most_candidates


def test_order_counts_do_not_depend_on_line_adjacency(spark):
    line_keys = [(1, 10), (1, 11), (2, 10), (2, 10), (1, 10), (3, 10), (None, 10)]
    lines_df = make_typed_df(
        spark, LINES, *((*key, 1, 0, "prior") for key in line_keys)
    ).coalesce(1)
    catalog_df = make_typed_df(spark, CATALOG, (10, "Tea", 1, "tea", 1, "drinks"))
    expected_groups = [(None, [10]), (1, [10]), (1, [10, 11]), (2, [10, 10]), (3, [10])]
    assert (
        collect_tuples(pack_adjacent_rows(lines_df, ["order_id"], ["product_id"]))
        == expected_groups
    )
    sales_df = gold.screened_product_performance(lines_df, catalog_df)
    assert collect_tuples(sales_df.select("total_orders", "unique_orders")) == [(6, 3)]


def test_load_reaggregates_only_affected_users(spark, layer, tmp_path, monkeypatch):
    order_rows = [
        (n, n // 2, "prior", n % 2 + 1, 0, 8, 3.0, at(days=-1)) for n in range(100, 200)
    ]
    line_rows = [(n, 10 + n % 3, 1, 0, "prior") for n in range(100, 200)]
    initial = layer("initial")
    for spec, rows in ((ORDERS, order_rows), (LINES, line_rows), (CATALOG, [])):
        initial.write(spec.name, make_typed_df(spark, spec, *rows))
    updates = {ORDERS_FILE: ["100,60,prior,3,0,8,3.0"], PRIOR_FILE: ["140,19,1,0"]}
    bronze = populate_bronze(layer("load"), updates)
    silver, marts = (
        Snapshots(spark, str(tmp_path / name)) for name in ("silver", "gold")
    )

    input_row_counts = []

    def spy_reorder_totals(orders_df, lines_df, original=gold.reorder_totals):
        input_row_counts.append(lines_df.count())
        return original(orders_df, lines_df)

    with monkeypatch.context() as patched:
        patched.setattr(gold, "reorder_totals", spy_reorder_totals)
        changes_df = nightly.apply_load(bronze, initial, silver, marts)
    assert input_row_counts[0] == 100 and input_row_counts[1] < 25
    existing_user_changes_df = changes_df.filter(
        "mart = 'user_behavior' AND mart_key[0] >= 50"
    )
    assert collect_tuples(existing_user_changes_df.select("mart_key", "new_count")) == [
        ([50], 1),
        ([60], 3),
    ]
    merged_tables = {
        spec.name: silver.latest().read(spec.name) for spec in HISTORY_TABLES
    }
    for mart in gold.MARTS[:2]:
        assert collect_tuples(
            read_mart_with_quarantine(marts.latest(), mart.spec)
        ) == collect_tuples(mart.of(merged_tables))


@pytest.fixture
def odd_history(spark, layer):
    """Build tables with null keys and values, duplicates, and orphaned order and product IDs."""
    order_rows = [(1, 7), (20, 9), (20, 9), (21, None), (22, 9)]
    line_rows = [
        *[(1, 10, 1, 0)] * 2,
        (1, 13, 2, 1),
        (1, 14, 3, 1),
        (1, None, 4, 0),
        *[(20, 10, 5, 1)] * 2,
        (20, 14, None, None),
        (21, 12, 7, None),
        (22, 10, 1, 1),
        (98, 10, 2, 0),
        (None, 10, 3, 1),
    ]
    tables = (
        (
            ORDERS,
            [(*order, "prior", 1, 0, 8, 3.0, at(days=-1)) for order in order_rows],
        ),
        (LINES, [(*line, "prior") for line in line_rows]),
        (
            CATALOG,
            [(product_id, "Tea", 1, "tea", 1, "drinks") for product_id in (10, 13, 14)],
        ),
    )
    for spec, rows in tables:
        layer("initial").write(spec.name, make_typed_df(spark, spec, *rows))
    return layer("initial")


def test_incremental_loads_on_dirty_data_match_full_rebuild(
    spark, layer, tmp_path, odd_history, monkeypatch
):
    silver, marts = (
        Snapshots(spark, str(tmp_path / name)) for name in ("silver", "gold")
    )

    def apply_and_verify_load(name, extra_rows):
        nightly.apply_load(
            populate_bronze(layer(name), extra_rows), odd_history, silver, marts
        )
        merged_tables = {
            spec.name: silver.latest().read(spec.name) for spec in HISTORY_TABLES
        }
        for mart in gold.MARTS[:3]:
            assert collect_tuples(
                read_mart_with_quarantine(marts.latest(), mart.spec)
            ) == collect_tuples(mart.of(merged_tables))
        sales = collect_tuples(
            read_mart_with_quarantine(marts.latest(), gold.PRODUCT_PERFORMANCE)
        )
        return {row[0]: row[-4:] for row in sales}

    assert apply_and_verify_load(
        "first", {PRIOR_FILE: ["98,11,4,1"] * 2, TRAIN_FILE: ["22,10,1,1"]}
    ) == {
        10: (5, 3, 0.8, 3.0),
        11: (4, 4, 0.5, 2.0),
        12: (2, 2, 0.0, 4.5),
        14: (1, 1, None, None),
    }
    assert apply_and_verify_load("second", {PRIOR_FILE: ["20,13,2,1"]})[13] == (
        1,
        1,
        1.0,
        2.0,
    )
    monkeypatch.setattr(nightly, "_PRODUCT_TOTALS", "totals_that_were_never_stored")
    assert apply_and_verify_load("third", {PRIOR_FILE: ["21,13,4,0"]})[13] == (
        2,
        2,
        0.5,
        3.0,
    )


def test_marts_do_not_rescan_merged_order_lines(
    spark, layer, tmp_path, odd_history, monkeypatch
):
    silver, marts = (
        Snapshots(spark, str(tmp_path / name)) for name in ("silver", "gold")
    )
    plans, explain_lock = {}, Lock()

    def spy_write(target, table, df, original=Layer.write):
        with explain_lock:
            plans[target.root.removeprefix("file:"), table] = physical_plan(df)
        return original(target, table, df)

    def spy_user_behavior(
        orders_df, lines_df, features_df, original=gold.user_behavior_beside
    ):
        with explain_lock:
            plans["lines of the users"] = physical_plan(lines_df)
        return original(orders_df, lines_df, features_df)

    monkeypatch.setattr(Layer, "write", spy_write)
    monkeypatch.setattr(gold, "user_behavior_beside", spy_user_behavior)
    nightly.apply_load(populate_bronze(layer("load")), odd_history, silver, marts)
    disk_cache_pattern = (
        r"\[order_id#\w+, product_id#[^]]*\], .*StorageLevel\(disk, 1 replicas\)"
    )
    assert re.search(disk_cache_pattern, plans["lines of the users"])
    scan_counts = {key: plan.count(f"/{LINES.name}]") for key, plan in plans.items()}
    silver_root, gold_root = (
        store.latest().root.removeprefix("file:") for store in (silver, marts)
    )
    assert (
        scan_counts[silver_root, LINES.name],
        scan_counts[silver_root, "removed_lines"],
    ) == (1, 0)
    assert (
        scan_counts[gold_root, "product_performance"]
        == scan_counts[gold_root, "product_totals"]
        == 0
    )
