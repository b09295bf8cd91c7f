"""Tests for conflict resolution and idempotency in jobs that update existing tables."""

import pytest

from larder.jobs.gold import read_mart_with_quarantine
from larder.jobs.incremental import apply_increment
from larder.jobs.merges import (
    read_current_table,
    merge_baskets,
    track_products,
    upsert_orders,
)
from larder.jobs.nightly import MART_CHANGES, apply_load
from larder.jobs.warehouse import export_star_schema
from larder.plans.gold import REORDER_FEATURES, reorder_features
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.schemas import ORDERS_FILE, PRIOR_FILE, PRODUCTS_FILE, TRAIN_FILE
from larder.sources.layers import Layer
from larder.sources.snapshots import Snapshots
from tests.builders import at, populate_bronze, make_text_df, make_typed_df
from tests.support import collect_tuples


@pytest.fixture
def snapshots(spark, tmp_path):
    return Snapshots(spark, str(tmp_path))


def orders(spark, *ids):
    return make_typed_df(spark, ORDERS, *((n, 7, "train", n, 0, 8, 1.0) for n in ids))


def lines(spark, *keys):
    return make_typed_df(spark, LINES, *((*key, 1, 0, "prior") for key in keys))


def test_upsert_keeps_latest_order_version(spark, snapshots):
    updates_df = make_text_df(
        spark,
        ORDERS_FILE,
        ("1,7,prior,1,0,9,1", at(hours=2)),
        ("1,7,prior,1,0,23,1", at(hours=1)),
        ("2,7,prior,2,0,9,1", at(hours=-1)),
        ("3,7,train,3,0,8,1", at(hours=1)),
        "4,7,test,4,0,10,1",
        "4,7,test,4,0,11,1",
        "5,7,test,5,9,10,1",
    )
    merged_df = upsert_orders(snapshots, updates_df, orders(spark, 1, 2, 3))
    assert collect_tuples(
        merged_df.select("order_id", "order_hour_of_day", "change_type")
    ) == [
        (1, 9, "updated"),
        (2, 8, "unchanged"),
        (3, 8, "unchanged"),
        (4, 11, "inserted"),
    ]
    assert collect_tuples(
        snapshots.latest().quarantine.read("orders").select("order_id")
    ) == [(5,)]

    first_run_rows = collect_tuples(read_current_table(snapshots, ORDERS))
    upsert_orders(snapshots, updates_df, orders(spark, 1, 2, 3))
    assert collect_tuples(read_current_table(snapshots, ORDERS)) == first_run_rows


def test_interrupted_merge_preserves_previous_snapshot(spark, snapshots, monkeypatch):
    upsert_orders(snapshots, make_text_df(spark, ORDERS_FILE), orders(spark, 1, 2))
    updates_df = make_text_df(spark, ORDERS_FILE, "3,7,test,3,0,8,1")
    original = Layer.write

    def fail_after_partial_write(layer, table, df):
        original(layer, table, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Layer, "write", fail_after_partial_write)
        upsert_orders(snapshots, updates_df, orders(spark))
    assert read_current_table(snapshots, ORDERS).count() == 2
    assert upsert_orders(snapshots, updates_df, orders(spark)).count() == 3


def test_redelivered_basket_replaces_all_its_existing_lines(spark, snapshots):
    existing_df = lines(spark, (1, 10), (1, 11), (2, 10), (2, 10))
    prior_df = make_text_df(spark, PRIOR_FILE, "1,10,5,0", "2,12,0,0", "3,10,9,0")
    train_df = make_text_df(spark, TRAIN_FILE, "3,10,2,0")
    merged_df = merge_baskets(snapshots, prior_df, train_df, existing_df)
    assert collect_tuples(
        merged_df.select("order_id", "product_id", "add_to_cart_order", "origin")
    ) == [
        (1, 10, 5, "replaced"),
        (2, 10, 1, "kept"),
        (2, 10, 1, "kept"),
        (3, 10, 2, "new"),
    ]
    first_run_rows = collect_tuples(read_current_table(snapshots, LINES))
    merge_baskets(snapshots, prior_df, train_df, existing_df)
    assert collect_tuples(read_current_table(snapshots, LINES)) == first_run_rows


def test_late_arriving_record_splits_scd2_version(spark, snapshots):
    catalog_df = make_typed_df(spark, CATALOG, (1, "Tea", 1, "tea", 1, "drinks"))

    def merge_and_collect_versions(*records):
        history_df = track_products(
            snapshots, make_text_df(spark, PRODUCTS_FILE, *records), catalog_df
        )
        return collect_tuples(
            history_df.select("version_no", "product_name", "valid_from", "valid_to")
        )

    assert merge_and_collect_versions(("1,Tea,1,1", at(days=5))) == [
        (1, "Tea", at(), None)
    ]
    for _ in range(2):
        assert merge_and_collect_versions(("1,Chai,1,1", at(days=2))) == [
            (1, "Tea", at(), at(days=2)),
            (2, "Chai", at(days=2), at(days=5)),
            (3, "Tea", at(days=5), None),
        ]


def test_order_line_is_counted_once_regardless_of_order_arrival_time(spark, snapshots):
    def run_increment(increment_id, order_ids, line_keys):
        mart_df = apply_increment(
            snapshots, increment_id, orders(spark, *order_ids), lines(spark, *line_keys)
        )
        return collect_tuples(
            mart_df.select("product_id", "times_ordered", "change_type")
        )

    assert run_increment("march", [1], [(1, 10), (2, 10)]) == [(10, 1, "inserted")]
    for _ in range(2):
        assert run_increment("april", [2], [(1, 11)]) == [
            (10, 2, "updated"),
            (11, 1, "inserted"),
        ]
    assert run_increment("may", [], []) == [(10, 2, "unchanged"), (11, 1, "unchanged")]


def test_increments_with_redelivered_orders_match_full_rebuild(spark, snapshots):
    first_lines_df = lines(spark, (1, 10), (2, 10), (3, 11))
    second_lines_df = lines(spark, (1, 12))
    apply_increment(snapshots, "first", orders(spark, 1, 2, 3), first_lines_df)
    unchanged = (1, 7, "prior", 1, 0, 8, 1.0)
    reassigned = (2, 8, "prior", 5, 0, 8, 1.0)
    stale = (3, 9, "prior", 3, 0, 8, 1.0, at(days=-1))
    redelivered_df = make_typed_df(
        spark, ORDERS, unchanged, unchanged, reassigned, stale
    )
    mart_df = apply_increment(snapshots, "second", redelivered_df, second_lines_df)
    current_orders_df = orders(spark, 3).union(
        make_typed_df(spark, ORDERS, unchanged, reassigned)
    )
    rebuilt_df = reorder_features(
        current_orders_df, first_lines_df.union(second_lines_df)
    )
    assert collect_tuples(mart_df.drop("change_type")) == collect_tuples(rebuilt_df)
    assert [row[-1] for row in collect_tuples(mart_df)] == [
        "updated",
        "unchanged",
        "inserted",
        "inserted",
    ]


def test_nightly_job_applies_load_exactly_once_after_interruption(
    spark, layer, tmp_path, monkeypatch
):
    initial = layer("initial")
    bronze = populate_bronze(layer("load"), {PRIOR_FILE: ["1,12,0,0"]})
    initial.write(ORDERS.name, orders(spark, 1))
    initial.write(LINES.name, lines(spark, (1, 10), (1, 13)))
    initial.write(CATALOG.name, make_typed_df(spark, CATALOG))
    silver, gold = (
        Snapshots(spark, str(tmp_path / name)) for name in ("silver", "gold")
    )

    def fail_on_mart_changes_write(target, table, df, original=Layer.write):
        if table == MART_CHANGES:
            raise InterruptedError
        return original(target, table, df)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Layer, "write", fail_on_mart_changes_write)
        apply_load(bronze, initial, silver, gold)
    assert read_mart_with_quarantine(gold.latest(), REORDER_FEATURES).count() == 2

    changes_df = apply_load(bronze, initial, silver, gold)
    changes_df = changes_df.filter("mart = 'reorder_features' AND mart_key[0] = 7")
    assert [row[1:5] for row in collect_tuples(changes_df)] == [
        ([7, 10], "updated", 1, 2),
        ([7, 11], "inserted", None, 1),
        ([7, 13], "deleted", 1, None),
    ]
    assert silver.latest().read(LINES.name).count() == 7
    assert silver.latest().quarantine.read(LINES.name).count() == 1


def test_rerun_overwrites_export_and_manifest(spark, layer):
    catalog_df = make_typed_df(spark, CATALOG, (10, "Tea", 1, "tea", 1, "drinks"))
    export = layer("export")
    export_star_schema(orders(spark, 1, 2, 3), lines(spark), catalog_df, export)
    export_star_schema(
        orders(spark, 1, 2), lines(spark, (1, 11), *[(1, 10)] * 2), catalog_df, export
    )
    manifest = dict(collect_tuples(export.read("manifest")))
    assert manifest == {"fact_orders": 2, "dim_users": 1, "dim_products": 1}
    measures = [row[6:] for row in collect_tuples(export.read("fact_orders"))]
    assert measures == [(3, 2, 0, 1, 1, 10), (0, 0, 0, 0, 0, None)]
