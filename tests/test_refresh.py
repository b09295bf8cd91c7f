"""Test the full refresh, its quality gates and restarts. The invalid rows are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from larder.jobs.refresh import Lakehouse, Refresh, refresh_failure_report
from larder.schemas import LOADED_AT, ORDERS_FILE, PRIOR_FILE, PRODUCTS_FILE, TRAIN_FILE
from larder.sources.layers import Layer
from tests.builders import at, delivery, landing, landing_table
from tests.support import collect_tuples

EXPECTED_REORDER_FEATURES = [
    (7, 10, 2, 1, 1.0, 2, 0.5),
    (7, 11, 1, 0, 2.0, 1, 0.0),
    (8, 11, 2, 1, 1.0, 2, 0.5),
    (8, 12, 1, 0, 2.0, 2, 0.0),
]


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path))


def read_reorder_features(lakehouse):
    return collect_tuples(
        lakehouse.gold.read("reorder_features").drop("delivery_id", LOADED_AT)
    )


def test_each_delivery_stops_at_its_first_failed_quality_gate(
    spark, lakehouse, tmp_path
):
    lines = landing(
        spark,
        delivery() | {"aisles.csv": ["id,name"]},
        delivery({PRIOR_FILE: ["1,12"]}),
        delivery({PRIOR_FILE: ["1,12,3,2"]}),
        delivery({PRIOR_FILE: ["1,99,3,0"]}),
        delivery({ORDERS_FILE: ["9,9,prior,1,2,8,"], PRIOR_FILE: ["9,10,1,0"]}),
        delivery(),
    )
    report = Refresh(lines, lakehouse).run().orderBy("delivery_id").collect()
    assert [(row.outcome, row.table_name, row.rule_name) for row in report] == [
        ("raw_failed", "aisles.csv", "wrong_header"),
        ("bronze_failed", "order_products__prior.csv", "malformed"),
        ("silver_failed", "order_products_prior", "reordered"),
        ("audit_failed", "order_products", "orphan_products"),
        ("gold_failed", "user_behavior", "required"),
        ("complete", None, None),
    ]
    assert json.loads(report[3].samples[0])["product_id"] == 99
    assert [row.reorder_features_rows for row in report] == [*[None] * 5, 4]
    assert read_reorder_features(lakehouse) == EXPECTED_REORDER_FEATURES

    tables_written = [
        len(list(tmp_path.glob(f"*/*/delivery_id={n}"))) for n in range(1, 7)
    ]
    assert tables_written == [0, 0, 6, 11, 11, 16]


def test_failure_report_includes_rule_column_and_sample_rows(spark, tmp_path):
    lines = landing_table(
        delivery() | {"order_products__train.csv": ["id"], "aisles.csv": ["id"]},
        delivery({PRIOR_FILE: ['1,"12', "1,x,1,0"]}),
        delivery(
            {
                ORDERS_FILE: [
                    "9,9,soon,1,2,8,",
                    *["9,9,test,1,,8,"] * 6,
                    "9,,test,1,2,8,",
                ]
            }
        ),
        delivery({PRODUCTS_FILE: ["0,Tea,1,1", "13,Jam,1,9"]}),
        delivery({TRAIN_FILE: ["3,99,2,0"]}),
    )
    pq.write_table(lines, tmp_path / "landing_lines.parquet")
    report = collect_tuples(refresh_failure_report(spark, str(tmp_path)))
    assert [(*row[1:-1], len(row[-1])) for row in report] == [
        ("raw_failed", "order_products_train", "wrong_header", None, None, 0),
        ("bronze_failed", "order_products_prior", "malformed", None, 1, 1),
        ("silver_failed", "orders", "required", "user_id", 7, 5),
        ("silver_failed", "product_catalog", "required", "department", 1, 1),
        ("audit_failed", "order_products", "orphan_products", None, 1, 1),
    ]
    assert report[1][-1] == ['1,"12']
    orphan = json.loads(report[4][-1][0])
    assert list(orphan.values()) == [3, 99, 2, 0, "train", "order_products__train.csv"]


def test_restart_skips_completed_tables_and_rebuilds_partial_writes(
    spark, lakehouse, monkeypatch
):
    lines = landing(spark, delivery())
    original_write = Layer.write_deliveries

    def crash_after_partial_write(layer, table, df, deliveries):
        if table != "order_products":
            return original_write(layer, table, df, deliveries)
        original_write(layer, table, df.limit(2), deliveries)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Layer, "write_deliveries", crash_after_partial_write)
        Refresh(lines, lakehouse, at(hours=1)).run()
    assert lakehouse.silver.read("order_products").count() == 2

    Refresh(lines, lakehouse, at(hours=2)).run()
    assert lakehouse.silver.read("order_products").count() == 7
    assert read_reorder_features(lakehouse) == EXPECTED_REORDER_FEATURES
    assert (
        collect_tuples(lakehouse.bronze.read("orders").select(LOADED_AT))
        == [(at(hours=1),)] * 6
    )


def test_only_changed_deliveries_are_rebuilt(spark, lakehouse):
    valid = delivery()
    with_orphan = delivery({PRIOR_FILE: ["99,10,1,0"]})
    with_extra_line = delivery({PRIOR_FILE: ["2,12,2,0"]})
    Refresh(
        landing(spark, valid, with_extra_line, with_orphan, with_orphan),
        lakehouse,
        at(hours=1),
    ).run()
    report_df = Refresh(
        landing(spark, valid, valid, valid, with_orphan), lakehouse, at(hours=2)
    ).run()

    outcomes = [
        outcome
        for _, outcome in collect_tuples(report_df.select("delivery_id", "outcome"))
    ]
    assert outcomes == ["complete", "complete", "complete", "audit_failed"]
    assert read_reorder_features(lakehouse) == sorted(EXPECTED_REORDER_FEATURES * 3)
    load_times_df = (
        lakehouse.gold.read("reorder_features")
        .select("delivery_id", LOADED_AT)
        .distinct()
    )
    assert collect_tuples(load_times_df) == [
        (1, at(hours=1)),
        (2, at(hours=2)),
        (3, at(hours=2)),
    ]
