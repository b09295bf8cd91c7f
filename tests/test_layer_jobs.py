"""Tests for the raw audit and the bronze, silver and gold jobs. The invalid rows are synthetic."""

import logging

import pytest

from larder.functions.csv import BYTE_ORDER_MARK
from larder.jobs.bronze import ingest_bronze
from larder.jobs.gold import build_gold, publish_mart, run_gold
from larder.jobs.raw_audit import audit_raw_files
from larder.jobs.silver import audit_silver, build_silver, run_silver
from larder.operators.gates import DataQualityError
from larder.plans.gold import RETENTION_METRICS
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.schemas import (
    AISLES_FILE,
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    TRAIN_FILE,
)
from larder.sources.layers import Layer
from tests.builders import at, delivery, populate_bronze, landing, make_typed_df
from tests.support import collect_tuples


def create_aisle_landing_df(spark, *files):
    return landing(spark, *({AISLES_FILE.file_name: lines} for lines in files))


class TestRawAudit:
    def test_reports_status_for_each_contract_violation(self, spark):
        headers = [
            '"aisle_id",aisle',
            "aisle,aisle_id",
            f"{BYTE_ORDER_MARK}aisle_id,aisle",
        ]
        landing_df = create_aisle_landing_df(
            spark, *([header] for header in headers), ["aisle_id,aisle", "", "x"]
        )
        truncated_df = landing_df.filter("line_text != 'x'")
        report_df = audit_raw_files(truncated_df)
        assert collect_tuples(
            report_df.filter("file_name = 'aisles.csv'").drop("file_name")
        ) == [
            (1, 0, 0, "ok"),
            (2, 0, 0, "wrong_header"),
            (3, 0, 0, "wrong_header"),
            (4, 2, 1, "wrong_row_count"),
        ]
        assert (
            report_df.filter(
                "status = 'missing_file' AND observed_rows IS NULL"
            ).count()
            == 4 * 5
        )
        assert (
            audit_raw_files(truncated_df, check_row_counts=False)
            .filter("status = 'ok'")
            .count()
            == 2
        )

    def test_strict_mode_raises_unless_every_file_is_ok(self, spark):
        landing_df = landing(spark, delivery())
        assert audit_raw_files(landing_df, strict=True).count() == 6
        with pytest.raises(DataQualityError, match="products.csv.*missing_file"):
            audit_raw_files(
                landing_df.filter("file_name != 'products.csv'"), strict=True
            )


class TestBronze:
    def test_invalid_line_rejects_only_its_source_file(self, spark, layer):
        header = "aisle_id,aisle"
        landing_df = create_aisle_landing_df(
            spark,
            [BYTE_ORDER_MARK + header, "007, tea ", "", '7.0,""'],
            [header, "x,tea", *["1,tea,green"] * 7],
            [header, "1,tea", "-1,tea"],
        )
        result = ingest_bronze(
            landing_df, layer("bronze"), [AISLES_FILE], loaded_at=at(hours=1)
        )
        assert collect_tuples(
            result.report.select("delivery_id", "status", "rows_written")
        ) == [
            (1, "loaded", 2),
            (2, "malformed", 0),
            (3, "not_numeric", 0),
        ]
        assert collect_tuples(result.tables["aisles"]) == [
            (1, "007", " tea ", at(hours=1), "aisles.csv"),
            (1, "7.0", None, at(hours=1), "aisles.csv"),
        ]
        rejected_samples = collect_tuples(
            result.rejected_lines.select("delivery_id", "line_no")
        )
        assert rejected_samples == [(2, 3), (2, 4), (2, 5), (2, 6), (2, 7), (3, 3)]

    def test_rerun_overwrites_valid_files_and_keeps_previous_data_on_rejection(
        self, spark, layer
    ):
        def ingest(*records):
            landing_df = create_aisle_landing_df(
                spark, *(["aisle_id,aisle", record] for record in records)
            )
            result = ingest_bronze(landing_df, layer("bronze"), [AISLES_FILE])
            return collect_tuples(
                result.tables["aisles"].select("delivery_id", "aisle")
            )

        assert ingest("1,tea", "1,jam") == [(1, "tea"), (2, "jam")]
        assert ingest("1,coffee", "broken") == [(1, "coffee"), (2, "jam")]

    def test_strict_mode_writes_nothing_on_failure(self, spark, layer, tmp_path):
        landing_df = landing(spark, delivery({TRAIN_FILE: ["3,1e3,1,0"]}))
        with pytest.raises(DataQualityError, match="not_numeric.*1e3"):
            ingest_bronze(landing_df, layer("bronze"), strict=True)
        assert not (tmp_path / "bronze").exists()


@pytest.fixture(scope="module")
def dirty_load(spark, tmp_path_factory):
    extra_rows = {
        ORDERS_FILE: ["01,7,prior,1.9,0,8,", "9,9,prior,2,7,8,"],
        PRIOR_FILE: ["9,10,1,0", "1,12,0,0"],
        TRAIN_FILE: ["3,10.0,2,1", "3,13,3,0"],
        PRODUCTS_FILE: ["13,Tea,9,1"],
        AISLES_FILE: ["001,dairy drinks"],
    }
    return populate_bronze(
        Layer(spark, str(tmp_path_factory.mktemp("bronze"))), extra_rows
    )


class TestSilver:
    def test_quarantines_invalid_rows_and_is_idempotent(
        self, dirty_load, layer, caplog
    ):
        caplog.set_level(logging.INFO, "larder")
        silver = layer("silver")
        for _ in range(2):
            assert collect_tuples(run_silver(dirty_load, silver)) == [
                ("order_products", 10, 1, 1, 2),
                ("order_products_prior", 7, 1, 0, 1),
                ("order_products_train", 3, 0, 1, 1),
                ("orders", 7, 1, 1, 0),
                ("product_catalog", 4, 1, 1, 0),
            ]
        quarantined_df = silver.quarantine.read("orders").select(
            "source_text.order_dow", "failed_rules"
        )
        assert collect_tuples(quarantined_df) == [("7", ["order_dow", "days_missing"])]
        assert silver.read(LINES.name).dtypes == list(LINES.columns.items())
        assert "{'prior': 7, 'train': 3}" in caplog.text and "Oat Milk" in caplog.text

        assert [row[3] for row in collect_tuples(audit_silver(silver))] == [
            1,
            1,
            1,
            1,
            1,
        ]
        with pytest.raises(DataQualityError, match="duplicate_orders"):
            audit_silver(silver, strict=True)

    def test_strict_mode_fails_on_first_violation_before_writing(
        self, dirty_load, layer
    ):
        silver = layer("silver")
        with pytest.raises(DataQualityError) as exc_info:
            run_silver(dirty_load, silver, strict=True)
        assert (exc_info.value.table, exc_info.value.rule) == ("orders", "order_dow")
        assert not silver.location("").exists()

    def test_rejects_wrong_column_order(self, dirty_load, layer):
        bronze = layer("bronze")
        orders_df = dirty_load.read("orders")
        bronze.write(
            "orders", orders_df.select("user_id", *orders_df.drop("user_id").columns)
        )
        with pytest.raises(DataQualityError, match="columns"):
            build_silver(bronze, layer("silver"), ["orders"])


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """User 1 has an empty order and a train order with a prior line. User 2 ordered only once."""
    tables = {
        "orders": [
            (1, 1, "prior", 1, 0, 8, None),
            (2, 1, "prior", 2, 3, 9, 3.0),
            (3, 1, "train", 3, 4, 10, 8.0),
            (4, 2, "prior", 1, 0, 8, None),
            (5, 3, "other", 1, 5, 5, None),
        ],
        "order_products": [
            (1, 10, 1, 0, "prior"),
            (1, 10, 2, 0, "prior"),
            (1, 99, 3, 0, "prior"),
            (3, 10, 6, 1, "prior"),
            (3, 11, 1, 0, "train"),
            (4, 10, 1, 0, "prior"),
            (77, 10, 5, 1, "prior"),
        ],
        "product_catalog": [
            (10, "Tea", 1, "tea", 2, "drinks"),
            (11, "Jam", 3, "jam", 4, "jars"),
        ],
    }
    silver = Layer(spark, str(tmp_path_factory.mktemp("silver")))
    for spec in (ORDERS, LINES, CATALOG):
        silver.write(spec.name, make_typed_df(spark, spec, *tables[spec.name]))
    return silver


class TestGold:
    def test_marts_match_hand_computed_values(self, history, layer):
        gold = layer("gold")
        assert collect_tuples(run_gold(history, gold, built_at=at(days=9))) == [
            ("product_performance", 1, 0, True),
            ("reorder_features", 3, 0, True),
            ("retention_metrics", 2, 0, True),
            ("temporal_volume", 3, 0, True),
            ("user_behavior", 2, 1, False),
        ]
        expected = {
            "user_behavior": [(1, 2, 4, 2, 0.25, 8.0, 2.0, 9.0, 0.5, 2.0)],
            "reorder_features": [
                (1, 10, 3, 1, 3.0, 3, 1 / 3),
                (1, 99, 1, 0, 3.0, 1, 0.0),
                (2, 10, 1, 0, 1.0, 1, 0.0),
            ],
            "product_performance": [(10, "Tea", 1, "tea", 2, "drinks", 5, 4, 0.4, 3.0)],
            "retention_metrics": [(1, 2, "light_repeat"), (2, 1, "one_and_done")],
            "temporal_volume": [(0, 8, 2), (3, 9, 1), (4, 10, 1)],
        }
        for name, rows in expected.items():
            assert collect_tuples(gold.read(name)) == [
                (*row, at(days=9)) for row in rows
            ]
        stored_rows = gold.read("temporal_volume").drop(LOADED_AT).collect()
        assert stored_rows == expected["temporal_volume"]
        quarantined_df = gold.quarantine.read("user_behavior").select(
            "user_id", "failed_rules"
        )
        assert collect_tuples(quarantined_df) == [(2, ["required"])]

    def test_strict_mode_preserves_existing_table_on_failure(
        self, spark, history, layer
    ):
        gold = layer("gold")
        gold.write("user_behavior", spark.range(1))
        with pytest.raises(DataQualityError, match="user_behavior.*required"):
            run_gold(history, gold, strict=True)
        assert collect_tuples(gold.read("user_behavior")) == [(0,)]
        assert not gold.location("reorder_features").exists()

    def test_detects_duplicate_keys(self, spark, layer):
        df = make_typed_df(
            spark, RETENTION_METRICS, *[(1, 5, "regular")] * 2, (2, 5, "regular")
        )
        mart = publish_mart(df, RETENTION_METRICS, layer("gold"), strict=False)
        assert collect_tuples(mart.rows.select("user_id")) == [(2,)]
        assert (
            collect_tuples(mart.quarantined.select("failed_rules"))
            == [(["unique_key"],)] * 2
        )
        with pytest.raises(DataQualityError, match="unique_key"):
            publish_mart(df, RETENTION_METRICS, layer("gold"), strict=True)

    def test_unknown_mart_raises(self, history, layer):
        with pytest.raises(ValueError, match="revenue"):
            build_gold(history, layer("gold"), ["revenue"])
