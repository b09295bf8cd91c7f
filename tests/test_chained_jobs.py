"""Chained job runs against on-disk directories. The invalid rows are synthetic."""

import json
import logging
from pathlib import Path

import pytest

from larder.cli import main
from larder.jobs import bronze as bronze_job
from larder.jobs.bronze import ingest_bronze
from larder.jobs.raw_audit import audit_raw_files
from larder.jobs.refresh import Lakehouse, Refresh
from larder.jobs.scheduled import publish_marts, read_manifest, run_scheduled_load
from larder.operators.gates import DataQualityError
from larder.schemas import AISLES_FILE, ORDERS_FILE, PRIOR_FILE
from larder.sources import landing as landing_module
from larder.sources.landing import read_landing
from larder.sources.layers import Layer
from tests.builders import delivery, landing, write_files
from tests.support import collect_tuples

DELIVERY_WITH_EXTRA_LINE = delivery({PRIOR_FILE: ["2,12,2,0"]})
DELIVERY_WITH_DUPLICATE_ORDER = delivery({ORDERS_FILE: ["1,7,prior,1,0,8,"]})


def write_deliveries(root, **deliveries):
    for name, files in deliveries.items():
        write_files(root / "landing" / f"delivery_id={name.removeprefix('no')}", files)
    return str(root / "landing")


def list_data_files(root, delivery_id):
    return sorted(Path(root).glob(f"**/delivery_id={delivery_id}/part-*"))


def test_raw_audit_fails_on_missing_empty_and_truncated_files(spark, tmp_path, caplog):
    landing_dir = write_deliveries(
        tmp_path, no1=delivery(), no2={}, no3=dict.fromkeys(delivery(), [])
    )
    with caplog.at_level(logging.WARNING), pytest.raises(DataQualityError):
        audit_raw_files(read_landing(spark, landing_dir), strict=True)
    assert (
        "No row count was checked for some files of the deliveries [1]" in caplog.text
    )

    landing_with_counts = read_landing(
        spark, landing_dir, expected_rows={"orders.csv": 7, "aisles.csv": 2}
    )
    assert collect_tuples(
        audit_raw_files(landing_with_counts).groupBy("delivery_id", "status").count()
    ) == [
        (1, "ok", 5),
        (1, "wrong_row_count", 1),
        (2, "missing_file", 6),
        (3, "wrong_header", 6),
    ]
    assert (
        audit_raw_files(landing_with_counts, check_row_counts=False).inputFiles() == []
    )


def test_bronze_materializes_only_invalid_files_and_skips_unchanged_deliveries(
    spark, layer, tmp_path, monkeypatch
):
    materialized, scanned = set(), set()

    def track_input_partitions(module, name, partitions):
        def spy(df, *args, original=getattr(module, name)):
            partitions.update(
                Path(f).parent.name for f in df.inputFiles() if f.endswith(".csv")
            )
            return original(df, *args)

        monkeypatch.setattr(module, name, spy)

    def ingest(**deliveries):
        files = {
            name: {"aisles.csv": ["aisle_id,aisle", *rows]}
            for name, rows in deliveries.items()
        }
        landing_data = read_landing(spark, write_deliveries(tmp_path, **files))
        return ingest_bronze(landing_data, layer("bronze"), [AISLES_FILE])

    ingest(no1=["1,tea"], no2=["1,jam"], no3=["1,tea"] * 2)
    files_before = [
        list_data_files(tmp_path / "bronze", delivery_id) for delivery_id in (1, 2)
    ]
    track_input_partitions(landing_module, "materialize", materialized)
    track_input_partitions(bronze_job, "inspect_files", scanned)
    result = ingest(no2=["1,jam"], no3=["1,oil"] * 2, no4=["1,tea", "aisle_id,aisle"])
    assert materialized == {"delivery_id=4"} and "delivery_id=1" not in scanned
    assert [
        list_data_files(tmp_path / "bronze", delivery_id) for delivery_id in (1, 2)
    ] == files_before
    assert collect_tuples(result.tables["aisles"].select("aisle")) == [
        ("jam",),
        ("oil",),
        ("oil",),
        ("tea",),
    ]
    assert collect_tuples(result.rejected_lines.select("status", "line_no")) == [
        ("not_numeric", 3)
    ]


def test_jobs_process_only_validated_deliveries_and_preserve_other_partitions(
    spark, layer, tmp_path
):
    lakehouse = Lakehouse.under(spark, str(tmp_path))
    landing_df = landing(
        spark,
        delivery(),
        DELIVERY_WITH_EXTRA_LINE,
        DELIVERY_WITH_DUPLICATE_ORDER,
        delivery(),
    )
    Refresh(landing_df.filter("delivery_id < 4"), lakehouse).run()
    Refresh(landing_df, lakehouse).run_until("silver_orders")

    def run_cli(command, *path_options):
        options = [
            f"--{name}={tmp_path / name.removeprefix('data')}" for name in path_options
        ]
        return main([*command.split(), *options])

    for delivery_option in ("", "--delivery 3", "--delivery 4"):
        assert run_cli(f"gold {delivery_option}", "silver", "gold") == 2
        assert run_cli(f"export {delivery_option}", "silver", "target") == 2
        assert run_cli(f"query gold_temporal_volume {delivery_option}", "data") == 2
    assert run_cli("audit-silver --delivery 3", "silver") == 1

    files_before = list_data_files(tmp_path, 1)
    assert run_cli("silver --delivery 2", "bronze", "silver") == 0
    assert run_cli("gold --delivery 2", "silver", "gold") == 0
    assert list_data_files(tmp_path, 1) == files_before
    mart_df = layer("gold").read("reorder_features")
    assert collect_tuples(mart_df.groupBy("delivery_id").count()) == [(1, 4), (2, 5)]


def test_warehouse_applies_redeliveries_and_reconciles_control_totals(
    spark, layer, tmp_path, monkeypatch
):
    lakehouse = Lakehouse.under(spark, str(tmp_path))
    warehouse = layer("warehouse")

    def run_load(**deliveries):
        landing_data = read_landing(spark, write_deliveries(tmp_path, **deliveries))
        report_df = run_scheduled_load(landing_data, lakehouse, warehouse)
        totals_df = read_manifest(warehouse).filter("measure = 'times_ordered'")
        return report_df, collect_tuples(
            totals_df.select("delivery_id", "row_count", "total")
        )

    _, totals = run_load(no1=delivery(), no2=delivery(), no3=delivery())
    assert totals == [(1, 4, 6.0), (2, 4, 6.0), (3, 4, 6.0)]
    files_before = list_data_files(tmp_path, 1)
    report_df, totals = run_load(
        no2=DELIVERY_WITH_EXTRA_LINE, no3=DELIVERY_WITH_DUPLICATE_ORDER
    )
    assert totals == [(1, 4, 6.0), (2, 5, 7.0)]
    assert list_data_files(tmp_path, 1) == files_before
    assert warehouse.read("reorder_features").count() == 9
    assert json.loads(report_df.filter("delivery_id = 3").first().samples[0]) == {
        "order_id": 1
    }

    def write_truncated(target, table, df, deliveries, original=Layer.write_deliveries):
        original(target, table, df.limit(3), deliveries)

    monkeypatch.setattr(Layer, "write_deliveries", write_truncated)
    with pytest.raises(DataQualityError, match="control_totals"):
        publish_marts(lakehouse.gold, layer("lossy"))
    assert read_manifest(layer("lossy")).isEmpty()
