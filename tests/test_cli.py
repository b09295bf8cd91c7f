"""End-to-end CLI tests, from CSV files on disk to output tables."""

import re

import pytest

from larder.cli import main
from larder.schemas import ORDERS_FILE, PRIOR_FILE
from tests.builders import delivery, write_files
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def root(tmp_path, monkeypatch):
    for name in ("landing", "bronze", "silver", "gold", "models", "target"):
        monkeypatch.setenv(f"LARDER_{name.upper()}", str(tmp_path / name))
    return tmp_path


def test_pipeline_and_downstream_jobs_run_end_to_end(root, layer, capsys):
    write_files(root / "landing", delivery())
    for command in ("bronze", "silver", "audit-silver", "gold"):
        assert main([command, "--strict"]) == 0
    assert "user_behavior" in capsys.readouterr().out
    products_df = (
        layer("gold").read("product_performance").select("product_name", "total_orders")
    )
    assert collect_tuples(products_df) == [
        ("Oat Milk", 2),
        ('Rolls, 6 "Mini"', 3),
        ("Rye Bread", 1),
    ]

    for command_line in (
        "export",
        "train",
        "score",
        "stream sales",
        "merge orders",
        "merge baskets",
    ):
        assert main(command_line.split()) == 0
    assert main(["increment", "--id", "first"]) == 0
    assert main(["query", "silver_source_counts", "--data", str(root)]) == 0
    target = layer("target")
    assert target.read("fact_orders").count() == 6
    assert collect_tuples(
        target.read("reorder_scores").select("order_id", "product_id")
    ) == [
        (6, 11),
        (6, 12),
    ]
    assert collect_tuples(target.read("silver_source_counts")) == [
        ("prior", 6),
        ("train", 1),
    ]


def test_raw_audit_can_skip_row_counts(root):
    manifest = {"manifest.csv": ["file_name,declared_rows", "orders.csv,7"]}
    write_files(root / "landing", delivery() | manifest)
    assert main(["audit-raw"]) == 1
    assert main(["audit-raw", "--skip-row-counts"]) == 0


def test_rejected_file_fails_run_and_prints_invalid_lines(root, capsys):
    write_files(root / "landing", delivery({PRIOR_FILE: ["1,twelve,3,0"]}))
    assert main(["bronze"]) == 1
    assert "1,twelve,3,0" in capsys.readouterr().out
    assert main(["silver"]) == 2


def test_refresh_reports_failed_delivery_and_processes_valid_delivery(
    root, spark, capsys
):
    write_files(root / "landing" / "delivery_id=1", delivery())
    write_files(
        root / "landing" / "delivery_id=2", delivery({ORDERS_FILE: ["9,9,soon,1,0,8,"]})
    )
    assert main(["refresh", "--format", "orc"]) == 1
    assert "silver_failed" in capsys.readouterr().out
    retention_df = spark.read.orc(str(root / "gold" / "retention_metrics"))
    assert collect_tuples(retention_df.select("delivery_id", "user_id")) == [
        (1, 7),
        (1, 8),
    ]
    assert main(["silver", "--format", "orc", "--delivery", "2", "--strict"]) == 1


def test_missing_path_option_is_usage_error(monkeypatch):
    monkeypatch.delenv("LARDER_LANDING", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(["audit-raw"])
