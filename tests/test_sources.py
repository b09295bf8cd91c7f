"""Test landing folders, lakehouse layers, snapshots and the shared checkpoint folder."""

from types import SimpleNamespace

import pytest

from larder.functions.csv import BYTE_ORDER_MARK
from larder.sources.landing import read_landing
from larder.sources.layers import DeliveryChoiceError, Layer
from larder.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    temporary_scratch,
)
from larder.sources.snapshots import Snapshots
from larder.sources.storage import Location
from tests.builders import make_df, write_files
from tests.support import configured, collect_tuples


def create_delivery_df(spark, *rows):
    return make_df(spark, rows, delivery_id="bigint", value="string")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [
        f"{number},{'x' * (number % 9)}" if number % 50 else ""
        for number in range(1, 400)
    ]
    folder = write_files(tmp_path / "landing", {"a.csv": lines, "b c+d.csv": lines[:3]})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = collect_tuples(read_landing(spark, folder).numbered_lines())
    assert actual == [
        (1, name, number, line, None)
        for name, count in (("a.csv", len(lines)), ("b c+d.csv", 3))
        for number, line in enumerate(lines[:count], 1)
    ]


def test_deliveries_preserve_byte_order_marks_and_declared_row_counts(spark, tmp_path):
    manifest = ["file_name,declared_rows", "a.csv,9"]
    write_files(
        tmp_path / "delivery_id=3", {"a.csv": ["id", "1"], "manifest.csv": manifest}
    )
    write_files(
        tmp_path / "delivery_id=12", {"a.csv": [f"{BYTE_ORDER_MARK}id\r", "2\r"]}
    )
    landing = read_landing(spark, str(tmp_path), expected_rows={"a.csv": 4})
    for lines_df in (landing.lines(), landing.numbered_lines()):
        assert collect_tuples(lines_df.filter("file_name = 'a.csv'")) == [
            (3, "a.csv", 1, "id", 9),
            (3, "a.csv", 2, "1", None),
            (12, "a.csv", 1, f"{BYTE_ORDER_MARK}id", 4),
            (12, "a.csv", 2, "2", None),
        ]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("delivery", [None, 1])
def test_task_failure_during_write_preserves_existing_table(spark, layer, delivery):
    gold = layer("gold").for_delivery(delivery)
    gold.write("table", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        gold.write(
            "table",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id"),
        )
    assert collect_tuples(gold.read("table")) == [(0,), (1,)]


def test_delivery_partitioned_and_unpartitioned_tables_cannot_overwrite_each_other(
    spark, layer
):
    unscoped = layer("gold")
    scoped = layer("gold").for_delivery(1)
    for name, (first, second) in {
        "divided": (scoped, unscoped),
        "undivided": (unscoped, scoped),
    }.items():
        first.write(name, spark.range(1))
        with pytest.raises(DeliveryChoiceError):
            second.write(name, spark.range(2))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_schema(spark, tmp_path, table_format):
    layer = Layer(spark, str(tmp_path), table_format)
    layer.write("table", spark.range(5))
    layer.write("table", make_df(spark, [("new",)], name="string"))
    assert layer.read("table").toArrow().to_pylist() == [{"name": "new"}]


def test_only_specified_deliveries_are_overwritten(spark, layer):
    bronze = layer("bronze")
    bronze.write_deliveries(
        "table", create_delivery_df(spark, (1, "a"), (2, "b"), (3, "c")), [1, 2, 3]
    )
    bronze.write_deliveries(
        "table", create_delivery_df(spark, (1, "unwanted"), (2, "new")), [2, 3, 4]
    )
    assert collect_tuples(bronze.read("table").select("delivery_id", "value")) == [
        (1, "a"),
        (2, "new"),
    ]


def test_layer_exposes_only_committed_deliveries_and_rejects_ambiguous_selection(
    spark, layer
):
    silver = layer("silver")
    df = create_delivery_df(spark, (2, "a"), (10, "b"), (11, "c"))
    silver.write_deliveries("table", df, [2, 10, 11])
    silver.seal("table", {2: "abc", 10: "def"})
    silver.release({2: "abc"})
    assert collect_tuples(
        silver.of_delivery(["table"], released=True).read("table")
    ) == [("a",)]
    assert collect_tuples(silver.of_delivery(["table"], 10).read("table")) == [("b",)]
    for delivery_id, released in ((None, False), (11, False), (10, True)):
        with pytest.raises(DeliveryChoiceError):
            silver.of_delivery(["table"], delivery_id, released=released)


def test_write_invalidates_commit_markers_of_overwritten_deliveries(spark, layer):
    silver = layer("silver")
    df = create_delivery_df(spark, (1, "a"), (2, "b"))
    silver.write_deliveries("table", df, [1, 2])
    silver.seal("table", {1: "abc", 2: "def"})
    silver.write_deliveries("table", df, [2])
    assert silver.seals("table") == {1: "abc"}
    silver.write("table", df)
    assert silver.seals("table") == {}


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with snapshots.next("load 1/*") as snapshot:
        snapshot.write("table", spark.range(1))
    with pytest.raises(InterruptedError), snapshots.next("load 2") as snapshot:
        snapshot.write("table", spark.range(2))
        raise InterruptedError
    assert snapshots.latest().read("table").count() == 1
    assert snapshots.has_label("load 1/*") and not snapshots.has_label("load 2")


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_temporary_scratch_removes_only_its_own_files(spark):
    existing_files = materialize(spark.range(3)).inputFiles()
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert all(Location(spark, file).exists() for file in existing_files)
    assert not any(Location(spark, file).exists() for file in temp_files)


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_partitioned_write_preserves_columns_and_overwrites_all_partitions(
    spark, layer
):
    models = layer("models")
    for rows in ([("a", 1), ("b", 2)], [("b", 3)], []):
        stored_df = models.write(
            "t", make_df(spark, rows, kind="string", n="int"), ["kind"]
        )
        assert collect_tuples(stored_df) == rows
        folders = {folder.name for folder in models.location("t").glob("kind=*")}
        assert folders == {f"kind={kind}" for kind, _ in rows}
