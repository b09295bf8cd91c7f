"""Test that each stream matches its batch result regardless of ordering, batching or crashes."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from larder.cli import STREAMS
from larder.jobs.bronze import ingest_bronze
from larder.operators.gates import DataQualityError
from larder.parallel import map_concurrently
from larder.registry import load_reference_sql
from larder.schemas import ORDERS_FILE, PRIOR_FILE
from larder.sources.dataset import Dataset
from larder.streaming import marts, runtime, silver
from larder.streaming.runtime import StreamJob, read_text_stream
from larder.streaming.sinks import AppendTable, UpsertTable
from tests.builders import at, delivery, make_df, landing, text_table
from tests.support import assert_matches_sql, collect_tuples

QUERIES = {
    "orders": silver.stream_silver_orders,
    "lines": silver.stream_line_dedup,
    "matches": silver.stream_order_line_match,
    "volume": marts.stream_temporal_volume,
    "retention": marts.stream_retention_segments,
    "sales": marts.stream_product_performance,
    "quality": marts.stream_quality_windows,
    "trends": marts.stream_trending_products,
}
NUM_WAVES = 3


def write_bronze_file(bronze, layout, rows, name):
    folder = Path(bronze.location(layout.table_name).path)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{name}.parquet")


def each_batch_then_crash(rows, handler):
    """Simulate a worst-case crash: after the micro-batch is written but before Spark commits it."""

    def process_then_crash(batch_df, batch_id):
        handler(batch_df, batch_id)
        raise InterruptedError

    return runtime.each_batch(rows, process_then_crash)


def crash_between_sinks(job, name, start=StreamJob._start, **trigger):
    if name == "quarantine":
        raise InterruptedError
    return start(job, name, **trigger)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_shop, layer, monkeypatch, name
):
    (build_job, layouts), bronze = STREAMS[name], layer("bronze")
    if name == "sales":
        build_job = partial(build_job, catalog=Dataset(spark, awkward_shop).catalog)

    def run_wave(wave):
        for layout in layouts:
            raw_table = pq.read_table(f"{awkward_shop}/raw_{layout.table_name}.parquet")
            shuffled_indices = np.random.default_rng(0).permutation(raw_table.num_rows)
            write_bronze_file(
                bronze,
                layout,
                raw_table.take(shuffled_indices[wave::NUM_WAVES]),
                f"wave-{wave}",
            )
        streams = (read_text_stream(bronze, layout) for layout in layouts)
        return build_job(*streams, target=layer("target")).catch_up()

    run_wave(0)
    if name == "orders":
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(StreamJob, "_start", crash_between_sinks)
            run_wave(1)
    else:
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(marts, "each_batch", each_batch_then_crash)
            patched.setattr(silver, "each_batch", each_batch_then_crash)
            run_wave(1)
    assert_matches_sql(run_wave(2), load_reference_sql(QUERIES[name]), awkward_shop)


def test_streams_are_idempotent_across_bronze_reruns_and_reject_overwritten_delivery(
    spark, awkward_shop, layer, tmp_path
):
    bronze = layer("bronze")
    catalog_df = Dataset(spark, awkward_shop).catalog
    first = delivery()
    second = delivery({ORDERS_FILE: ["9,9,prior,1,2,8,"], PRIOR_FILE: ["9,10,0,0"]})

    def run_stream(name):
        build_job, layouts = STREAMS[name]
        job_kwargs = {"catalog": catalog_df} if name == "sales" else {}
        streams = (read_text_stream(bronze, layout) for layout in layouts)
        return build_job(*streams, target=layer(name), **job_kwargs).catch_up()

    for hours, deliveries in enumerate([[first], [first, second]]):
        tables = ingest_bronze(
            landing(spark, *deliveries), bronze, loaded_at=at(hours=hours)
        ).tables
        results = map_concurrently(spark, run_stream, STREAMS)
    for name, df in tables.items():
        pq.write_table(
            df.drop("delivery_id").toArrow(), tmp_path / f"raw_{name}.parquet"
        )
    pq.write_table(catalog_df.toArrow(), tmp_path / "product_catalog.parquet")
    for name, result_df in zip(STREAMS, results):
        assert_matches_sql(result_df, load_reference_sql(QUERIES[name]), tmp_path)

    ingest_bronze(landing(spark, second, second), bronze, [PRIOR_FILE])
    with pytest.raises(DataQualityError, match="never_replaced.*delivery_id=1"):
        run_stream("sales")


def test_stream_can_run_in_background(layer):
    bronze = layer("bronze")
    write_bronze_file(
        bronze, ORDERS_FILE, text_table(ORDERS_FILE, "1,7,prior,1,0,8,"), "first"
    )
    write_bronze_file(
        bronze, ORDERS_FILE, text_table(ORDERS_FILE, "01,7,test,1,0,8,"), "resent"
    )
    job = marts.track_volume(
        read_text_stream(bronze, ORDERS_FILE, files_per_batch=1), layer("target")
    )
    (query,) = job.start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result()) == [(0, 8, 1)]


def test_replayed_batch_is_appended_once(spark, layer):
    table = AppendTable(layer("target").location("table"), spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_upsert_table_preserves_rows_after_compaction(spark, layer):
    def make_batch(*rows):
        return make_df(spark, rows, key="int", value="int")

    table = UpsertTable(
        layer("target").location("table"), make_batch().schema, ["key"], max_folders=2
    )
    changes = [
        make_batch((1, 1), (2, 1), (3, 1)),
        make_batch((1, 2), (2, 0)),
        make_batch((4, 1)),
        make_batch((3, 0)),
    ]
    for batch_id, batch_df in enumerate(changes):
        table.upsert(batch_df, batch_id, remove=F.col("value") == 0)
    assert collect_tuples(table.read()) == [(1, 2), (4, 1)]
    assert collect_tuples(table.read(before=2)) == [(1, 2), (3, 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
