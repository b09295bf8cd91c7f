"""Scheduled job: refresh landed deliveries, publish the validated marts, and reconcile them.

The warehouse holds each mart partitioned by delivery, plus a manifest of control totals. A
delivery's totals are removed from the manifest before its partitions are overwritten, and restored
only after the written rows have been read back and reconciled against the gold marts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.rows import explode_records
from larder.jobs.refresh import Lakehouse, Refresh
from larder.jobs.warehouse import MANIFEST
from larder.operators.frames import collect_distinct_values, union_all
from larder.operators.gates import enforce_checks, findings
from larder.operators.rules import TableSpec
from larder.parallel import map_concurrently, run_concurrently
from larder.plans.gold import MARTS, get_additive_measures
from larder.registry import query
from larder.schemas import DELIVERY, to_ddl, typed_columns
from larder.sources.dataset import Dataset
from larder.sources.landing import Landing
from larder.sources.layers import Layer, delivery_table, filter_deliveries
from larder.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

_TOTALS_KEY = [DELIVERY, "mart", "measure"]
_TOTALS_SCHEMA = (
    f"{DELIVERY} bigint, mart string, measure string, row_count bigint, total double"
)
# Relative tolerance for totals, since floating-point sums depend on summation order.
_TOLERANCE = 1e-9
_WITHDRAWN = "withdrawn"


def run_scheduled_load(
    landing: Landing | DataFrame,
    lakehouse: Lakehouse,
    warehouse: Layer,
    run_at: datetime | None = None,
) -> DataFrame:
    """Refresh and publish new and changed deliveries, and return the refresh report."""
    report = Refresh(landing, lakehouse, run_at).run()
    publish_marts(lakehouse.gold, warehouse)
    return report


def publish_marts(gold: Layer, warehouse: Layer) -> None:
    """Sync the warehouse marts to contain exactly the deliveries that passed all quality gates.

    Up-to-date deliveries are left untouched. A delivery that was resent and failed is removed.
    """
    passed = gold.released()
    target_state = dict.fromkeys(warehouse.deliveries(MANIFEST), _WITHDRAWN) | passed
    pending = sorted(
        delivery
        for delivery, _ in target_state.items() - warehouse.seals(MANIFEST).items()
    )
    if not pending and warehouse.location(MANIFEST).exists():
        return
    to_publish = [delivery for delivery in pending if delivery in passed]
    log.info(
        "Replacing the deliveries %s in the warehouse, of which %s passed",
        pending,
        to_publish,
    )

    def copy_mart(spec: TableSpec) -> None:
        warehouse.write_deliveries(
            spec.name, _read_deliveries(gold, spec, to_publish), pending
        )

    spark = warehouse.spark
    expected = control_totals(gold, to_publish)
    warehouse.write_deliveries(MANIFEST, expected.limit(0), pending)
    expected, _ = run_concurrently(
        spark,
        lambda: materialize(expected),
        lambda: map_concurrently(spark, copy_mart, [mart.spec for mart in MARTS]),
    )
    actual = materialize(control_totals(warehouse, to_publish))
    enforce_checks(
        [
            findings(
                _mismatched_totals(expected, actual), F.col("mart"), "control_totals"
            )
        ]
    )
    warehouse.write_deliveries(MANIFEST, actual, pending)
    warehouse.seal(MANIFEST, target_state)


def control_totals(layer: Layer, deliveries: Sequence[int]) -> DataFrame:
    """Return the row count and sum per delivery, stored mart and measure; zeros for empty marts."""
    placeholders = delivery_table(layer.spark, deliveries)

    def compute_totals(spec: TableSpec) -> DataFrame:
        df = _read_deliveries(layer, spec, deliveries).unionByName(
            placeholders, allowMissingColumns=True
        )
        measures = get_additive_measures(spec)
        sum_exprs = (
            F.expr(f"double(coalesce(sum({name}), 0)) AS {name}") for name in measures
        )
        records = (
            {
                "mart": spec.name,
                "measure": name,
                "row_count": F.col("rows"),
                "total": F.col(name),
            }
            for name in measures
        )
        totals_df = df.groupBy(DELIVERY).agg(
            (F.count("*") - 1).alias("rows"), *sum_exprs
        )
        return totals_df.select(DELIVERY, explode_records(records))

    return union_all(compute_totals(mart.spec) for mart in MARTS)


def read_manifest(warehouse: Layer) -> DataFrame:
    """Read the control totals for all deliveries in the warehouse."""
    return warehouse.read(MANIFEST, StructType.fromDDL(_TOTALS_SCHEMA))


def _read_deliveries(
    layer: Layer, spec: TableSpec, deliveries: Sequence[int]
) -> DataFrame:
    schema = StructType.fromDDL(to_ddl({**typed_columns(DELIVERY), **spec.columns}))
    return filter_deliveries(deliveries, layer.read(spec.name, schema))


def _mismatched_totals(expected: DataFrame, actual: DataFrame) -> DataFrame:
    joined_df = expected.toDF(*_TOTALS_KEY, "expected_rows", "expected_total").join(
        actual, _TOTALS_KEY
    )
    is_close = F.expr(
        f"abs(total - expected_total) <= {_TOLERANCE} * abs(expected_total)"
    )
    return joined_df.filter((F.col("row_count") != F.col("expected_rows")) | ~is_close)


@query
def scheduled_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse in two incremental runs, and return its control totals."""
    landing = Dataset(spark, data_dir).landing
    warehouse = Layer.scratch(spark, "warehouse")
    lakehouse = Lakehouse.under(spark, new_scratch_path(spark, "lakehouse"))
    deliveries = collect_distinct_values(landing.headers(), DELIVERY)
    for snapshot in (landing.only(deliveries[: len(deliveries) // 2]), landing):
        run_scheduled_load(snapshot, lakehouse, warehouse)
    return read_manifest(warehouse)
