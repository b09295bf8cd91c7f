"""Bronze job: load each delivered file that passes strict parsing into a raw string table."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder import __version__
from larder.jobs.publishing import run_timestamp
from larder.jobs.raw_audit import file_violations
from larder.operators.frames import collect_rows, top_per_group, union_all
from larder.operators.gates import SAMPLE_ROWS, enforce_checks
from larder.parallel import run_concurrently
from larder.plans.bronze import (
    LOADED,
    MISSING_FILE,
    build_bronze_table,
    inspect_files,
    rejected_lines,
)
from larder.registry import query
from larder.schemas import (
    DELIVERY,
    FILE_KEY,
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    REQUIRED_FILES,
    TRAIN_FILE,
    FileLayout,
)
from larder.sources.dataset import Dataset
from larder.sources.landing import Landing, as_landing
from larder.sources.layers import Layer, filter_deliveries
from larder.sources.scratch import materialize

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"
INSPECTED_FILES = "inspected_files"


@dataclass(frozen=True)
class IngestionResult:
    """Result of a bronze run: per-file status, the stored tables, and sample rejected lines."""

    report: DataFrame
    tables: dict[str, DataFrame]
    rejected_lines: DataFrame


@dataclass(frozen=True)
class InspectionResult:
    """A landing source and its materialized ``inspect_files`` output, also indexed by delivery."""

    landing: Landing
    layouts: Sequence[FileLayout]
    files: DataFrame
    deliveries: Mapping[int, Mapping[str, Row]]

    @classmethod
    def of(
        cls,
        landing: Landing,
        bronze: Layer,
        layouts: Sequence[FileLayout] = REQUIRED_FILES,
    ) -> InspectionResult:
        """Inspect the files. Results for a landing directory are persisted in the bronze layer.

        Later runs rescan only the deliveries in which a file's size or modification time changed.
        """
        versions = landing.versions()
        if versions is None:
            files = materialize(inspect_files(landing.lines(), layouts))
        else:
            versions = {
                delivery: fingerprint(layouts, version)
                for delivery, version in versions.items()
            }
            files = _inspect_changed(landing, versions, bronze, layouts)
        metadata = F.struct("checksum", "declared_rows", "audit_status", "load_status")
        metadata_by_file = F.map_from_entries(
            F.collect_list(F.struct("file_name", metadata))
        )
        delivery_rows = collect_rows(
            files.groupBy(DELIVERY).agg(metadata_by_file), [DELIVERY]
        )
        return cls(landing, layouts, files, dict(delivery_rows))

    def rejected_lines(self, deliveries: Sequence[int]) -> DataFrame:
        """Return the lines that caused files in the given deliveries to be rejected."""
        files = filter_deliveries(deliveries, self.files)
        return _rejected_lines(self.landing.only(deliveries), files, self.layouts)

    def rejections(self, deliveries: Sequence[int]) -> DataFrame:
        """Return all load failures for the given deliveries: rejected lines and missing files."""
        statuses = self.files.select(*FILE_KEY, F.col("load_status").alias("status"))
        missing = filter_deliveries(deliveries, statuses).filter(
            F.col("status") == MISSING_FILE
        )
        return self.rejected_lines(deliveries).unionByName(
            missing, allowMissingColumns=True
        )

    def with_rejected_files(self) -> list[int]:
        return [
            delivery
            for delivery, files in self.deliveries.items()
            if any(file.load_status != LOADED for file in files.values())
        ]

    def load(
        self,
        layout: FileLayout,
        deliveries: Sequence[int],
        bronze: Layer,
        stamp: Column,
    ) -> DataFrame:
        """Load a layout's valid files for the given deliveries and return the full bronze table.

        Files whose content is already stored are skipped, so streaming readers don't reprocess them.
        """
        files = {
            delivery: self.deliveries[delivery][layout.file_name]
            for delivery in deliveries
        }
        checksums = {
            n: str(f.checksum) for n, f in files.items() if f.load_status == LOADED
        }
        table = layout.table_name
        pending = sorted(
            delivery for delivery, _ in checksums.items() - bronze.seals(table).items()
        )
        records = build_bronze_table(self.landing.lines(), self.files, layout, stamp)
        if pending or not bronze.location(table).exists():
            log.info("%s: loading deliveries %s", table, pending)
            bronze.write_deliveries(table, records, pending)
            bronze.seal(table, checksums)
        return bronze.read(table, records.schema)


def fingerprint(*values: object) -> str:
    """Return a SHA-256 hash of the given values and the library version."""
    return hashlib.sha256(repr((__version__, *values)).encode()).hexdigest()


def ingest_bronze(
    landing: Landing | DataFrame,
    bronze: Layer,
    layouts: Sequence[FileLayout] = REQUIRED_FILES,
    *,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> IngestionResult:
    """Validate each file and, if it changed, overwrite its delivery's partition in its table.

    A bad line rejects only the file that contains it. Rejected files are not loaded, and up to
    five bad lines from each are quarantined. In strict mode, any rejected or missing file raises
    before any table is written.
    """
    inspection = InspectionResult.of(as_landing(landing), bronze, layouts)
    load_ts = run_timestamp(loaded_at)
    failed_deliveries = inspection.with_rejected_files()
    if strict and failed_deliveries:
        enforce_checks([file_violations(inspection.rejections(failed_deliveries))])

    def quarantine_samples() -> DataFrame:
        samples = _sample_bad_lines(inspection.rejected_lines(failed_deliveries))
        return bronze.quarantine.write(REJECTED_LINES, samples)

    deliveries = list(inspection.deliveries)
    load_tasks = (
        partial(inspection.load, layout, deliveries, bronze, load_ts)
        for layout in layouts
    )
    samples, *tables = run_concurrently(bronze.spark, quarantine_samples, *load_tasks)
    is_loaded = F.col("load_status") == LOADED
    report = inspection.files.select(
        *FILE_KEY,
        "table_name",
        F.col("load_status").alias("status"),
        F.when(is_loaded, F.col("record_count")).otherwise(0).alias("rows_written"),
    )
    return IngestionResult(
        report, dict(zip((x.table_name for x in layouts), tables)), samples
    )


def _inspect_changed(
    landing: Landing,
    versions: Mapping[int, str],
    bronze: Layer,
    layouts: Sequence[FileLayout],
) -> DataFrame:
    unchanged = [
        delivery
        for delivery, _ in versions.items() & bronze.seals(INSPECTED_FILES).items()
    ]
    results = (
        [filter_deliveries(unchanged, bronze.read(INSPECTED_FILES))]
        if unchanged
        else []
    )
    if unchanged and len(unchanged) == len(versions):
        return results[0]
    results.append(
        inspect_files(landing.only(versions.keys() - unchanged).lines(), layouts)
    )
    files = bronze.write(INSPECTED_FILES, union_all(results))
    bronze.seal(INSPECTED_FILES, versions)
    return files


def _rejected_lines(
    landing: Landing, files: DataFrame, layouts: Sequence[FileLayout]
) -> DataFrame:
    rejected = files.filter(F.col("load_status") != LOADED)
    return rejected_lines(landing.numbered_lines(rejected), rejected, layouts)


def _sample_bad_lines(bad_lines: DataFrame) -> DataFrame:
    return top_per_group(bad_lines, FILE_KEY, ["line_no"], SAMPLE_ROWS, "sample_no")


@query
def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into a new bronze layer and report each file's status and row count."""
    return ingest_bronze(
        Dataset(spark, data_dir).landing, Layer.scratch(spark, "bronze")
    ).report


@query
def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files and return their records as raw strings."""
    return _load_files(spark, data_dir, ORDERS_FILE)


@query
def bronze_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior and train order line files and return their records as raw strings."""
    return _load_files(spark, data_dir, PRIOR_FILE, TRAIN_FILE)


@query
def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files and return raw strings. Product names can contain quotes and commas."""
    return _load_files(spark, data_dir, PRODUCTS_FILE)


@query
def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines that caused each file's rejection, to report to the provider."""
    landing = Dataset(spark, data_dir).landing
    files = materialize(inspect_files(landing.lines()))
    return _sample_bad_lines(_rejected_lines(landing, files, REQUIRED_FILES))


def _load_files(spark: SparkSession, data_dir: str, *layouts: FileLayout) -> DataFrame:
    is_requested = F.col("file_name").isin([layout.file_name for layout in layouts])
    landing = Dataset(spark, data_dir).landing.lines().filter(is_requested)
    ingestion = ingest_bronze(landing, Layer.scratch(spark, "bronze"), layouts)
    return union_all(ingestion.tables.values()).drop(LOADED_AT)
