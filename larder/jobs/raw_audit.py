"""First validation step: check that each delivery has the expected files, headers and row counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.frames import collect_distinct_values
from larder.operators.gates import enforce_checks, findings
from larder.plans.bronze import OK, inspect_files
from larder.registry import query
from larder.schemas import DELIVERY, FILE_KEY, REQUIRED_FILES
from larder.sources.dataset import Dataset
from larder.sources.landing import Landing, as_landing
from larder.sources.scratch import materialize

log = logging.getLogger(__name__)


def audit_raw_files(
    landing: Landing | DataFrame, *, check_row_counts: bool = True, strict: bool = False
) -> DataFrame:
    """Return the status of each delivery's required files. Strict mode raises unless all are OK.

    If ``check_row_counts`` is False, only each file's header is read and both counts are null.
    """
    landing = as_landing(landing)
    if check_row_counts:
        report = audit_report(inspect_files(landing.lines()))
    else:
        unknown_count = F.lit(None).cast("bigint")
        files = inspect_files(
            landing.headers().withColumn("declared_rows", unknown_count)
        )
        report = audit_report(files).withColumn("observed_rows", unknown_count)
    if strict:
        report = materialize(report)
        warn_missing_row_counts(deliveries_without_row_counts(report))
        enforce_checks([file_violations(report.filter(F.col("status") != OK))])
    return report


def audit_report(files: DataFrame) -> DataFrame:
    """Select the audit report columns from the output of ``inspect_files``."""
    status = F.col("audit_status").alias("status")
    return files.select(*FILE_KEY, "declared_rows", "observed_rows", status)


def deliveries_without_row_counts(report: DataFrame) -> list[int]:
    """Return the deliveries in which a file passed the audit without a declared row count."""
    return collect_distinct_values(
        report.filter(f"status = '{OK}' AND declared_rows IS NULL"), DELIVERY
    )


def warn_missing_row_counts(deliveries: Sequence[int]) -> None:
    """Warn about missing row counts, without which truncation at a line boundary goes undetected."""
    if deliveries:
        log.warning(
            "No row count was checked for some files of the deliveries %s", deliveries
        )


def file_violations(violations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert rows with ``file_name`` and ``status`` to check results, in required-file order."""
    file_names = F.lit([layout.file_name for layout in REQUIRED_FILES])
    position = F.array_position(file_names, F.col("file_name"))
    return findings(
        violations, F.col("file_name"), F.col("status"), scope, rule_no=position
    )


@query
def raw_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery has all six files, with the expected headers and row counts."""
    return audit_raw_files(Dataset(spark, data_dir).landing)
