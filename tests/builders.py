"""Builders for small test tables and CSV deliveries. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.operators.rules import TableSpec
from larder.schemas import (
    AISLES_FILE,
    DEPARTMENTS_FILE,
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    SOURCE_FILE,
    TRAIN_FILE,
    FileLayout,
)
from larder.sources.layers import Layer

START = datetime(2024, 3, 1, tzinfo=timezone.utc)

LANDING_COLUMNS = {
    "delivery_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "declared_rows": "bigint",
}
VALID_RECORDS = {
    ORDERS_FILE: [
        "1,7,prior,1,0,8,",
        "2,7,prior,2,3,10,3.0",
        "3,7,train,3,5,12,2.0",
        "4,8,prior,1,1,20,",
        "5,8,prior,2,1,22,7.0",
        "6,8,test,3,1,22,30.0",
    ],
    PRIOR_FILE: [
        "1,10,1,0",
        "1,11,2,0",
        "2,10,1,1",
        "4,11,1,0",
        "5,11,1,1",
        "5,12,2,0",
    ],
    TRAIN_FILE: ["3,10,1,1"],
    PRODUCTS_FILE: [
        "10,Oat Milk,1,1",
        '11,"Rolls, 6 ""Mini""",2,2',
        "12,Rye Bread,2,2",
    ],
    AISLES_FILE: ["1,milk", "2,bread"],
    DEPARTMENTS_FILE: ["1,dairy", "2,bakery"],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_AUDIT_DEFAULTS = {LOADED_AT: START, SOURCE_FILE: "test.csv"}


def at(**offset: float) -> datetime:
    """Return a load timestamp relative to ``START``, e.g. ``at(hours=2)``."""
    return START + timedelta(**offset)


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using defaults for omitted trailing audit columns."""
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [_AUDIT_DEFAULTS | dict(zip(columns, row)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def make_typed_df(spark: SparkSession, spec: TableSpec, *rows: Sequence) -> DataFrame:
    return make_df(spark, rows, **spec.columns)


def text_table(layout: FileLayout, *records: str | tuple[str, datetime]) -> pa.Table:
    """Build a bronze text table from unquoted CSV records with optional load timestamps."""
    timestamped = (
        (record, START) if isinstance(record, str) else record for record in records
    )
    rows = (
        [*(field or None for field in text.split(",")), ts] for text, ts in timestamped
    )
    return arrow_table(layout.bronze_columns, rows)


def make_text_df(
    spark: SparkSession, layout: FileLayout, *records: str | tuple
) -> DataFrame:
    return spark.createDataFrame(text_table(layout, *records))


def populate_bronze(
    bronze: Layer, extra: Mapping[FileLayout, list[str]] | None = None
) -> Layer:
    """Write ``VALID_RECORDS`` and any extra records to the bronze tables."""
    for layout, records in VALID_RECORDS.items():
        sanitized = [record.replace(", ", " ") for record in records]
        df = make_text_df(
            bronze.spark, layout, *sanitized, *(extra or {}).get(layout, ())
        )
        bronze.write(layout.table_name, df.coalesce(1))
    return bronze


def delivery(
    extra: Mapping[FileLayout, list[str]] | None = None,
) -> dict[str, list[str]]:
    """Return a valid delivery's CSV lines by file name, with any extra lines appended."""
    return {
        layout.file_name: [
            ",".join(layout.columns),
            *records,
            *(extra or {}).get(layout, ()),
        ]
        for layout, records in VALID_RECORDS.items()
    }


def landing_table(*deliveries: Mapping[str, list[str]]) -> pa.Table:
    """Build a landing table with delivery IDs starting at 1 and correct declared row counts."""
    rows = (
        (delivery_id, name, line_no, text, len(lines) - 1 if line_no == 1 else None)
        for delivery_id, files in enumerate(deliveries, 1)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    )
    return arrow_table(LANDING_COLUMNS, rows)


def landing(spark: SparkSession, *deliveries: Mapping[str, list[str]]) -> DataFrame:
    return spark.createDataFrame(landing_table(*deliveries))


def write_files(folder: Path, files: Mapping[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(folder)
