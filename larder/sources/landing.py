"""Read landing CSV files as DataFrames of text lines for validation and ingestion."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.csv import BYTE_ORDER_MARK
from larder.operators.frames import collect_rows, union_all
from larder.operators.gates import DataQualityError
from larder.schemas import DELIVERY, FILE_KEY
from larder.sources.layers import list_delivery_folders
from larder.sources.scratch import materialize
from larder.sources.storage import Location, escape_glob

# Optional per-delivery file with the sender's row counts. Header: "file_name,declared_rows".
MANIFEST_FILE = "manifest.csv"

_LANDING_SCHEMA = pa.schema(
    {
        DELIVERY: pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "declared_rows": pa.int64(),
    }
)
# Maximum bytes read for a header line. No required file has a longer header.
_HEADER_BYTES = 1 << 16
# Placeholder file name for an empty delivery folder, so that the delivery is still reported.
_NO_FILE = ""


@dataclass(frozen=True)
class LandingTable:
    """Landing source backed by a single table of numbered lines."""

    rows: DataFrame

    def lines(self) -> DataFrame:
        return self.rows

    def headers(self) -> DataFrame:
        return self.rows

    def numbered_lines(self, files: DataFrame | None = None) -> DataFrame:
        return self.rows

    def versions(self) -> None:
        return None

    def only(self, deliveries: Collection[int]) -> LandingTable:
        return LandingTable(self.rows.filter(F.col(DELIVERY).isin(list(deliveries))))


@dataclass(frozen=True)
class DeliveredFile:
    """File metadata available without a full scan. ``location`` is None for an empty file."""

    delivery: int
    name: str
    location: Location | None = None
    version: str = ""
    header: bytes = b""
    declared_rows: int | None = None


@dataclass(frozen=True)
class LandingFolder:
    """Landing source backed by CSV files. An empty file is read as one empty header line."""

    root: Location
    files: Sequence[DeliveredFile]
    is_divided: bool

    def lines(self) -> DataFrame:
        """Read all lines from the files. ``line_no`` is 1 if a line matches the header, else 2."""
        return self._lines

    def headers(self) -> DataFrame:
        """Return at least the first line of each file, without scanning any files."""
        return self._header_rows(self.files)

    def numbered_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return lines with their actual line numbers for at least ``files`` (default: all).

        Numbering materializes a copy of the files, so it is intended for files with errors to report.
        """
        file_keys = (
            None
            if files is None
            else set(collect_rows(files.select(*FILE_KEY).distinct()))
        )
        selected_files = [
            f
            for f in self.files
            if file_keys is None or (f.delivery, f.name) in file_keys
        ]
        empty_files_df = self._header_rows(
            [file for file in selected_files if not file.location]
        )
        files_to_scan = [file for file in selected_files if file.location]
        return (
            empty_files_df.unionByName(self._numbered(files_to_scan))
            if files_to_scan
            else empty_files_df
        )

    def versions(self) -> dict[int, str]:
        """Return a version string per delivery that changes with its files or declared row counts."""
        file_versions = defaultdict(list)
        for file in self.files:
            file_versions[file.delivery].append(
                f"{file.name} {file.version} {file.declared_rows}"
            )
        return {
            delivery: "; ".join(entries) for delivery, entries in file_versions.items()
        }

    def only(self, deliveries: Collection[int]) -> LandingFolder:
        return replace(
            self, files=[file for file in self.files if file.delivery in deliveries]
        )

    @cached_property
    def _lines(self) -> DataFrame:
        file_groups = defaultdict(list)
        for file in self.files:
            if file.location:
                file_groups[file.name, file.header].append(file)
        empty_files_df = self._header_rows(
            [file for file in self.files if not file.location]
        )
        return union_all([empty_files_df, *map(self._unnumbered, file_groups.values())])

    def _header_rows(self, files: Sequence[DeliveredFile]) -> DataFrame:
        rows = (
            (
                file.delivery,
                file.name,
                1,
                file.header.decode(errors="replace"),
                file.declared_rows,
            )
            for file in files
        )
        table = pa.Table.from_pylist(
            [dict(zip(_LANDING_SCHEMA.names, row)) for row in rows], _LANDING_SCHEMA
        )
        return self.root.spark.createDataFrame(table)

    def _scan(
        self, files: Sequence[DeliveredFile], *extra_columns: Column
    ) -> DataFrame:
        """Read files with the same name as text, one ``value`` per line. Spark strips the BOM."""
        paths = [escape_glob(file.location.path) for file in files]
        return self.root.spark.read.load(
            paths, format="text", basePath=self.root.path
        ).select(
            (F.col(DELIVERY) if self.is_divided else F.lit(1))
            .cast("bigint")
            .alias(DELIVERY),
            F.lit(files[0].name).alias("file_name"),
            "value",
            *extra_columns,
        )

    def _unnumbered(self, files: Sequence[DeliveredFile]) -> DataFrame:
        header = files[0].header
        is_header = F.col("value") == _as_text(
            header.removeprefix(BYTE_ORDER_MARK.encode())
        )
        row_counts = ",".join(f"{file.delivery}:{file.declared_rows}" for file in files)
        declared_rows = F.str_to_map(F.lit(row_counts))[
            F.col(DELIVERY).cast("string")
        ].try_cast("bigint")
        return self._scan(files).select(
            *FILE_KEY,
            F.when(is_header, 1).otherwise(2).cast("bigint").alias("line_no"),
            F.when(is_header, _as_text(header))
            .otherwise(F.col("value"))
            .alias("line_text"),
            F.when(is_header, declared_rows).alias("declared_rows"),
        )

    def _numbered(self, files: Sequence[DeliveredFile]) -> DataFrame:
        split_start = F.col("_metadata.file_block_start").alias("split")
        row_id = F.monotonically_increasing_id().alias("row_id")
        file_groups = (
            [f for f in files if f.name == name]
            for name in sorted({f.name for f in files})
        )
        # Materialize the row IDs because they depend on how the files are split into partitions.
        lines_df = materialize(
            union_all(self._scan(group, split_start, row_id) for group in file_groups)
        )
        offsets_df = materialize(
            _shifts(lines_df).join(self._header_rows(files), FILE_KEY)
        )
        line_no = F.col("row_id") + F.col("shift")
        return lines_df.join(offsets_df, [*FILE_KEY, "split"]).select(
            *FILE_KEY,
            line_no.alias("line_no"),
            F.when(line_no == 1, F.col("line_text"))
            .otherwise(F.col("value"))
            .alias("line_text"),
            F.when(line_no == 1, F.col("declared_rows")).alias("declared_rows"),
        )


Landing = LandingTable | LandingFolder


def as_landing(source: Landing | DataFrame) -> Landing:
    """Wrap a DataFrame of numbered lines in a ``LandingTable``; return other sources unchanged."""
    return LandingTable(source) if isinstance(source, DataFrame) else source


def read_landing(
    spark: SparkSession, location: str, expected_rows: Mapping[str, int] | None = None
) -> Landing:
    """Read deliveries from a landing location in one of these layouts:

    - a folder of CSV files, read as delivery 1;
    - a folder with one ``delivery_id=<number>`` partition of CSV files per delivery;
    - a Parquet table named ``*.parquet`` with columns ``delivery_id``, ``file_name``, ``line_no``,
      ``line_text`` and ``declared_rows`` (set on header lines).

    ``expected_rows`` maps file names to fallback row counts, used when the sender declares none.
    """
    root, expected_rows = Location(spark, location), expected_rows or {}
    if root.name.endswith(".parquet"):
        fallback_counts = (
            F.when(F.col("file_name") == name, n) for name, n in expected_rows.items()
        )
        lines_df = spark.read.parquet(location).select(*_LANDING_SCHEMA.names)
        declared_rows = F.coalesce("declared_rows", *fallback_counts)
        return LandingTable(lines_df.withColumn("declared_rows", declared_rows))
    if not root.exists():
        raise FileNotFoundError(f"There is no landing folder {location}.")
    folders = list_delivery_folders(root)
    listings = (
        _list_files(*delivery, expected_rows)
        for delivery in (folders or {1: root}).items()
    )
    return LandingFolder(
        root, [file for files in listings for file in files], bool(folders)
    )


def _list_files(
    delivery: int, folder: Location, expected: Mapping[str, int]
) -> list[DeliveredFile]:
    row_counts = {**expected, **_read_manifest(folder / MANIFEST_FILE)}

    def read_metadata(file: Location) -> DeliveredFile:
        version = file.version()
        first_bytes = file.first_bytes(_HEADER_BYTES)
        location = file if first_bytes.removeprefix(BYTE_ORDER_MARK.encode()) else None
        header = re.split(b"[\r\n]", first_bytes, maxsplit=1)[0]
        return DeliveredFile(
            delivery, file.name, location, version, header, row_counts.get(file.name)
        )

    files = [read_metadata(entry) for entry in folder.glob("[^_.]*") if entry.is_file()]
    return files or [DeliveredFile(delivery, _NO_FILE)]


def _read_manifest(file: Location) -> dict[str, int]:
    text = file.read_text().removeprefix(BYTE_ORDER_MARK) if file.exists() else ""
    entries = list(csv.DictReader(text.splitlines()))
    try:
        return {
            e["file_name"]: int(e["declared_rows"])
            for e in entries
            if e["declared_rows"]
        }
    except (KeyError, ValueError) as error:
        raise DataQualityError(file.path, "readable", entries) from error


def _as_text(content: bytes) -> Column:
    return F.lit(content).cast("string")


def _shifts(lines: DataFrame) -> DataFrame:
    """Compute each split's offset from consecutive row IDs to line numbers, without sorting lines."""
    file_window = Window.partitionBy(*FILE_KEY).orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    lines_before = F.coalesce(F.sum("line_count").over(preceding_splits), F.lit(0))
    return (
        lines.groupBy(*FILE_KEY, "split")
        .agg(F.count("*").alias("line_count"), F.min("row_id").alias("first_id"))
        .select(
            *FILE_KEY, "split", (lines_before + 1 - F.col("first_id")).alias("shift")
        )
    )
