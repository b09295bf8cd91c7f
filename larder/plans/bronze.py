"""Bronze layer: validate landed files and parse their raw lines into string-typed tables.

A file's lines are only aggregated or joined with per-file metadata, never sorted or collected, so
a file that makes up most of a delivery is still processed in parallel by all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv import (
    BYTE_ORDER_MARK,
    field_value,
    is_blank,
    record_pattern,
    split_fields,
    strip_byte_order_mark,
)
from larder.functions.numbers import NUMBER_PATTERN
from larder.schemas import (
    DELIVERY,
    FILE_KEY,
    LOADED_AT,
    REQUIRED_FILES,
    SOURCE_FILE,
    FileLayout,
)
from larder.sources.scratch import materialize

OK = "ok"
LOADED = "loaded"
MISSING_FILE = "missing_file"
WRONG_HEADER = "wrong_header"
WRONG_ROW_COUNT = "wrong_row_count"
MALFORMED = "malformed"
NOT_NUMERIC = "not_numeric"


def inspect_files(
    landing: DataFrame, layouts: Sequence[FileLayout] = REQUIRED_FILES
) -> DataFrame:
    """Return one status row per delivery and required file, even if missing, in a single pass.

    ``audit_status`` checks the file against the expected header and declared row count.
    ``load_status`` indicates whether it passes strict parsing. Selecting only ``audit_status``
    avoids parsing the records.
    """
    file_names = F.lit([layout.file_name for layout in layouts])
    required_entry = F.when(
        F.array_contains(file_names, F.col("file_name")), F.struct("file_name", "facts")
    )
    file_stats = (
        _compute_file_stats(landing, layouts)
        .groupBy(DELIVERY)
        .agg(F.map_from_entries(F.collect_list(required_entry)).alias("present"))
        .select(DELIVERY, "present", F.explode(file_names).alias("file_name"))
        .select(
            *FILE_KEY, F.try_element_at("present", F.col("file_name")).alias("facts")
        )
        .select(*FILE_KEY, "facts.*")
    )
    has_header = F.col("has_header")
    header_status = F.when(has_header.isNull(), MISSING_FILE).when(
        ~has_header, WRONG_HEADER
    )
    return file_stats.withColumns(
        {
            "table_name": _lookup_layout_value(
                layouts, lambda layout: F.lit(layout.table_name)
            ),
            "audit_status": header_status.when(F.col("has_mark"), WRONG_HEADER)
            .when(F.expr("declared_rows != observed_rows"), WRONG_ROW_COUNT)
            .otherwise(OK),
            "load_status": header_status.when(
                F.expr("last_malformed > header_no"), MALFORMED
            )
            .when(F.expr("last_not_numeric > header_no OR headers > 1"), NOT_NUMERIC)
            .otherwise(LOADED),
        }
    )


def build_bronze_table(
    landing: DataFrame, file_stats: DataFrame, layout: FileLayout, loaded_at: Column
) -> DataFrame:
    """Parse one layout's loadable files into string columns and add the audit columns."""
    loadable_files = file_stats.filter(F.col("load_status") == LOADED).select(
        *FILE_KEY, "header_no"
    )
    records = _filter_data_records(
        landing.filter(F.col("file_name") == layout.file_name), loadable_files
    )
    return records.withColumn("fields", split_fields(F.col("line_text"))).select(
        DELIVERY,
        *(
            field_value(F.get("fields", i)).alias(name)
            for i, name in enumerate(layout.columns)
        ),
        loaded_at.alias(LOADED_AT),
        F.col("file_name").alias(SOURCE_FILE),
    )


def rejected_lines(
    landing: DataFrame,
    file_stats: DataFrame,
    layouts: Sequence[FileLayout] = REQUIRED_FILES,
) -> DataFrame:
    """Return the lines that caused each rejected file's ``load_status``."""
    status = F.col("load_status")
    rejected_files = file_stats.filter(status != LOADED).select(
        *FILE_KEY, "header_no", status
    )
    is_header = F.col("line_no") == F.col("header_no")
    return (
        _with_line_errors(landing.join(rejected_files, FILE_KEY), layouts)
        .filter(F.when(is_header, WRONG_HEADER).otherwise(F.col("fault")) == status)
        .select(*FILE_KEY, status.alias("status"), "line_no", "line_text")
    )


def find_malformed_lines(landing: DataFrame) -> DataFrame:
    """Return the records of any file whose field count differs from that file's header."""
    field_count = F.size(split_fields(strip_byte_order_mark(F.col("line_text"))))
    headers = landing.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("header_no"),
        F.min_by(field_count, "line_no").alias("expected_fields"),
    )
    return (
        _filter_data_records(landing, materialize(headers))
        .withColumn("observed_fields", F.size(split_fields(F.col("line_text"))))
        .filter(F.col("observed_fields") != F.col("expected_fields"))
        .select(*FILE_KEY, "line_no", "expected_fields", "observed_fields", "line_text")
    )


def _compute_file_stats(landing: DataFrame, layouts: Sequence[FileLayout]) -> DataFrame:
    """Compute a struct of statistics per file. All are fixed-width, so Spark avoids a sort.

    The header line isn't known during the pass, so every line is validated as both a header and a
    record. The last invalid line number shows afterwards whether any data record was invalid.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    error = F.col("fault")
    text_without_bom = strip_byte_order_mark(text)
    line_hash = F.xxhash64(line_no, text)

    def matches_header(layout: FileLayout) -> Column:
        return text.contains(layout.columns[0]) & text_without_bom.rlike(
            record_pattern(layout.columns)
        )

    stats = F.struct(
        F.min(line_no).alias("header_no"),
        F.min_by(_lookup_layout_value(layouts, matches_header), line_no).alias(
            "has_header"
        ),
        F.min_by(text.startswith(BYTE_ORDER_MARK), line_no).alias("has_mark"),
        F.min_by("declared_rows", line_no).alias("declared_rows"),
        (F.count("*") - 1).alias("observed_rows"),
        (F.count_if(~is_blank(text)) - 1).alias("record_count"),
        F.max(F.when(error == MALFORMED, line_no)).alias("last_malformed"),
        F.max(F.when(error == NOT_NUMERIC, line_no)).alias("last_not_numeric"),
        F.count_if(line_no == 1).alias("headers"),
        # Duplicate lines cancel out in the XOR, but not in the sum.
        F.xxhash64(
            F.bit_xor(line_hash), F.sum(F.pmod(line_hash, F.lit(2**20)))
        ).alias("checksum"),
    )
    return (
        _with_line_errors(landing, layouts).groupBy(*FILE_KEY).agg(stats.alias("facts"))
    )


def _with_line_errors(lines: DataFrame, layouts: Sequence[FileLayout]) -> DataFrame:
    """Add a ``fault`` column with each line's record validation error, or null if it has none.

    A valid line needs only one regex match and is never split.
    """
    text = F.col("line_text")

    def classify_error(layout: FileLayout) -> Column:
        numeric_patterns = dict.fromkeys(
            layout.numeric_columns, f"(?:{NUMBER_PATTERN})?"
        )
        is_valid = text.rlike(record_pattern(map(numeric_patterns.get, layout.columns)))
        field_count_matches = text.rlike(record_pattern(None for _ in layout.columns))
        return (
            F.when(is_valid, None)
            .when(field_count_matches, NOT_NUMERIC)
            .otherwise(MALFORMED)
        )

    return lines.withColumn(
        "fault", F.when(~is_blank(text), _lookup_layout_value(layouts, classify_error))
    )


def _filter_data_records(landing: DataFrame, headers: DataFrame) -> DataFrame:
    is_record = (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line_text"))
    return landing.join(headers, FILE_KEY).filter(is_record)


def _lookup_layout_value(
    layouts: Sequence[FileLayout], value_fn: Callable[[FileLayout], Column]
) -> Column:
    """Return ``value_fn`` of the layout matching the row's file name, or null if none matches."""
    file_name = F.col("file_name")
    return F.coalesce(
        *(F.when(file_name == layout.file_name, value_fn(layout)) for layout in layouts)
    )
