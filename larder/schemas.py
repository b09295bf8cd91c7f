"""Source file layouts, column types and allowed values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

EVAL_SETS = ("prior", "train", "test")
SOURCE_SETS = ("prior", "train")
WEEKEND_DAYS = (0, 1)
# The source caps the gap between two orders at this many days.
GAP_CAP_DAYS = 30

DELIVERY = "delivery_id"
FILE_KEY = [DELIVERY, "file_name"]
LOADED_AT = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"
AUDIT_COLUMNS = (LOADED_AT, SOURCE_FILE)

# Column types in the silver layer and downstream.
COLUMN_TYPES = {
    "order_id": "bigint",
    "user_id": "bigint",
    "eval_set": "string",
    "order_number": "int",
    "order_dow": "int",
    "order_hour_of_day": "int",
    "days_since_prior_order": "double",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
    "source_set": "string",
    "product_name": "string",
    "aisle_id": "bigint",
    "aisle": "string",
    "department_id": "int",
    "department": "string",
    DELIVERY: "bigint",
    LOADED_AT: "timestamp",
    SOURCE_FILE: "string",
}
INTEGER_TYPES = ("bigint", "int")
NUMERIC_TYPES = (*INTEGER_TYPES, "double")


def typed_columns(*names: str) -> dict[str, str]:
    """Map the given source column names to their types, preserving order."""
    return {name: COLUMN_TYPES[name] for name in names}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_key_prefix(df: DataFrame) -> list[str]:
    """Return the columns to prepend to every key: ``delivery_id`` if present, otherwise none."""
    return [DELIVERY] if DELIVERY in df.columns else []


@dataclass(frozen=True)
class FileLayout:
    """The name and columns of a CSV file required in every delivery."""

    file_name: str
    columns: tuple[str, ...]

    @property
    def table_name(self) -> str:
        return self.file_name.removesuffix(".csv").replace("__", "_")

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.columns if COLUMN_TYPES[name] in NUMERIC_TYPES
        )

    @property
    def bronze_columns(self) -> dict[str, str]:
        """The file's bronze schema: every field as a string, followed by the audit columns."""
        return dict.fromkeys(self.columns, "string") | typed_columns(*AUDIT_COLUMNS)


# File names and headers as written by the source system.
ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
ORDERS_FILE = FileLayout("orders.csv", ORDER_COLUMNS)
PRIOR_FILE = FileLayout("order_products__prior.csv", LINE_COLUMNS)
TRAIN_FILE = FileLayout("order_products__train.csv", LINE_COLUMNS)
PRODUCTS_FILE = FileLayout(
    "products.csv", ("product_id", "product_name", "aisle_id", "department_id")
)
AISLES_FILE = FileLayout("aisles.csv", ("aisle_id", "aisle"))
DEPARTMENTS_FILE = FileLayout("departments.csv", ("department_id", "department"))
REQUIRED_FILES = (
    ORDERS_FILE,
    PRIOR_FILE,
    TRAIN_FILE,
    PRODUCTS_FILE,
    AISLES_FILE,
    DEPARTMENTS_FILE,
)
