"""Input tables for the registered queries, resolved from a single data directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import REQUIRED_FILES, FileLayout
from larder.sources.landing import Landing, read_landing
from larder.sources.layers import Layer
from larder.sources.storage import Location

DELIVERY_SETTING = "spark.larder.delivery"

_TEXT_TABLES = {
    file.table_name: f"raw_{file.table_name}.parquet" for file in REQUIRED_FILES
}
_TYPED_TABLES = {
    "orders": "order_history.parquet",
    "order_products": "order_products.parquet",
    "product_catalog": "product_catalog.parquet",
}


@dataclass(frozen=True)
class Dataset:
    """Lazy access to up to three groups of input tables.

    - Source CSV files: a ``landing`` folder, or their lines in ``landing_lines.parquet``.
    - Raw, unvalidated text: a ``bronze`` layer, or six ``raw_<table>.parquet`` tables.
    - Typed order history: a ``silver`` layer, or ``order_history.parquet``,
      ``order_products.parquet`` and ``product_catalog.parquet``.

    Layers are read in the session's default format. If a layer has multiple usable deliveries,
    ``spark.larder.delivery`` must be set to select one.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def landing(self) -> Landing:
        landing_folder = Location(self.spark, self.folder) / "landing"
        source = (
            landing_folder
            if landing_folder.exists()
            else landing_folder.parent / "landing_lines.parquet"
        )
        return read_landing(self.spark, source.path)

    @cached_property
    def bronze(self) -> Layer:
        return self._layer("bronze", _TEXT_TABLES)

    @cached_property
    def silver(self) -> Layer:
        return self._layer("silver", _TYPED_TABLES, released=True)

    @cached_property
    def unaudited_silver(self) -> Layer:
        """The silver layer for audits, which may read a delivery that failed its quality gate."""
        return self._layer("silver", _TYPED_TABLES)

    def text(self, layout: FileLayout) -> DataFrame:
        """Read the raw bronze table for a source file."""
        return self.bronze.read(layout.table_name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.silver.read("orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.silver.read("order_products")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.silver.read("product_catalog")

    def _layer(
        self, name: str, table_paths: Mapping[str, str], released: bool = False
    ) -> Layer:
        root = Location(self.spark, self.folder) / name
        if not root.exists():
            return Layer(self.spark, self.folder, locations=table_paths)
        layer = Layer(
            self.spark, root.path, self.spark.conf.get("spark.sql.sources.default")
        )
        delivery = self.spark.conf.get(DELIVERY_SETTING, None)
        return layer.of_delivery(
            table_paths, int(delivery) if delivery else None, released=released
        )
