"""Storage layers: folders of path-based tables.

Tables may be partitioned by delivery. A *seal* is a completion marker recording that a table's
partition is fully written. A layer *releases* (publishes) a delivery once all of its tables are
sealed and have passed their quality gates.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.schemas import DELIVERY
from larder.sources.scratch import new_scratch_path
from larder.sources.storage import Location

_SEALS = "_SEALS"
_AWAITING_ROWS = "_AWAITING_ROWS"
# Completion markers in this folder apply to the whole layer.
_RELEASES_FOLDER = "_released"
# Overwritten tables are archived here. Cleanup is left to the storage retention policy.
_VERSIONS_FOLDER = "_versions"


class DeliveryChoiceError(ValueError):
    """Raised when a required delivery is not specified or the requested one cannot be used."""


def list_delivery_folders(folder: Location) -> dict[int, Location]:
    """The ``delivery_id=<number>`` folders within a folder, by their number."""
    return {
        int(entry.name.partition("=")[2]): entry
        for entry in folder.glob(f"{DELIVERY}=*")
    }


def filter_deliveries(deliveries: Collection[int], rows: DataFrame) -> DataFrame:
    """Filter to the given deliveries. Partition pruning skips the other deliveries' files."""
    return rows.filter(_delivery_predicate(deliveries))


def delivery_table(spark: SparkSession, deliveries: Collection[int]) -> DataFrame:
    """Create a DataFrame with one row per delivery ID."""
    array_expr = f"CAST(array({', '.join(map(str, deliveries))}) AS array<bigint>)"
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({array_expr}) AS {DELIVERY}"
    )


def _delivery_predicate(deliveries: Collection[int]) -> str:
    return (
        f"{DELIVERY} IN ({', '.join(map(str, deliveries))})" if deliveries else "false"
    )


@dataclass(frozen=True)
class Layer:
    """Tables under ``root``, each in a folder named after it unless ``locations`` overrides that.

    If ``delivery`` is set, reads and writes are scoped to that partition and omit its ID column.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    locations: Mapping[str, str] = field(default_factory=dict)
    delivery: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Layer:
        """Create an empty layer in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, prefix))

    @property
    def quarantine(self) -> Layer:
        """The layer that stores this layer's rejected rows, under the same table names."""
        return replace(self, root=self.location("quarantine").path, locations={})

    def location(self, table: str) -> Location:
        return Location(self.spark, self.root) / self.locations.get(table, table)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to restore the types and positions of partition columns."""
        reader = self.spark.read.format(self.format)
        if schema is not None and self.format != "delta":
            reader = reader.schema(schema)
        df = reader.load(self.location(table).path)
        if self.delivery is not None:
            df = df.filter(df[DELIVERY] == self.delivery).drop(DELIVERY)
        return df if schema is None else df.selectExpr(*schema.names)

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table.

        A failed write leaves the existing table intact. ``partition_by`` applies only to full-table
        writes; delivery-scoped writes are partitioned by delivery ID alone.
        """
        if self.delivery is not None:
            rows = rows.withColumn(DELIVERY, F.lit(self.delivery).cast("bigint"))
            self.write_deliveries(table, rows, [self.delivery])
            return self.read(table, rows.drop(DELIVERY).schema)
        folder = self.location(table)
        table_exists = folder.exists()
        if table_exists and DELIVERY not in rows.columns and self.deliveries(table):
            raise DeliveryChoiceError(
                f"This would replace all deliveries in {folder.path}."
            )
        writer = self._overwriter(rows, overwriteSchema="true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if table_exists and self.format != "delta":
            versions_folder = self.location(_VERSIONS_FOLDER) / table
            with versions_folder.temporary_child() as staging_folder:
                writer.save((staging_folder / "table").path)
                folder.rename(versions_folder / f"until-{time.time_ns()}")
                (staging_folder / "table").rename(folder)
        else:
            self._break_seals(table)
            writer.save(folder.path)
        return self.read(table, rows.schema)

    def write_deliveries(
        self, table: str, rows: DataFrame, deliveries: Sequence[int]
    ) -> None:
        """Overwrite the given delivery partitions, leaving all other partitions untouched."""
        folder = self.location(table)
        predicate = _delivery_predicate(deliveries)
        if folder.glob("part-*"):
            raise DeliveryChoiceError(f"{folder.path} is not divided into deliveries.")
        writer = self._overwriter(rows.filter(predicate)).partitionBy(DELIVERY)
        self._break_seals(table, deliveries)
        if self.format == "delta":
            writer.option("replaceWhere", predicate).save(folder.path)
            return

        # Dynamic partition overwrite only replaces partitions that receive rows. If a marker
        # survives the write, that delivery is now empty and its stale rows must be removed.
        existing_partitions = list_delivery_folders(folder)
        markers = {
            d: existing_partitions[d] / _AWAITING_ROWS
            for d in deliveries
            if d in existing_partitions
        }
        for marker in markers.values():
            marker.write_text()
        writer.option("partitionOverwriteMode", "dynamic").save(folder.path)
        stale_deliveries = {
            delivery for delivery, marker in markers.items() if marker.exists()
        }
        for delivery in stale_deliveries | set(deliveries).difference(
            list_delivery_folders(folder)
        ):
            empty_writer = self._overwriter(rows.drop(DELIVERY).limit(0))
            empty_writer.save((folder / f"{DELIVERY}={delivery}").path)

    def deliveries(self, table: str) -> set[int]:
        """Return the delivery IDs that have a partition in the table, complete or not."""
        return set(list_delivery_folders(self.location(table)))

    def of_delivery(
        self,
        tables: Iterable[str],
        delivery: int | None = None,
        *,
        released: bool = False,
    ) -> Layer:
        """Return a view of one delivery that is marked complete in all of ``tables``.

        If ``released`` is set, the delivery must also be released. ``delivery`` may be omitted when
        exactly one qualifies. If it is omitted and no table is partitioned by delivery, the layer
        is returned unchanged.
        """
        tables = list(tables)
        if delivery is None and not any(map(self.deliveries, tables)):
            return self
        required_tables = [*tables, _RELEASES_FOLDER] if released else tables
        eligible_ids = sorted(
            set.intersection(*(set(self.seals(table)) for table in required_tables))
        )
        if delivery in eligible_ids or (delivery is None and len(eligible_ids) == 1):
            return self.for_delivery(eligible_ids[0] if delivery is None else delivery)
        requirement = (
            "are whole and have passed their gates" if released else "are whole"
        )
        reason = (
            "Name a delivery" if delivery is None else f"Can't use delivery {delivery}"
        )
        raise DeliveryChoiceError(
            f"{reason}. In {self.root}, these {requirement}: {eligible_ids or 'none'}."
        )

    def for_delivery(self, delivery: int | None) -> Layer:
        """Return a view for writing one delivery, or full tables if ``delivery`` is None."""
        return replace(self, delivery=delivery)

    def released(self) -> dict[int, str]:
        """Return the fingerprint of each delivery that has passed this layer's quality gates."""
        return self.seals(_RELEASES_FOLDER)

    def release(self, fingerprints: Mapping[int, str]) -> None:
        self.seal(_RELEASES_FOLDER, fingerprints)

    def withdraw(self, deliveries: Sequence[int]) -> None:
        """Remove the release markers of deliveries before they are rewritten or revalidated."""
        self._break_seals(_RELEASES_FOLDER, deliveries)

    def seals(self, table: str) -> dict[int, str]:
        """Return the input fingerprint of each delivery marked complete in the table."""
        marker_file = self.location(table) / _SEALS
        *complete_lines, _ = (
            marker_file.read_text() if marker_file.exists() else ""
        ).split("\n")
        return {
            int(delivery): fingerprint
            for delivery, fingerprint in map(str.split, complete_lines)
        }

    def seal(self, table: str, fingerprints: Mapping[int, str]) -> None:
        """Mark deliveries as complete. A write first clears the markers of the data it replaces."""
        seals = self.seals(table)
        if fingerprints.items() - seals.items():
            self._set_seals(table, {**seals, **fingerprints})

    def _break_seals(self, table: str, deliveries: Sequence[int] | None = None) -> None:
        seals = self.seals(table)
        remaining_ids = () if deliveries is None else seals.keys() - deliveries
        if len(remaining_ids) < len(seals):
            self._set_seals(
                table, {delivery: seals[delivery] for delivery in remaining_ids}
            )

    def _set_seals(self, table: str, seals: Mapping[int, str]) -> None:
        lines = (
            f"{delivery} {fingerprint}\n" for delivery, fingerprint in seals.items()
        )
        (self.location(table) / _SEALS).write_text("".join(lines))

    def _overwriter(self, rows: DataFrame, **options: str) -> DataFrameWriter:
        return rows.write.format(self.format).mode("overwrite").options(**options)
