"""Exactly-once table sinks for micro-batches.

After a restart, Spark replays the last batch with the same ID. To keep writes idempotent, each
batch overwrites its own folder and then adds a commit marker. Readers see only committed folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.frames import top_per_group
from larder.sources.storage import Location

_COMMITTED = "_COMMITTED"
_BATCH = "_batch_id"
_REMOVED = "_removed"


@dataclass(frozen=True)
class _BatchFolders:
    folder: Location
    schema: StructType

    def _commit(self, df: DataFrame, batch_id: int, batch_type: str) -> None:
        batch_folder = self.folder / f"batch-{batch_id:012d}-{batch_type}"
        df.write.mode("overwrite").parquet(batch_folder.path)
        (batch_folder / _COMMITTED).write_text()

    def _committed(self, before: int | None = None) -> list[Location]:
        batches = [
            marker.parent for marker in self.folder.glob(f"batch-*/{_COMMITTED}")
        ]
        return [
            b for b in batches if before is None or int(b.name.split("-")[1]) < before
        ]

    def _load(self, batches: Sequence[Location], schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            *(batch.path for batch in batches)
        )


@dataclass(frozen=True)
class AppendTable(_BatchFolders):
    """An append-only table sink."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df.select(*self.schema.names), batch_id, "rows")

    def read(self) -> DataFrame:
        return self._load(self._committed(), self.schema)


@dataclass(frozen=True)
class UpsertTable(_BatchFolders):
    """A merge-on-read table sink with one row per key, supporting upserts and deletes.

    Each batch writes only its changes, and reads return the latest row per key. Once a read would
    span ``max_folders`` folders, the next batch compacts the table into a full snapshot.
    """

    key: Sequence[str]
    max_folders: int = 16

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | bool = False
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``remove``."""
        changes = df.select(
            *self.schema.names,
            F.lit(remove).alias(_REMOVED),
            F.lit(batch_id).cast("bigint").alias(_BATCH),
        )
        folders = self._current_folders(before=batch_id)
        if len(folders) < self.max_folders:
            self._commit(changes, batch_id, "changes")
        else:
            merged = self._newest(
                changes.unionByName(self._load(folders, self._stored_schema))
            )
            self._commit(merged.filter(~F.col(_REMOVED)), batch_id, "whole")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the state ``before`` a batch, which that batch must build on."""
        folders = self._current_folders(before)
        df = self._load(folders, self._stored_schema)
        if len(folders) > 1:
            df = self._newest(df)
        return df.filter(~F.col(_REMOVED)).select(*self.schema.names)

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(_REMOVED, "boolean").add(_BATCH, "long")
        )

    def _current_folders(self, before: int | None) -> list[Location]:
        folders = self._committed(before)
        snapshot_indices = [
            i for i, folder in enumerate(folders) if folder.name.endswith("whole")
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self.key, [F.desc(_BATCH)], 1, "_age").drop("_age")
