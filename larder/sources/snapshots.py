"""Versioned snapshots of a set of tables, for jobs that overwrite their own input.

Overwriting plain files is not atomic, so a merge writes the next snapshot to a new folder and
commits it with a single marker file. A failure at any point leaves the previous snapshot readable.
Assumes a single writer. Cleanup of old snapshots is left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from larder.sources.layers import Layer
from larder.sources.scratch import new_scratch_path
from larder.sources.storage import Location

_COMMITTED = "_COMMITTED-"


@dataclass(frozen=True)
class Snapshots:
    """A sequence of snapshots stored under ``root``."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Snapshots:
        """Create an empty snapshot store in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, prefix))

    def committed(self) -> list[Layer]:
        """Return the committed snapshots, oldest first."""
        markers = self._folder.glob(f"snapshot-*/{_COMMITTED}*")
        return [
            Layer(self.spark, marker.parent.path, self.format) for marker in markers
        ]

    def latest(self) -> Layer | None:
        """Return the latest committed snapshot, or None before the first commit."""
        snapshots = self.committed()
        return snapshots[-1] if snapshots else None

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all committed snapshots."""
        paths = [snapshot.location(table).path for snapshot in self.committed()]
        return self.spark.read.format(self.format).load(paths)

    def has_label(self, label: str) -> bool:
        """Return whether a snapshot was committed with this label."""
        return bool(self._folder.glob(f"snapshot-*/{_marker_name(label)}"))

    @contextmanager
    def next(self, label: str = "") -> Iterator[Layer]:
        """Yield a layer for writing the next snapshot, and commit it on successful exit."""
        latest = self.latest()
        version = int(latest.root.rpartition("-")[2]) + 1 if latest else 1
        folder = self._folder / f"snapshot-{version:09d}"
        yield Layer(self.spark, folder.path, self.format)
        (folder / _marker_name(label)).write_text()

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.root)


def _marker_name(label: str) -> str:
    return _COMMITTED + quote(label, safe="")
