"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from larder.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stack of folders for the active ``temporary_scratch`` contexts, innermost last.
_temporary_folders: list[str] = []


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's current scratch folder."""
    parent = (
        _temporary_folders[-1] if _temporary_folders else _application_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch files on exit. Results must be written elsewhere first."""
    with Location(spark, get_checkpoint_folder(spark)).temporary_child() as folder:
        _temporary_folders.append(folder.path)
        try:
            yield
        finally:
            _temporary_folders.pop()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so joins broadcast a small result and otherwise use a plain shuffle whose skewed
    partitions AQE can split. Joining directly to an aggregate gets neither optimization.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist like ``cached``, but with ``DISK_ONLY`` to leave executor memory for tasks."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _application_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/larder-{spark.sparkContext.applicationId}"
