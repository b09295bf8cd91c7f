"""Utilities for reading raw text tables as streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.operators.frames import collect_distinct_values
from larder.operators.gates import DataQualityError
from larder.schemas import DELIVERY, FileLayout, to_ddl
from larder.settings import session_defaults, get_shuffle_partitions
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.sources.storage import Location, escape_glob

# State is never evicted, so store it on disk rather than on the heap. Options already set on the
# session take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against watermarks dropping rows between stateful operators. We use none.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_POLL_INTERVAL_SECONDS = 30
_START_LOCK = Lock()


def read_text_stream(
    bronze: Layer, layout: FileLayout, files_per_batch: int | None = None
) -> DataFrame:
    """Read a bronze text table as a file stream, using the layout's declared schema."""
    location = bronze.location(layout.table_name)
    reader = bronze.spark.readStream.format(bronze.format).schema(
        to_ddl(layout.bronze_columns)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.is_file():
        # File streams require a directory or a glob, so pass a single file as a glob.
        return reader.load(
            f"{escape_glob(location.parent.path)}/{{{escape_glob(location.name)}}}"
        )
    df = reader.load(location.path)
    if bronze.delivery is not None:
        df = df.filter(F.col(DELIVERY) == bronze.delivery)
    return df.select(*layout.bronze_columns)


def each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``process_batch`` with each micro-batch and its ID.

    After an aggregation, evaluate the batch only once: every action updates the state again.
    """
    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the first micro-batch that contains it. Use with ``each_batch``.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(*df.columns)
    flagged = grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")


@dataclass(frozen=True)
class StreamJob:
    """Named stream writers in dependency order, plus a function that reads their output.

    Checkpoints are stored in ``target`` alongside the tables, so a job recreated with the same
    target resumes where it stopped. Streams can't retract rows: if an already processed delivery
    is replaced, the job fails and must be rerun with a new target.
    """

    target: Layer
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self._refuse_replaced_input()
        for name in self.writers:
            self._start(name, availableNow=True).awaitTermination()
        return self.result()

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start the queries in the background with a trigger interval such as "1 minute"."""
        self._refuse_replaced_input()
        return [self._start(name, processingTime=interval) for name in self.writers]

    def keep_running(self, interval: str) -> None:
        """Start the queries and block until one terminates or a processed delivery is replaced."""
        queries = self.start(interval)
        try:
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                self._refuse_replaced_input()
        finally:
            for query in queries:
                query.stop()

    def _refuse_replaced_input(self) -> None:
        """Raise if a delivery is missing a file that the checkpoint records as processed."""
        spark = self.target.spark
        source_logs = self.target.location("progress").glob("*/sources/*")
        if not source_logs:
            return
        log_df = spark.read.json(
            [escape_glob(log.path) for log in source_logs], "path string"
        )
        delivery = F.regexp_substr("path", F.lit(f".*/{DELIVERY}=[^/]*/")).alias(
            "delivery"
        )
        first_paths = log_df.groupBy(delivery).agg(F.min("path").alias("path")).dropna()
        files = (
            Location(spark, unquote(path))
            for path in collect_distinct_values(first_paths, "path")
        )
        replaced = [
            {"folder": f.parent.path}
            for f in files
            if f.parent.exists() and not f.exists()
        ]
        if replaced:
            raise DataQualityError(
                f"The input of {self.target.root}", "never_replaced", replaced
            )

    def _start(self, name: str, **trigger: bool | str) -> StreamingQuery:
        checkpoint = self.target.location("progress") / name
        writer = (
            self.writers[name]
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
        )
        # Streams can't coalesce shuffle partitions at runtime, and each one needs a state store.
        spark = self.target.spark
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
        }
        # A streaming query copies the session config when it starts.
        with _START_LOCK, session_defaults(spark, _STATE_STORE_DEFAULTS | shuffle_conf):
            return writer.start()


def run_stream_job(
    dataset: Dataset, build_job: Callable[..., StreamJob], *layouts: FileLayout
) -> DataFrame:
    """Stream a dataset's bronze tables through a job with a new target and return the result."""
    streams = (read_text_stream(dataset.bronze, layout) for layout in layouts)
    return build_job(*streams, target=Layer.scratch(dataset.spark, "stream")).catch_up()
