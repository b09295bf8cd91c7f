"""DataFrame helpers for jobs with corpus-sized shuffles."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DIAGNOSTIC_MBEAN = "com.sun.management:type=DiagnosticCommand"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its shuffle files.

    The shuffle files are never read again. Removing them limits a job's local disk usage to that
    of its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
        release_freed_memory(rows.sparkSession)


def release_freed_memory(spark: SparkSession) -> str | None:
    """Release unused memory that the Arrow and system allocators would retain until exit.

    Most of it is off-heap memory in the driver JVM, left over from repeated query plan compilation.
    Returns the JVM's trim report, or None if the JVM cannot trim its native heap.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    try:
        return _run_jvm_command(spark, "systemTrimNativeHeap")
    except (Py4JError, PySparkException):
        return None


def _run_jvm_command(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd`` diagnostic command in the driver JVM."""
    gateway = spark.sparkContext._gateway
    lang = gateway.jvm.java.lang
    arguments = gateway.new_array(lang.Object, 4)
    arguments[0], arguments[1] = (
        gateway.jvm.javax.management.ObjectName(_DIAGNOSTIC_MBEAN),
        command,
    )
    # Py4J can only resolve the method through the public interface.
    methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def literal(value: object, data_type: str) -> Column:
    """Encode a large constant as one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def array_literal(elements: Iterable[object], element_type: str) -> Column:
    """Build an array ``literal`` by serializing elements one at a time, without collecting them."""
    buffer = io.BytesIO()
    encode = json.JSONEncoder(separators=(",", ":")).encode
    for element in elements:
        buffer.write(f"{encode(element)},".encode())
    return F.from_json(
        F.lit(f"[{buffer.getvalue()[:-1].decode()}]"), f"array<{element_type}>"
    )


def range_boundaries(rows: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges - 1`` ascending approximate quantiles of an integer column."""
    if num_ranges < 2:
        return []
    probabilities = literal(
        [i / num_ranges for i in range(1, num_ranges)], "array<double>"
    )
    quantiles = rows.agg(
        F.percentile_approx(column, probabilities, 20 * num_ranges)
    ).first()[0]
    return sorted(set(quantiles or ()))


def range_index(
    value: Column, boundaries: Sequence[float], data_type: str = "bigint"
) -> Column:
    """Count the ascending ``boundaries`` <= ``value`` using binary search. Null maps to 0."""
    bounds_col = literal(list(boundaries), f"array<{data_type}>")
    steps = literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_col, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
