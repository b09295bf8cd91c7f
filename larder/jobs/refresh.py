"""Full refresh job: process every delivery from raw CSV files to the five marts, in strict mode.

All deliveries run through the same Spark jobs, with ``delivery_id`` in every key and as the
partition column of every table. A delivery that fails a quality gate is excluded from later steps,
and nothing more is written for it.

A refresh can be interrupted at any point and resumed. Once a table or a gate's result is fully
written, it is checkpointed (``Layer.seal``) with a fingerprint of each delivery's files. A later
run skips outputs whose checkpoint matches its input and overwrites the rest, so it also builds only
new and changed deliveries. A delivery's silver and gold tables become visible to downstream jobs
only after it passes that layer's gates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.jobs.bronze import InspectionResult, fingerprint
from larder.jobs.gold import cached_marts, mart_checks
from larder.jobs.publishing import run_timestamp
from larder.jobs.raw_audit import audit_report, file_violations, warn_missing_row_counts
from larder.jobs.silver import parsed_once
from larder.operators.frames import collect_rows, collect_distinct_values, union_all
from larder.operators.gates import first_failures, rule_findings
from larder.operators.rules import TableSpec
from larder.parallel import background, map_concurrently
from larder.plans.bronze import OK
from larder.plans.gold import MARTS, REORDER_FEATURES
from larder.plans.relationships import find_key_violations, build_relationship_report
from larder.plans.silver import (
    HISTORY_TABLES,
    LINE_SOURCES,
    LINES,
    SILVER_TABLES,
    SOURCE_TEXT,
    combine_sources,
)
from larder.registry import query
from larder.schemas import DELIVERY, LOADED_AT, REQUIRED_FILES
from larder.sources.dataset import Dataset
from larder.sources.landing import Landing, as_landing
from larder.sources.layers import Layer, delivery_table, filter_deliveries
from larder.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Steps after which a refresh can be stopped, in execution order.
STEPS = ("raw_audit", "bronze", "silver_orders", "silver", "relationship_audit", "gold")
COMPLETE = "complete"

_PER_DELIVERY = [DELIVERY]
_FAILURES_SCHEMA = f"""
    {DELIVERY} bigint, table_name string, rule_name string, column_name string,
    violations bigint, samples array<string>
"""


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers that a refresh writes."""

    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, format: str = "parquet"
    ) -> Lakehouse:
        """Return a lakehouse using the ``bronze``, ``silver`` and ``gold`` folders of ``root``."""
        return cls(
            *(Layer(spark, f"{root}/{n}", format) for n in ("bronze", "silver", "gold"))
        )


@dataclass(frozen=True)
class _Checks:
    """A gate's lazily built findings, plus the failing delivery ids if known in advance."""

    findings: Callable[[], list[DataFrame]]
    failing: list[int] | None = None


class Refresh:
    """A single refresh run from a landing zone into a lakehouse."""

    def __init__(
        self,
        landing: Landing | DataFrame,
        lakehouse: Lakehouse,
        run_at: datetime | None = None,
    ):
        self._spark = lakehouse.bronze.spark
        self._landing = as_landing(landing)
        self._lakehouse = lakehouse
        self._stamp = run_timestamp(run_at)
        # Delivery id -> fingerprint, for deliveries that have passed every gate so far.
        self._live: dict[int, str] = {}
        self._failures: list[Future[DataFrame]] = []
        self.marts: dict[str, DataFrame] = {}

    def run(self) -> DataFrame:
        """Run all steps and return a report with one row per delivery.

        Completed deliveries report their mart row counts. Failed ones report their ``failures``.
        """
        self.run_until(STEPS[-1])
        return self._report()

    def run_until(self, last_step: str) -> None:
        """Run up to and including ``last_step``, which must be one of ``STEPS``."""
        if last_step not in STEPS:
            raise ValueError(f"Unknown step {last_step!r}; choose from {STEPS}.")
        with background(self._spark) as self._start, closing(self._steps()) as steps:
            for step in steps:
                log.info("%s done; deliveries still in: %s", step, list(self._live))
                if step == last_step:
                    return

    def failures(self) -> DataFrame:
        """Return gate, table, rule, column, violations and five samples per failed delivery."""
        return union_all(future.result() for future in self._failures)

    def _steps(self) -> Iterator[str]:
        bronze = self._lakehouse.bronze
        silver = self._lakehouse.silver
        gold = self._lakehouse.gold

        inspection = InspectionResult.of(self._landing, bronze)
        self._admit(inspection)
        self._gate(bronze, "raw_failed", partial(_raw_audit_checks, inspection))
        yield "raw_audit"

        self._gate(bronze, "bronze_failed", partial(_file_checks, inspection))
        active_ids = list(self._live)
        load = partial(
            inspection.load, deliveries=active_ids, bronze=bronze, stamp=self._stamp
        )
        raw_dfs = map_concurrently(self._spark, load, REQUIRED_FILES)
        yield "bronze"

        specs = [*(table.spec for table in SILVER_TABLES), LINES]
        pending_silver = self._unfinished(silver, "silver_failed", specs)
        raw_dfs = {
            layout: filter_deliveries(pending_silver, df)
            for layout, df in zip(REQUIRED_FILES, raw_dfs)
        }
        with parsed_once(SILVER_TABLES, raw_dfs) as parsed:
            self._gate(silver, "silver_failed", lambda _: _row_checks(parsed))
            orders_write = self._start(
                partial(self._store, silver, _prepare_for_write(parsed[:1]))
            )
            yield "silver_orders"
            other_dfs = _prepare_for_write(parsed[1:])
            other_dfs[LINES.name] = combine_sources(
                *(other_dfs[spec.name] for spec in LINE_SOURCES)
            )
            tables = self._store(silver, other_dfs) | orders_write.result()
        yield "silver"

        self._gate(silver, "audit_failed", partial(_key_checks, tables))
        silver.release(self._live)
        yield "relationship_audit"

        pending_gold = self._unfinished(
            gold, "gold_failed", [mart.spec for mart in MARTS]
        )
        audited_dfs = {
            name: filter_deliveries(pending_gold, df) for name, df in tables.items()
        }
        with cached_marts(MARTS, audited_dfs, self._stamp) as marts:
            self._gate(gold, "gold_failed", lambda _: _mart_checks(marts))
            self.marts = self._store(gold, _prepare_for_write(marts))
        gold.release(self._live)
        yield "gold"

    def _admit(self, inspection: InspectionResult) -> None:
        """Mark all deliveries as active, and withdraw changed ones until they pass again."""
        self._live, self._failures, missing_row_counts = {}, [], []
        for delivery, files in inspection.deliveries.items():
            self._live[delivery] = fingerprint(sorted(files.items()))
            if any(
                f.audit_status == OK and f.declared_rows is None for f in files.values()
            ):
                missing_row_counts.append(delivery)
        warn_missing_row_counts(missing_row_counts)
        for layer in (self._lakehouse.gold, self._lakehouse.silver):
            changed = self._live.items() - layer.released().items()
            layer.withdraw([delivery for delivery, _ in changed])

    def _gate(
        self, layer: Layer, outcome: str, build_checks: Callable[[list[int]], _Checks]
    ) -> None:
        """Run a quality gate, write its failures, and exclude failed deliveries from later steps.

        ``build_checks`` receives the deliveries with no checkpointed result; the others reuse
        theirs. If the failing deliveries are known in advance, the run continues while their
        samples are collected in the background.
        """
        table = _gate_results_path(outcome)
        candidates = self._live
        unchecked = self._unsealed(layer, table)
        checks = build_checks(unchecked) if unchecked else _Checks(list)

        def write_failures() -> DataFrame:
            failures = self._earlier_failures(layer, table, unchecked)
            if checks.failing != [] and (all_findings := checks.findings()):
                new_findings = [filter_deliveries(unchecked, df) for df in all_findings]
                failures = failures.unionByName(
                    first_failures(new_findings, _PER_DELIVERY)
                )
            if unchecked:
                checkpoints = layer.seals(table) | candidates
                failures = layer.write(table, failures)
                layer.seal(table, checkpoints)
            return filter_deliveries(candidates, failures).withColumn(
                "outcome", F.lit(outcome)
            )

        previously_failed = self._failed_before(layer, table)
        self._failures.append(self._start(write_failures))
        failing = checks.failing or []
        if unchecked and checks.failing is None:
            failing = [
                row[0]
                for row in collect_rows(self._failures[-1].result().select(DELIVERY))
            ]
        excluded = {*previously_failed, *failing}
        self._live = {
            delivery: digest
            for delivery, digest in candidates.items()
            if delivery not in excluded
        }

    def _earlier_failures(
        self, layer: Layer, table: str, changed: Sequence[int]
    ) -> DataFrame:
        schema = StructType.fromDDL(_FAILURES_SCHEMA)
        checked = layer.seals(table).keys() - changed
        stored_df = (
            layer.read(table, schema) if checked else self._spark.range(0).to(schema)
        )
        return filter_deliveries(checked, stored_df)

    def _failed_before(self, layer: Layer, table: str) -> list[int]:
        """Return the deliveries that previously failed this gate and haven't changed since."""
        changed = self._unsealed(layer, table)
        if len(changed) == len(self._live):
            return []
        return collect_distinct_values(
            self._earlier_failures(layer, table, changed), DELIVERY
        )

    def _store(
        self, layer: Layer, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the tables for the active deliveries, and return them as read from storage."""

        def write_table(name: str) -> DataFrame:
            pending = self._unsealed(layer, name)
            if pending or not layer.location(name).exists():
                layer.write_deliveries(name, tables[name], pending)
                layer.seal(name, self._live)
            return filter_deliveries(self._live, layer.read(name, tables[name].schema))

        return dict(zip(tables, map_concurrently(self._spark, write_table, tables)))

    def _unsealed(self, layer: Layer, table: str) -> list[int]:
        return sorted(
            delivery for delivery, _ in self._live.items() - layer.seals(table).items()
        )

    def _unfinished(
        self, layer: Layer, outcome: str, specs: Sequence[TableSpec]
    ) -> set[int]:
        """Return the deliveries with no gate result, or that passed but lack an output table."""
        outputs = [_gate_results_path(outcome), *(spec.name for spec in specs)]
        pending = {
            delivery for name in outputs for delivery in self._unsealed(layer, name)
        }
        return pending.difference(
            self._failed_before(layer, _gate_results_path(outcome))
        )

    def _report(self) -> DataFrame:
        mart_rows = union_all(
            df.select(DELIVERY, F.lit(name).alias("mart"))
            for name, df in self.marts.items()
        )
        completed_df = (
            mart_rows.unionByName(
                delivery_table(self._spark, self._live), allowMissingColumns=True
            )
            .groupBy(DELIVERY, F.lit(COMPLETE).alias("outcome"))
            .agg(
                *(
                    F.count_if(F.col("mart") == name).alias(f"{name}_rows")
                    for name in self.marts
                )
            )
        )
        return completed_df.unionByName(self.failures(), allowMissingColumns=True)


def _gate_results_path(outcome: str) -> str:
    return f"gates/{outcome}"


def _raw_audit_checks(
    inspection: InspectionResult, deliveries: Sequence[int]
) -> _Checks:
    files = inspection.deliveries
    failing = [
        d for d in deliveries if any(f.audit_status != OK for f in files[d].values())
    ]
    failed_files = audit_report(inspection.files).filter(F.col("status") != OK)
    return _Checks(lambda: [file_violations(failed_files, _PER_DELIVERY)], failing)


def _file_checks(inspection: InspectionResult, deliveries: Sequence[int]) -> _Checks:
    failing = sorted(set(deliveries).intersection(inspection.with_rejected_files()))
    return _Checks(
        lambda: [file_violations(inspection.rejections(failing), _PER_DELIVERY)],
        failing,
    )


def _row_checks(tables: Sequence[tuple[DataFrame, TableSpec]]) -> _Checks:
    check_rules = partial(
        rule_findings, scope=_PER_DELIVERY, hidden=(LOADED_AT, SOURCE_TEXT)
    )
    return _Checks(
        lambda: [check_rules(df, spec.name, spec.rules) for df, spec in tables]
    )


def _key_checks(tables: Mapping[str, DataFrame], deliveries: Sequence[int]) -> _Checks:
    """Find the failed key checks in one pass, then look up violating rows only for those checks."""
    history_dfs = [
        filter_deliveries(deliveries, tables[spec.name]) for spec in HISTORY_TABLES
    ]
    failed = (
        build_relationship_report(*history_dfs).filter("NOT passed").groupBy(DELIVERY)
    )
    first_failed = dict(collect_rows(failed.agg(F.min_by("check_name", "check_no"))))
    failed_dfs = [filter_deliveries(first_failed, df) for df in history_dfs]
    return _Checks(
        lambda: find_key_violations(failed_dfs, set(first_failed.values())),
        list(first_failed),
    )


def _mart_checks(marts: Sequence[tuple[DataFrame, TableSpec]]) -> _Checks:
    return _Checks(lambda: [check for mart in marts for check in mart_checks(*mart)])


def _prepare_for_write(
    tables: Sequence[tuple[DataFrame, TableSpec]],
) -> dict[str, DataFrame]:
    def select_and_sort(df: DataFrame, spec: TableSpec) -> DataFrame:
        df = df.select(DELIVERY, *spec.columns)
        return df.orderBy(DELIVERY, *spec.sort_by) if spec.sort_by else df

    return {spec.name: select_and_sort(df, spec) for df, spec in tables}


@query
def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, and return each delivery's outcome and mart row counts."""
    lakehouse = Lakehouse.under(spark, new_scratch_path(spark, "lakehouse"))
    report = Refresh(Dataset(spark, data_dir).landing, lakehouse).run()
    return report.select(
        DELIVERY, "outcome", *(f"{mart.spec.name}_rows" for mart in MARTS)
    )


@query
def refresh_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate, table, rule and sample rows for each delivery that fails the refresh."""
    lakehouse = Lakehouse.under(spark, new_scratch_path(spark, "lakehouse"))
    refresh = Refresh(Dataset(spark, data_dir).landing, lakehouse)
    refresh.run_until("gold")
    # The raw gate validates whole files, so it has no sample rows. Bronze samples are raw lines.
    is_raw, is_bronze = (
        F.col("outcome") == name for name in ("raw_failed", "bronze_failed")
    )
    lines = F.transform(
        "samples", lambda line: F.from_json(line, "line_text string")["line_text"]
    )
    samples = (
        F.when(is_raw, F.array()).when(is_bronze, lines).otherwise(F.col("samples"))
    )
    file_to_table = {layout.file_name: layout.table_name for layout in REQUIRED_FILES}
    return (
        refresh.failures()
        .replace(file_to_table, subset="table_name")
        .withColumns(
            {"violations": F.when(~is_raw, F.col("violations")), "samples": samples}
        )
        .select(DELIVERY, "outcome", *StructType.fromDDL(_FAILURES_SCHEMA).names[1:])
    )


@query
def lakehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop a refresh during silver, rerun it, and return the reorder mart."""
    landing = Dataset(spark, data_dir).landing
    lakehouse = Lakehouse.under(spark, new_scratch_path(spark, "lakehouse"))
    Refresh(landing, lakehouse).run_until("silver_orders")
    second_run = Refresh(landing, lakehouse)
    second_run.run_until("gold")
    return second_run.marts[REORDER_FEATURES.name].drop(LOADED_AT)
