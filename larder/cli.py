"""The command line: one command per job, over folders of the caller's choice.

The exit status is 0 for success, 1 if the data failed a check, and 2 for a wrong call.
"""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.bronze import ingest_bronze
from larder.jobs.gold import run_gold
from larder.jobs.incremental import apply_increment
from larder.jobs.merges import merge_baskets, track_products, upsert_orders
from larder.jobs.nightly import apply_load
from larder.jobs.raw_audit import (
    audit_raw_files,
    deliveries_without_row_counts,
    warn_missing_row_counts,
)
from larder.jobs.refresh import COMPLETE, Lakehouse, Refresh
from larder.jobs.scheduled import read_manifest, run_scheduled_load
from larder.jobs.silver import audit_silver, read_text_table, run_silver
from larder.jobs.warehouse import MANIFEST, export_star_schema
from larder.models.reorder import reorder_examples, score_reorders, train_reorder_model
from larder.operators.gates import DataQualityError
from larder.plans.bronze import LOADED, OK
from larder.plans.silver import CATALOG, HISTORY_TABLES, LINES, ORDERS
from larder.registry import named_queries
from larder.schemas import (
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    REQUIRED_FILES,
    TRAIN_FILE,
    FileLayout,
)
from larder.settings import SESSION_OPTIONS, session_defaults
from larder.sources.dataset import DELIVERY_SETTING
from larder.sources.landing import Landing, read_landing
from larder.sources.layers import DeliveryChoiceError, Layer
from larder.sources.scratch import materialize, temporary_scratch
from larder.sources.snapshots import Snapshots
from larder.streaming import marts as mart_streams
from larder.streaming import silver as silver_streams
from larder.streaming.runtime import read_text_stream

log = logging.getLogger(__name__)

SHOWN_ROWS = 200

FOLDER_OPTIONS = {
    "landing": "the delivered CSV files",
    "bronze": "the text tables",
    "silver": "the typed tables",
    "gold": "the marts",
    "warehouse": "the published marts and their manifest",
    "models": "the saved models",
    "data": "the input tables, or a root with landing, bronze and silver folders",
    "target": "the tables that this job keeps",
}
FLAG_OPTIONS = {
    "strict": "stop at the first broken rule instead of setting rows aside",
    "skip-row-counts": "check only that the files are there with the right headers",
}

# Each merge with the files that it takes in and the silver table that it starts from.
MERGES = {
    "orders": (upsert_orders, (ORDERS_FILE,), ORDERS),
    "baskets": (merge_baskets, (PRIOR_FILE, TRAIN_FILE), LINES),
    "products": (track_products, (PRODUCTS_FILE,), CATALOG),
}
# Each stream with the files whose text tables it follows.
STREAMS = {
    "orders": (silver_streams.route_orders, (ORDERS_FILE,)),
    "lines": (silver_streams.deduplicate_lines, (PRIOR_FILE, TRAIN_FILE)),
    "matches": (silver_streams.match_lines, (ORDERS_FILE, PRIOR_FILE, TRAIN_FILE)),
    "volume": (mart_streams.track_volume, (ORDERS_FILE,)),
    "retention": (mart_streams.track_retention, (ORDERS_FILE,)),
    "sales": (mart_streams.track_product_sales, (PRIOR_FILE,)),
    "quality": (mart_streams.watch_line_quality, (PRIOR_FILE, TRAIN_FILE)),
    "trends": (mart_streams.track_trends, (PRIOR_FILE,)),
}


class Commands:
    """The commands, with the options of one call. Each returns whether the data passed."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def audit_raw(self) -> bool:
        """Check that each delivery has its files, headers and declared row counts."""
        counted = not self.options.skip_row_counts
        report = materialize(audit_raw_files(self._landing(), check_row_counts=counted))
        warn_missing_row_counts(deliveries_without_row_counts(report))
        return _show_report(report, failed=F.col("status") != OK)

    def bronze(self) -> bool:
        """Load every delivered file that reads strictly into its text table."""
        run = ingest_bronze(
            self._landing(), self._layer("bronze"), strict=self.options.strict
        )
        passed = _show_report(run.report, failed=F.col("status") != LOADED)
        if not passed:
            _show_report(run.rejected_lines)
        return passed

    def silver(self) -> bool:
        """Type and validate one delivery's text tables, then audit what was stored."""
        text = self._text(REQUIRED_FILES)
        return _show_report(
            run_silver(text, self._layer("silver"), strict=self.options.strict)
        )

    def audit_silver(self) -> bool:
        """Check the keys and foreign keys of the stored typed tables."""
        silver = self._typed(self.options.delivery, released=False)
        return _show_report(
            audit_silver(silver, strict=self.options.strict), failed=~F.col("passed")
        )

    def gold(self) -> bool:
        """Build, check and store the five marts."""
        silver = self._typed(self.options.delivery)
        return _show_report(
            run_gold(silver, self._layer("gold"), strict=self.options.strict)
        )

    def refresh(self) -> bool:
        """Take every delivery from its files to the marts. Run it again to resume after a stop."""
        report = Refresh(self._landing(), self._lakehouse()).run()
        return _show_report(report, failed=F.col("outcome") != COMPLETE)

    def load_warehouse(self) -> bool:
        """Refresh, then publish the marts of all deliveries that passed and reconcile them."""
        warehouse = self._layer("warehouse")
        report = run_scheduled_load(self._landing(), self._lakehouse(), warehouse)
        _show_report(read_manifest(warehouse))
        return _show_report(report, failed=F.col("outcome") != COMPLETE)

    def nightly(self) -> bool:
        """Merge one delivery into the kept tables, rebuild the marts and publish what changed."""
        load = self._text(REQUIRED_FILES)
        initial = self._typed(self.options.base_delivery)
        series = (self._snapshots("nightly", folder) for folder in ("silver", "gold"))
        return _show_report(
            apply_load(load, initial, *series).groupBy("mart", "change_type").count()
        )

    def merge(self) -> bool:
        """Merge one delivery into the next snapshot of the orders, baskets or product versions."""
        merge, layouts, initial = MERGES[self.options.name]
        bronze = self._text(layouts)
        text = (read_text_table(bronze, layout) for layout in layouts)
        base = self._typed(self.options.base_delivery).read(initial.name)
        merged = merge(self._snapshots(self.options.name), *text, base)
        log.info("The new snapshot has %d rows", merged.count())
        return True

    def increment(self) -> bool:
        """Add the orders and lines of one typed load to the kept reorder features, once."""
        orders, lines, _ = self._history()
        mart = apply_increment(
            self._snapshots("reorder_features"), self.options.id, orders, lines
        )
        log.info("The mart has %d rows", mart.count())
        return True

    def export(self) -> bool:
        """Write the star schema for a warehouse, with a manifest of row counts."""
        return _show_report(
            export_star_schema(*self._history(), self._layer("target"))[MANIFEST]
        )

    def stream(self) -> bool:
        """Feed the text tables through a streaming job, from where it last stopped."""
        build, layouts = STREAMS[self.options.name]
        if build is mart_streams.track_product_sales:
            catalog = self._typed(self.options.base_delivery).read(CATALOG.name)
            build = partial(build, catalog=catalog)
        streams = (
            read_text_stream(self._layer("bronze"), layout) for layout in layouts
        )
        job = build(*streams, target=self._layer("target"))
        if self.options.every:
            job.keep_running(self.options.every)
        else:
            log.info("Caught up; the result has %d rows", job.catch_up().count())
        return True

    def train(self) -> bool:
        """Fit the reorder model and save it."""
        orders, lines, _ = self._history()
        train_reorder_model(reorder_examples(orders, lines), self._layer("models"))
        return True

    def score(self) -> bool:
        """Give each test order's candidates their chance of a reorder, by the saved model."""
        orders, lines, _ = self._history()
        candidates = reorder_examples(orders, lines, with_test=True).filter(
            "label IS NULL"
        )
        scored = score_reorders(candidates, self._layer("models"))
        scores = scored.select("order_id", "user_id", "product_id", "probability")
        self._layer("target").write("reorder_scores", scores)
        return True

    def query(self) -> bool:
        """Run a named query, and store its result in --target or show its first rows."""
        name = self.options.name
        delivery = self.options.delivery
        with session_defaults(
            self.spark, {} if delivery is None else {DELIVERY_SETTING: delivery}
        ):
            result = named_queries()[name](self.spark, self.options.data)
        if self.options.target is None:
            return _show_report(result)
        log.info(
            "%s: %d rows written",
            name,
            self._layer("target").write(name, result).count(),
        )
        return True

    def _landing(self) -> Landing:
        return read_landing(self.spark, self.options.landing, dict(self.options.expect))

    def _lakehouse(self) -> Lakehouse:
        return Lakehouse(*map(self._layer, ("bronze", "silver", "gold")))

    def _layer(self, folder: str) -> Layer:
        root = getattr(self.options, folder)
        if root is None:
            raise FileNotFoundError(f"This call needs --{folder}.")
        return Layer(self.spark, root, self.options.format)

    def _snapshots(self, series: str, within: str = "target") -> Snapshots:
        folder = self._layer(within).location("snapshots") / series
        return Snapshots(self.spark, folder.path, self.options.format)

    def _text(self, layouts: Sequence[FileLayout]) -> Layer:
        tables = [layout.table_name for layout in layouts]
        return self._layer("bronze").of_delivery(tables, self.options.delivery)

    def _typed(self, delivery: int | None, released: bool = True) -> Layer:
        tables = [spec.name for spec in HISTORY_TABLES]
        return self._layer("silver").of_delivery(tables, delivery, released=released)

    def _history(self) -> list[DataFrame]:
        silver = self._typed(self.options.delivery)
        return [silver.read(spec.name) for spec in HISTORY_TABLES]


def build_parser() -> ArgumentParser:
    """All commands with their options. A folder defaults to its LARDER_<NAME> variable."""
    parser = ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[Commands], bool],
        *folders: str,
        optional: Sequence[str] = (),
        switch: str | None = None,
        one_delivery: bool = False,
        base_delivery: bool = False,
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in (*folders, *optional):
            default = os.environ.get(f"LARDER_{folder.upper()}")
            needed = default is None and folder in folders
            about = f"folder of {FOLDER_OPTIONS[folder]}"
            command.add_argument(
                f"--{folder}", default=default, required=needed, help=about
            )
        if switch:
            command.add_argument(
                f"--{switch}", action="store_true", help=FLAG_OPTIONS[switch]
            )
        if one_delivery:
            command.add_argument(
                "--delivery", type=int, help="the one to read, among several"
            )
        if base_delivery:
            about = "the silver delivery to build on, if there are several"
            command.add_argument("--base-delivery", type=int, help=about)
        if "landing" in folders:
            about = "the rows of a file whose sender declares none; may be repeated"
            repeated = {"action": "append", "default": [], "metavar": "FILE=ROWS"}
            command.add_argument(
                "--expect", type=_expected_rows, help=about, **repeated
            )
        command.add_argument(
            "--format", default="parquet", help="parquet, orc or delta"
        )
        return command

    add(Commands.audit_raw, "landing", switch="skip-row-counts")
    add(Commands.bronze, "landing", "bronze", switch="strict")
    add(Commands.silver, "bronze", "silver", switch="strict", one_delivery=True)
    add(Commands.audit_silver, "silver", switch="strict", one_delivery=True)
    add(Commands.gold, "silver", "gold", switch="strict", one_delivery=True)
    add(Commands.refresh, "landing", "bronze", "silver", "gold")
    add(Commands.load_warehouse, "landing", "bronze", "silver", "gold", "warehouse")
    add(
        Commands.nightly,
        "bronze",
        "silver",
        "gold",
        one_delivery=True,
        base_delivery=True,
    )
    merge = add(
        Commands.merge,
        "bronze",
        "silver",
        "target",
        one_delivery=True,
        base_delivery=True,
    )
    merge.add_argument("name", choices=MERGES)
    increment = add(Commands.increment, "silver", "target", one_delivery=True)
    increment.add_argument(
        "--id", required=True, help="a name for the load, to apply it only once"
    )
    add(Commands.export, "silver", "target", one_delivery=True)
    add(Commands.train, "silver", "models", one_delivery=True)
    add(Commands.score, "silver", "models", "target", one_delivery=True)
    stream = add(
        Commands.stream, "bronze", "target", optional=["silver"], base_delivery=True
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch each "1 minute" or so'
    )
    query = add(Commands.query, "data", optional=["target"], one_delivery=True)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see 'larder list'"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in named_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"larder {options.command}")
    spark = builder.config(map=SESSION_OPTIONS).getOrCreate()
    try:
        with temporary_scratch(spark):
            return 0 if options.run(Commands(spark, options)) else 1
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    except (FileNotFoundError, DeliveryChoiceError) as error:
        log.error("%s", error)
        return 2


def _expected_rows(option: str) -> tuple[str, int]:
    name, _, rows = option.partition("=")
    if name not in (layout.file_name for layout in REQUIRED_FILES):
        raise ValueError(f"{name} is not a required file.")
    return name, int(rows)


def _show_report(report: DataFrame, failed: Column | None = None) -> bool:
    """Print a report's first rows, and tell whether none of its rows has ``failed``."""
    if failed is None:
        report.show(SHOWN_ROWS, truncate=False)
        return True
    report = materialize(report)
    report.orderBy(failed.desc(), *report.columns[:2]).show(SHOWN_ROWS, truncate=False)
    return report.filter(failed).isEmpty()
