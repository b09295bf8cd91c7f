"""Registry of the named queries that the CLI can run, and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("jobs", "audits", "analytics", "mining", "models", "streaming")
SHARED_SQL_FOLDER = Path(__file__).parent / "plans" / "sql"

_queries: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a ``(spark, data_dir)`` function under its name and return it unchanged."""
    _queries[query_fn.__name__] = query_fn
    return query_fn


def named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_queries.items()))


def load_reference_sql(query_fn: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if the query has no SQL equivalent.

    The file lives in the ``sql`` folder next to the query's module and favors clarity over speed.
    """
    path = Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    return expand_sql(path.read_text("utf-8")) if path.exists() else None


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with the CTEs in ``plans/sql/name.sql``."""
    files = SHARED_SQL_FOLDER.glob("*.sql")
    return Template(sql).substitute(
        {file.stem: file.read_text("utf-8").strip() for file in files}
    )
