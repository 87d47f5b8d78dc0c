"""Discovery of named queries and their equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railgauge.plans import (
    estimates,
    exchange,
    hourly,
    loads,
    maintenance,
    models,
    posts,
    rain,
    recovery,
    service,
    steps,
    streams,
    trains,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loads,
    maintenance,
    recovery,
    hourly,
    trains,
    service,
    posts,
    rain,
    streams,
    estimates,
    models,
    exchange,
    steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it cannot be expressed in SQL.

    The SQL reads views named after the tables. In SQL files, ``${other}`` expands to ``other.sql``
    as a subquery.
    """
    if name not in _find_sql_files():
        return None
    return _expand_sql(name)


def _expand_sql(name: str) -> str:
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{_expand_sql(match[1])})", template
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).with_name("sql").rglob("*.sql")}
