"""Discovery of the built-in queries and their reference SQL definitions."""

import datetime as dt
import importlib
import inspect
from collections.abc import Callable, Mapping
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "operators",
    "functions",
    "audits",
    "reports",
    "networks",
    "learning",
)


def available_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"orderloom.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> dict[str, Any]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    _, _, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def parse_arguments(query: Query, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse string arguments for a query, inferring each type from the parameter's default.

    Dates are `YYYY-MM-DD` or `today`, booleans are `true` or `false`, and tuples are
    comma-separated.
    """
    defaults = get_query_parameters(query)
    if unknown := sorted(set(raw_args) - set(defaults)):
        supported = ", ".join(defaults) or "no parameters"
        raise ValueError(
            f"{query.__name__} takes {supported}, but not {', '.join(unknown)}"
        )
    return {
        name: _parse_argument(defaults[name], text) for name, text in raw_args.items()
    }


def _parse_argument(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(_parse_argument(default[0], part) for part in text.split(","))
    if isinstance(default, dt.date):
        return dt.date.today() if text == "today" else dt.date.fromisoformat(text)
    if isinstance(default, bool):
        if text not in ("true", "false"):
            raise ValueError(f"Expected true or false, not {text!r}")
        return text == "true"
    return int(text) if isinstance(default, int) else text


def sql_definition(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL from its package, or None if there is no SQL file."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
