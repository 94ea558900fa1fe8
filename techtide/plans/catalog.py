"""Lookup of predefined queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from techtide.plans import (
    collection,
    estimates,
    mentions,
    models,
    networks,
    rankings,
    serving,
    streams,
    trends,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    mentions,
    serving,
    streams,
    rankings,
    trends,
    vocabulary,
    estimates,
    networks,
    models,
)
_SQL = files("techtide.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL, over the same tables, for each query with an exact result.

    The SQL is written for clarity, not speed, and tests compare the Spark queries against it.
    """
    return {
        entry.name.removesuffix(".sql"): expand_sql(entry.read_text(encoding="utf-8"))
        for entry in sorted(_SQL.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }


def expand_sql(sql: str) -> str:
    """Replace ``${name}`` and ``${name(x)}`` with ``shared/name.sql``, binding ``$1`` to x."""

    def expand_placeholder(placeholder: re.Match) -> str:
        fragment_path = _SQL / "shared" / f"{placeholder[1]}.sql"
        fragment = fragment_path.read_text(encoding="utf-8").strip()
        return expand_sql(fragment.replace("$1", placeholder[2] or ""))

    return re.sub(r"\$\{(\w+)(?:\((\w+)\))?\}", expand_placeholder, sql)
