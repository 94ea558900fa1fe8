"""General-purpose column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    lit,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def prevent_inlining(col: ColumnOrName) -> Column:
    """Prevent Catalyst from inlining ``col``. Use only as a top-level column in a projection.

    Predicate pushdown copies a projected expression into the filter, which re-evaluates a JSON
    parse or regex for every reference. Catalyst cannot push the filter through a generator, so a
    single-row ``explode`` acts as an optimization barrier without changing the result.
    """
    return explode(array(col))


def empty_if_null(col: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(col, lit(""))


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def null_if_empty(col: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(col, lit(""))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def collect_sorted_map(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a small group into a map sorted by key, skipping null keys."""
    entry = when(isnotnull(key), struct(key, value))
    return map_from_entries(sort_array(collect_list(entry)))


def format_key_value_pairs(entries: Column) -> Column:
    """Format an array of ``(key, value)`` structs as ``key=value,key=value``."""
    pairs = transform(
        entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return array_join(pairs, ",")
