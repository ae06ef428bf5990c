"""Helpers for building SQL expression strings.

Applying a rule to twenty columns takes hundreds of JVM calls with Column objects, but only one call
per column with SQL strings. Data values must be interpolated only through :func:`literal`.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

# Quotes, backslashes, control characters, and the dollar sign used in SQL variable substitution.
_ESCAPE_PATTERN = re.compile(r"[\\'$\x00-\x1f]")
_MAX_BRANCHES = 64


def literal(value: str | float | int | datetime | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + _ESCAPE_PATTERN.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literal_list(values: Iterable[str | float | int]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` branches, evaluated in order."""
    clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {clauses} ELSE {otherwise} END" if clauses else otherwise


def map_lookup(
    value: str, mapping: Mapping, default: str | float | int | None = None
) -> str:
    """Look up a string or integer in a Python mapping that is inlined into the query plan.

    Spark map lookups are linear scans, so a large mapping is split into hash buckets.
    """
    if len(mapping) > _MAX_BRANCHES:
        buckets = [{} for _ in range(len(mapping) // 4 + 1)]
        for key, result in mapping.items():
            buckets[zlib.crc32(str(key).encode()) % len(buckets)][key] = result
        dtype = {str: "string", float: "double", int: "int"}[type(result)]
        hash_table = (
            f"from_json({literal(json.dumps(buckets))}, 'array<map<string, {dtype}>>')"
        )
        bucket = f"{hash_table}[crc32(string({value})) % {len(buckets)}]"
        return (
            f"coalesce(try_element_at({bucket}, string({value})), {literal(default)})"
        )
    branches = (
        (f"{value} = {literal(key)}", literal(result))
        for key, result in mapping.items()
    )
    return case_when(branches, literal(default))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in ``selectExpr`` or ``struct(...)``."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def struct(expressions: Mapping[str, str]) -> str:
    """Build a struct expression with one field per entry."""
    return f"struct({', '.join(alias_expressions(expressions))})"


def inline_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per record."""
    return f"inline(array({', '.join(map(struct, records))}))"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``DataFrame.withColumns``, but for SQL expression strings."""
    return df.selectExpr(
        *alias_expressions(
            {**{name: identifier(name) for name in df.columns}, **expressions}
        )
    )


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns that must be evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter that it
    pushes below the projection. It cannot do this with the output of a generator.
    """
    return df.selectExpr("*", inline_records([expressions]))
