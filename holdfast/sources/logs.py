"""Parsing of the scoring service's JSON log lines into typed request events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import documents, sql
from holdfast.functions.times import parse_utc
from holdfast.sources.copies import deduplicate

# Maps each request event column to its source log key and JSON type.
_LOG_KEYS = {
    "event_time": ("timestamp", documents.STRING),
    "log_level": ("level", documents.STRING),
    "environment": ("environment", documents.STRING),
    "request_id": ("request_id", documents.STRING),
    "http_method": ("method", documents.STRING),
    "request_path": ("path", documents.STRING),
    "status_code": ("status_code", documents.INTEGER),
    "latency_ms": ("latency_ms", documents.NUMBER),
}
EVENT_COLUMNS = tuple(_LOG_KEYS)
_REQUIRED_COLUMNS = ("event_time", "request_path", "status_code")


def parse_lines(
    logs_df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse each ``log_line``, adding ``line_kind`` and the event ``columns``.

    A ``request`` is a JSON object with a valid timestamp, a path and an integer status. Any other
    object is ``other``, and the rest is ``malformed``; both have nulls in the event columns.
    """
    field_specs = {name: _LOG_KEYS[name] for name in (*_REQUIRED_COLUMNS, *columns)}
    parsed_df = documents.with_json_object(
        logs_df, "log_line", documents.object_type(dict(field_specs.values())), "doc"
    )
    field_exprs = {
        name: f"doc.{sql.identifier(key)}" for name, (key, _) in field_specs.items()
    }
    parsed_df = sql.with_columns_no_pushdown(
        parsed_df, {"event_time": parse_utc(field_exprs.pop("event_time"))}
    )
    is_request = " AND ".join(
        f"{field_exprs.get(name, name)} IS NOT NULL" for name in _REQUIRED_COLUMNS
    )
    kind_expr = sql.case_when(
        [(is_request, "'request'"), ("doc IS NOT NULL", "'other'")], "'malformed'"
    )
    event_exprs = {
        name: f"if({is_request}, {field_exprs.get(name, name)}, NULL)"
        for name in columns
    }
    return parsed_df.selectExpr(
        *logs_df.columns,
        *sql.alias_expressions({"line_kind": kind_expr, **event_exprs}),
    )


def parse_request_events(
    logs_df: DataFrame, *columns: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Return the request events in a batch or streaming log, deduplicated by ``line_id``.

    Duplicates are dropped after parsing and filtering, so only ``event_time`` and ``columns`` are
    shuffled rather than whole lines.
    """
    columns_to_parse = [
        name for name in EVENT_COLUMNS if name in columns or name in _REQUIRED_COLUMNS
    ]
    events_df = parse_lines(logs_df, columns_to_parse).filter(
        F.col("line_kind") == "request"
    )
    if paths is not None:
        events_df = events_df.filter(F.col("request_path").isin(*paths))
    return deduplicate(events_df.select("line_id", "event_time", *columns), "line_id")
