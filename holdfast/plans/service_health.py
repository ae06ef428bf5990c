"""Jobs that monitor the scoring service's logs. Late-arriving lines are counted by event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.times import hour_start
from holdfast.operators import service_levels
from holdfast.operators.service_levels import (
    AlertThresholds,
    with_error_levels,
    with_latency_level,
)
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.logs import EVENT_COLUMNS, parse_lines, parse_request_events
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_table, spread

_HOUR = f"{hour_start('event_time')} AS hour_start"
_METRIC_COLUMNS = ("request_path", "status_code", "latency_ms")
_ALERT_LEVEL_COLUMNS = ("latency_level", "error_level", "input_level")


def parse_service_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw log lines into typed request events, and classify the remaining lines.

    Writes ``log_lines``, deduplicated and partitioned by ``line_kind``. Non-request lines keep
    their raw text in that output.
    """
    lines = parse_lines(_read_logs(spark, data_dir))
    raw_text = F.when(F.col("line_kind") != "request", F.col("log_line")).alias(
        "log_line"
    )
    deduped_df = lines.select(
        "line_id", "line_kind", *EVENT_COLUMNS, raw_text
    ).distinct()
    return (
        Workspace(spark, out_dir)
        .publish("log_lines", deduped_df, ["line_kind"])
        .drop("log_line")
    )


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic, errors and exact latency percentiles per endpoint."""
    events = materialize(
        _read_events(spark, data_dir, *_METRIC_COLUMNS).selectExpr(
            _HOUR, *_METRIC_COLUMNS
        )
    )
    return service_levels.compute_traffic_metrics(
        events, ["hour_start", "request_path"]
    ).drop("invalid_rate")


def monitor_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: AlertThresholds = AlertThresholds(),
    shipped_after: datetime | None = None,
) -> DataFrame:
    """Report the hourly service levels of the scoring endpoints, with warnings and critical alerts.

    Upserts ``hourly_levels`` by hour, and writes ``alerts``, ``parsed_lines`` and ``line_counts``
    per line kind. If ``shipped_after`` (UTC) is set and a previous run exists, the run is
    incremental: it parses only lines shipped after that time and recomputes only affected hours.
    """
    workspace = Workspace(spark, out_dir)
    logs = _read_logs(spark, data_dir)
    parsed_table = workspace.table("parsed_lines")
    is_scoring = F.col("request_path").isin(*service_levels.SCORING_PATHS)
    if shipped_after is None or not parsed_table.exists():
        lines = parsed_table.replace(_parse_metric_lines(logs))
        events = lines.filter(is_scoring)
    else:
        is_recent = f"shipped_at > {sql.literal(shipped_after)}"
        existing_df = parsed_table.read().filter(is_recent)
        parsed_table.append(
            _parse_metric_lines(logs.filter(is_recent)).join(
                existing_df, "line_id", "left_anti"
            )
        )
        lines = parsed_table.read()
        affected_hours = (
            lines.filter(is_scoring).filter(is_recent).select("hour_start").distinct()
        )
        events = lines.filter(is_scoring).join(
            affected_hours, "hour_start", "left_semi"
        )

    def upsert_hourly_levels() -> DataFrame:
        hourly_df = service_levels.compute_traffic_metrics(
            events, ["hour_start"], {"p95_ms": 0.95}
        )
        levels_df = with_error_levels(
            with_latency_level(hourly_df, thresholds), thresholds
        )
        metric_cols = ["requests", "p95_ms", "error_rate", "invalid_rate"]
        table = workspace.table("hourly_levels", ["hour_start"])
        table.upsert(
            levels_df.select(
                "hour_start", *metric_cols, *_ALERT_LEVEL_COLUMNS, "availability_met"
            )
        )
        return table.read()

    report, _ = run_concurrently(
        spark,
        upsert_hourly_levels,
        lambda: workspace.publish("line_counts", lines.groupBy("line_kind").count()),
    )
    alerts = report.unpivot(
        "hour_start", list(_ALERT_LEVEL_COLUMNS), "signal", "level"
    ).filter("level != 'ok'")
    workspace.publish("alerts", alerts)
    return report


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the service's cumulative latency histogram per endpoint and day."""
    events = _read_events(spark, data_dir, "request_path", "latency_ms")
    return service_levels.latency_histogram(events)


def latency_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each endpoint's daily latency against its targets, using approximate percentiles."""
    paths = list(service_levels.LATENCY_TARGETS)
    events = _read_events(spark, data_dir, "request_path", "latency_ms", paths=paths)
    return service_levels.check_latency_targets(events)


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: three or more consecutive failed health or readiness probes on a replica."""
    columns = ["replica_name", "request_path", "status_code"]
    probes = _read_events(spark, data_dir, *columns, paths=service_levels.PROBE_PATHS)
    return service_levels.find_outages(probes)


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "service_logs"))


def _parse_metric_lines(logs: DataFrame) -> DataFrame:
    parsed_df = parse_lines(logs, ["event_time", *_METRIC_COLUMNS])
    return parsed_df.selectExpr(
        "line_id", "shipped_at", "line_kind", _HOUR, *_METRIC_COLUMNS
    ).distinct()


def _read_events(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    return parse_request_events(_read_logs(spark, data_dir), *columns, paths=paths)
