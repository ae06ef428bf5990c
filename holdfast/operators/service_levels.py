"""Traffic, error, latency and outage metrics computed from the scoring service's request events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.ordering import running_totals, with_range_bucket
from holdfast.operators.statistics import exact_quantiles
from holdfast.runtime import materialize

SCORING_PATHS = ("/predict", "/predict/batch")
PROBE_PATHS = ("/health", "/ready")
PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
# The p50, p95 and p99 latency targets per endpoint, in milliseconds.
LATENCY_TARGETS = {
    "/health": (5, 10, 20),
    "/predict": (30, 100, 200),
    "/predict/batch": (50, 200, 500),
}
# The upper bounds of the service's latency histogram buckets, in milliseconds.
LATENCY_BOUNDS = (5, 10, 25, 50, 100, 250, 500, 1_000, 2_500, 5_000, 10_000)

_STATUS_COUNTS = {
    "requests": "count(*)",
    "ok_count": "count_if(status_code BETWEEN 200 AND 299)",
    "client_errors": "count_if(status_code BETWEEN 400 AND 499)",
    "server_errors": "count_if(status_code BETWEEN 500 AND 599)",
    "error_rate": "count_if(status_code BETWEEN 500 AND 599) / count(*)",
    "invalid_rate": "count_if(status_code IN (400, 422)) / count(*)",
}


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a period triggers a warning or critical alert."""

    p95_warning_ms: float = 150.0
    p95_critical_ms: float = 300.0
    error_rate_warning: float = 0.001
    error_rate_critical: float = 0.01
    invalid_rate_warning: float = 0.005
    error_budget: float = 0.005


def status_counts(events: DataFrame, group_cols: Sequence) -> DataFrame:
    """Count requests by HTTP status class and compute error and invalid-input rates.

    Supports both batch and streaming DataFrames.
    """
    return events.groupBy(*group_cols).agg(
        *map(F.expr, sql.alias_expressions(_STATUS_COUNTS))
    )


def compute_traffic_metrics(
    events: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute :func:`status_counts` and exact latency percentiles for each group.

    ``events`` is scanned three times, so it should be materialized to avoid repeated parsing.
    """
    latencies = exact_quantiles(events, group_cols, "latency_ms", percentiles)
    return status_counts(events, group_cols).join(latencies, list(group_cols), "left")


def with_error_levels(
    metrics_df: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Add ``error_level``, ``input_level`` and ``availability_met`` to status counts."""
    return sql.with_columns(
        metrics_df,
        {
            "error_level": _alert_level_expr(
                "error_rate",
                thresholds.error_rate_warning,
                thresholds.error_rate_critical,
            ),
            "input_level": _alert_level_expr(
                "invalid_rate", thresholds.invalid_rate_warning
            ),
            "availability_met": f"error_rate <= {sql.literal(thresholds.error_budget)}",
        },
    )


def with_latency_level(
    metrics_df: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Add ``latency_level``, the alert level for ``p95_ms``."""
    level_expr = _alert_level_expr(
        "p95_ms", thresholds.p95_warning_ms, thresholds.p95_critical_ms
    )
    return metrics_df.withColumn("latency_level", F.expr(level_expr))


def latency_histogram(
    events: DataFrame, bounds: Sequence[int] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative latency histogram per day and path, with running totals across days.

    Each bucket counts the requests at or below its upper bound ``le``, given in seconds.
    """
    bounds_by_label = {
        **{f"{bound / 1000:g}": bound for bound in bounds},
        "+Inf": float("inf"),
    }
    buckets = (
        {
            "le": sql.literal(label),
            "requests": f"count_if(latency_ms <= {sql.literal(bound_ms)})",
        }
        for label, bound_ms in bounds_by_label.items()
    )
    daily = _group_latencies_by_day(events).agg(F.expr(sql.inline_records(buckets)))
    running_window = Window.partitionBy("request_path", "le").orderBy("event_day")
    return daily.withColumn("requests_to_date", F.sum("requests").over(running_window))


def check_latency_targets(
    events: DataFrame, targets: Mapping[str, Sequence[float]] = LATENCY_TARGETS
) -> DataFrame:
    """Check that all latency percentiles are below target for each day and path.

    The percentiles are approximated with a fixed-size sketch.
    """
    approx_percentiles = F.percentile_approx(
        "latency_ms", list(PERCENTILES.values()), 10_000
    )
    targets_met = sql.case_when(
        (
            f"request_path = {sql.literal(path)}",
            " AND ".join(
                f"{name} < {limit}" for name, limit in zip(PERCENTILES, limits)
            ),
        )
        for path, limits in targets.items()
    )
    daily = _group_latencies_by_day(events).agg(
        F.count("*").alias("requests"),
        *(
            approx_percentiles[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )
    return daily.withColumn("targets_met", F.expr(targets_met))


def find_outages(probes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed probes per replica and path.

    This is a gaps-and-islands query: a run's failures and the success that ends it share the same
    count of preceding successes. That count is a bucketed running total, so a high-volume replica
    is not processed by a single task.
    """
    group_cols = ["replica_name", "request_path"]
    order_by = ["event_time", "line_id"]
    is_success = F.col("status_code") == 200
    bucketed = with_range_bucket(materialize(probes), [*group_cols, *order_by], "band")
    cumulative = running_totals(
        bucketed,
        group_cols,
        order_by,
        F.col("band"),
        {"successes": is_success.cast("int")},
    )
    first_failure = F.min(F.when(~is_success, F.struct(*order_by)))
    runs = cumulative.groupBy(
        *group_cols, F.col("successes") - is_success.cast("int")
    ).agg(
        first_failure["line_id"].alias("first_line_id"),
        first_failure["event_time"].alias("started_at"),
        F.count_if(~is_success).alias("failed_probes"),
        F.max(F.when(is_success, F.col("event_time"))).alias("recovered_at"),
    )
    outages = runs.filter(F.col("failed_probes") >= min_failures)
    return outages.select(
        "first_line_id", *group_cols, "started_at", "failed_probes", "recovered_at"
    )


def _group_latencies_by_day(events: DataFrame) -> GroupedData:
    latency_events = events.filter(F.isnotnull("latency_ms"))
    return latency_events.groupBy(
        F.to_date("event_time").alias("event_day"), "request_path"
    )


def _alert_level_expr(
    metric: str, warning: float, critical: float | None = None
) -> str:
    thresholds = (("critical", critical), ("warning", warning))
    branches = (
        (f"{metric} > {sql.literal(limit)}", sql.literal(level))
        for level, limit in thresholds
    )
    return sql.case_when(branches, "'ok'")
