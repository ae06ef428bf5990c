"""Streaming jobs that compute request metrics and alerts from the scoring service's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.service_levels import (
    SCORING_PATHS,
    AlertThresholds,
    status_counts,
    with_error_levels,
)
from holdfast.sources.logs import parse_request_events
from holdfast.sources.store import Workspace
from holdfast.streaming.runner import (
    TriggerConfig,
    upsert_stream,
    read_stream,
    run_stream,
)


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate request counts and latency by five-minute tumbling window, endpoint and status.

    Upserts into ``request_counters``.
    """
    workspace = Workspace(spark, out_dir)
    group_cols = ["request_path", "status_code"]
    logs_df = read_stream(spark, data_dir, "service_logs", pace, costly_rows=True)
    events_df = parse_request_events(logs_df, *group_cols, "latency_ms")
    counters_df = (
        events_df.withColumn(
            "window_start", F.window("event_time", "5 minutes")["start"]
        )
        .groupBy("window_start", *group_cols)
        .agg(
            F.count("*").alias("requests"),
            F.sum("latency_ms").alias("latency_sum_ms"),
            F.max("latency_ms").alias("latency_max_ms"),
        )
    )
    counters_table = workspace.table("request_counters", ["window_start", *group_cols])
    return upsert_stream(counters_df, counters_table, workspace, pace)


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Raise error-rate and invalid-input alerts over a one-hour window that slides every 15 minutes.

    Upserts into ``alerts``. An alert is deleted if later events bring its rates back within the thresholds.
    """
    workspace = Workspace(spark, out_dir)
    logs_df = read_stream(spark, data_dir, "service_logs", pace, costly_rows=True)
    events_df = parse_request_events(
        logs_df, "status_code", paths=SCORING_PATHS
    ).withColumn(
        "window_start", F.window("event_time", "1 hour", "15 minutes")["start"]
    )
    window_stats_df = with_error_levels(
        status_counts(events_df, ["window_start"]), thresholds
    ).selectExpr(
        "window_start",
        "requests",
        "error_rate",
        "invalid_rate",
        "if(error_level = 'ok', input_level, error_level) AS severity",
    )
    alerts_table = workspace.table("alerts", ["window_start"])

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.upsert(batch_df, batch_id, remove=F.col("severity") == "ok")

    run_stream(window_stats_df, upsert_alerts, workspace, pace)
    return alerts_table.read()
