"""Streaming ingestion jobs for ZIP archives and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import strip
from holdfast.models.registry import load_production_model
from holdfast.schema import TARGET
from holdfast.sources.copies import deduplicate
from holdfast.sources.csv_files import load_first_csv, records_of
from holdfast.sources.files import to_listing, filter_zip_files
from holdfast.sources.requests import (
    STATUS_OK,
    explode_records,
    parse_and_validate_requests,
)
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_table
from holdfast.streaming.runner import TriggerConfig, cached, read_stream, run_stream

_LOGGED_COLUMNS = (
    "request_id",
    "record_no",
    "received_at",
    "churn_probability",
    "churn_prediction",
    "model_version",
)


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest customer records from incoming ZIP archives, loading each archive atomically.

    Appends the records to ``customer_records``, then each archive's status to ``archives``. For a
    rejected archive, the status is the rejection reason.
    """
    workspace = Workspace(spark, out_dir)
    records_table = workspace.table("customer_records")
    archives_table = workspace.table("archives")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(load_first_csv(batch_df)) as loaded_df:
            records_table.append(records_of(loaded_df), batch_id)
            summary_df = loaded_df.groupBy("file_path", "status", "member_path").agg(
                F.max("row_no").alias("records"),
                F.expr(f"count_if({strip(TARGET)} = 'Yes') AS churners"),
            )
            archives_table.append(summary_df, batch_id)

    raw_files_df = read_stream(spark, data_dir, "raw_files", pace, costly_rows=True)
    run_stream(
        filter_zip_files(to_listing(raw_files_df)), ingest_batch, workspace, pace
    )
    return archives_table.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate and score incoming requests, deduplicated by ``request_id``.

    Appends scored records to ``predictions`` and rejected requests to ``quarantined_requests``.
    """
    workspace = Workspace(spark, out_dir)
    predictions_table = workspace.table("predictions")
    quarantine_table = workspace.table("quarantined_requests")
    model_bundle = load_production_model(read_table(spark, data_dir, "model_registry"))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_and_validate_requests(batch_df)) as validated_df:
            is_valid = F.col("status_code") == STATUS_OK
            scored_df = model_bundle.predict(
                explode_records(validated_df.filter(is_valid), "received_at")
            )
            predictions_table.append(scored_df.select(*_LOGGED_COLUMNS), batch_id)
            rejected_df = validated_df.filter(~is_valid).select(
                *batch_df.columns, "error_code", "detail"
            )
            quarantine_table.append(rejected_df, batch_id)

    requests_df = read_stream(spark, data_dir, "scoring_requests", pace)
    run_stream(deduplicate(requests_df, "request_id"), score_batch, workspace, pace)
    return predictions_table.read()
