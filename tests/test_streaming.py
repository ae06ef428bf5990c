"""Streaming jobs must reach the same final state regardless of input order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.catalog import discover_jobs
from holdfast.crosscheck import load_crosscheck_sql
from holdfast.sources.store import StoredTable
from holdfast.streaming import intake, predictions, service_logs
from holdfast.streaming.runner import TriggerConfig
from tests.support import plain_files
from tests.support.compare import (
    assert_same_rows,
    query_duckdb,
    collect_by_key,
    collect_rows,
)
from tests.support.inputs import log_line, outcome, prediction, read_table_rows
from tests.support.odd_tables import edge_case_tables

STREAMED_TABLES = (
    "scoring_requests",
    "service_logs",
    "prediction_log",
    "churn_outcomes",
)


def run_and_crash_before_commit(job, *job_args):
    """Crash a job after its first write, before the micro-batch is committed to the checkpoint."""
    original_append = StoredTable.append

    def append_and_crash(table, *args):
        original_append(table, *args)
        raise RuntimeError("killed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_and_crash)
        job(*job_args)


@pytest.mark.parametrize(
    "name", [name for name in load_crosscheck_sql() if name.startswith("stream_")]
)
def test_result_is_unaffected_by_out_of_order_batches_and_restart(
    spark, inputs, out, name
):
    job = discover_jobs()[name]
    tables = edge_case_tables()
    inputs.add(
        **{table: tables[table] for table in ("model_registry", "candidate_scores")}
    )
    for table in STREAMED_TABLES:
        random.Random(0).shuffle(tables[table])
    for batch_index in range(2):
        data_dir = inputs.add(
            **{table: tables[table][batch_index::2] for table in STREAMED_TABLES}
        )
    job_args = spark, data_dir, out.root, TriggerConfig(files_per_batch=1)
    run_and_crash_before_commit(job, *job_args)
    assert_same_rows(
        collect_rows(job(*job_args)),
        query_duckdb(data_dir, load_crosscheck_sql()[name]),
    )


def test_archives_are_ingested_exactly_once_after_restart(
    spark, inputs, out, larger_sample_dir
):
    files = read_table_rows(larger_sample_dir, "raw_files")
    job = intake.stream_ingest_archives
    run_and_crash_before_commit(job, spark, inputs.add(raw_files=files[::2]), out.root)
    result_df = job(spark, inputs.add(raw_files=files[1::2]), out.root)
    loads = plain_files.expected_archive_loads(larger_sample_dir)
    expected = {}
    for path, (status, member, records) in loads.items():
        churn_count = sum(
            (record["churn"] or "").strip() == "Yes" for record in records
        )
        expected[path] = status, member, len(records), churn_count
    assert collect_by_key(result_df, *result_df.columns) == expected
    records = [
        {"file_path": path, **row} for path, load in loads.items() for row in load[2]
    ]
    assert_same_rows(
        collect_rows(out.read("customer_records").drop("member_path", "row_no")),
        records,
    )


def test_late_log_lines_retract_alerts(spark, inputs, out):
    timestamp = "2025-03-03T10:05:00Z"
    failure = log_line(0, timestamp, status_code=500)
    successes = [log_line(i, timestamp) for i in range(1, 1_000)]
    for lines, expected_alert_count in [([failure], 4), ([failure, *successes], 0)]:
        result_df = service_logs.stream_error_alerts(
            spark, inputs.add(service_logs=lines), out.root
        )
        assert result_df.count() == expected_alert_count


def test_outcome_corrections_update_and_retract_labels(spark, inputs, out):
    batches = [
        ([], [outcome(1, "a", "Yes", day=2)], {}),
        ([prediction(7, "a", 0.9)], [outcome(2, "a", "No", day=1)], {7: "tp"}),
        ([], [outcome(3, "a", "Pending", day=3)], {}),
        ([prediction(7, "a", 0.9)], [outcome(4, "a", "No", day=3)], {7: "fp"}),
    ]
    for prediction_rows, outcome_rows, expected in batches:
        data_dir = inputs.add(
            prediction_log=prediction_rows, churn_outcomes=outcome_rows
        )
        result_df = predictions.stream_label_predictions(spark, data_dir, out.root)
        assert collect_by_key(result_df, "prediction_id", "confusion_cell") == expected
