"""Tests for batch customer scoring and request serving."""

import json

import pyarrow.parquet as pq
import pytest

from holdfast.models.registry import ModelNotFoundError
from holdfast.operators.quality import DataQualityError
from holdfast.plans import scoring, serving
from tests.support.compare import collect_by_key, collect_rows
from tests.support.inputs import customer, request, request_record, small_registry
from tests.support.odd_tables import edge_case_requests

ACCEPTED_REQUEST_IDS = {"single", "batch", "empty batch", "escaped text"}


def test_validation_routes_requests_and_preserves_payloads(spark, inputs, out):
    requests = edge_case_requests()
    serving.validate_requests(spark, inputs.add(scoring_requests=requests), out.root)
    assert collect_by_key(out.read("requests"), "request_id", "outcome", "payload") == {
        request_id: (
            "accepted" if request_id in ACCEPTED_REQUEST_IDS else "quarantined",
            payload,
        )
        for request_id, payload in (
            (row["request_id"], row["payload"]) for row in requests
        )
    }


def test_duplicate_json_key_uses_last_value_and_malformed_payloads_are_quarantined(
    spark, inputs, out
):
    duplicate_key_payload = json.dumps(request_record())[:-1] + ', "tenure": 77}'
    data_dir = inputs.add(
        scoring_requests=[
            request("twice", duplicate_key_payload),
            request("broken", "{"),
        ]
    )
    records_df = serving.read_requests(spark, data_dir, out.root)
    assert collect_by_key(records_df, "request_id", "tenure") == {"twice": 77}
    assert collect_by_key(out.read("shapeless_requests"), "request_id", "payload") == {
        "broken": "{"
    }


@pytest.mark.parametrize(
    "stages", [["Staging", "Archived"], ["Production", "Production"]]
)
def test_serving_requires_exactly_one_production_model(spark, inputs, stages):
    registry = [{**row, "stage": stage} for row, stage in zip(small_registry(), stages)]
    with pytest.raises(ModelNotFoundError, match="in Production"):
        serving.serve_requests(spark, inputs.add(model_registry=registry))


def test_rescoring_overwrites_scores_for_same_model_version(
    spark, customer_dir, customers, out
):
    for _ in range(2):
        scoring.score_customers(spark, customer_dir, out.root)
    assert out.read("scores/version-2.0.0").count() == len(customers)


def test_scoring_rejects_missing_input_column(spark, inputs):
    data_dir = inputs.add(subscribers=[customer("a")], model_registry=small_registry())
    (parquet_file,) = inputs.folder.glob("subscribers.parquet/*")
    pq.write_table(pq.read_table(parquet_file).drop_columns("contract"), parquet_file)
    with pytest.raises(DataQualityError, match="contract"):
        scoring.score_customers(spark, data_dir)
