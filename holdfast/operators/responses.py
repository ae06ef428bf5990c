"""Build the JSON response bodies for scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.requests import STATUS_OK, BATCH_ENDPOINT


def build_success_responses(results: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one ``response`` per accepted request: a prediction, or a batch's list and count.

    ``results`` has one row per record, or a single row with ``record_no`` 0 for an empty batch. The
    list collected per request is bounded because oversized batches are always rejected.
    """
    accepted = results.filter(F.col("status_code") == STATUS_OK)
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    prediction = F.struct(*fields)
    indexed_prediction = F.when(
        F.col("record_no") > 0, F.struct("record_no", prediction.alias("prediction"))
    )
    predictions = F.sort_array(F.collect_list(indexed_prediction))["prediction"]
    body = F.struct(
        predictions.alias("predictions"), F.size(predictions).alias("count")
    )
    batch_responses = (
        accepted.filter(is_batch)
        .groupBy("request_id")
        .agg(F.to_json(body).alias("response"))
    )
    return batch_responses.union(
        accepted.filter(~is_batch).select("request_id", F.to_json(prediction))
    )


def build_error_responses(results: DataFrame) -> DataFrame:
    """Build one ``response`` per rejected request, with its error code and detail."""
    body = F.to_json(F.struct("detail", "error_code", "request_id")).alias("response")
    return results.filter(F.col("status_code") != STATUS_OK).select(
        "request_id", "status_code", body
    )
