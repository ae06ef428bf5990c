"""Jobs that read, validate and score the logged API requests in ``scoring_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.bundle import PREDICTION_COLUMNS
from holdfast.models.inspection import top_feature_columns, with_top_features
from holdfast.models.registry import load_production_model
from holdfast.operators.responses import build_error_responses, build_success_responses
from holdfast.runtime import materialize
from holdfast.sources.requests import (
    STATUS_OK,
    explode_records,
    parse_and_validate_requests,
    parse_requests,
)
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_table, spread

_VALIDATION_COLUMNS = (
    "request_id",
    "status_code",
    "error_code",
    "records",
    "bad_records",
    "first_bad_record",
    "first_bad_field",
)


def read_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten single and batch requests into typed customer records, keeping their positions.

    Writes requests with a malformed payload to ``shapeless_requests``.
    """
    workspace = Workspace(spark, out_dir)
    is_malformed = F.isnull("customers")
    parsed_df = parse_requests(_read_distinct_requests(spark, data_dir))
    parsed_df = materialize(
        parsed_df.withColumn("payload", F.when(is_malformed, F.col("payload")))
    )
    workspace.publish(
        "shapeless_requests", parsed_df.filter(is_malformed).drop("customers")
    )
    return explode_records(parsed_df, "received_at")


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request against the input schema and report its first error.

    Writes all requests with their payload and validation result to ``requests``, partitioned into
    ``outcome=accepted`` and ``outcome=quarantined``.
    """
    validated_df = parse_and_validate_requests(
        _read_distinct_requests(spark, data_dir)
    ).drop("customers")
    outcome = F.when(F.col("status_code") == STATUS_OK, "accepted").otherwise(
        "quarantined"
    )
    output_df = validated_df.withColumn("outcome", outcome)
    return (
        Workspace(spark, out_dir)
        .publish("requests", output_df, ["outcome"])
        .select(*_VALIDATION_COLUMNS)
    )


def serve_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all requests, predict churn and report the top three features per record.

    A rejected request or an empty batch produces one row with ``record_no`` 0. Writes one JSON
    document per request to either ``responses`` or ``errors``.
    """
    bundle = load_production_model(read_table(spark, data_dir, "model_registry"))
    response_columns = ["endpoint", "status_code", "error_code", "detail"]
    validated_df = parse_and_validate_requests(_read_distinct_requests(spark, data_dir))
    validated_df = materialize(
        validated_df.select("request_id", *response_columns, "records", "customers")
    )
    is_scorable = F.expr(f"status_code = {STATUS_OK} AND records > 0")
    unscored_df = validated_df.filter(~is_scorable).select(
        "request_id", F.lit(0).alias("record_no"), *response_columns
    )
    scored_df = bundle.predict(
        explode_records(validated_df.filter(is_scorable), *response_columns)
    )
    prediction_columns = [*PREDICTION_COLUMNS, "top_features"]
    explained_df = with_top_features(bundle.explain(scored_df)).select(
        *unscored_df.columns, *prediction_columns
    )
    results_df = materialize(
        explained_df.unionByName(unscored_df, allowMissingColumns=True)
    )
    Workspace(spark, out_dir).publish_all(
        responses=build_success_responses(results_df, prediction_columns),
        errors=build_error_responses(results_df),
    )
    status_columns = ["request_id", "record_no", "status_code", "error_code"]
    return results_df.selectExpr(
        *status_columns, *PREDICTION_COLUMNS, *top_feature_columns()
    )


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate requests up front, since parsing costs more than the shuffle."""
    return spread(
        read_table(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    )
