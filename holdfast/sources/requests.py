"""Parsing of JSON scoring requests into typed records, and validation against the input schema.

Validation uses only array expressions within each request's row, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import documents, sql
from holdfast.functions.text import violates_constraints
from holdfast.schema import FEATURE_FIELDS, Field

BATCH_ENDPOINT = "/predict/batch"
MAX_BATCH_RECORDS = 1_000
STATUS_OK = 200
# The service's error codes by HTTP status.
ERROR_CODES = {400: "VALIDATION_ERROR", 422: "UNPROCESSABLE_ENTITY"}

_JSON_TYPES = {
    "string": documents.STRING,
    "int": documents.WHOLE_NUMBER,
    "double": documents.NUMBER,
}


def parse_requests(
    requests_df: DataFrame, fields: Sequence[Field] = FEATURE_FIELDS
) -> DataFrame:
    """Parse the payload into ``customers``, an array of structs with nulls for type mismatches.

    The array is null for a malformed payload: invalid JSON, a non-object value, or a batch without
    a ``records`` array.
    """
    field_types = {field.header: _JSON_TYPES[field.dtype] for field in fields}
    batch_type = documents.array_type(documents.object_type(field_types))
    body_type = documents.object_type({**field_types, "records": batch_type})
    single_record_expr = sql.struct(
        {key: f"body.{sql.identifier(key)}" for key in field_types}
    )
    records_expr = sql.case_when(
        [
            (f"endpoint = {sql.literal(BATCH_ENDPOINT)}", "body.records"),
            ("body IS NOT NULL", f"array({single_record_expr})"),
        ]
    )
    fields_ddl = ", ".join(f"{field.name}: {field.dtype}" for field in fields)
    customers_expr = f"cast({records_expr} AS array<struct<{fields_ddl}>>)"
    parsed_df = documents.with_json_object(requests_df, "payload", body_type, "body")
    return sql.with_columns_no_pushdown(parsed_df, {"customers": customers_expr}).drop(
        "body"
    )


def parse_and_validate_requests(
    requests_df: DataFrame,
    fields: Sequence[Field] = FEATURE_FIELDS,
    max_records: int = MAX_BATCH_RECORDS,
) -> DataFrame:
    """Parse the requests and add ``status_code``, ``error_code``, ``detail`` and record counts.

    A malformed payload, missing value or type mismatch is a 422. Otherwise an oversized batch or
    a constraint violation is a 400. One invalid record causes the whole request to be rejected.
    """
    null_checks = {field.name: f"customer.{field.name} IS NULL" for field in fields}
    bad_field_expr = sql.case_when(
        (
            f"{null_checks[f.name]} OR {violates_constraints(f'customer.{f.name}', f)}",
            sql.literal(f.name),
        )
        for f in fields
    )
    checked_df = sql.with_columns_no_pushdown(
        parse_requests(requests_df, fields),
        {
            "_bad_fields": f"transform(customers, customer -> {bad_field_expr})",
            "_ill_typed": f"exists(customers, customer -> {' OR '.join(null_checks.values())})",
        },
    )
    first_bad_position = (
        "array_position(transform(_bad_fields, name -> name IS NOT NULL), true)"
    )
    with_counts_df = sql.with_columns(
        checked_df,
        {
            "records": "array_size(customers)",
            "bad_records": "array_size(array_compact(_bad_fields))",
            "first_bad_record": f"int(nullif({first_bad_position}, 0))",
            "first_bad_field": "get(array_compact(_bad_fields), 0)",
        },
    )
    status_expr = sql.case_when(
        [
            ("customers IS NULL OR _ill_typed", "422"),
            (f"records > {max_records} OR bad_records > 0", "400"),
        ],
        str(STATUS_OK),
    )
    detail_expr = sql.case_when(
        [
            (
                "customers IS NULL",
                "'The payload is not a JSON object of the expected shape'",
            ),
            (
                "bad_records > 0",
                "printf('Missing or invalid %s in record %d', first_bad_field, first_bad_record)",
            ),
            (
                f"records > {max_records}",
                f"'A batch may hold at most {max_records} records'",
            ),
        ]
    )
    validated_df = sql.with_columns(
        with_counts_df, {"status_code": status_expr, "detail": detail_expr}
    )
    error_code = F.expr(sql.map_lookup("status_code", ERROR_CODES))
    return validated_df.withColumn("error_code", error_code).drop(
        "_bad_fields", "_ill_typed"
    )


def explode_records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``customers`` into one row per record.

    Each row has ``request_id``, a 1-based ``record_no``, ``passthrough_columns`` and the features.
    """
    exploded_df = parsed_df.select(
        "request_id", *passthrough_columns, F.posexplode("customers")
    )
    return exploded_df.select(
        "request_id",
        (F.col("pos") + 1).alias("record_no"),
        *passthrough_columns,
        "col.*",
    )
