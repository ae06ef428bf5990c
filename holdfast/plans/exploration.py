"""Jobs that validate and profile the customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.features import segment_name, tenure_group
from holdfast.operators import profiling
from holdfast.operators.quality import (
    QualityLimits,
    require_columns,
    build_snapshot_report,
)
from holdfast.schema import CATEGORICALS, FIELD_NAMES, NUMERIC_BOUNDS, NUMERICS, TARGET
from holdfast.sources.store import Workspace
from holdfast.sources.tables import (
    read_labelled,
    read_snapshot,
    read_subscribers,
    spread,
)


def validate_snapshot(
    spark: SparkSession, data_dir: str, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Validate the training snapshot with the same data quality checks as an ingested delivery."""
    customers = read_snapshot(spark, data_dir)
    require_columns(customers.columns, FIELD_NAMES)
    report = build_snapshot_report(spread(customers), limits).drop("reason")
    return report.withColumnRenamed("delivery_passed", "snapshot_passed")


def profile_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every column: null count, distinct count, mode, moments and quartiles.

    Writes the report to ``column_profile``.
    """
    customers = read_snapshot(spark, data_dir)
    report = profiling.profile(customers, NUMERICS, [*CATEGORICALS, TARGET])
    return Workspace(spark, out_dir).publish("column_profile", report)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of tenure and charges, for all customers and by churn class."""
    return profiling.compute_histograms(
        read_subscribers(spark, data_dir), NUMERIC_BOUNDS
    )


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates overall and by each categorical, tenure group and contract-tenure pair."""
    tenure_segment = segment_name(tenure_group())
    dimensions = {
        **{name: segment_name(name) for name in CATEGORICALS},
        "tenure_group": tenure_segment,
        "contract_tenure": f"concat({segment_name('contract')}, '|', {tenure_segment})",
        "overall": "'all'",
    }
    return profiling.churn_by_segment(read_labelled(spark, data_dir), dimensions)
