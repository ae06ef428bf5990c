"""Jobs that monitor the served model: feature drift, score drift and performance on outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import month_start, week_start
from holdfast.operators.drift import compute_feature_drift, compute_score_drift
from holdfast.operators.evaluation import evaluate
from holdfast.operators.outcomes import (
    OUTCOME_KEY,
    get_known_outcomes,
    label_monthly_predictions,
    with_metric_drops,
)
from holdfast.operators.profiling import approx_profile
from holdfast.operators.skew import salted_join
from holdfast.runtime import materialize
from holdfast.schema import KEY, NUMERICS
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_predictions, read_table

LOGGED_CATEGORICALS = ("contract", "internetservice", "paymentmethod")

_MONTH = f"{month_start('scored_at')} AS month_start"
_WEEK = f"{week_start('scored_at')} AS week_start"
_QUALITY_METRICS = ("auc", "precision", "recall")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of the scoring inputs, using the snapshot as the baseline."""
    inputs = read_predictions(spark, data_dir, _MONTH, *NUMERICS, *LOGGED_CATEGORICALS)
    baseline = read_table(spark, data_dir, "subscribers")
    drift = compute_feature_drift(
        inputs, baseline, NUMERICS, LOGGED_CATEGORICALS, ["month_start"]
    )
    return drift.drop("new_values")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model version's weekly score drift, using its first week as the baseline."""
    predictions = _read_scored(spark, data_dir, "model_version", _WEEK)
    return compute_score_drift(predictions, ["model_version"], "week_start")


def profile_predictions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scoring traffic by month, with approximate distinct counts and quartiles."""
    numeric_cols = ["churn_probability", *NUMERICS]
    predictions = read_predictions(spark, data_dir, _MONTH, KEY, *numeric_cols)
    return approx_profile(predictions, ["month_start"], [KEY], numeric_cols)


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's monthly metrics on known outcomes.

    Includes the drop in each metric since the version's first month.
    """
    predictions = _read_scored(spark, data_dir, KEY, _MONTH, "model_version")
    outcomes = get_known_outcomes(read_table(spark, data_dir, "churn_outcomes"))
    logged_keys = read_table(spark, data_dir, "prediction_log").selectExpr(KEY, _MONTH)
    labelled_df = salted_join(predictions, outcomes, OUTCOME_KEY, keys_like=logged_keys)
    labelled_df = materialize(
        labelled_df.withColumnRenamed("churn_probability", "probability")
    )
    keys = ["model_version", "month_start"]
    counts = labelled_df.groupBy(keys).agg(
        F.count("*").alias("predictions"), F.count_distinct(KEY).alias("customers")
    )
    monthly_df = counts.join(
        evaluate(labelled_df, keys, "threshold").select(*keys, *_QUALITY_METRICS), keys
    )
    return with_metric_drops(
        monthly_df, ["model_version"], "month_start", _QUALITY_METRICS
    )


def monitor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the served model's monthly score drift, and its performance where outcomes are known.

    Performance metrics use each customer's latest prediction per month. The first month is the
    baseline for all others, so a rerun fully overwrites ``monthly_report`` and ``warnings``.
    """
    workspace = Workspace(spark, out_dir)
    drift = compute_score_drift(
        _read_scored(spark, data_dir, _MONTH), [], "month_start"
    ).selectExpr(
        "month_start",
        "predictions",
        "flagged_rate",
        "psi AS score_psi",
        "drifted AS shift_warning",
    )
    log, outcomes = (
        read_table(spark, data_dir, t) for t in ("prediction_log", "churn_outcomes")
    )
    metrics = evaluate(
        label_monthly_predictions(log, outcomes, ["threshold"]),
        ["month_start"],
        "threshold",
    )
    monthly_df = drift.join(
        metrics.selectExpr("month_start", "row_count AS labelled", *_QUALITY_METRICS),
        "month_start",
        "left",
    ).fillna(0, ["labelled", "precision", "recall"])
    report = workspace.publish(
        "monthly_report", with_metric_drops(monthly_df, [], "month_start", ["auc"])
    )
    workspace.publish(
        "warnings", report.filter("shift_warning").select("month_start", "score_psi")
    )
    return report


def _read_scored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    predictions = read_predictions(
        spark, data_dir, *columns, "churn_probability", "threshold"
    )
    return predictions.filter(F.isnotnull("churn_probability"))
