"""Join served predictions to the ground-truth outcomes later reported by billing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.features import encode_target
from holdfast.functions.times import month_start
from holdfast.operators.snapshots import latest_per_key
from holdfast.schema import KEY, LABEL

OUTCOME_KEY = (KEY, "month_start")
OUTCOME_RECENCY = ("recorded_at", "outcome_id")


def normalize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Map billing rows to the prediction join key, with ``churned`` null for undecided outcomes."""
    return outcomes.selectExpr(
        KEY,
        "billing_month AS month_start",
        *OUTCOME_RECENCY,
        f"{encode_target()} AS {LABEL}",
    )


def get_known_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per customer and month, if it is Yes or No.

    An undecided outcome supersedes earlier ones, so the filter must run after deduplication.
    """
    latest = latest_per_key(normalize_outcomes(outcomes), OUTCOME_KEY, OUTCOME_RECENCY)
    return latest.filter(F.isnotnull(LABEL)).select(*OUTCOME_KEY, LABEL)


def label_monthly_predictions(
    prediction_log: DataFrame, outcomes: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Join each customer's latest monthly ``probability`` and ``extra_cols`` to the known outcome.

    Keeping only the latest prediction also removes duplicates and reduces high-volume accounts to
    one row per month.
    """
    recency_cols = ["scored_at", "prediction_id"]
    month_expr = f"{month_start('scored_at')} AS month_start"
    predictions = prediction_log.selectExpr(
        KEY, month_expr, *recency_cols, "churn_probability AS probability", *extra_cols
    )
    latest = latest_per_key(
        predictions.filter(F.isnotnull("probability")), OUTCOME_KEY, recency_cols
    )
    return latest.join(get_known_outcomes(outcomes), list(OUTCOME_KEY))


def with_metric_drops(
    df: DataFrame, group_cols: Sequence[str], period_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Add ``<metric>_drop``, the decrease in each metric since the group's first period."""
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    return df.withColumns(
        {f"{m}_drop": F.first(m).over(window) - F.col(m) for m in metrics}
    )
