"""Streaming jobs that monitor served predictions: latest risk, score drift and outcome labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.times import month_start
from holdfast.operators.drift import (
    score_distribution,
    summarize_scores,
    with_score_psi,
)
from holdfast.operators.outcomes import OUTCOME_KEY, OUTCOME_RECENCY, normalize_outcomes
from holdfast.operators.skew import salted_join
from holdfast.operators.snapshots import latest_per_key
from holdfast.runtime import run_concurrently, materialize
from holdfast.schema import KEY, LABEL
from holdfast.sources.copies import deduplicate
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_table
from holdfast.streaming.runner import (
    TriggerConfig,
    cached,
    upsert_stream,
    read_stream,
    run_stream,
)

BASELINE_CANDIDATE = "boosted_categorical"

_IS_USABLE = f"{KEY} IS NOT NULL AND churn_probability IS NOT NULL"
_PREDICTION_EXPR = "churn_probability >= threshold AS churn_prediction"


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest prediction per customer. Late-arriving rows never overwrite newer ones.

    Upserts into ``latest_risk``.
    """
    workspace = Workspace(spark, out_dir)
    columns = [
        KEY,
        "prediction_id",
        "scored_at",
        "model_version",
        "churn_probability",
        _PREDICTION_EXPR,
    ]
    predictions_df = read_stream(spark, data_dir, "prediction_log", pace).filter(
        _IS_USABLE
    )
    latest_df = latest_per_key(
        predictions_df.selectExpr(*columns), [KEY], ["scored_at", "prediction_id"]
    )
    return upsert_stream(
        latest_df, workspace.table("latest_risk", [KEY]), workspace, pace
    )


def stream_prediction_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    candidate: str = BASELINE_CANDIDATE,
) -> DataFrame:
    """Monitor daily drift (PSI) of served scores against a candidate model's validation scores.

    Upserts into ``daily_drift``.
    """
    workspace = Workspace(spark, out_dir)
    validation_df = read_table(spark, data_dir, "candidate_scores").filter(
        f"candidate = {sql.literal(candidate)} AND data_split = 'validation'"
    )
    scores_df = (
        validation_df.filter(F.isnotnull("probability"))
        .select(KEY, "probability")
        .distinct()
    )
    baseline = [
        fraction or 0.0
        for fraction in scores_df.agg(score_distribution("probability")).first()[0]
    ]
    log_df = read_stream(spark, data_dir, "prediction_log", pace)
    columns = [
        "prediction_id",
        "date(scored_at) AS score_day",
        "churn_probability",
        "threshold",
    ]
    predictions_df = deduplicate(log_df.selectExpr(*columns), "prediction_id")
    drift_df = with_score_psi(
        summarize_scores(predictions_df, ["score_day"]), F.lit(baseline)
    ).selectExpr(
        "score_day", "predictions", "flagged_rate", "psi", "drifted AS shift_warning"
    )
    return upsert_stream(
        drift_df, workspace.table("daily_drift", ["score_day"]), workspace, pace
    )


def stream_label_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Label incoming predictions with their outcomes, updating labels when outcomes are corrected.

    A stream-stream join cannot retract a label, and per-customer state would be skewed by
    high-volume accounts. Instead, both inputs are appended to history tables, and each micro-batch
    relabels the affected predictions and upserts them into ``labelled_predictions``.
    """
    workspace = Workspace(spark, out_dir)
    predictions_table = workspace.table("served")
    outcomes_table = workspace.table("reported")
    labels_table = workspace.table("labelled_predictions", ["prediction_id"])
    predictions_df = (
        read_stream(spark, data_dir, "prediction_log", pace)
        .filter(_IS_USABLE)
        .selectExpr(
            KEY,
            f"{month_start('scored_at')} AS month_start",
            "prediction_id",
            _PREDICTION_EXPR,
        )
    )
    outcomes_df = normalize_outcomes(
        read_stream(spark, data_dir, "churn_outcomes", pace)
    )

    def upsert_labels(
        new_predictions_df: DataFrame, new_outcomes_df: DataFrame, batch_id: int
    ) -> None:
        affected_dfs = new_predictions_df, new_outcomes_df
        if batch_id > 0:
            history_dfs = (
                table.read(as_of=batch_id - 1)
                for table in (predictions_table, outcomes_table)
            )
            affected_dfs = _with_history(
                new_predictions_df, new_outcomes_df, *history_dfs
            )
        labels_table.upsert(
            _label_predictions(*affected_dfs), batch_id, remove=F.isnull(LABEL)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by month so that later batches can use data skipping when reading the history.
        with cached(
            batch_df.distinct().sortWithinPartitions("month_start")
        ) as sorted_df:
            new_predictions_df = sorted_df.filter(F.isnotnull("prediction_id")).select(
                predictions_df.columns
            )
            new_outcomes_df = sorted_df.filter(F.isnotnull("outcome_id")).select(
                outcomes_df.columns
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: predictions_table.append(new_predictions_df, batch_id),
                lambda: outcomes_table.append(new_outcomes_df, batch_id),
                lambda: upsert_labels(new_predictions_df, new_outcomes_df, batch_id),
            )

    run_stream(
        predictions_df.unionByName(outcomes_df, allowMissingColumns=True),
        process_batch,
        workspace,
        pace,
    )
    return labels_table.read()


def _with_history(
    new_predictions_df: DataFrame,
    new_outcomes_df: DataFrame,
    past_predictions_df: DataFrame,
    past_outcomes_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add past predictions that match a new outcome, and past outcomes for any key in the batch."""
    join_keys = list(OUTCOME_KEY)
    outcome_keys_df = new_outcomes_df.select(join_keys).distinct()
    affected_keys_df = outcome_keys_df.union(
        new_predictions_df.select(join_keys)
    ).distinct()
    month_filter = F.col("month_start").isin(
        affected_keys_df.agg(F.collect_set("month_start")).first()[0]
    )
    to_relabel_df = salted_join(
        past_predictions_df.filter(month_filter),
        outcome_keys_df,
        join_keys,
        "left_semi",
    )
    return (
        materialize(to_relabel_df.unionByName(new_predictions_df).distinct()),
        past_outcomes_df.filter(month_filter)
        .join(affected_keys_df, join_keys, "left_semi")
        .unionByName(new_outcomes_df),
    )


def _label_predictions(predictions_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Label each prediction with its latest outcome. An undecided outcome gives a null label."""
    latest_outcomes_df = latest_per_key(outcomes_df, OUTCOME_KEY, OUTCOME_RECENCY)
    confusion_cell_expr = f"if(churn_prediction, if({LABEL} = 1, 'tp', 'fp'), if({LABEL} = 1, 'fn', 'tn'))"
    return salted_join(predictions_df, latest_outcomes_df, OUTCOME_KEY).selectExpr(
        "prediction_id",
        KEY,
        "outcome_id",
        LABEL,
        f"{confusion_cell_expr} AS confusion_cell",
    )
