"""Jobs that score and rank the customer base with the Production model."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.features import segment_name
from holdfast.models.bundle import PREDICTION_COLUMNS
from holdfast.models.inspection import top_feature_columns, with_top_features
from holdfast.models.registry import load_production_model
from holdfast.operators.ranking import highest_risk, rank_by_risk
from holdfast.schema import KEY, LABEL
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_subscribers, read_table, spread

OUTREACH_PER_SEGMENT = 100


def score_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a churn probability and a prediction for every customer.

    Writes ``scores/version-<model version>``, so a rerun overwrites only that version's scores.
    """
    bundle = load_production_model(read_table(spark, data_dir, "model_registry"))
    customers = spread(read_table(spark, data_dir, "subscribers"))
    scores = bundle.predict(customers).select(KEY, *PREDICTION_COLUMNS)
    return Workspace(spark, out_dir).publish(
        f"scores/version-{quote(bundle.version, '')}", scores
    )


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active customers by churn risk, overall and within their contract type."""
    bundle = load_production_model(read_table(spark, data_dir, "model_registry"))
    scored = bundle.predict(_read_active_customers(spark, data_dir))
    ranked = rank_by_risk(
        scored.select(KEY, "margin", "churn_probability", "segment"), "segment"
    )
    return ranked.select(
        KEY,
        "churn_probability",
        "overall_rank",
        "segment",
        "segment_rank",
        "risk_decile",
    )


def outreach_list(
    spark: SparkSession, data_dir: str, k: int = OUTREACH_PER_SEGMENT
) -> DataFrame:
    """List the ``k`` highest-risk active customers per contract type, with their top features.

    Feature contributions are computed only for the selected customers.
    """
    bundle = load_production_model(read_table(spark, data_dir, "model_registry"))
    scored = bundle.predict(_read_active_customers(spark, data_dir))
    top_k_df = with_top_features(
        bundle.explain(highest_risk(scored, ["segment"], k), scored)
    )
    return top_k_df.selectExpr(
        "segment", "place", KEY, "churn_probability", *top_feature_columns()
    )


def _read_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers not known to have churned, with their stored contract as ``segment``."""
    active_df = read_subscribers(spark, data_dir).filter(f"{LABEL} IS DISTINCT FROM 1")
    return spread(active_df).withColumn("segment", F.expr(segment_name("contract")))
