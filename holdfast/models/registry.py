"""The model registry: a table with one bundle per row, of which one is in Production."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.models.bundle import ModelBundle
from holdfast.operators.evaluation import PromotionCriteria, evaluate
from holdfast.schema import LABEL
from holdfast.sources.store import Workspace
from holdfast.sources.tables import has_table, read_table

STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"


class ModelNotFoundError(LookupError):
    """Raised when a registry lookup does not match exactly one model."""


def load_production_model(registry_df: DataFrame) -> ModelBundle:
    """The model that is in Production."""
    return _load_single_model(
        registry_df, F.col("stage") == PRODUCTION, f"in {PRODUCTION}"
    )


def model_version(registry_df: DataFrame, version: str) -> ModelBundle:
    """Load the model with the given version, regardless of its stage."""
    return _load_single_model(
        registry_df, F.col("model_version") == version, f"with version {version}"
    )


def evaluate_versions(registry_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Compute metrics for every registered model, using its own preprocessor and threshold."""
    columns = ["model_version", LABEL, "margin", "probability", "threshold"]
    scored_dfs = (
        ModelBundle.from_record(registry_df.sparkSession, row.asDict())
        .predict(labelled_df)
        .select(columns)
        for row in registry_df.toLocalIterator()
    )
    return evaluate(
        reduce(DataFrame.union, scored_dfs), ["model_version"], "threshold", "margin"
    )


def decide_promotion(
    registry_df: DataFrame,
    metrics_df: DataFrame,
    criteria: PromotionCriteria = PromotionCriteria(),
) -> DataFrame:
    """Determine the ``new_stage`` of each model version.

    Of the Staging versions that meet ``criteria``, the one with the highest AUC is promoted and the
    current Production version is archived. If no version qualifies, all stages stay the same.
    """
    versions_df = (
        registry_df.select("model_version", F.col("stage").alias("old_stage"))
        .join(metrics_df, "model_version", "left")
        .fillna(0.0, ["precision", "recall"])
    )
    old_stage = F.col("old_stage")
    is_eligible = criteria.met & (old_stage == STAGING)
    ranking_window = Window.orderBy(is_eligible.desc(), F.desc("auc"), "model_version")
    promoted_version = F.first(F.when(is_eligible, F.col("model_version"))).over(
        ranking_window
    )
    new_stage = (
        F.when(F.col("model_version") == promoted_version, PRODUCTION)
        .when(promoted_version.isNotNull() & (old_stage == PRODUCTION), ARCHIVED)
        .otherwise(old_stage)
    )
    return versions_df.select(
        "model_version",
        "auc",
        "precision",
        "recall",
        criteria.met.alias("meets_gates"),
        "old_stage",
        new_stage.alias("new_stage"),
    )


def apply_stage_transitions(
    registry_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the registry updated with the stages and metrics from :func:`decide_promotion`."""
    updates_df = decisions_df.drop("old_stage").withColumnRenamed("new_stage", "stage")
    stale_columns = [name for name in updates_df.columns if name != "model_version"]
    return registry_df.drop(*stale_columns).join(updates_df, "model_version")


def add_model_version(
    registry_df: DataFrame | None, record_df: DataFrame, stage: str
) -> DataFrame:
    """Upsert a saved bundle by version. Adding a Production model archives the previous one."""
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    entry_df = record_df.withColumns({"stage": F.lit(stage), "registered_at": now})
    if registry_df is None:
        return entry_df
    other_versions_df = registry_df.join(
        record_df.select("model_version"), "model_version", "left_anti"
    )
    if stage == PRODUCTION:
        other_versions_df = other_versions_df.replace(PRODUCTION, ARCHIVED, "stage")
    return other_versions_df.unionByName(entry_df, allowMissingColumns=True)


def register_model(workspace: Workspace, record_df: DataFrame, stage: str) -> DataFrame:
    """Upsert a saved bundle into the workspace's ``model_registry`` and return the table."""
    table_args = workspace.spark, workspace.root, "model_registry"
    registry_df = read_table(*table_args) if has_table(*table_args) else None
    return workspace.publish(
        "model_registry", add_model_version(registry_df, record_df, stage)
    )


def _load_single_model(
    registry_df: DataFrame, condition: Column, description: str
) -> ModelBundle:
    rows = registry_df.filter(condition).take(2)
    if len(rows) != 1:
        match_summary = "more than one model" if rows else "no model"
        raise ModelNotFoundError(f"The registry has {match_summary} {description}")
    return ModelBundle.from_record(registry_df.sparkSession, rows[0].asDict())
