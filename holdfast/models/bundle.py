"""A preprocessor, model and decision threshold that are saved, loaded and applied as one unit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.base import Learner, Model
from holdfast.models.forest import ForestModel
from holdfast.models.linear import LinearModel
from holdfast.models.training_set import TrainingSet
from holdfast.models.trees import TreeModel
from holdfast.operators.encoding import SLOT_SCHEMA
from holdfast.operators.evaluation import DEFAULT_THRESHOLD
from holdfast.operators.preparation import PREPARATION_SCHEMA, Preprocessor
from holdfast.runtime import create_small_df
from holdfast.sources.store import Workspace

PREDICTION_COLUMNS = (
    "churn_probability",
    "churn_prediction",
    "threshold",
    "model_version",
)
BUNDLE_TABLE = "bundle"

_NODE_COLUMNS = """tree_no int, node_no int, feature string, cut double, categories array<string>,
    left_no int, right_no int, leaf_value double, cover bigint"""
_RECORD_TYPES = {
    "model_version": "string",
    "algorithm_kind": "string",
    "threshold": "double",
    "intercept": "double",
    "inputs": f"array<struct<{PREPARATION_SCHEMA}>>",
    "terms": f"array<struct<{SLOT_SCHEMA}, weight double>>",
    "nodes": f"array<struct<{_NODE_COLUMNS}>>",
    "artifact_path": "string",
    "parameters": "string",
}


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed for scoring. Scores never depend on statistics of the data being scored."""

    preparation: Preprocessor
    model: Model
    threshold: float = DEFAULT_THRESHOLD
    version: str = "unregistered"
    parameters: str | None = None

    @classmethod
    def fit(
        cls,
        learner: Learner,
        training: TrainingSet,
        validation: DataFrame | None = None,
    ) -> ModelBundle:
        """Fit a learner, optionally using unprocessed ``validation`` rows for early stopping."""
        prepared = (
            None if validation is None else training.preparation.apply(validation)
        )
        return cls(
            training.preparation,
            learner.fit(training, prepared),
            parameters=repr(learner),
        )

    @classmethod
    def from_record(cls, spark: SparkSession, record: Mapping[str, Any]) -> ModelBundle:
        """Restore a bundle from a model registry row."""
        kind = record["algorithm_kind"]
        if kind == LinearModel.kind:
            model = LinearModel.from_record(record)
        elif kind == TreeModel.kind:
            model = TreeModel.from_record(record)
        elif kind == ForestModel.kind:
            model = ForestModel.from_record(spark, record)
        else:
            raise ValueError(
                f"Model {record['model_version']} is of the unknown kind {kind!r}"
            )
        settings = (
            record["threshold"],
            record["model_version"],
            record.get("parameters"),
        )
        return cls(Preprocessor.from_rows(record["inputs"]), model, *settings)

    @classmethod
    def load(cls, workspace: Workspace) -> ModelBundle:
        """Load the most recently saved bundle from a workspace."""
        return cls.from_record(
            workspace.spark, workspace.read(BUNDLE_TABLE).first().asDict()
        )

    def save(self, workspace: Workspace) -> DataFrame:
        """Save the bundle as a single row in the registry schema and return that row."""
        record = {
            "model_version": self.version,
            "algorithm_kind": self.model.kind,
            "threshold": self.threshold,
            "intercept": 0.0,
            "inputs": self.preparation.to_rows(),
            "terms": [],
            "nodes": [],
            "parameters": self.parameters,
            **self.model.to_record(workspace),
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_TYPES.items())
        row = [record.get(name) for name in _RECORD_TYPES]
        return workspace.publish(
            BUNDLE_TABLE, create_small_df(workspace.spark, [row], schema)
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Preprocess the customers' features and add ``margin`` and ``probability``."""
        return self.model.score(self.preparation.apply(customers))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Run :meth:`score` and add the public ``PREDICTION_COLUMNS``."""
        return self.score(customers).withColumns(
            {
                "churn_probability": F.col("probability"),
                "churn_prediction": F.col("probability") >= self.threshold,
                "threshold": F.lit(self.threshold),
                "model_version": F.lit(self.version),
            }
        )

    def explain(
        self, scored: DataFrame, background: DataFrame | None = None
    ) -> DataFrame:
        """Add ``base_value`` and ``contributions`` to rows scored by this bundle.

        Linear models use ``background`` as the reference dataset. It must also be scored, and
        defaults to ``scored``.
        """
        return self.model.explain(scored, scored if background is None else background)
