"""Common interfaces for models and learners."""

from __future__ import annotations

from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.training_set import TrainingSet
from holdfast.sources.store import Workspace


class Model(Protocol):
    """A fitted model that scores preprocessed features."""

    kind: ClassVar[str]

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add the raw ``margin`` and the churn ``probability``, which increases with the margin."""

    def explain(self, prepared: DataFrame, background: DataFrame) -> DataFrame:
        """Add ``base_value`` and per-feature ``contributions`` that together sum to the margin."""

    def to_record(self, workspace: Workspace) -> dict[str, Any]:
        """Return the model's registry columns, writing any other artifacts to ``workspace``."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters, implemented as a frozen dataclass."""

    def fit(self, training: TrainingSet, validation: DataFrame | None = None) -> Model:
        """Fit a model. Preprocessed ``validation`` rows may only be used for early stopping."""

    def shortened(self, steps: int) -> Learner:
        """Return a copy of this learner limited to ``steps`` iterations or trees."""


def with_probability(scored: DataFrame) -> DataFrame:
    """Add ``probability`` as the sigmoid of the log-odds ``margin``."""
    return scored.withColumn("probability", F.expr("1 / (1 + exp(-margin))"))
