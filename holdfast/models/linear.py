"""Linear models, scored and explained with plain SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.models.base import with_probability
from holdfast.operators.encoding import FeatureSlot
from holdfast.schema import PREPARED_FEATURES
from holdfast.sources.store import Workspace


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature slot."""

    intercept: float
    weights: Sequence[tuple[FeatureSlot, float]]
    kind: ClassVar[str] = "linear"

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> LinearModel:
        """Deserialize a model from a registry record."""
        weights = [(FeatureSlot(*term[:-1]), term[-1]) for term in record["terms"]]
        return cls(record["intercept"], weights)

    def to_record(self, workspace: Workspace) -> dict[str, Any]:
        """Serialize the model to its registry columns."""
        return {
            "intercept": self.intercept,
            "terms": [(*slot, w) for slot, w in self.weights],
        }

    @property
    def margin(self) -> str:
        """The SQL expression for the log-odds of a prepared row."""
        return " + ".join(
            [sql.literal(self.intercept), *map(self._effect, PREPARED_FEATURES)]
        )

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``probability`` columns."""
        return with_probability(prepared_df.withColumn("margin", F.expr(self.margin)))

    def explain(self, prepared_df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Add the ``base_value`` and ``contributions`` columns.

        A feature's contribution is its effect on the margin minus its mean effect over
        ``background_df``.
        """
        effects = list(map(self._effect, PREPARED_FEATURES))
        means = background_df.selectExpr(
            *(f"coalesce(avg({e}), 0D)" for e in effects)
        ).first()
        centred_effects = ", ".join(
            f"{e} - {sql.literal(mean)}" for e, mean in zip(effects, means)
        )
        explanation_exprs = {
            "base_value": sql.literal(self.intercept + math.fsum(means)),
            "contributions": f"array({centred_effects})",
        }
        return sql.with_columns(prepared_df, explanation_exprs)

    def _effect(self, feature: str) -> str:
        """Build the SQL expression for the sum of a feature's terms."""
        numeric_terms, category_weights = [], {}
        for slot, weight in self.weights:
            if slot.feature == feature and slot.category is None:
                numeric_terms.append(f"{sql.literal(weight)} * {slot.value}")
            elif slot.feature == feature:
                category_weights[slot.category] = (
                    category_weights.get(slot.category, 0.0) + weight
                )
        category_term = sql.map_lookup(f"string({feature})", category_weights, 0.0)
        return f"({' + '.join([category_term, *numeric_terms])})"
