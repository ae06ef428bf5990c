"""Fitted preprocessing shared by all models: imputation, outlier clipping and derived features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import sql
from holdfast.functions.features import IMPUTED_TOTAL_CHARGES, clip
from holdfast.operators.cleaning import bounds_from_quartiles, fill_total_charges
from holdfast.operators.features import with_derived_features
from holdfast.operators.quality import require_columns
from holdfast.operators.statistics import column_modes, column_quartiles
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.schema import CATEGORICALS, FEATURE_FIELDS, FEATURES, NUMERICS

PREPARATION_SCHEMA = (
    "feature string, fill_number double, fill_text string, low double, high double"
)


@dataclass(frozen=True)
class Preprocessor:
    """Imputation values for all features and clipping bounds for the numeric ones."""

    fills: Mapping[str, float | str]
    bounds: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Preprocessor:
        """Compute exact medians, modes and IQR outlier bounds from the training data."""
        quartiles, modes = run_concurrently(
            train_df.sparkSession,
            lambda: column_quartiles(
                fill_total_charges(train_df), NUMERICS, nulls_as_median=True
            ),
            lambda: column_modes(train_df, CATEGORICALS),
        )
        return cls(
            fills={**{name: row.median for name, row in quartiles.items()}, **modes},
            bounds={
                name: bounds_from_quartiles(row.q1, row.q3)
                for name, row in quartiles.items()
            },
        )

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> Preprocessor:
        """Deserialize a preprocessor from rows matching ``PREPARATION_SCHEMA``."""
        fills, bounds = {}, {}
        for feature, fill_number, fill_text, low, high in rows:
            if (
                fill_value := fill_number if feature in NUMERICS else fill_text
            ) is not None:
                fills[feature] = fill_value
            if (low, high) != (None, None):
                bounds[feature] = (low, high)
        return cls(fills, bounds)

    def to_rows(self) -> list[tuple]:
        """Serialize to one row per feature, matching ``PREPARATION_SCHEMA``."""
        return [
            (
                (name, self.fills.get(name), None, *self.bounds.get(name, (None, None)))
                if name in NUMERICS
                else (name, None, self.fills.get(name), None, None)
            )
            for name in FEATURES
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the output of :meth:`to_rows` as a DataFrame for storage."""
        return create_small_df(spark, self.to_rows(), PREPARATION_SCHEMA)

    def apply(self, customers: DataFrame) -> DataFrame:
        """Impute and clip the features and add the derived ones, using only projections."""
        require_columns(customers.columns, FEATURES, allow_extra=True)
        feature_exprs = {}
        for field in FEATURE_FIELDS:
            source_expr = (
                IMPUTED_TOTAL_CHARGES if field.name == "totalcharges" else field.name
            )
            fill_value = sql.literal(self.fills.get(field.name))
            if field.name in NUMERICS:
                bounds = self.bounds.get(field.name, (None, None))
                feature_exprs[field.name] = clip(
                    f"coalesce({source_expr}, {fill_value})", *bounds
                )
            else:
                feature_exprs[field.name] = (
                    f"coalesce({source_expr}, cast({fill_value} AS {field.dtype}))"
                )
        return with_derived_features(sql.with_columns(customers, feature_exprs))
