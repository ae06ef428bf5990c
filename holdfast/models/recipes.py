"""Composable preprocessing and training options for fitting a linear model on labelled data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.models.bundle import ModelBundle
from holdfast.models.linear import LinearModel
from holdfast.models.logistic import Logistic
from holdfast.models.selection import with_important_features
from holdfast.models.training_set import TrainingSet
from holdfast.operators.cleaning import treat_outliers, fit_z_score_bounds
from holdfast.operators.encoding import FeatureSlot, category_code
from holdfast.operators.features import fit_scaling_params, with_derived_features
from holdfast.operators.imbalance import adasyn_rows, smote_rows, with_synthetic_rows
from holdfast.operators.preparation import Preprocessor
from holdfast.runtime import SharedResultCache, materialize
from holdfast.schema import NUMERICS, PREPARED_NUMERICS

_OVERSAMPLERS = {"smote": smote_rows, "adasyn": adasyn_rows}


@dataclass(frozen=True)
class Recipe:
    """A training configuration. The defaults produce the baseline model.

    Features in ``ordinals`` are ordinal-encoded without scaling, as the value's index in the given
    order or -1 if it is not listed. With ``resampling``, synthetic rows replace class weights; they
    are never used to fit the scaler.
    """

    outlier_method: Literal["iqr", "zscore"] = "iqr"
    outlier_action: Literal["clip", "remove", "none"] = "clip"
    scaler: Literal["standard", "minmax", "robust"] = "standard"
    ordinals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    select_features: bool = False
    resampling: Literal["smote", "adasyn"] | None = None

    def fit(
        self, labelled_df: DataFrame, cache: SharedResultCache | None = None
    ) -> tuple[ModelBundle, TrainingSet]:
        """Fit the recipe and return the model bundle and its training set.

        Recipes fitted on the same data can share a ``cache`` so that common steps run only once.
        """
        cache = cache or SharedResultCache()
        outlier_key = (self.outlier_method, self.outlier_action)
        preprocessor = cache.get("preparation", lambda: Preprocessor.fit(labelled_df))
        base_training = cache.get(
            outlier_key, lambda: self._without_outliers(labelled_df, preprocessor)
        )
        training = (
            with_important_features(base_training)[0]
            if self.select_features
            else base_training
        )
        scales = base_training.shared(
            "scales", lambda: fit_scaling_params(base_training.rows, PREPARED_NUMERICS)
        )
        encoding = replace(
            training.encoding,
            scales={name: by_method[self.scaler] for name, by_method in scales.items()},
            coded=tuple(self.ordinals),
        )
        if self.resampling:
            synthetic_df = materialize(_OVERSAMPLERS[self.resampling](training.rows))
            oversampled_df = with_derived_features(
                with_synthetic_rows(training.rows, synthetic_df)
            )
            training = training.resampled(oversampled_df)
        ordinal_exprs = {
            name: category_code(name, order) for name, order in self.ordinals.items()
        }
        encoded_training = replace(
            training,
            rows=sql.with_columns(training.rows, ordinal_exprs),
            encoding=encoding,
        )
        model = self._on_categories(
            Logistic(balanced=not self.resampling).fit(encoded_training)
        )
        return ModelBundle(training.preparation, model, parameters=repr(self)), training

    def _without_outliers(
        self, labelled_df: DataFrame, preprocessor: Preprocessor
    ) -> TrainingSet:
        bounds = preprocessor.bounds
        imputer = replace(preprocessor, bounds={})
        if self.outlier_method == "zscore":
            bounds = fit_z_score_bounds(imputer.apply(labelled_df), NUMERICS)
        preprocessor = (
            replace(imputer, bounds=bounds)
            if self.outlier_action == "clip"
            else imputer
        )
        cleaned_df = treat_outliers(
            preprocessor.apply(labelled_df), NUMERICS, bounds, self.outlier_action
        )
        return TrainingSet.of(cleaned_df, preprocessor)

    def _on_categories(self, model: LinearModel) -> LinearModel:
        """Expand each ordinal weight into per-category terms that any scoring job can apply."""
        intercept, weights = model.intercept, []
        for slot, weight in model.weights:
            if (order := self.ordinals.get(slot.feature)) is None:
                weights.append((slot, weight))
            else:
                intercept -= weight
                weights += [
                    (FeatureSlot(slot.feature, c), n * weight)
                    for n, c in enumerate(order, 1)
                ]
        return LinearModel(intercept, weights)
