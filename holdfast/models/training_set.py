"""Training data together with the preprocessor and encoding fitted on it."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.encoding import Encoding
from holdfast.operators.imbalance import (
    balanced_weight,
    compute_class_weights,
    class_sizes,
)
from holdfast.operators.preparation import Preprocessor
from holdfast.runtime import SharedResultCache, run_concurrently, materialize
from holdfast.schema import KEY, LABEL, PREPARED_FEATURES

# Fitting runs hundreds of short jobs over these rows, so avoid very small or very large partitions.
_MIN_TASKS = 2
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 1_000_000

Form = TypeVar("Form")


class SingleClassError(ValueError):
    """Raised when the training data does not contain both churners and non-churners."""


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed labelled rows, materialized for reuse across model fits.

    Models fitted on this set use only the columns in ``features``.
    """

    rows: DataFrame
    preparation: Preprocessor
    encoding: Encoding
    class_sizes: Mapping[int, int]
    features: Sequence[str] = PREPARED_FEATURES
    _forms: SharedResultCache = field(
        default_factory=SharedResultCache, init=False, repr=False
    )

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> TrainingSet:
        """Fit the preprocessor and encoding on ``labelled_df`` only, and preprocess its rows."""
        preprocessor, class_counts = run_concurrently(
            labelled_df.sparkSession,
            lambda: Preprocessor.fit(labelled_df),
            lambda: class_sizes(labelled_df),
        )
        return cls.of(preprocessor.apply(labelled_df), preprocessor, class_counts)

    @classmethod
    def of(
        cls,
        prepared_df: DataFrame,
        preprocessor: Preprocessor,
        class_counts: Mapping[int, int] | None = None,
    ) -> TrainingSet:
        """Fit the encoding on already preprocessed rows, computing ``class_counts`` if omitted."""
        if len(class_counts := class_counts or class_sizes(prepared_df)) < 2:
            raise SingleClassError("Training needs both churners and non-churners")
        rows = _repartition_by_key(prepared_df, sum(class_counts.values()))
        return cls(rows, preprocessor, Encoding.fit(rows), class_counts)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    def resampled(self, prepared_df: DataFrame) -> TrainingSet:
        """Return a copy with new rows (e.g. oversampled) and the same preprocessor and encoding."""
        class_counts = class_sizes(prepared_df)
        return replace(
            self,
            rows=_repartition_by_key(prepared_df, sum(class_counts.values())),
            class_sizes=class_counts,
        )

    def shared(self, key: Hashable, build: Callable[[], Form]) -> Form:
        """Return derived data, such as binned rows, built once and cached for all trials and fits."""
        return self._forms.get(key, build)

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the class weights as ``[non-churner, churner]``."""
        weights = compute_class_weights(self.class_sizes)
        return np.array([weights[0], weights[1]]) if balanced else np.ones(2)

    def weight(self, balanced: bool) -> Column:
        """Return the ``weight`` column, which sums to the row count whether balanced or not."""
        return (balanced_weight(self.class_sizes) if balanced else F.lit(1.0)).alias(
            "weight"
        )


def _repartition_by_key(prepared_df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition and sort by key so that sums and sketches do not depend on input order."""
    parallelism = prepared_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        _MIN_TASKS,
        min(parallelism, num_rows // _MIN_ROWS_PER_TASK),
        num_rows // _MAX_ROWS_PER_TASK,
    )
    selected_df = prepared_df.select(KEY, LABEL, *PREPARED_FEATURES)
    return materialize(
        selected_df.repartition(num_partitions, KEY).sortWithinPartitions(KEY)
    )
