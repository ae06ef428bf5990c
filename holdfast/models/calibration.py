"""Isotonic and Platt calibration of scores, fitted for all candidate models at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.ordering import with_range_bucket
from holdfast.runtime import create_small_df
from holdfast.schema import LABEL

_CLIPPED_PROBABILITY = "least(greatest(probability, 0.000001D), 0.999999D)"
_LOG_ODDS = f"ln({_CLIPPED_PROBABILITY} / (1 - {_CLIPPED_PROBABILITY}))"
_POOL_COLUMNS = (
    "candidate string, low double, high double, churners bigint, customers bigint"
)
_CALIBRATION_COLUMNS = "candidate string, knots array<double>, levels array<double>, slope double, shift double"
_MAX_PASSES = 100
_FINAL_GAIN = 1e-18
_ROUNDING = 1e-12


class Calibration(NamedTuple):
    """A piecewise-linear isotonic curve (``knots``, ``levels``) and Platt log-odds coefficients."""

    knots: Sequence[float]
    levels: Sequence[float]
    slope: float
    shift: float


@dataclass(frozen=True)
class CandidateCalibrations:
    """Fitted calibrations, keyed by candidate model name."""

    by_candidate: Mapping[str, Calibration]

    @classmethod
    def fit(cls, scored: DataFrame) -> CandidateCalibrations:
        """Fit a calibration for each candidate whose labelled ``scored`` rows have both classes."""
        score_counts = scored.groupBy("candidate", "probability").agg(
            F.sum(LABEL).alias("churners"), F.count("*").alias("customers")
        )
        score_counts = with_range_bucket(
            score_counts, ["candidate", "probability"], "band"
        )
        curves = _fit_isotonic(score_counts)
        return cls(
            {
                name: Calibration(*curves[name], *coefs)
                for name, coefs in _fit_platt(score_counts).items()
            }
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> CandidateCalibrations:
        """Restore calibrations from the output of :meth:`to_frame`."""
        return cls({name: Calibration(*params) for name, *params in df.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the calibrations to a DataFrame with one row per candidate."""
        rows = [(name, *calibration) for name, calibration in self.by_candidate.items()]
        return create_small_df(spark, rows, _CALIBRATION_COLUMNS)

    def apply(self, scored: DataFrame) -> DataFrame:
        """Filter to the calibrated candidates and add ``isotonic`` and ``platt`` probabilities."""
        calibrations = self.by_candidate

        def interpolate(candidates: pa.Array, probabilities: pa.Array) -> pa.Array:
            values = probabilities.to_numpy(zero_copy_only=False).copy()
            for name in calibrations.keys() & candidates.unique().to_pylist():
                mask = (
                    pc.equal(candidates, name)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                values[mask] = np.interp(
                    values[mask], calibrations[name].knots, calibrations[name].levels
                )
            return pa.array(values)

        margin = _platt_log_odds(
            {
                name: (params.slope, params.shift)
                for name, params in calibrations.items()
            }
        )
        return scored.filter(F.col("candidate").isin(list(calibrations))).withColumns(
            {
                "isotonic": F.arrow_udf(interpolate, "double")(
                    "candidate", "probability"
                ),
                "platt": F.expr(f"1 / (1 + exp(-{margin}))"),
            }
        )


def _fit_isotonic(
    score_counts: DataFrame,
) -> dict[str, tuple[list[float], list[float]]]:
    """Run pool adjacent violators (PAV) within each sorted partition, then across partitions.

    The result does not depend on pooling order. Each partition reduces to pools with strictly
    increasing churn rates, a few dozen for thousands of rows, and only those are collected.
    """

    def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pools := _pool_adjacent_violators(
            row for batch in batches for row in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(pools)

    bounds = ("probability AS low", "probability AS high")
    points = score_counts.selectExpr("candidate", *bounds, "churners", "customers")
    pools = sorted(points.mapInArrow(pool_partition, _POOL_COLUMNS).collect())
    curves: dict[str, tuple[list[float], list[float]]] = {}
    for pool in _pool_adjacent_violators(row.asDict() for row in pools):
        knots, levels = curves.setdefault(pool["candidate"], ([], []))
        knots += [pool["low"], pool["high"]]
        levels += [pool["churners"] / pool["customers"]] * 2
    return curves


def _pool_adjacent_violators(sorted_pools: Iterable[dict]) -> list[dict]:
    pools: list[dict] = []
    for pool in sorted_pools:
        while pools and (last := pools[-1])["candidate"] == pool["candidate"]:
            if (
                last["churners"] * pool["customers"]
                < pool["churners"] * last["customers"]
            ):
                break
            pool |= {
                name: last[name] + pool[name] for name in ("churners", "customers")
            }
            pool["low"] = pools.pop()["low"]
        pools.append(pool)
    return pools


def _platt_log_odds(coefs_by_candidate: Mapping[str, Sequence[float]]) -> str:
    slope, shift = (
        _lookup_by_candidate({n: coefs[i] for n, coefs in coefs_by_candidate.items()})
        for i in (0, 1)
    )
    return f"({slope} * {_LOG_ODDS} + {shift})"


def _lookup_by_candidate(values: Mapping[str, float]) -> str:
    return sql.map_lookup(
        "candidate", {name: float(value) for name, value in values.items()}, 0.0
    )


def _fit_platt(score_counts: DataFrame) -> dict[str, list[float]]:
    """Fit all candidates to Platt's smoothed targets using Newton's method with step halving."""
    count_exprs = (
        "sum(churners)",
        "sum(customers - churners)",
        f"count(DISTINCT {_LOG_ODDS})",
    )
    totals = score_counts.groupBy("candidate").agg(*map(F.expr, count_exprs))
    candidate_counts = {
        name: counts for name, *counts in totals.collect() if all(counts)
    }
    positive_target = _lookup_by_candidate(
        {name: (p + 1) / (p + 2) for name, (p, _, _) in candidate_counts.items()}
    )
    negative_target = _lookup_by_candidate(
        {name: 1 / (n + 2) for name, (_, n, _) in candidate_counts.items()}
    )
    target = (
        f"churners * {positive_target} + (customers - churners) * {negative_target}"
    )
    points = sql.with_columns(score_counts, {"z": _LOG_ODDS, "target": target})
    grad = "(customers / (1 + exp(-m)) - target)"
    hess = "customers / (2 + 2 * cosh(m))"
    loss = "customers * (greatest(m, 0) + log1p(exp(-abs(m)))) - target * m"
    terms = loss, f"{grad} * z", grad, f"{hess} * z * z", f"{hess} * z", hess

    coefs, steps = ({name: np.zeros(2) for name in candidate_counts} for _ in range(2))
    best_loss = dict.fromkeys(candidate_counts, np.inf)
    for _ in range(_MAX_PASSES):
        if not steps:
            break
        trial_margins = points.withColumn(
            "m", F.expr(_platt_log_odds({n: coefs[n] + steps[n] for n in steps}))
        )
        sums = trial_margins.groupBy("candidate").agg(
            *(F.expr(f"sum({term})") for term in terms)
        )
        for name, trial_loss, grad_slope, grad_shift, h11, h12, h22 in sums.collect():
            if name in steps and trial_loss > best_loss[name] * (1 + _ROUNDING):
                steps[name] /= 2
            elif name in steps:
                # With only one distinct score, keep the slope fixed at 0.
                free_mask = np.array([candidate_counts[name][2] > 1, True])
                gradient = np.array([grad_slope, grad_shift])
                hessian = np.array([[h11, h12], [h12, h22]])
                coefs[name], best_loss[name] = coefs[name] + steps[name], trial_loss
                steps[name] = (
                    -np.linalg.pinv(hessian * np.outer(free_mask, free_mask)) @ gradient
                )
                if -steps[name] @ gradient < _FINAL_GAIN * trial_loss:
                    del steps[name]
    return {name: values.tolist() for name, values in coefs.items()}
