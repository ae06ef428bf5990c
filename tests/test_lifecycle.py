"""Tests for multi-stage jobs: release, retraining, recipes, calibration and the fairness audit."""

import random
from datetime import date

import numpy as np
import pytest

from holdfast.models.calibration import CandidateCalibrations
from holdfast.plans import evaluation
from tests.support.compare import collect_by_key, collect_rows
from tests.support.inputs import model


def test_isotonic_and_platt_calibrations_satisfy_optimality_conditions(
    spark, inputs, out
):
    rng, rows = random.Random(0), []
    for i in range(400):
        score = rng.choice([0.0, 1.0, round(rng.random(), 1), rng.random()])
        split = "validation" if i % 4 else "test"
        churned = int(rng.random() < score**2 + 0.1)
        row = {"customerid": str(i), "data_split": split, "churned": churned}
        rows += [row | {"candidate": "a", "probability": score}] * 2
        rows.append(row | {"candidate": "flat", "probability": 0.3})
        rows.append(
            row | {"candidate": "one_class", "probability": score, "churned": 1}
        )
    result = evaluation.recalibrate_scores(
        spark, inputs.add(candidate_scores=rows), out.root
    )
    assert CandidateCalibrations.from_frame(
        out.read("calibrations")
    ).by_candidate.keys() == {"a", "flat"}
    for name in ("a", "flat"):
        calibrated = collect_by_key(
            result.filter(result.candidate == name), "customerid", "isotonic", "platt"
        )
        candidate_rows = {
            row["customerid"]: row for row in rows if row["candidate"] == name
        }
        columns = "probability", "churned", "data_split"
        x, y, split = (
            np.array([row[column] for row in candidate_rows.values()])
            for column in columns
        )
        (isotonic, platt), fit_mask = (
            np.array([calibrated[key] for key in candidate_rows]).T,
            split == "validation",
        )
        knots = np.unique(x[fit_mask])
        expected_isotonic = [
            max(
                min(
                    y[fit_mask & (x >= low) & (x <= high)].mean()
                    for high in knots[knots >= knot]
                )
                for low in knots[knots <= knot]
            )
            for knot in knots[::9]
        ]
        assert [isotonic[x == knot][0] for knot in knots[::9]] == pytest.approx(
            expected_isotonic
        )
        assert isotonic == pytest.approx(
            np.interp(x, knots, [isotonic[x == k][0] for k in knots])
        )
        positives = y[fit_mask].sum()
        negatives = (1 - y[fit_mask]).sum()
        residuals = (
            platt - np.where(y, (positives + 1) / (positives + 2), 1 / (negatives + 2))
        )[fit_mask]
        clipped = x[fit_mask].clip(1e-6, 1 - 1e-6)
        gradient = [residuals.sum(), residuals @ np.log(clipped / (1 - clipped))]
        assert gradient == pytest.approx([0, 0], abs=1e-5)
