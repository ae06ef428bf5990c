"""Tests for monitoring job reruns and the error bounds of the approximate reports."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from holdfast.plans import evaluation, model_health, service_health
from tests.support import brute_force
from tests.support.compare import collect_by_key
from tests.support.inputs import NOON, InputTables, log_line, outcome, prediction


def assert_near_quantile(estimate, values, quantile, rank_error):
    sorted_values, count = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * count)
    high = math.ceil((quantile + rank_error) * count) + 1
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


def test_late_arriving_logs_update_affected_hours(spark, inputs, out):
    on_time_lines = [
        log_line(1, "2025-03-03T10:05:00Z"),
        log_line(2, "2025-03-03T11:05:00Z"),
    ]
    service_health.monitor_service(
        spark, inputs.add(service_logs=on_time_lines), out.root
    )
    late_lines = [
        log_line(3, "2025-03-03T10:30:00Z", status_code=500),
        log_line(4, "never"),
    ]
    late_lines.append({**late_lines[0], "line_id": 5, "log_line": "plain text"})
    data_dir = inputs.add(
        service_logs=[{**row, "shipped_at": NOON + timedelta(1)} for row in late_lines]
    )
    report_df = service_health.monitor_service(
        spark, data_dir, out.root, shipped_after=NOON
    )
    hour_10 = datetime(2025, 3, 3, 10)
    hour_11 = datetime(2025, 3, 3, 11)
    assert collect_by_key(report_df, "hour_start", "requests") == {
        hour_10: 2,
        hour_11: 1,
    }
    alerts = collect_by_key(out.read("alerts"), "hour_start", "signal", "level")
    assert alerts == {hour_10: ("error_level", "critical")}
    counts = collect_by_key(out.read("line_counts"), "line_kind", "count")
    assert counts == {"request": 3, "other": 1, "malformed": 1}


def test_incremental_run_parses_only_new_lines_and_is_idempotent(
    spark, inputs, out, tmp_path
):
    on_time_dir = inputs.add(service_logs=[log_line(1, "2025-03-03T10:05:00Z")])
    service_health.monitor_service(spark, on_time_dir, out.root)
    late_line = {
        **log_line(2, "2025-03-03T10:30:00Z"),
        "shipped_at": NOON + timedelta(1),
    }
    late_only_dir = InputTables(tmp_path / "rotated").add(
        service_logs=[late_line, late_line]
    )
    for _ in range(2):
        report_df = service_health.monitor_service(
            spark, late_only_dir, out.root, shipped_after=NOON
        )
        assert collect_by_key(report_df, "hour_start", "requests") == {
            datetime(2025, 3, 3, 10): 2
        }
        assert collect_by_key(out.read("line_counts"), "line_kind", "count") == {
            "request": 2
        }


def test_malformed_lines_are_stored_unchanged(spark, inputs, out):
    lines = [
        log_line(1, "2025-03-03T10:05:00Z"),
        {**log_line(2, ""), "log_line": ' {"cut\t'},
    ]
    service_health.parse_service_logs(spark, inputs.add(service_logs=lines), out.root)
    stored = collect_by_key(out.read("log_lines"), "line_id", "line_kind", "log_line")
    assert stored == {1: ("request", None), 2: ("malformed", ' {"cut\t')}


def test_corrected_outcomes_overwrite_monthly_metrics(spark, inputs, out):
    predictions = [prediction(1, "a", 0.9), prediction(2, "b", 0.1)]
    predictions.append(prediction(3, "a", 0.5, NOON + timedelta(31)))
    inputs.add(prediction_log=predictions)
    for day, labels, auc in [(1, ("Yes", "No"), 1.0), (2, ("No", "Yes"), 0.0)]:
        outcomes = [
            outcome(2 * day + n, "ab"[n], churn, day=day)
            for n, churn in enumerate(labels)
        ]
        model_health.monitor_model(spark, inputs.add(churn_outcomes=outcomes), out.root)
        monthly_df = (
            out.read("monthly_report").orderBy("month_start").select("labelled", "auc")
        )
        assert monthly_df.collect() == [(2, auc), (0, None)]
    assert [row.month_start.month for row in out.read("warnings").collect()] == [4]


def test_approx_roc_is_within_tolerance_of_exact_curve(spark, inputs):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.05).astype(int)
    smooth_scores = brute_force.sigmoid(rng.normal(size=len(labels)) + 1.5 * labels)
    scores_by_model = {
        "smooth": smooth_scores,
        "tied": smooth_scores.round(1),
        "flat": smooth_scores * 0,
        "exact": labels * 1.0,
    }
    cases = {name: (labels, scores) for name, scores in scores_by_model.items()}
    cases |= {"tiny": ([0, 1, 0], [0.9, 0.5, 0.1]), "inverted": ([0, 1], [1.0, 0.0])}
    rows = [
        {"customerid": str(n), "candidate": name, "data_split": "test"}
        | {"churned": int(label), "probability": score}
        for name, case in {**cases, "one class": ([0], [0.5])}.items()
        for n, (label, score) in enumerate(zip(*case))
    ]
    result = evaluation.roc_curve_approx(
        spark, inputs.add(candidate_scores=rows)
    ).toPandas()
    assert set(result.candidate) == cases.keys()
    for name, curve in result.sort_values("fpr_percent").groupby("candidate"):
        y_true, scores = map(np.array, cases[name])
        score_ranks = np.unique(-scores, return_inverse=True)[1]
        fpr, tpr = (
            np.r_[0, np.bincount(score_ranks, y).cumsum() / y.sum()]
            for y in (1 - y_true, y_true)
        )
        assert list(curve.fpr_percent) == list(range(101))
        fpr_grid = curve.fpr_percent / 100
        low, high = (
            np.interp(fpr_grid + shift, fpr, tpr, 0, 1) + shift
            for shift in (-0.002, 0.002)
        )
        assert curve.tpr.between(low, high).all() and curve.tpr.is_monotonic_increasing
        assert curve.tpr.iloc[-1] == 1 and curve.tpr.iloc[0] >= 0
        assert curve.auc.to_numpy() == pytest.approx(
            brute_force.auc(y_true, scores), abs=0.001
        )


def test_approx_profile_is_within_error_bounds(spark, inputs):
    scores = np.random.default_rng(0).random(30_000).tolist()
    rows = [
        prediction(n, f"c{n % 9_000}" if n % 3 else None, p)
        for n, p in enumerate(scores)
    ]
    data_dir = inputs.add(prediction_log=rows + rows[:5_000])
    profile = collect_by_key(
        model_health.profile_predictions_approx(spark, data_dir), "column_name"
    )
    counts = {
        name: (row["value_count"], row["null_count"]) for name, row in profile.items()
    }
    assert (counts["customerid"], counts["tenure"]) == ((20_000, 10_000), (0, 30_000))
    for name, distinct_count in {
        "customerid": 6_000,
        "churn_probability": 30_000,
        "tenure": 0,
    }.items():
        assert profile[name]["distinct_count"] == pytest.approx(
            distinct_count, rel=0.03
        )
    for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
        assert_near_quantile(
            profile["churn_probability"][name], scores, quantile, 0.005
        )
        assert profile["customerid"][name] is profile["tenure"][name] is None


def test_approx_latency_percentiles_are_within_error_bounds(spark, inputs):
    latencies = np.random.default_rng(0).lognormal(3, 0.7, 20_000).tolist()
    latencies_by_path = {
        "/predict": latencies,
        "/health": [1, 20],
        "/metrics": [1],
        "/predict/batch": [None],
    }
    events = [
        (path, latency)
        for path, values in latencies_by_path.items()
        for latency in values
    ]
    lines = [
        log_line(line_id, "2025-03-03T10:05:00Z", path=path, latency_ms=latency)
        for line_id, (path, latency) in enumerate(events)
    ]
    result = service_health.latency_targets_approx(
        spark, inputs.add(service_logs=lines)
    )
    stats_by_path = collect_by_key(result, "request_path")
    summary = {
        path: (row["requests"], row["targets_met"])
        for path, row in stats_by_path.items()
    }
    assert summary == {"/predict": (20_000, True), "/health": (2, False)}
    for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
        assert_near_quantile(
            stats_by_path["/predict"][name], latencies, quantile, 0.001
        )
