"""Jobs that evaluate candidate models using their holdout scores in ``candidate_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.features import segment_name
from holdfast.models.calibration import CandidateCalibrations
from holdfast.operators import evaluation
from holdfast.operators.profiling import explode_segments
from holdfast.runtime import materialize, try_broadcast
from holdfast.schema import KEY, LABEL
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_candidate_scores, read_table

OFFER_COST = 50.0
SEGMENT_DIMENSIONS = ("contract", "internetservice", "paymentmethod")

_BY_SPLIT = ["candidate", "data_split"]


def evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each candidate's confusion matrix, rates, AUC, Brier score and log loss per split.

    Writes the report to ``evaluation_report``.
    """
    metrics = evaluation.evaluate(read_candidate_scores(spark, data_dir), _BY_SPLIT)
    report = metrics.select(*_BY_SPLIT, *evaluation.METRICS)
    return Workspace(spark, out_dir).publish("evaluation_report", report)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC curve and precision at every distinct score."""
    points = evaluation.compute_roc_curve(
        read_candidate_scores(spark, data_dir), _BY_SPLIT
    )
    return points.drop("recall", "f1")


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's ROC curve and AUC with 101 points, regardless of data size."""
    return evaluation.approx_roc_curve(
        read_candidate_scores(spark, data_dir), _BY_SPLIT
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's probabilities with the observed churn rates, in ten bins."""
    return evaluation.compute_calibration_curve(
        read_candidate_scores(spark, data_dir), _BY_SPLIT
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each candidate's threshold on the validation set and evaluate it on the test set."""
    best_df = evaluation.find_best_threshold(
        _read_split(spark, data_dir, "validation"), ["candidate"]
    )
    best_df = try_broadcast(best_df) or best_df
    test_df = _read_split(spark, data_dir, "test").join(best_df, "candidate")
    renames = {name: f"test_{name}" for name in ("precision", "recall", "f1")}
    test_metrics = evaluation.threshold_metrics(test_df, ["candidate"], "threshold")
    joined_df = best_df.join(
        test_metrics.withColumnsRenamed(renames), "candidate", "left"
    )
    return joined_df.fillna(0.0, list(renames.values()))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates on the validation set, apply the promotion gates and select the winner."""
    metrics = evaluation.evaluate(
        _read_split(spark, data_dir, "validation"), ["candidate"]
    )
    metric_cols = ["auc", "accuracy", "precision", "recall", "f1", "brier"]
    ranked = evaluation.rank_candidates(metrics, "candidate")
    return ranked.select(
        "candidate", "place", *metric_cols, "meets_gates", "meets_targets", "winner"
    )


def campaign_value(
    spark: SparkSession, data_dir: str, offer_cost: float = OFFER_COST
) -> DataFrame:
    """Estimate the cost and savings of a retention campaign, per candidate and threshold.

    Each contacted churner is valued at the mean total charges of all customers.
    """
    customers = read_table(spark, data_dir, "subscribers")
    lifetime_value = customers.agg(F.avg("totalcharges")).first()[0] or 0.0
    test_df = _read_split(spark, data_dir, "test")
    return evaluation.estimate_campaign_value(
        test_df, ["candidate"], lifetime_value, offer_cost
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's test set metrics per customer segment."""
    customers = read_table(spark, data_dir, "subscribers").select(
        KEY, *SEGMENT_DIMENSIONS
    )
    test_df = _read_split(spark, data_dir, "test").join(customers, KEY, "left")
    dimensions = {name: segment_name(name) for name in SEGMENT_DIMENSIONS}
    segmented = explode_segments(
        test_df, dimensions, ["candidate", LABEL, "probability"]
    )
    group_cols = ["candidate", "dimension", "segment"]
    count_exprs = ["row_count AS customers", "positives AS churners"]
    metrics = evaluation.evaluate(segmented, group_cols)
    return metrics.selectExpr(
        *group_cols, *count_exprs, "auc", "precision", "recall", "brier"
    )


def recalibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit isotonic and Platt calibrations on the validation set and apply them to all scores.

    Writes ``calibrations``, and the test Brier scores before and after each to ``brier_scores``.
    """
    fitted = CandidateCalibrations.fit(_read_split(spark, data_dir, "validation"))
    scores = read_table(spark, data_dir, "candidate_scores").filter(
        F.isnotnull("probability")
    )
    calibrated = materialize(fitted.apply(scores.distinct()))
    score_cols = "probability", "isotonic", "platt"
    brier_exprs = (
        F.expr(f"avg(pow({name} - {LABEL}, 2)) AS {name}") for name in score_cols
    )
    brier = (
        calibrated.filter("data_split = 'test'").groupBy("candidate").agg(*brier_exprs)
    )
    Workspace(spark, out_dir).publish_all(
        calibrations=fitted.to_frame(spark), brier_scores=brier
    )
    return calibrated.select("candidate", KEY, "data_split", "isotonic", "platt")


def _read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return read_candidate_scores(spark, data_dir).filter(F.col("data_split") == split)
