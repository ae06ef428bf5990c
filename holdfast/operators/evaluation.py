"""Classification metrics for any grouping: models, folds, segments or periods.

All operators take *scored* rows, with a non-null label ``churned`` and a non-null ``probability``.
Tied scores are aggregated before the first shuffle, and no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.ordering import (
    partition_by_range,
    running_totals,
    with_range_bucket,
)
from holdfast.schema import LABEL

DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 10
CONFUSION_MATRIX = ("tp", "fp", "fn", "tn")
METRICS = (
    *CONFUSION_MATRIX,
    "accuracy",
    "precision",
    "recall",
    "f1",
    "auc",
    "brier",
    "log_loss",
)

_LOG_LOSS_EPSILON = 1e-15
_CLASS_COUNTS = {"positives": f"bigint({LABEL})", "negatives": f"bigint(1 - {LABEL})"}
# Computed from the tp, fp and positives columns. Each rate is 0 when its denominator is 0.
_RATES = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, positives), 0D)",
    "f1": "coalesce(try_divide(2 * tp, tp + fp + positives), 0D)",
}


@dataclass(frozen=True)
class PromotionCriteria:
    """Minimum metrics required to promote a model, plus targets that are only reported."""

    auc: float = 0.85
    recall: float = 0.60
    precision: float = 0.65
    target_accuracy: float = 0.80
    target_brier: float = 0.20

    @property
    def feasible(self) -> Column:
        """Whether a row meets the minimum ``recall`` and ``precision``."""
        return (F.col("recall") >= self.recall) & (F.col("precision") >= self.precision)

    @property
    def met(self) -> Column:
        """Whether a row is feasible and meets the minimum ``auc``."""
        return F.coalesce(self.feasible & (F.col("auc") >= self.auc), F.lit(False))


def score_bin(probability: str, num_bins: int = SCORE_BINS) -> str:
    """Return the SQL expression for a probability's equal-width bin; 1 falls in the last bin."""
    return f"int(least(floor({num_bins} * {probability}), {num_bins - 1}))"


def exact_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    score_col: str = "probability",
    sum_exprs: Mapping[str, str] = _CLASS_COUNTS,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly.

    Ties count as half. ``score_col`` is ``probability`` or a log-odds column. Distinct scores are
    range-partitioned into equal-sized buckets. Pairs within a bucket are counted by its task, and
    pairs across buckets from the bucket totals. The SQL expressions in ``sum_exprs``, which must
    include ``positives`` and ``negatives``, are also summed per group.
    """
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in sum_exprs]

    def merge_counts(
        partial_df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = F.zeroifnull(F.sum("negatives").over(preceding_window)).cast(
            "double"
        )
        concordant_pairs = F.expr("sum(wins + positives * beaten) AS wins")
        return (
            partial_df.withColumn("beaten", negatives_below)
            .groupBy(*group_cols)
            .agg(concordant_pairs, *sum_aggs)
        )

    score_counts_df = (
        scored_df.selectExpr(*by, score_col, *sql.alias_expressions(sum_exprs))
        .groupBy(*by, score_col)
        .agg(*sum_aggs)
        .withColumn("wins", F.expr("0.5D * positives * negatives"))
    )
    totals_df = merge_counts(
        merge_counts(
            partition_by_range(score_counts_df, [*by, score_col], "band"),
            [*by, "band"],
            score_col,
        ),
        by,
        "band",
    )
    return totals_df.selectExpr(
        *by, *sum_exprs, "try_divide(wins, double(positives) * negatives) AS auc"
    )


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float | str = DEFAULT_THRESHOLD,
    score_col: str = "probability",
    extra_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute all ``METRICS``, ``row_count`` and ``positives`` for each group in one pass.

    A row is predicted positive at or above ``threshold``, a number or a column name. ``score_col``
    is the column used to rank rows for AUC, and ``extra_sums`` holds more SQL expressions to sum.
    """
    true_class_prob = f"if({LABEL} = 1, probability, 1 - probability)"
    sum_exprs = {
        **_confusion_counts(threshold),
        "squared_error": f"pow(probability - {LABEL}, 2)",
        "surprise": f"-ln(greatest({true_class_prob}, {_LOG_LOSS_EPSILON}))",
        **(extra_sums or {}),
    }
    row_count = "(positives + negatives)"
    metric_exprs = {
        "row_count": row_count,
        "fn": "positives - tp",
        "tn": "negatives - fp",
        "accuracy": f"(tp + negatives - fp) / {row_count}",
        **_RATES,
        "brier": f"squared_error / {row_count}",
        "log_loss": f"surprise / {row_count}",
    }
    metrics_df = sql.with_columns(
        exact_auc(scored_df, by, score_col, sum_exprs), metric_exprs
    )
    return metrics_df.select(
        *by, "row_count", "positives", *METRICS, *(extra_sums or ())
    )


def threshold_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float | str
) -> DataFrame:
    """Compute only ``precision``, ``recall`` and ``f1``, which do not require sorting scores."""
    agg_exprs = {
        name: f"sum({expr})" for name, expr in _confusion_counts(threshold).items()
    }
    counts_df = scored_df.groupBy(*by).agg(
        *map(F.expr, sql.alias_expressions(agg_exprs))
    )
    return counts_df.selectExpr(*by, *sql.alias_expressions(_RATES))


def compute_roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, with the counts and rates at that ``threshold``."""
    counts_df = scored_df.groupBy(*by, F.col("probability").alias("threshold")).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _CLASS_COUNTS.items())
    )
    increments = {
        "point_no": F.lit(1),
        "tp": F.col("positives"),
        "fp": F.col("negatives"),
    }
    bucketed_df = with_range_bucket(counts_df, [*by, F.desc("threshold")], "band")
    points_df = running_totals(
        bucketed_df, by, [F.desc("threshold")], F.col("band"), increments
    )
    return points_df.withColumn("positives", F.col("tp_total")).selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        *sql.alias_expressions(_RATES),
    )


def approx_roc_curve(
    scored_df: DataFrame, by: Sequence[str], num_quantiles: int = 2_000
) -> DataFrame:
    """Approximate the ROC curve, at each whole percent of FPR, and its AUC from quantile sketches.

    Each class is reduced to ``num_quantiles`` evenly spaced quantiles in one fixed-size aggregation,
    so raw scores are never shuffled. Rates and AUC are accurate to about ``1 / num_quantiles``.
    """
    quantile_levels = f"array({', '.join(repr((i + 0.5) / num_quantiles) + 'D' for i in range(num_quantiles))})"
    sketches_df = scored_df.groupBy(*by, LABEL).agg(
        F.expr(
            f"percentile_approx(probability, {quantile_levels}, {5 * num_quantiles}) AS scores"
        )
    )
    score_counts_df = (
        sketches_df.select(*by, LABEL, F.explode("scores").alias("score"))
        .repartition(*by or [F.lit(0)])
        .groupBy(*by, "score")
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in _CLASS_COUNTS.items())
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments_df = score_counts_df.withColumns(
        {
            "tp": F.zeroifnull(F.sum("positives").over(preceding_window)),
            "fp": F.zeroifnull(F.sum("negatives").over(preceding_window)),
            "all_positives": F.sum("positives").over(group_window),
        }
    ).withColumn(
        "auc",
        F.sum(F.expr("negatives * (tp + positives / 2)")).over(group_window)
        / num_quantiles**2,
    )
    # Each curve segment emits the FPR percents in (start, end]; the first segment also emits 0.
    first_pct = f"if(fp = 0, 0, 100 * fp DIV {num_quantiles} + 1)"
    last_pct = f"100 * (fp + negatives) DIV {num_quantiles}"
    interpolated_tpr = f"(tp + positives * (fpr_percent * {num_quantiles} / 100 - fp) / negatives) / {num_quantiles}"
    return (
        segments_df.filter(
            f"negatives > 0 AND all_positives > 0 AND {first_pct} <= {last_pct}"
        )
        .withColumn(
            "fpr_percent",
            F.expr(f"explode(sequence(int({first_pct}), int({last_pct})))"),
        )
        .selectExpr(
            *by,
            "fpr_percent",
            f"if(fpr_percent = 100, 1D, {interpolated_tpr}) AS tpr",
            "auc",
        )
    )


def compute_calibration_curve(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed churn rate for each score bin."""
    return scored_df.groupBy(
        *by, F.expr(score_bin("probability", num_bins)).alias("bin_no")
    ).agg(
        F.count("*").alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg(LABEL).alias("churn_rate"),
    )


def find_best_threshold(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    criteria: PromotionCriteria = PromotionCriteria(),
) -> DataFrame:
    """Find the threshold with the best F1, preferring ``feasible`` ones; ties go to the highest."""
    feasible = criteria.feasible.alias("feasible")
    best = F.max(F.struct(feasible, "f1", "threshold", "precision", "recall"))
    best_df = (
        compute_roc_curve(scored_df, by)
        .groupBy(*by)
        .agg(best.alias("best"))
        .select(*by, "best.*")
    )
    return best_df.select(*by, "threshold", "feasible", "precision", "recall", "f1")


def rank_candidates(
    metrics_df: DataFrame,
    name_col: str,
    criteria: PromotionCriteria = PromotionCriteria(),
) -> DataFrame:
    """Rank models, one row each, and flag the top one that meets ``criteria`` as ``winner``."""
    # Round the Brier score so that floating-point summation order cannot break ties between models.
    sort_keys = [
        *map(F.desc, ("auc", "f1", "precision", "recall")),
        F.round("brier", 12),
        name_col,
    ]
    meets_targets = (F.col("accuracy") >= criteria.target_accuracy) & (
        F.col("brier") <= criteria.target_brier
    )
    rank_window = Window.orderBy(*sort_keys)
    return metrics_df.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "meets_gates": criteria.met,
            "meets_targets": criteria.met & meets_targets,
            "winner": criteria.met & (F.count_if(criteria.met).over(rank_window) == 1),
        }
    )


def estimate_campaign_value(
    scored_df: DataFrame,
    by: Sequence[str],
    lifetime_value: float,
    offer_cost: float,
    threshold_percents: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Estimate the cost and saved revenue of targeting all customers at or above each threshold."""
    records = []
    for percent in threshold_percents:
        is_flagged = f"probability >= {sql.literal(percent / 100)}"
        records.append(
            {
                "threshold_percent": str(percent),
                "contacted": f"count_if({is_flagged})",
                "churners_reached": f"count_if({is_flagged} AND {LABEL} = 1)",
            }
        )
    saved_revenue = F.col("churners_reached") * float(lifetime_value)
    cost = F.col("contacted") * float(offer_cost)
    counts_df = scored_df.groupBy(*by).agg(F.expr(sql.inline_records(records)))
    return counts_df.withColumns(
        {
            "saved_revenue": saved_revenue,
            "campaign_cost": cost,
            "net_value": saved_revenue - cost,
        }
    )


def _confusion_counts(threshold: float | str) -> dict[str, str]:
    threshold_expr = (
        threshold if isinstance(threshold, str) else sql.literal(float(threshold))
    )
    return {
        **_CLASS_COUNTS,
        "tp": f"bigint(probability >= {threshold_expr} AND {LABEL} = 1)",
        "fp": f"bigint(probability >= {threshold_expr} AND {LABEL} = 0)",
    }
