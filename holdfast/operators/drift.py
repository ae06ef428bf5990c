"""Feature and score drift detection using the population stability index (PSI)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.evaluation import SCORE_BINS, score_bin
from holdfast.operators.ordering import log_bucket, order_statistics
from holdfast.operators.statistics import stack_columns, count_values

DRIFT_THRESHOLD = 0.2
# Lower bound on bin proportions, so the PSI term stays finite when a bin is empty on one side.
MIN_BIN_PROPORTION = 0.0001
NUMERIC_BINS = 10


def psi_term(proportion: str, baseline_proportion: str) -> str:
    """Return the SQL expression for one bin's PSI term; a null proportion means an empty bin."""
    a, b = (
        f"greatest({value}, {sql.literal(MIN_BIN_PROPORTION)})"
        for value in (proportion, baseline_proportion)
    )
    return f"(({a} - {b}) * ln({a} / {b}))"


def compute_categorical_drift(
    current_df: DataFrame,
    baseline_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute each group's PSI against the baseline, with one bin per value, including null.

    Returns ``psi``, ``new_values``, ``null_rate``, ``baseline_null_rate`` and ``drifted`` per group
    and feature. To avoid cross joining groups with baseline values, the empty-bin terms of all
    baseline values are summed once, and each group subtracts the terms of the values it contains.
    """
    # Decimal subtraction is exact, so identical distributions get a PSI of exactly 0.
    empty_bin_term = f"cast({psi_term('0D', 'baseline_share')} AS decimal(24, 20))"
    expected_df = (
        count_values(baseline_df, columns)
        .withColumn(
            "baseline_share", F.col("count") / baseline_df.agg(F.count("*")).scalar()
        )
        .withColumn("if_lacking", F.expr(empty_bin_term))
        .selectExpr("struct(feature, value) AS bin", "baseline_share", "if_lacking")
    )
    baseline_stats_df = expected_df.groupBy("bin.feature").agg(
        F.sum("if_lacking").alias("if_all_lacking"),
        F.expr("max(if(bin.value IS NULL, baseline_share, 0)) AS baseline_null_rate"),
    )
    group_sizes_df = current_df.groupBy(*by).agg(F.count("*").alias("size"))
    observed_df = (
        count_values(current_df, columns, by)
        .join(group_sizes_df, list(by))
        .selectExpr(*by, "struct(feature, value) AS bin", "count / size AS share")
    )
    comparison_df = (
        observed_df.join(expected_df, "bin", "left")
        .groupBy(*by, "bin.feature")
        .agg(
            F.expr(f"sum({psi_term('share', 'baseline_share')}) AS present"),
            F.sum("if_lacking").alias("not_lacking"),
            F.expr(
                "count_if(bin.value IS NOT NULL AND baseline_share IS NULL) AS new_values"
            ),
            F.expr("max(if(bin.value IS NULL, share, 0)) AS null_rate"),
        )
    )
    psi = F.expr(
        "present + double(coalesce(if_all_lacking, 0) - coalesce(not_lacking, 0))"
    )
    return comparison_df.join(baseline_stats_df, "feature", "left").select(
        *by,
        "feature",
        psi.alias("psi"),
        "new_values",
        "null_rate",
        "baseline_null_rate",
        (psi > DRIFT_THRESHOLD).alias("drifted"),
    )


def compute_feature_drift(
    current_df: DataFrame,
    baseline_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Bin numeric columns at exact baseline deciles, then run :func:`compute_categorical_drift`."""
    stacked_df = stack_columns(baseline_df, numeric_cols, "double")
    positions = [
        f"({k} * value_count - 1) DIV {NUMERIC_BINS}" for k in range(1, NUMERIC_BINS)
    ]
    bucket = log_bucket(stacked_df, "value")
    order_stats_df = order_statistics(
        stacked_df, ["feature"], "value", bucket, positions
    )
    deciles = ", ".join(f"picked[{position}]" for position in positions)
    bin_edges = dict(
        order_stats_df.selectExpr("feature", f"array({deciles})").collect()
    )
    bin_exprs = {
        name: " + ".join(
            f"int({name} > {sql.literal(edge)})"
            for edge in bin_edges.get(name, [math.inf])
        )
        for name in numeric_cols
    }
    binned_dfs = (sql.with_columns(df, bin_exprs) for df in (current_df, baseline_df))
    return compute_categorical_drift(
        *binned_dfs, [*numeric_cols, *categorical_cols], by
    )


def score_distribution(probability: str) -> Column:
    """Aggregate scores into an array holding the proportion in each equal-width bin."""
    proportions = (
        f"try_divide(count_if({score_bin(probability)} = {bin_no}), count(*))"
        for bin_no in range(SCORE_BINS)
    )
    return F.expr(f"array({', '.join(proportions)})")


def summarize_scores(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate batch or streaming predictions per group, with bin proportions in ``shares``."""
    return (
        predictions_df.filter(F.isnotnull("churn_probability"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("predictions"),
            F.avg("churn_probability").alias("mean_probability"),
            F.expr(
                "count_if(churn_probability >= threshold) / count(*) AS flagged_rate"
            ),
            score_distribution("churn_probability").alias("shares"),
        )
    )


def with_score_psi(summary_df: DataFrame, baseline_proportions: Column) -> DataFrame:
    """Add ``psi`` and ``drifted`` to the output of :func:`summarize_scores`."""
    psi = " + ".join(
        psi_term(f"shares[{n}]", f"baseline[{n}]") for n in range(SCORE_BINS)
    )
    psi_df = summary_df.withColumn("baseline", baseline_proportions).withColumn(
        "psi", F.expr(psi)
    )
    return psi_df.withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD).drop(
        "baseline", "shares"
    )


def compute_score_drift(
    predictions_df: DataFrame, by: Sequence[str], period: str
) -> DataFrame:
    """Compute score drift per group and period, using the group's earliest period as baseline."""
    baseline_proportions = F.first("shares").over(
        Window.partitionBy(*by).orderBy(period)
    )
    return with_score_psi(
        summarize_scores(predictions_df, [*by, period]), baseline_proportions
    )
