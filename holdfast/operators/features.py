"""Selecting, deriving, combining and scaling features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.features import DERIVED_FORMULAS
from holdfast.operators.statistics import column_moments, column_quartiles, is_constant
from holdfast.runtime import run_concurrently
from holdfast.schema import FEATURE_GROUPS, INTERNET_SERVICES, KEY, LABEL, NO_INTERNET

MAX_CORRELATION = 0.95
SCALING_METHODS = ("standard", "minmax", "robust")


def select_feature_groups(customers_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Select the key, the features in the given groups and the label."""
    if unknown_groups := set(groups) - set(FEATURE_GROUPS):
        raise ValueError(
            f"Unknown feature groups {sorted(unknown_groups)}; see {list(FEATURE_GROUPS)}"
        )
    return customers_df.select(
        KEY, *(name for g in groups for name in FEATURE_GROUPS[g]), LABEL
    )


def with_derived_features(customers_df: DataFrame) -> DataFrame:
    """Add the seven engineered features."""
    return sql.with_columns(customers_df, DERIVED_FORMULAS)


def combine_dependent_features(
    df: DataFrame,
    output_col: str,
    parent: str = "internetservice",
    children: Sequence[str] = INTERNET_SERVICES,
    placeholder: str = NO_INTERNET,
) -> DataFrame:
    """Combine a service and its subscribed add-ons into one category, such as ``DSL+streamingtv``.

    The add-ons' "no such service" ``placeholder`` becomes ``No``, since it duplicates ``parent``.
    """
    subscribed = ", ".join(
        f"if({child} = 'Yes', {sql.literal(child)}, NULL)" for child in children
    )
    bundle_expr = (
        f"if({parent} != 'No', concat_ws('+', {parent}, {subscribed}), {parent})"
    )
    placeholder_literal = sql.literal(placeholder)
    child_exprs = {
        child: f"if({child} = {placeholder_literal}, 'No', {child})"
        for child in children
    }
    return sql.with_columns(df, {output_col: bundle_expr, **child_exprs})


def with_interactions(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add an interaction column per pair: a numeric product, or categories joined with ``|``."""
    dtypes = dict(df.dtypes)

    def interaction_expr(left: str, right: str) -> str:
        if "string" in (dtypes[left], dtypes[right]):
            return f"concat({left}, '|', {right})"
        return f"double({left}) * {right}"

    return sql.with_columns(
        df, {name: interaction_expr(*pair) for name, pair in pairs.items()}
    )


def fit_scaling_exprs(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, str]]:
    """Build a SQL scaling expression for each column and each of ``SCALING_METHODS``.

    A column with zero spread is divided by 1, and one that is all null in training scales to null.
    """
    scaling_exprs = {
        name: dict.fromkeys(SCALING_METHODS, "double(NULL)") for name in columns
    }
    for name, params_by_method in fit_scaling_params(train_df, columns).items():
        scaling_exprs[name] = {
            method: scale_expr(name, *params)
            for method, params in params_by_method.items()
        }
    return scaling_exprs


def fit_scaling_params(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, tuple]]:
    """Compute ``(center, spread)`` per column and scaling method, skipping all-null columns."""
    moments, quartiles = run_concurrently(
        train_df.sparkSession,
        lambda: column_moments(train_df, columns),
        lambda: column_quartiles(train_df, columns),
    )
    return {
        name: {
            "standard": (stats.mean, stats.stddev or 1.0),
            "minmax": (stats.minimum, stats.maximum - stats.minimum or 1.0),
            "robust": (
                quartiles[name].median,
                quartiles[name].q3 - quartiles[name].q1 or 1.0,
            ),
        }
        for name, stats in moments.items()
    }


def scale_expr(value: str, center: float, spread: float) -> str:
    """Return the SQL expression ``(value - center) / spread``, treating a spread of 0 as 1."""
    return f"(({value} - {sql.literal(center)}) / {sql.literal(spread or 1.0)})"


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Compute each column pair's Pearson correlation in one pass, using rows where both are non-null.

    A pair is ``redundant`` if its absolute correlation exceeds ``threshold``, in which case its
    later column is flagged to be dropped.
    """
    pair_records = (
        {
            "feature_a": sql.literal(a),
            "feature_b": sql.literal(b),
            "a": f"double({a})",
            "b": f"double({b})",
        }
        for a, b in combinations(columns, 2)
    )
    both_not_null = F.isnotnull("a") & F.isnotnull("b")
    is_constant_a, is_constant_b = (
        is_constant(F.when(both_not_null, F.col(side))) for side in ("a", "b")
    )
    denominator = F.when(
        ~(is_constant_a | is_constant_b),
        F.sqrt(F.regr_sxx("a", "b") * F.regr_syy("a", "b")),
    )
    correlations_df = (
        df.selectExpr(sql.inline_records(pair_records))
        .groupBy("feature_a", "feature_b")
        .agg(
            F.regr_count("a", "b").alias("pairs"),
            F.try_divide(F.regr_sxy("a", "b"), denominator).alias("correlation"),
        )
    )
    is_redundant = F.expr(f"(abs(correlation) > {sql.literal(threshold)}) IS TRUE")
    is_dropped = F.bool_or("redundant").over(Window.partitionBy("feature_b"))
    return correlations_df.withColumn("redundant", is_redundant).withColumn(
        "feature_b_dropped", is_dropped
    )
