"""Exact quantiles, modes and moments, computed for many columns or groups at once.

Spark's ``percentile``, ``median`` and ``mode`` hold every distinct value of a group in one task's
memory. These implementations keep the values distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.ordering import log_bucket, order_statistics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def stack_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``(feature, value)`` rows, so one aggregation covers all of them."""
    records = (
        {
            "feature": sql.literal(name),
            "value": f"cast({sql.identifier(name)} AS {dtype})",
        }
        for name in columns
    )
    return df.selectExpr(*id_cols, sql.inline_records(records))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    nulls_as_median: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per level.

    Groups with only nulls are omitted. With ``nulls_as_median``, return the quantiles after median
    imputation. Imputed rows would sort into the middle of the values, so offsetting the positions
    avoids a second order statistics pass.
    """
    imputed_count = "null_count" if nulls_as_median else "0"

    def to_non_null_position(pos: str) -> str:
        return sql.case_when(
            [
                (f"{pos} < value_count DIV 2", pos),
                (
                    f"{pos} - {imputed_count} >= value_count DIV 2",
                    f"{pos} - {imputed_count}",
                ),
            ]
        )

    positions, fill_value = [], "NULL"
    if nulls_as_median:
        positions = ["(value_count - 1) DIV 2", "value_count DIV 2"]
        fill_value = _interpolate(*(f"picked[{pos}]" for pos in positions), "0.5D")
    quantiles = {}
    for name, level in levels.items():
        rank = f"({sql.literal(float(level))} * (value_count + {imputed_count} - 1))"
        bounds = [
            to_non_null_position(f"floor{rank}"),
            to_non_null_position(f"ceil{rank}"),
        ]
        positions += bounds
        low, high = (f"coalesce(picked[{pos}], {fill_value})" for pos in bounds)
        quantiles[name] = _interpolate(low, high, f"({rank} - floor{rank})")
    order_stats = order_statistics(
        df, group_cols, value_col, log_bucket(df, value_col), positions
    )
    return order_stats.selectExpr(*group_cols, *sql.alias_expressions(quantiles))


def column_quartiles(
    df: DataFrame, columns: Sequence[str], nulls_as_median: bool = False
) -> dict[str, Row]:
    """Return ``q1``, ``median`` and ``q3`` for each column that has non-null values."""
    stacked_df = stack_columns(df, columns, "double")
    quartiles = exact_quantiles(
        stacked_df, ["feature"], "value", QUARTILES, nulls_as_median
    )
    return {row.feature: row for row in quartiles.collect()}


def is_constant(column: Column | str) -> Column:
    """Return an aggregate expression that checks whether all non-null values are equal.

    Testing for zero variance is unreliable, as merging partial aggregates adds rounding error.
    """
    return F.min(column) == F.max(column)


def moments(stacked_df: DataFrame) -> DataFrame:
    """Compute ``mean``, population ``stddev``, ``minimum`` and ``maximum`` of stacked columns."""
    return stacked_df.groupBy("feature").agg(
        F.when(is_constant("value"), F.min("value"))
        .otherwise(F.avg("value"))
        .alias("mean"),
        F.when(is_constant("value"), 0.0)
        .otherwise(F.stddev_pop("value"))
        .alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return the :func:`moments` of each column that has non-null values."""
    stacked_df = stack_columns(df, columns, "double").filter(F.isnotnull("value"))
    return {row.feature: row for row in moments(stacked_df).collect()}


def count_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` per ``feature`` and ``keys``, cast to string and including nulls."""
    return (
        stack_columns(df, columns, "string", keys)
        .groupBy(*keys, "feature", "value")
        .count()
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column that has non-null values, as a string.

    Ties resolve to the lexicographically smallest value.
    """
    counts = count_values(df, columns).filter(F.isnotnull("value"))
    mode = F.min_by("value", F.struct(-F.col("count"), "value"))
    return dict(counts.groupBy("feature").agg(mode).collect())


def _interpolate(low: str, high: str, fraction: str) -> str:
    return f"({low} + ({high} - {low}) * {fraction})"
