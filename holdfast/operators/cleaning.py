"""Cleaning operators: type parsing, null normalization, imputation and outlier handling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql, text
from holdfast.functions.features import IMPUTED_TOTAL_CHARGES, clip
from holdfast.operators.statistics import column_modes, column_moments, column_quartiles
from holdfast.runtime import run_concurrently
from holdfast.schema import FIELDS, Field

IQR_FACTOR = 1.5
MAX_Z_SCORE = 3.0
# Values within this tolerance of a bound are not outliers, to allow for floating-point error.
_BOUNDS_TOLERANCE = 1e-6
_ALLOWED_STRINGS = {
    field.name: list(map(str, field.allowed)) for field in FIELDS if field.allowed
}

OutlierBounds = Mapping[str, tuple[float, float]]


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = text.MISSING_TOKENS
) -> DataFrame:
    """Replace values that exactly match a missing-value token with null."""
    return sql.with_columns(
        df, {name: text.null_if_missing(name, tokens) for name in columns}
    )


def normalize_text(
    df: DataFrame,
    columns: Sequence[str],
    lowercase: bool = False,
    replace_special: bool = False,
) -> DataFrame:
    """Trim values, replace missing-value tokens with null, then apply the optional steps.

    Trimming runs first so that padded tokens are recognised. Lowercasing runs after the token check
    so that it cannot turn a valid value into a missing-value token.
    """
    steps = [text.strip, text.null_if_missing]
    steps += [text.lower] * lowercase + [text.replace_special] * replace_special
    return sql.with_columns(df, {name: _apply_steps(name, steps) for name in columns})


def text_column(field: Field) -> str:
    """Return the name of the column where :func:`parse_raw_records` keeps a field's trimmed text."""
    return field.name if field.dtype == "string" else f"{field.name}_text"


def parse_raw_records(raw_df: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Cast string columns to their schema types, with null for missing and unparseable values.

    Each numeric column keeps its trimmed text in a companion column, so later steps can distinguish
    the two cases. The ``raw`` struct preserves the original values.
    """
    trimmed_exprs = {
        field.name: _apply_steps(field.name, [text.strip]) for field in fields
    }
    parsed_exprs = {field.name: text.parse(field.name, field.dtype) for field in fields}
    text_exprs = {
        text_column(field): text.null_if_missing(field.name) for field in fields
    }
    raw_struct = {"raw": f"struct({', '.join(trimmed_exprs)})"}
    return sql.with_columns(
        sql.with_columns(raw_df, trimmed_exprs | raw_struct), parsed_exprs | text_exprs
    )


def fill_total_charges(df: DataFrame) -> DataFrame:
    """Impute missing ``totalcharges`` from tenure and monthly charges."""
    return df.withColumn("totalcharges", F.expr(IMPUTED_TOTAL_CHARGES))


def impute(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    train_df: DataFrame | None = None,
) -> DataFrame:
    """Impute numeric columns with their exact median and categorical columns with their mode.

    Numeric columns are cast to double. A column that is all null in ``train_df`` keeps its nulls.
    """
    fit_df = df if train_df is None else train_df
    quartiles, modes = run_concurrently(
        df.sparkSession,
        lambda: column_quartiles(fit_df, numeric_cols) if numeric_cols else {},
        lambda: column_modes(fit_df, categorical_cols) if categorical_cols else {},
    )
    fill_values = {**{name: row.median for name, row in quartiles.items()}, **modes}
    dtypes = {**dict(df.dtypes), **dict.fromkeys(numeric_cols, "double")}
    return sql.with_columns(
        df,
        {
            name: f"coalesce({name}, cast({sql.literal(fill_values.get(name))} AS {dtypes[name]}))"
            for name in (*numeric_cols, *categorical_cols)
        },
    )


def bounds_from_quartiles(
    q1: float, q3: float, factor: float = IQR_FACTOR
) -> tuple[float, float]:
    """Return outlier bounds ``factor`` interquartile ranges (IQR) below ``q1`` and above ``q3``."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def fit_iqr_bounds(
    train_df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> OutlierBounds:
    """Compute IQR outlier bounds for each column that has non-null values."""
    quartiles = column_quartiles(train_df, columns)
    return {
        name: bounds_from_quartiles(row.q1, row.q3, factor)
        for name, row in quartiles.items()
    }


def fit_z_score_bounds(
    train_df: DataFrame, columns: Sequence[str], limit: float = MAX_Z_SCORE
) -> OutlierBounds:
    """Compute outlier bounds ``limit`` population standard deviations from the mean."""
    return {
        name: (row.mean - limit * row.stddev, row.mean + limit * row.stddev)
        for name, row in column_moments(train_df, columns).items()
        if row.stddev
    }


def treat_outliers(
    df: DataFrame,
    columns: Sequence[str],
    bounds: OutlierBounds,
    action: Literal["clip", "remove", "none"] = "clip",
) -> DataFrame:
    """Flag rows outside ``bounds`` as ``is_outlier``, then clip, drop or keep them."""
    if action not in ("clip", "remove", "none"):
        raise ValueError(f"Unknown outlier action {action!r}")
    clip_exprs = {name: clip(name, *bounds.get(name, (None, None))) for name in columns}
    out_of_bounds = (
        f"abs({expr} - {name}) > {_BOUNDS_TOLERANCE}"
        for name, expr in clip_exprs.items()
    )
    flagged_df = df.withColumn(
        "is_outlier", F.expr(f"({' OR '.join(out_of_bounds)}) IS TRUE")
    )
    if action == "remove":
        return flagged_df.filter(~F.col("is_outlier"))
    return sql.with_columns(flagged_df, clip_exprs) if action == "clip" else flagged_df


def filter_by_z_score(
    df: DataFrame,
    columns: Sequence[str],
    train_df: DataFrame,
    limit: float = MAX_Z_SCORE,
) -> DataFrame:
    """Add ``<column>_z`` and drop rows whose absolute z-score exceeds ``limit``, ignoring nulls."""
    moments = column_moments(train_df, columns)
    z_scores = {f"{name}_z": F.lit(None).cast("double") for name in columns}
    for name, row in moments.items():
        deviation = F.col(name) - row.mean
        z_scores[f"{name}_z"] = (
            deviation / row.stddev if row.stddev else F.abs(deviation) * 0.0
        )
    exceeds_limit = " OR ".join(
        f"abs({name}) > {sql.literal(limit)}" for name in z_scores
    )
    return df.withColumns(z_scores).filter(f"({exceeds_limit}) IS NOT TRUE")


def _apply_steps(column: str, steps: Sequence[Callable[[str], str]]) -> str:
    """Build a SQL expression that applies ``steps`` to ``column`` in order.

    Nearly all rows hold an allowed value, so each gets a CASE branch that Catalyst constant-folds.
    """

    def clean(expr: str) -> str:
        return reduce(lambda acc, step: step(acc), steps, expr)

    allowed_literals = map(sql.literal, _ALLOWED_STRINGS.get(column, ()))
    return sql.case_when(
        ((f"{column} = {value}", clean(value)) for value in allowed_literals),
        clean(column),
    )
