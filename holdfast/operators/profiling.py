"""Data profiling: column statistics, histograms and churn rates by segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.statistics import (
    QUARTILES,
    exact_quantiles,
    moments,
    stack_columns,
    count_values,
)
from holdfast.runtime import create_small_df
from holdfast.schema import LABEL

HISTOGRAM_BINS = 20
# 2**14 HyperLogLog registers give a distinct count error of about 1%.
_DISTINCT_SKETCH_BITS = 14


def profile(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute exact statistics for every column.

    Reports null and distinct counts for all columns, the mode for ``categorical_cols``, and
    moments and quartiles for ``numeric_cols``.
    """
    # Adding 0 normalizes -0.0 to 0.0; otherwise they would count as distinct once cast to string.
    counts = count_values(
        sql.with_columns(df, {n: f"{n} + 0" for n in numeric_cols}), df.columns
    )
    is_mode_candidate = F.col("feature").isin(*categorical_cols) & F.isnotnull("value")
    mode = F.min(
        F.when(is_mode_candidate, F.struct((-F.col("count")).alias("rarity"), "value"))
    )
    null_count = F.expr("sum(if(value IS NULL, count, 0))")
    summary = counts.groupBy("feature").agg(
        null_count.alias("null_count"),
        (null_count / F.sum("count")).alias("null_share"),
        F.count("value").alias("distinct_count"),
        mode["value"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )
    unpivoted = stack_columns(df, numeric_cols, "double")
    column_names = create_small_df(
        df.sparkSession, [(name,) for name in df.columns], "feature string"
    )
    return (
        column_names.join(summary, "feature", "left")
        .join(moments(unpivoted), "feature", "left")
        .join(
            exact_quantiles(unpivoted, ["feature"], "value", QUARTILES),
            "feature",
            "left",
        )
        .fillna(0, ["null_count", "distinct_count"])
        .select(*summary.columns, "mean", "stddev", "minimum", *QUARTILES, "maximum")
        .withColumnRenamed("feature", "column_name")
    )


def approx_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Profile each column per group using sketches.

    Value and null counts are exact; distinct counts and quartiles are approximate.
    """
    unpivoted = df.selectExpr(
        *group_cols,
        sql.inline_records(
            {
                "column_name": sql.literal(name),
                "identity": f"if({name} IS NULL, NULL, xxhash64({name}))",
                "number": f"double({name if name in numeric_cols else 'NULL'})",
            }
            for name in (*id_cols, *numeric_cols)
        ),
    )
    quartiles = F.percentile_approx("number", list(QUARTILES.values()), 1_000)
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("identity", _DISTINCT_SKETCH_BITS)
    )
    return unpivoted.groupBy(*group_cols, "column_name").agg(
        F.count("identity").alias("value_count"),
        F.count_if(F.isnull("identity")).alias("null_count"),
        distinct_count.alias("distinct_count"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def compute_histograms(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count total, churned and retained customers in equal-width bins over each column's range.

    Empty bins are included. Bin -1 holds values below the range and bin ``num_bins`` those above.
    """

    def build_bin_expr(name: str, low: float, high: float) -> str:
        in_range_bin = f"least(floor(({name} - {low}) / {sql.literal((high - low) / num_bins)}), {num_bins - 1})"
        branches = [
            (f"{name} < {low}", "-1"),
            (f"{name} <= {high}", in_range_bin),
            (f"{name} > {high}", str(num_bins)),
        ]
        return f"int({sql.case_when(branches)})"

    bin_exprs = (
        {"feature": sql.literal(n), "bin_no": build_bin_expr(n, *bounds)}
        for n, bounds in ranges.items()
    )
    counts = (
        df.selectExpr(LABEL, sql.inline_records(bin_exprs))
        .groupBy("feature", "bin_no")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col(LABEL) == 1).alias("churners"),
            F.count_if(F.col(LABEL) == 0).alias("stayers"),
        )
    )
    all_bins = [(name, bin_no) for name in ranges for bin_no in range(-1, num_bins + 1)]
    bins_df = create_small_df(df.sparkSession, all_bins, "feature string, bin_no int")
    return bins_df.join(counts, ["feature", "bin_no"], "left").fillna(0)


def explode_segments(
    df: DataFrame, dimensions: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one per ``dimension``, whose SQL expression gives the ``segment``."""
    segment_exprs = (
        {"dimension": sql.literal(name), "segment": dimensions[name]}
        for name in dimensions
    )
    return df.selectExpr(*keep_cols, sql.inline_records(segment_exprs))


def churn_by_segment(
    labelled_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute the churn rate per dimension and segment, and its ``lift`` over the overall rate."""
    overall_rate = labelled_df.agg(F.avg(LABEL)).scalar()
    rates = (
        explode_segments(labelled_df, dimensions, [LABEL])
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("customers"), F.sum(LABEL).alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("customers"))
    )
    return rates.withColumn("lift", F.try_divide("churn_rate", overall_rate))
