"""Exact ranks, running totals and order statistics for groups of any size.

A plain window would send a whole group to a single task. These operators split the sort order into
*buckets*: contiguous ranges with ascending ids. Row-level windows are partitioned by bucket, and
the group-level window processes only one aggregate row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.runtime import materialize, get_shuffle_partitions, try_broadcast

# Buckets with more values than this are sorted across multiple tasks.
MAX_BUCKET_VALUES = 250_000

_BUCKET = "_band"


def _buckets_per_unit(df: DataFrame) -> int:
    """Return the bucket resolution, which scales with the number of shuffle partitions.

    It affects only load balancing, never the results.
    """
    return min(max(8 * get_shuffle_partitions(df.sparkSession), 64), 16_384)


def log_bucket(df: DataFrame, value_col: str) -> Column:
    """Return a log-scale bucket id, suitable for amounts and durations of any magnitude."""
    min_log = -746
    log_index = f"floor((ln(abs({value_col})) - {min_log}) * {_buckets_per_unit(df)})"
    return F.expr(f"if({value_col} = 0, 0, bigint(signum({value_col})) * {log_index})")


def hash_bucket(df: DataFrame, hash_col: Column | str) -> Column:
    """Return an equal-width bucket id for a 64-bit hash."""
    return F.shiftright(hash_col, 64 - (_buckets_per_unit(df) - 1).bit_length())


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition by sort keys of any type and add the partition id as ``output_col``.

    Each partition is one bucket of roughly equal size. The boundaries are sampled and may differ
    between evaluations, so a plan must read the result only once. ``df`` is evaluated twice.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        output_col, F.spark_partition_id()
    )


def with_range_bucket(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Apply :func:`partition_by_range` and materialize the result to keep the boundaries stable."""
    return materialize(partition_by_range(df, order_by, output_col))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum, and its group total as ``<name>_total``.

    ``order_by`` must have no ties within a group, and ``bucket`` must be non-decreasing along it.
    """
    bucketed = df.withColumns({_BUCKET: _bucket_key(group_cols, bucket), **measures})
    preceding_window, group_window = _cross_bucket_windows(group_cols)
    offsets = (
        bucketed.groupBy(_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            _BUCKET,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    local_sums = bucketed.withColumns(
        {name: F.sum(name).over(_within_bucket_window(order_by)) for name in measures}
    )
    return (
        local_sums.join(offsets, _BUCKET)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in measures}
        )
        .drop(_BUCKET, *(f"_before_{name}" for name in measures))
    )


def bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``<rank_col>_total``."""
    return running_totals(df, group_cols, order_by, bucket, {rank_col: F.lit(1)})


def global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number, and the row count as ``<rank_col>_total``.

    ``order_by`` must have no ties. The rows are shuffled once, and only one count per range
    partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    id_cols = {
        _BUCKET: F.spark_partition_id(),
        rank_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(id_cols)
    )
    bucket_stats = sorted(
        indexed.groupBy(_BUCKET).agg(F.min(rank_col), F.count("*")).collect()
    )
    offsets = [0] * (bucket_stats[-1][0] + 1 if bucket_stats else 1)
    total = 0
    for bucket_id, min_row_id, row_count in bucket_stats:
        offsets[bucket_id] = total + 1 - min_row_id
        total += row_count
    rank_expr = f"{rank_col} + array({sql.literal_list(offsets)})[{_BUCKET}]"
    return sql.with_columns(
        indexed, {rank_col: rank_expr, f"{rank_col}_total": f"{total}L"}
    ).drop(_BUCKET)


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    positions: Sequence[str],
) -> DataFrame:
    """Return the values at the given 0-based positions of each group's sorted non-null values.

    ``positions`` are SQL expressions over the group's ``value_count`` and ``null_count``. The
    result has these two columns and ``picked``, a map from position to value, for each group with
    at least one valid position. The first pass counts the values per bucket. The second sorts only
    the distinct values of buckets that contain a requested position, range-partitioning them if any
    of those buckets is oversized.
    """
    bucketed = df.select(
        _bucket_key(group_cols, bucket).alias(_BUCKET), F.col(value_col).alias("_value")
    )
    preceding_window, group_window = _cross_bucket_windows(group_cols)
    in_bucket = "position -> position >= _before AND position < _before + _values"
    targets = (
        bucketed.groupBy(_BUCKET)
        .agg(
            F.count("_value").alias("_values"),
            F.count_if(F.isnull("_value")).alias("_nulls"),
        )
        .withColumns(
            {
                "_before": F.zeroifnull(F.sum("_values").over(preceding_window)),
                "value_count": F.sum("_values").over(group_window),
                "null_count": F.sum("_nulls").over(group_window),
            }
        )
        .selectExpr(
            _BUCKET,
            "_before",
            "_values",
            "value_count",
            "null_count",
            f"explode(filter(array_distinct(array({', '.join(positions)})), {in_bucket})) _position",
        )
    )
    needs_range_split = True
    if (broadcast_targets := try_broadcast(targets)) is not None:
        targets = broadcast_targets
        bucketed = bucketed.join(broadcast_targets, _BUCKET, "left_semi")
        needs_range_split = not broadcast_targets.filter(
            F.col("_values") > MAX_BUCKET_VALUES
        ).isEmpty()
    counts = bucketed.filter(F.isnotnull("_value")).groupBy(_BUCKET, "_value").count()
    if needs_range_split:
        renamed = counts.withColumnRenamed(_BUCKET, "_of")
        partitioned = with_range_bucket(renamed, ["_of", "_value"], "_range")
        measures = {"_through": F.col("count")}
        counts = running_totals(
            partitioned, ["_of"], ["_value"], F.col("_range"), measures
        )
        counts = counts.withColumnRenamed("_of", _BUCKET)
    else:
        counts = counts.withColumn(
            "_through", F.sum("count").over(_within_bucket_window(["_value"]))
        )
    return (
        counts.join(targets, _BUCKET)
        .filter("_position - _before BETWEEN _through - count AND _through - 1")
        .groupBy(
            *(F.col(_BUCKET)[name].alias(name) for name in group_cols),
            "value_count",
            "null_count",
        )
        .agg(
            F.expr("map_from_entries(collect_list(struct(_position, _value)))").alias(
                "picked"
            )
        )
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark pushes the window group limit below the shuffle, but only up to a threshold. A larger
    ``k`` falls back to :func:`bucketed_rank`.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        partitioned = with_range_bucket(df, [*group_cols, *order_by], "_range")
        ranked = bucketed_rank(
            partitioned, group_cols, order_by, F.col("_range"), rank_col
        )
    return ranked.filter(F.col(rank_col) <= k).select(
        *df.columns, F.col(rank_col).cast("int")
    )


def _bucket_key(group_cols: Sequence[str], bucket: Column) -> Column:
    """Pack the group and bucket id into a struct, used as a null-safe join and window key."""
    return F.struct(*group_cols, bucket.alias("_band_no"))


def _cross_bucket_windows(group_cols: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows over a group's bucket aggregates: preceding buckets and all buckets."""
    window = Window.partitionBy(*(F.col(_BUCKET)[name] for name in group_cols)).orderBy(
        f"{_BUCKET}._band_no"
    )
    start = Window.unboundedPreceding
    return window.rowsBetween(start, -1), window.rowsBetween(
        start, Window.unboundedFollowing
    )


def _within_bucket_window(order_by: Sequence[Column | str]) -> WindowSpec:
    window = Window.partitionBy(_BUCKET).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
