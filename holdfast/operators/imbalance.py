"""Class imbalance handling through class weights or synthetic minority oversampling.

SMOTE follows Chawla et al. (2002) and ADASYN follows He et al. (2008). Both interpolate the numeric
columns and copy all other columns from the base row. All random choices are derived from hashes of
ids, so they are independent of row order and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.numbers import seeded_hash, seeded_uniform
from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.ordering import bucketed_rank, hash_bucket
from holdfast.operators.skew import salted_join
from holdfast.operators.statistics import column_moments
from holdfast.runtime import run_concurrently, materialize
from holdfast.schema import KEY, LABEL, NUMERICS, SEED

K_NEIGHBOURS = 5
# Each row's synthetic samples are generated in chunks of this size, distributed across tasks.
_SAMPLES_PER_CHUNK = 10_000


def class_sizes(labelled_df: DataFrame) -> dict[int, int]:
    """Return the row count for each of the two classes, omitting empty classes."""
    counts = labelled_df.selectExpr(
        *(f"count_if({LABEL} = {label})" for label in (0, 1))
    ).first()
    return {label: count for label, count in enumerate(counts) if count}


def compute_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced class weights: equal total weight per class and a mean row weight of 1."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a sample weight column based on :func:`compute_class_weights`."""
    return F.expr(sql.map_lookup(LABEL, compute_class_weights(class_counts), 1.0))


def positive_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a sample weight column: the negative-to-positive ratio for churners, otherwise 1."""
    return F.expr(
        sql.map_lookup(LABEL, {1: class_counts.get(0, 0) / class_counts.get(1, 1)}, 1.0)
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = NUMERICS) -> DataFrame:
    """Drop rows with a null in any of ``columns``; only complete rows are used for oversampling."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_scaled_vector(df: DataFrame, columns: Sequence[str] = NUMERICS) -> DataFrame:
    """Drop incomplete rows and add ``point``, an array of ``columns`` scaled to unit variance."""
    complete_df = drop_incomplete_rows(df, columns)
    stddevs = {
        name: row.stddev for name, row in column_moments(complete_df, columns).items()
    }
    scaled_cols = (F.col(name) / (stddevs.get(name) or 1.0) for name in columns)
    return complete_df.withColumn("point", F.array(*scaled_cols))


@dataclass(frozen=True)
class _ClassDistribution:
    """Training rows as ``(id, point, values, label)``, with their class imbalance statistics."""

    rows: DataFrame
    minority_label: int
    minority_size: int
    shortfall: int

    @classmethod
    def of(cls, training: DataFrame, columns: Sequence[str]) -> _ClassDistribution:
        values = F.array(*(F.col(name).cast("double") for name in columns)).alias(
            "values"
        )
        vectors_df = with_scaled_vector(training, columns).select(
            F.col(KEY).alias("id"), "point", values, LABEL
        )
        counts = {0: 0, 1: 0, **class_sizes(vectors_df)}
        minority_label = min(counts, key=counts.get)
        return cls(
            vectors_df,
            minority_label,
            counts[minority_label],
            abs(counts[0] - counts[1]) if counts[minority_label] > 1 else 0,
        )

    @property
    def minority(self) -> DataFrame:
        return self.rows.filter(F.col(LABEL) == self.minority_label)

    def with_fellows(self, k: int) -> DataFrame:
        return find_nearest_neighbours(self.minority, self.minority.drop(LABEL), k)


def smote_rows(
    training: DataFrame,
    columns: Sequence[str] = NUMERICS,
    k: int = K_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate SMOTE samples that balance the classes, spread evenly over the minority rows."""
    distribution = _ClassDistribution.of(training, columns)
    samples_per_row, remainder = divmod(
        distribution.shortfall, max(distribution.minority_size, 1)
    )
    sort_key = seeded_hash(seed, "extra copy", "id")
    ids_df = distribution.minority.select("id")
    sample_counts_df = bucketed_rank(
        ids_df, [], [sort_key, "id"], hash_bucket(ids_df, sort_key), "place"
    ).selectExpr("id", f"{samples_per_row}L + int(place <= {remainder}) AS copies")
    return _interpolate_samples(
        distribution.with_fellows(k).join(sample_counts_df, "id"), columns, seed
    )


def adasyn_rows(
    training: DataFrame,
    columns: Sequence[str] = NUMERICS,
    k: int = K_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate ADASYN samples that balance the classes, favouring rows with majority neighbours."""
    distribution = _ClassDistribution.of(training, columns)

    def count_majority_neighbours() -> DataFrame:
        queries_df = distribution.minority.select("id", "point")
        candidates_df = distribution.rows.drop("values")
        neighbours_df = find_nearest_neighbours(queries_df, candidates_df, k)
        majority_count = f"size(filter(neighbours, row -> row.{LABEL} != {distribution.minority_label}))"
        return materialize(
            neighbours_df.selectExpr("id", f"{majority_count} AS rivals")
        )

    majority_counts_df, base_df = run_concurrently(
        training.sparkSession,
        count_majority_neighbours,
        lambda: distribution.with_fellows(k),
    )
    total = majority_counts_df.agg(F.sum("rivals")).first()[0] or 1
    sample_count_expr = f"({2 * distribution.shortfall}L * rivals + {total}L) DIV {2 * total}L AS copies"
    return _interpolate_samples(
        base_df.join(majority_counts_df.selectExpr("id", sample_count_expr), "id"),
        columns,
        seed,
    )


def with_synthetic_rows(
    training: DataFrame, synthetic_df: DataFrame, columns: Sequence[str] = NUMERICS
) -> DataFrame:
    """Union real rows (``copy_no`` 0) with synthetic rows, which inherit their base's other columns."""
    samples_df = synthetic_df.select(F.col("base_id").alias(KEY), "copy_no", *columns)
    enriched_df = salted_join(samples_df, training.drop(*columns), [KEY])
    return training.withColumn("copy_no", F.lit(0)).unionByName(enriched_df)


def _interpolate_samples(
    base_df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Generate ``copies`` samples per base row, each randomly interpolated to a random neighbour."""
    chunk_starts = F.expr(
        f"explode(sequence(1L, greatest(copies, 1), {_SAMPLES_PER_CHUNK}L))"
    )
    chunks_df = (
        base_df.filter("copies > 0")
        .withColumn("first", chunk_starts)
        .repartition("id", "first")
    )
    copy_numbers = F.expr(
        f"explode(sequence(first, least(first + {_SAMPLES_PER_CHUNK - 1}, copies)))"
    )
    neighbour_index = F.pmod(
        seeded_hash(seed, "neighbour", "id", "copy_no"), F.size("neighbours")
    )
    samples_df = chunks_df.withColumn("copy_no", copy_numbers).withColumns(
        {
            "neighbour": F.col("neighbours")[neighbour_index],
            "gap": seeded_uniform(seed, "gap", "id", "copy_no"),
        }
    )
    interpolation_exprs = {
        name: f"values[{index}] + gap * (neighbour.values[{index}] - values[{index}])"
        for index, name in enumerate(columns)
    }
    return samples_df.selectExpr(
        "id AS base_id",
        "int(copy_no) AS copy_no",
        LABEL,
        "neighbour.id AS neighbour_id",
        "gap",
        *sql.alias_expressions(interpolation_exprs),
    )
