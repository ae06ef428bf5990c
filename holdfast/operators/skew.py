"""Salted joins for data with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.runtime import get_shuffle_partitions

# Keys with fewer rows than this are never worth salting.
MIN_HOT_KEY_ROWS = 256
_MAX_TRACKED_KEYS = 1_024
_SALT = "_salt"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    force_shuffle: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, salting hot keys across multiple tasks.

    Hot keys are detected in one pass with a fixed-size sketch. Each is salted in proportion to its
    frequency, and only the lookup rows of hot keys are replicated. The sketch affects load
    balancing, never the result. ``keys_like`` is a cheaper DataFrame to sketch instead of ``facts``,
    with a similar key distribution.

    Set ``force_shuffle`` when each joined row represents a whole file. Spark's size estimates do not
    reflect that cost, so this prevents it from broadcasting the rows or coalescing their partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    key_hash = f"xxhash64({', '.join(map(sql.identifier, on))})"
    join_keys = list(on)
    if salt_counts := _find_hot_keys(
        facts if keys_like is None else keys_like, key_hash
    ):
        join_keys.append(_SALT)
        num_salts = F.expr(sql.map_lookup(key_hash, salt_counts, 1))
        facts = facts.withColumn(_SALT, F.pmod(F.hash(*facts.columns), num_salts))
        # Repartition so the replicated rows stay spread out even if Spark broadcasts the facts.
        salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        lookup = lookup.withColumn(_SALT, salts).repartition(*join_keys)
    if force_shuffle:
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        facts = facts.repartition(num_partitions, *join_keys).hint("shuffle_hash")
    return facts.join(lookup, join_keys, how).drop(_SALT)


def _find_hot_keys(facts: DataFrame, key_expr: str) -> dict[int, int]:
    """Return the number of salts for each key with more rows than an average shuffle partition."""
    top_k_expr = f"approx_top_k({key_expr}, {_MAX_TRACKED_KEYS}, {_MAX_TRACKED_KEYS})"
    row_count, top_keys = facts.selectExpr("count(*)", top_k_expr).first()
    threshold = max(
        row_count / get_shuffle_partitions(facts.sparkSession), MIN_HOT_KEY_ROWS
    )
    return {
        key: math.ceil(2 * count / threshold)
        for key, count in top_keys
        if count > threshold
    }
