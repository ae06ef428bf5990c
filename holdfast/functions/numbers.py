"""Safe division and deterministic pseudorandom values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the arguments.

    Unlike ``rand``, it is stable across row order, partitioning and task retries. Different salts
    give independent values.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Like :func:`seeded_hash`, but uniformly distributed over ``[0, 1)``."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
