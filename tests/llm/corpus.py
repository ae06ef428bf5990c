"""Synthetic text data and helpers for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "naïve Ünïcode 日本語のテキスト 🙂🙂 no\u00a0break\u2003em\x00nul\x85next",
    "a b c a b c a b\n\nline\nline\r\nline\n #*$%&|<> \\",
]

_FUNCTION_WORDS = "the of and to in is that it".split()
_SYLLABLES = "ka lo mi ne su ra ti vo ble dé gü zan pre ock ish um".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
