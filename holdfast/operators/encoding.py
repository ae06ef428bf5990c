"""Feature encoding: one-hot encoding for linear models and label encoding for tree models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.features import scale_expr
from holdfast.operators.ordering import bucketed_rank, with_range_bucket
from holdfast.operators.skew import salted_join
from holdfast.operators.statistics import column_moments, count_values
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.schema import FLAG_FEATURES, PREPARED_CATEGORICALS, PREPARED_NUMERICS

# Vocabulary tables up to this size are indexed on the driver; larger ones use a distributed sort.
MAX_SORTED_IN_MEMORY = 10_000
# Vocabularies up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_CATEGORIES = 64
SLOT_SCHEMA = "feature string, category string, center double, spread double"


class FeatureSlot(NamedTuple):
    """One column of the linear model's design matrix: a scaled numeric or a one-hot indicator."""

    feature: str
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        """The slot name, formatted as ``feature`` or ``feature=category``."""
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )

    @property
    def value(self) -> str:
        """The SQL expression that computes this slot from prepared rows. It is never null."""
        if self.category is None:
            return f"coalesce({scale_expr(self.feature, self.center, self.spread)}, 0D)"
        return f"double(string({self.feature}) <=> {sql.literal(self.category)})"


@dataclass(frozen=True)
class Encoding:
    """Fitted encoding: sorted vocabularies, plus each numeric's mean and standard deviation.

    Categorical features in ``coded`` are already ordinal-encoded and get one unscaled slot each.
    """

    vocabularies: Mapping[str, Sequence[str]]
    scales: Mapping[str, tuple[float, float]]
    coded: Sequence[str] = ()

    @classmethod
    def fit(cls, prepared_df: DataFrame) -> Encoding:
        """Fit an encoding on prepared training data."""
        category_rows, moments = run_concurrently(
            prepared_df.sparkSession,
            lambda: _distinct_categories(prepared_df, PREPARED_CATEGORICALS).collect(),
            lambda: column_moments(prepared_df, PREPARED_NUMERICS),
        )
        return cls(
            _group_by_feature(category_rows, PREPARED_CATEGORICALS),
            {name: (row.mean, row.stddev or 1.0) for name, row in moments.items()},
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        """The design matrix columns: standardised numerics, flags, then drop-first indicators."""
        nominal = {
            name: v for name, v in self.vocabularies.items() if name not in self.coded
        }
        return [
            *(
                FeatureSlot(name, None, *self.scales.get(name, ()))
                for name in PREPARED_NUMERICS
            ),
            *(FeatureSlot(name) for name in (*FLAG_FEATURES, *self.coded)),
            *(
                FeatureSlot(name, c)
                for name, values in nominal.items()
                for c in values[1:]
            ),
        ]

    def slots_frame(self, spark: SparkSession) -> DataFrame:
        """Return the slots with their indices and names as a DataFrame for storage."""
        rows = [(index, slot.name, *slot) for index, slot in enumerate(self.slots)]
        return create_small_df(
            spark, rows, f"slot_no int, slot_name string, {SLOT_SCHEMA}"
        )


def build_linear_matrix(
    prepared_df: DataFrame,
    slots: Sequence[FeatureSlot],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Select standardised numerics, flags and a ``one_hot`` array; unseen categories give zeros."""
    scaled_exprs = {
        slot.feature: scale_expr(slot.feature, slot.center, slot.spread)
        for slot in slots
        if slot.feature in PREPARED_NUMERICS
    }
    indicators = (
        _one_hot_expr(*item) for item in get_one_hot_categories(slots).items()
    )
    one_hot = (
        f"concat({', '.join(['cast(array() AS array<int>)', *indicators])}) AS one_hot"
    )
    return prepared_df.selectExpr(
        *passthrough_cols, *sql.alias_expressions(scaled_exprs), *FLAG_FEATURES, one_hot
    )


def get_one_hot_categories(slots: Sequence[FeatureSlot]) -> dict[str, list[str]]:
    """Return the categories that have a one-hot slot, grouped by feature."""
    categories: dict[str, list[str]] = {}
    for slot in slots:
        if slot.category is not None:
            categories.setdefault(slot.feature, []).append(slot.category)
    return categories


def category_code(feature: str, vocabulary: Sequence[str], unknown: int = -1) -> str:
    """Return the SQL expression for a value's zero-based index in a small vocabulary, sorted or not."""
    codes = {value: code for code, value in enumerate(vocabulary)}
    return sql.map_lookup(f"string({feature})", codes, unknown)


def fit_vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each ``feature``'s sorted values a zero-based ``code``, at any cardinality."""
    categories = _distinct_categories(train_df, columns)
    head_rows = categories.take(MAX_SORTED_IN_MEMORY + 1)
    if len(head_rows) <= MAX_SORTED_IN_MEMORY:
        rows = [
            (name, value, code, len(values))
            for name, values in _group_by_feature(head_rows, columns).items()
            for code, value in enumerate(values)
        ]
        schema = "feature string, value string, code int, categories bigint"
        return create_small_df(train_df.sparkSession, rows, schema)
    bucketed_df = with_range_bucket(categories, ["feature", "value"], "band")
    return bucketed_rank(
        bucketed_df, ["feature"], ["value"], F.col("band"), "place"
    ).selectExpr(
        "feature", "value", "int(place - 1) AS code", "place_total AS categories"
    )


def label_encode(
    df: DataFrame, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Replace categories with their codes from :func:`fit_vocabulary`, or -1 if unseen."""
    head_rows = vocabulary.filter(F.col("code") < MAX_INLINE_CATEGORIES).collect()
    high_cardinality_cols = sorted(
        {row.feature for row in head_rows if row.categories > MAX_INLINE_CATEGORIES}
    )
    inline_vocabs = _group_by_feature(
        [(row.feature, row.value) for row in head_rows], columns
    )
    encoded_df = sql.with_columns(
        df,
        {
            name: category_code(name, inline_vocabs[name])
            for name in columns
            if name not in high_cardinality_cols
        },
    )
    for name in high_cardinality_cols:
        codes_df = vocabulary.filter(F.col("feature") == name).select("value", "code")
        join_key = F.col(name).cast("string").alias("value")
        joined_df = salted_join(
            encoded_df.select("*", join_key),
            codes_df,
            ["value"],
            "left",
            df.select(join_key),
        )
        encoded_df = joined_df.withColumn(name, F.coalesce("code", F.lit(-1))).select(
            *df.columns
        )
    return encoded_df


def _one_hot_expr(feature: str, categories: Sequence[str]) -> str:
    if len(categories) <= MAX_INLINE_CATEGORIES:
        indicators = (
            f"int(string({feature}) <=> {sql.literal(value)})" for value in categories
        )
        return f"array({', '.join(indicators)})"
    width = len(categories)
    leading_zeros = (
        f"array_repeat(0, {category_code(feature, categories, unknown=width)})"
    )
    return f"slice(concat({leading_zeros}, array(1), array_repeat(0, {width})), 1, {width})"


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        count_values(df, columns)
        .filter(F.isnotnull("value"))
        .select("feature", "value")
    )


def _group_by_feature(
    pairs: Sequence[Sequence[str]], columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        name: sorted(value for feature, value in pairs if feature == name)
        for name in columns
    }
