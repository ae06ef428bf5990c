"""A pair of interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

For class ``k``, ``P(w | v) = direct_k(v, w) + backoff_k(v) * continuation_k(w)``, and the
continuation distribution in turn backs off to the pooled distribution of both classes.

Independently estimated models differ on every rare n-gram by chance, and that noise outweighs the
few informative words. An n-gram therefore keeps its per-class counts only when a likelihood-ratio
test finds them significantly different. Otherwise both models use its pooled count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import let, find_all_matches, stored

DISCOUNT = 0.75
# The G statistic at which an n-gram's per-class counts and pooled count get equal weight.
SHRINKAGE_MIDPOINT = 14.0
# Overdispersion correction: occurrences cluster by topic and language, so high counts are weaker
# evidence than the same number of independent observations.
BURSTINESS = 0.02

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WORD_MASK = 0xFFFFFFFF


class LanguageModelPair(NamedTuple):
    """Lookup tables for both models; each probability table has one column per class.

    The last row of each probability table is the fallback for unknown keys.
    """

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    direct: np.ndarray


class Scorer:
    """A model pair with hash indexes, built once per task."""

    def __init__(self, models: LanguageModelPair) -> None:
        self.models = models
        self.words = pd.Index(models.words)
        self.bigrams = pd.Index(models.bigrams)

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's ``P(word | context)`` under both classes."""
        context_idx = self.words.get_indexer((bigrams >> 32) & _WORD_MASK)
        word_idx = self.words.get_indexer(bigrams & _WORD_MASK)
        backoff_probs = self.models.backoff.take(
            context_idx, 0
        ) * self.models.continuation.take(word_idx, 0)
        return (
            self.models.direct.take(self.bigrams.get_indexer(bigrams), 0)
            + backoff_probs
        )


def hash_bigrams(text: Column) -> Column:
    """Return one long per lowercased word, packing the previous word's hash with its own.

    The previous hash is 0 for the first word.
    """

    def to_bigrams(hashes: Column) -> Column:
        def pack_bigram(word_hash: Column, i: Column) -> Column:
            return F.shiftleft(
                F.coalesce(F.get(hashes, i - 1), F.lit(0)), 32
            ).bitwiseOR(word_hash)

        return F.transform(hashes, pack_bigram)

    def hash_word(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(_WORD_MASK)

    return let(
        F.transform(find_all_matches(F.lower(text), _TOKEN_PATTERN), hash_word),
        to_bigrams,
    )


def fit_model_pair(examples: DataFrame) -> LanguageModelPair:
    """Fit both models from the unigram and bigram counts of ``(bigrams, label)`` rows.

    Both orders use continuation counts: an n-gram counts once per distinct preceding word, split
    among the classes that contain that combination, so duplicates and boilerplate count only once.
    Singleton bigrams are fully discounted: their mass goes to the backoff and no row is stored.
    """
    bigrams = F.col("bigrams")
    trigrams = F.transform(
        bigrams,
        lambda key, i: F.struct(
            F.shiftright(F.get(bigrams, i - 1), 32).cast("int"), key
        ),
    )
    occurrences = examples.select("label", F.inline(trigrams).alias("before", "key"))
    distinct_trigrams = occurrences.groupBy("before", "key").agg(
        F.avg("label").alias("ones")
    )
    counts = distinct_trigrams.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("ones").alias("ones")
    )
    counts = stored(counts, "bigrams")
    unpivoted = counts.selectExpr(
        f"stack(2, key & {_WORD_MASK}, 1L, ones / n, 0L, shiftrightunsigned(key, 32), 0L, 0D, n)"
        " AS (key, n, ones, followers)"
    )
    words = unpivoted.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in unpivoted.columns[1:])
    )
    tables = words, counts.where("n > 1")
    return _estimate_probabilities(
        *(table.toArrow().sort_by("key").to_pandas() for table in tables)
    )


def _estimate_probabilities(
    words: pd.DataFrame, bigrams: pd.DataFrame
) -> LanguageModelPair:
    positive_rate = (words.ones.sum() + 1) / (words.n.sum() + 2)
    word_counts = _smoothed_class_counts(words, positive_rate, np.ones((len(words), 2)))
    pooled = np.append(words.n, 0) + 1.0
    discounted = np.maximum(np.vstack([word_counts, [0, 0]]) - DISCOUNT, 0)
    discounted /= word_counts.sum(axis=0) + 1
    continuation = (
        discounted + (1 - discounted.sum(axis=0)) * (pooled / pooled.sum())[:, None]
    )

    vocab = pd.Index(words.key)
    keys = bigrams.key.to_numpy()
    context_idx, word_idx = (
        vocab.get_indexer(half & _WORD_MASK) for half in (keys >> 32, keys)
    )
    in_vocab = (context_idx >= 0) & (word_idx >= 0)
    bigrams, context_idx, word_idx = (
        bigrams[in_vocab],
        context_idx[in_vocab],
        word_idx[in_vocab],
    )
    counts = _smoothed_class_counts(
        bigrams,
        positive_rate,
        word_counts[word_idx] / words.n.to_numpy()[word_idx, None],
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(context_idx, column, len(pooled)) for column in values.T],
            axis=1,
        )

    context_counts = np.append(words.followers, 0)[:, None]
    totals = context_counts + sum_by_context(counts - bigrams.n.to_numpy()[:, None])
    direct = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[context_idx], 1)
    return LanguageModelPair(
        words.key.to_numpy(),
        continuation,
        1 - sum_by_context(direct),
        bigrams.key.to_numpy(),
        np.vstack([direct, [0, 0]]),
    )


def _smoothed_class_counts(
    table: pd.DataFrame, positive_rate: float, prior_ratio: np.ndarray
) -> np.ndarray:
    """Return per-class counts, rescaled as if each class were the size of both combined.

    The lower an n-gram's G statistic, the more its counts shrink toward its pooled count times
    ``prior_ratio``.
    """
    pooled = table.n.to_numpy(float)[:, None]
    class_rates = np.array([1 - positive_rate, positive_rate])
    observed = np.stack([table.n - table.ones, table.ones], axis=1).clip(0)
    log_ratio = np.log(
        np.maximum(observed, 1e-12) / np.maximum(pooled * class_rates, 1e-12)
    )
    g_statistic = (
        2
        * (observed * log_ratio).sum(axis=1, keepdims=True)
        / (1 + pooled * BURSTINESS)
    )
    weight = (1 + np.tanh((g_statistic - SHRINKAGE_MIDPOINT) / 4)) / 2
    return weight * observed / class_rates + (1 - weight) * pooled * prior_ratio
