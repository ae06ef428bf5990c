"""Toxicity scoring from per-word log-likelihoods under toxic and non-toxic language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import flatten_list_column, split_by_weight, segment_sum
from holdfast.llm.frames import text_or_empty
from holdfast.llm.kneser_ney import (
    LanguageModelPair,
    Scorer,
    hash_bigrams,
    fit_model_pair,
)

EXAMPLES_PER_CLASS = 20_000

_SCORING_BATCH_WORDS = 1 << 17
# Target distance, in logits, between a typical example of either class and the decision boundary.
_TYPICAL_LOGIT = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A language model pair and a logistic curve mapping their log-likelihood ratio to a score."""

    models: LanguageModelPair
    threshold: float
    steepness: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, both per-word log-likelihoods, ``score`` and ``predicted`` per row.

        The score depends only on the full text, so duplicate texts get the same score. Null text
        and text without words score 0. A score of exactly 0.5 is predicted toxic. Other columns
        are ignored.
        """
        scored = _compute_log_likelihoods(
            docs.select("doc_id", _bigrams_column()), self.models
        )
        logit = (
            F.col("toxic_loglik") - F.col("ordinary_loglik") - self.threshold
        ) * self.steepness
        score = F.when(F.col("n_words") > 0, (1 + F.tanh(logit / 2)) / 2).otherwise(0.0)
        return scored.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a model on a hash sample of up to ``examples_per_class`` labelled documents per class.

    ``labels`` contains ``doc_id`` and ``toxic`` (0 or 1). Null and invalid labels are ignored, and
    a document with both labels is treated as toxic. If either class has no examples, the model
    flags nothing. Model size is bounded only by the sample.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("label")
    )
    sorted_by_hash = doc_labels.orderBy(F.xxhash64("doc_id"))
    class_samples = [
        sorted_by_hash.filter(F.col("label") == label)
        .limit(examples_per_class)
        .toArrow()
        for label in (0, 1)
    ]
    sample = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), doc_labels.schema
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = texts.select("label", _bigrams_column())
    models = fit_model_pair(examples)

    ratios = _compute_log_likelihoods(examples, models).filter("n_words > 0")
    ratios = ratios.selectExpr("label", "toxic_loglik - ordinary_loglik AS ratio")
    # Deduplicate so that repeated texts cannot bias the threshold.
    label, ratio = ratios.distinct().limit(2 * examples_per_class).toArrow().columns
    return ToxicityModel(models, *_calibrate(ratio.to_numpy(), label.to_numpy() == 1))


def _bigrams_column() -> Column:
    return hash_bigrams(text_or_empty()).alias("bigrams")


def _compute_log_likelihoods(df: DataFrame, models: LanguageModelPair) -> DataFrame:
    """Replace ``bigrams`` with their count and their mean log-probability under each model."""
    broadcast_models = df.sparkSession.sparkContext.broadcast(tuple(models))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(LanguageModelPair(*broadcast_models.value))
        for batch in batches:
            for chunk in split_by_weight(
                batch["bigrams"].value_lengths().to_numpy(), _SCORING_BATCH_WORDS
            ):
                bigrams, lengths = flatten_list_column(batch["bigrams"][chunk])
                result = (
                    batch[chunk]
                    .drop_columns("bigrams")
                    .append_column("n_words", lengths)
                )
                for name, log_probs in zip(
                    loglik_columns, np.log(scorer.probabilities(bigrams)).T, strict=True
                ):
                    means = segment_sum(log_probs, lengths) / np.maximum(lengths, 1)
                    result = result.append_column(name, means)
                yield result

    loglik_columns = ("ordinary_loglik", "toxic_loglik")
    new_columns = {"n_words": F.lit(0), **dict.fromkeys(loglik_columns, F.lit(0.0))}
    return df.mapInArrow(
        score_batches, df.drop("bigrams").withColumns(new_columns).schema
    )


def _calibrate(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Return the error-minimizing threshold and a steepness scaled to the class separation."""
    if is_toxic.all() or not is_toxic.any() or np.ptp(ratios) < 1e-9:
        return np.inf, 1.0
    unique_ratios = np.unique(ratios)
    thresholds = (unique_ratios[:-1] + unique_ratios[1:]) / 2
    toxic = np.sort(ratios[is_toxic])
    non_toxic = np.sort(ratios[~is_toxic])
    errors = (
        np.searchsorted(toxic, thresholds)
        + len(non_toxic)
        - np.searchsorted(non_toxic, thresholds)
    )
    separation = max(np.median(toxic) - np.median(non_toxic), 1e-3)
    return float(thresholds[errors.argmin()]), float(2 * _TYPICAL_LOGIT / separation)
