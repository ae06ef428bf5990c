"""Test language model normalisation and toxicity classification on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.kneser_ney import Scorer, hash_bigrams
from holdfast.llm.toxicity import fit_toxicity
from holdfast.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import collect_by_key, collect_rows

# Synthetic toxic terms. The last is toxic only as a bigram; each word alone is benign.
TOXIC_TERMS = ["snarglet", "Grubwort!", "fenwick", "wet sock"]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def make_text(seed, toxic_terms=TOXIC_TERMS):
    rng = random.Random(seed)
    words = [*generate_text(seed, 80 + seed % 200).split(), "wet", "sock"]
    words += (
        rng.choices(toxic_terms, k=len(words) // 25)
        if seed % 5 == 0
        else ["wet", "sock"]
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(doc_id, make_text(1)) for doc_id in range(1_000, 1_300)]
    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            *duplicates,
            (-1, None),
        ],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 0) for doc_id, _ in duplicates
    ]
    return fit_toxicity(
        docs_df, make_labels_df(spark, [*labels, (-1, 0), (None, 1), (3, None), (5, 0)])
    )


def test_classifies_held_out_documents(spark, model):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(2_000, 2_300)]
    predicted = collect_by_key(
        model.score(documents(spark, rows)), "doc_id", "predicted"
    )
    assert sum(predicted[doc_id] != (doc_id % 5 == 0) for doc_id, _ in rows) <= 3


def test_word_order_affects_score(spark, model):
    texts = [f"{generate_text(1, 30)} {phrase}" for phrase in ("wet sock", "sock wet")]
    scores = collect_by_key(
        model.score(documents(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    assert scores[0] > 0.5 > scores[1]


def test_probabilities_sum_to_one_for_each_model_and_context(model):
    scorer, unknown_word = Scorer(model.models), 1
    words = np.append(model.models.words, unknown_word)
    for context in (*words[:20], *words[-5:]):
        assert scorer.probabilities(context << 32 | words).sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_large_vocabulary_is_not_truncated(spark):
    # Each "w<n> a" bigram follows two distinct words, so its continuation count is two.
    texts = [
        " ".join(f"a w{n} a b w{n} a" for n in range(doc_id, 310_000, 310))
        for doc_id in range(310)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    models = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(310)])
    ).models
    bigrams_df = spark.range(310_000).select(
        hash_bigrams(F.format_string("w%d a", "id"))[1]
    )
    bigrams = bigrams_df.toArrow().column(0).to_numpy()
    assert np.isin(bigrams >> 32 & 0xFFFFFFFF, models.words).all()
    assert np.isin(bigrams, models.bigrams).all()


def test_scores_edge_case_rows(spark, model):
    long_text = " ".join(make_text(5 * i) for i in range(1_000))
    docs_df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    )
    rows = collect_rows(
        model.score(docs_df.withColumns({"score": F.lit(9), "bigrams": F.lit(9)}))
    )
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 2
        and sum(row["predicted"] for row in rows) == 2
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["score"] for row in rows if row["n_words"] == 0] == [0, 0, 0]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_score_is_zero_when_training_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, make_text(5))])
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, labels))
        .score(docs_df)
        .first()
        .score
        == 0
    )
