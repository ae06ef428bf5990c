"""Tests for quality metrics against a brute-force reference, and for rule threshold boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm.frames import WORD_PATTERN
from holdfast.llm.quality_rules import QualityRule, assess_quality, filter_by_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import collect_by_key, collect_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "x " * 50_000,
        "y" * 1_000_000,
    ]
    actual = collect_by_key(
        assess_quality(documents(spark, list(enumerate(texts)))),
        "doc_id",
        *BASE_METRICS,
    )
    assert actual == dict(enumerate(map(brute_force.base_measures, texts)))


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_word_count_is_unaffected_by_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols).cast("long") % 2)
    rng = random.Random(0)
    words = ["a", "b", "ab", "ba", "A", "é"]
    texts = [" ".join(rng.choices(words, k=num_words)) for num_words in range(120)]
    actual = collect_by_key(
        assess_quality(documents(spark, list(enumerate(texts)))),
        "doc_id",
        *BASE_METRICS,
    )
    assert actual == dict(enumerate(map(brute_force.base_measures, texts)))


def test_letter_and_ellipsis_counts_handle_unicode_and_trailing_whitespace(spark):
    text = "zebra... \t\r\n3rd Été…\n語 42 {1} ...so\n`` .."
    result_df = assess_quality(documents(spark, [(1, text)]))
    assert collect_by_key(
        result_df, "doc_id", "n_letter_words", "n_ellipsis_lines"
    ) == {1: (5, 2)}


def test_each_rule_rejects_violating_documents(spark):
    lines = [generate_text(seed, 12) for seed in range(8)]
    words = " ".join(lines).split()
    half_repeated = [*words[:20], *words[:20], *words[20:60]]
    cases = {
        "\n".join(lines): [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["length"],
        " ".join(half_repeated): [],
        " ".join(half_repeated[:-1]): ["repeated_words"],
        " ".join(word * 4 if len(word) > 4 else word for word in words): [
            "word_length"
        ],
        " ".join([*words, "#" * 10]): ["symbols"],
        " ".join([*words, *map(str, range(1000, 1050))]): ["letter_words"],
        " ".join(f"{word}x" for word in words): ["stop_words"],
        "\n".join(f"{line}\nmore\nless" for line in lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_lines"],
        None: ["length"],
    }
    docs_df = documents(spark, list(enumerate(cases)))
    for row in collect_rows(assess_quality(docs_df)):
        expected_failures = cases[row["text"]]
        assert (row["failed_rules"], row["kept"]) == (
            expected_failures,
            not expected_failures,
        )
        assert row["base_failed"] == (
            expected_failures in (["length"], ["repeated_words"])
        )
    assert set(collect_by_key(filter_by_quality(docs_df), "doc_id")) == {0, 1, 3}


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    docs_df = documents(
        spark, [(None, generate_text(1, 60))] * 2 + [(2, generate_text(2, 61))]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("KEPT", "record", "words", "a.b")}
    )
    rows = collect_rows(
        assess_quality(docs_df, [QualityRule("short", "n_words", None, None, 60)])
    )
    assert sorted(row["kept"] for row in rows) == [False, True, True]
    assert all(
        row["record"] == row["a.b"] == "mine" and "KEPT" not in row for row in rows
    )
    assert filter_by_quality(docs_df).columns == docs_df.columns


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(assess_quality(docs_df).filter("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
    # One sort for all n-gram hashes, and one for the words of n-grams that share a hash.
    assert plan.count("sort_array") == 2
