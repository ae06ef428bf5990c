"""Test word segmentation against exhaustive search, and URL classification on synthetic URLs."""

import math
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from holdfast.llm.jobs import URL_RULES
from holdfast.llm.url_examples import generate_example_urls
from holdfast.llm.url_filter import UrlRule, fit_url_classifier, classify_urls, segment
from holdfast.runtime import create_small_df
from tests.llm.corpus import documents, generate_text
from tests.support.compare import collect_by_key, collect_rows


@pytest.fixture(scope="module")
def classifier(spark):
    corpus_df = documents(
        spark, [(1, f"{generate_text(1, 500)} Essex roads, tonight"), (2, None)]
    )
    return fit_url_classifier(generate_example_urls(spark), corpus_df)


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_viterbi_finds_most_likely_segmentation():
    counts = {"a": 5, "b": 3, "ab": 7, "ba": 2, "aba": 11, "bb": 1}
    unigrams = {word: math.log(count / 29) for word, count in counts.items()}

    def log_likelihood(words):
        return sum(unigrams.get(word, -math.inf) for word in words)

    for text in map("".join, product("ab", repeat=7)):
        segmentations = (
            [0, *(i for i in range(1, 7) if mask >> i & 1), 7]
            for mask in range(0, 128, 2)
        )
        best_score = max(
            log_likelihood(text[a:b] for a, b in pairwise(offsets))
            for offsets in segmentations
        )
        words = segment(text, unigrams)
        assert "".join(words) == text and log_likelihood(words) == pytest.approx(
            best_score
        )


def test_segments_and_classifies_unseen_hosts(spark, classifier):
    cases = {
        "https://jackpotpokertonight.example.org/": (
            ["jackpot", "poker", "tonight"],
            "block",
        ),
        "https://buycheapviagra.example.org/": (["buy", "cheap", "viagra"], "block"),
        "https://kalomi.example.org/Casino%2Dbonus": (None, "block"),
        "https://essexroads.example.org/": (["essex", "roads"], "allow"),
        "https://freemathcourses.example.org/": (["free", "math", "courses"], "allow"),
        "https://familyfarmrecipes.example.org/": (
            ["family", "farm", "recipes"],
            "allow",
        ),
        f"https://{'qz' * 20_000}.example.org/": (None, "allow"),
    }
    for row in collect_rows(classify_urls(make_urls_df(spark, cases), classifier)):
        words, verdict = cases[row["url"]]
        assert row["verdict"] == verdict and words in (None, row["words"][:-2])


def test_rare_word_in_large_vocabulary_is_not_split(spark):
    common_words = ["".join(letters) for letters in product("bcdfghjklmn", repeat=5)]
    texts = [
        " ".join(common_words[i : i + 1_000] * 2)
        for i in range(0, len(common_words), 1_000)
    ]
    corpus_df = documents(spark, list(enumerate([*texts, "pokerwork"])))
    model = fit_url_classifier(generate_example_urls(spark), corpus_df)
    urls_df = make_urls_df(
        spark, [f"https://pokerwork.example.org/{i}" for i in range(600)]
    )
    actual = [
        (row["words"], row["verdict"])
        for row in collect_rows(classify_urls(urls_df, model))
    ]
    assert actual == [(["pokerwork", "example", "org"], "allow")] * 600
    rare_word_row = model.lexicon.filter("word = 'pokerwork'").first()
    assert rare_word_row.log_probability == pytest.approx(
        -math.log(2 * len(common_words) + 1)
    )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    cases = {
        "http://CASINO.com/x?y/z": ("casino.com", "/x", "com/", "allow"),
        "http://a.example.com/en/1#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://É.com?to=http://b.net/fr/": ("É.com", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = make_urls_df(spark, cases).withColumns(
        dict.fromkeys(("host", "rule", "words"), F.lit(1))
    )
    classified_df = classify_urls(urls_df, classifier, URL_RULES)
    assert (
        collect_by_key(classified_df, "url", "host", "path", "rule", "verdict") == cases
    )


def test_handles_tied_rules_duplicate_rows_and_empty_tables(spark):
    untrained = fit_url_classifier(
        generate_example_urls(spark).limit(0), documents(spark, [])
    )
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    classified_df = classify_urls(
        make_urls_df(spark, ["http://a.org/"] * 2 + ["http://casino/"]),
        untrained,
        rules,
    )
    assert [row["verdict"] for row in collect_rows(classified_df)] == [
        "block",
        "block",
        "allow",
    ]
    assert collect_rows(classify_urls(make_urls_df(spark, []), untrained)) == []
