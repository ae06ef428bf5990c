"""URL filtering with explicit allow/block rules, falling back to a bag-of-words classifier.

Host names often concatenate words, so they are first segmented with a unigram model and Viterbi
search. Multinomial naive Bayes then scores the words of the host and path. Both models are stored
in one table of arbitrary size, which is joined to the substrings of the distinct URL tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    with_struct_fields,
    find_all_matches,
    stored,
    text_or_empty,
    unique_column_name,
)
from holdfast.llm.urls import extract_host, extract_path
from holdfast.operators.skew import salted_join

MAX_WORD_CHARS = 24
BLOCK_PRIOR = 0.05
SMOOTHING = 0.1

# Probability floor for words in labelled URLs, so that they are recognized in any language.
_LABELLED_WORD_LOG_PROBABILITY = math.log(1e-4)
# Base log-probability of an out-of-vocabulary word; each letter divides its probability by ten.
_UNKNOWN_LOG_PROBABILITY = math.log(1e-6)
_LETTERS_PATTERN = "[a-z]+"


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A lexicon with each ``word``'s unigram ``log_probability`` and ``log_odds`` of a block.

    ``log_probability`` is null for words that only came from segmenting the labelled URLs.
    """

    lexicon: DataFrame
    prior: float = BLOCK_PRIOR


def segment(token: str, unigrams: Mapping[str, float]) -> list[str]:
    """Split a token into its most probable word sequence; ties prefer the longer last word."""
    best = [(0.0, 0)]
    for end in range(1, len(token) + 1):
        candidates = []
        for length in range(1, min(end, MAX_WORD_CHARS) + 1):
            oov_log_prob = _UNKNOWN_LOG_PROBABILITY - length * math.log(10)
            log_prob = unigrams.get(token[end - length : end], oov_log_prob)
            candidates.append((best[end - length][0] + log_prob, length))
        best.append(max(candidates))
    words, end = [], len(token)
    while length := best[end][1]:
        words.append(token[end - length : end])
        end -= length
    return words[::-1]


def fit_url_classifier(labelled: DataFrame, corpus: DataFrame) -> UrlClassifier:
    """Fit unigrams on the ``text`` of ``corpus``, then naive Bayes on ``(url, blocked)`` rows.

    Neither model prunes rare words. Null labels are ignored. Without labels, every URL gets the
    prior probability and is therefore allowed.
    """
    labelled = labelled.filter(F.col("blocked").isNotNull())
    url = F.col("url")
    counts = stored(_count_words(corpus, "text"), "words")
    total = counts.agg(F.sum("count")).first()[0] or 1
    corpus_unigrams = counts.select(
        "word", F.log(F.col("count") / total).alias("log_probability")
    )
    url_unigrams = _count_words(labelled, "url").select(
        "word", F.lit(_LABELLED_WORD_LOG_PROBABILITY)
    )
    max_log_prob = F.max("log_probability").alias("log_probability")
    unigrams = stored(
        corpus_unigrams.union(url_unigrams).groupBy("word").agg(max_log_prob),
        "unigrams",
    )

    tokens = labelled.select(
        "blocked",
        F.explode(_extract_url_tokens(extract_host(url), extract_path(url))).alias(
            "name"
        ),
    )
    segmented = salted_join(
        tokens,
        _segment_words(tokens, unigrams.withColumn("log_odds", F.lit(0.0))),
        ["name"],
    )
    by_word = segmented.select("blocked", F.explode("words").alias("word")).groupBy(
        "word"
    )
    blocked_count, allowed_count = (
        F.count_if(F.col("blocked") == label) + SMOOTHING for label in (True, False)
    )
    class_counts = stored(
        by_word.agg(blocked_count.alias("bad"), allowed_count.alias("good")),
        "labelled-words",
    )
    blocked_total, allowed_total = (
        count or 1.0 for count in class_counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    log_odds = F.coalesce(
        F.log(F.col("bad") / blocked_total * allowed_total / F.col("good")), F.lit(0.0)
    )
    lexicon = unigrams.join(class_counts, "word", "full").withColumn(
        "log_odds", log_odds
    )
    return UrlClassifier(stored(lexicon.drop("bad", "good"), "lexicon"))


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``words``, ``block_probability``, ``rule`` and ``verdict`` columns.

    The longest matching rule applies; ties prefer the longer host, then ``block``. If no rule
    matches, a URL is blocked when its probability exceeds 0.5. A null ``url``, or one without
    ``://``, has an empty host and path and gets the prior probability. Duplicate URLs get the same
    verdict. The URLs are scanned more than once, so ``pages`` should be materialized.
    """
    host, path = F.col("host"), F.col("path")
    url_parts = F.struct(
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    scored = _score_urls(with_struct_fields(pages, url_parts), classifier)

    def build_decision(rule: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            build_decision(rule.host + rule.path, F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=_rule_precedence, reverse=True)
    ]
    model_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return with_struct_fields(
        scored, F.coalesce(*rule_decisions, build_decision(None, model_verdict))
    )


def _rule_precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == "block"


def _count_words(df: DataFrame, column: str) -> DataFrame:
    words = df.select(
        F.explode(find_all_matches(F.lower(text_or_empty(column)), r"\p{L}+")).alias(
            "word"
        )
    )
    valid_words = words.filter(F.col("word").rlike(f"^[a-z]{{1,{MAX_WORD_CHARS}}}$"))
    return valid_words.groupBy("word").count()


def _extract_url_tokens(host: Column, path: Column) -> Column:
    """Extract the alphabetic tokens from a host and its percent-decoded path."""

    def tokenize(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        url_parts = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        tokens = [
            re.findall(_LETTERS_PATTERN, f"{host} {unquote(path).lower()}")
            for host, path in url_parts
        ]
        return pa.array(tokens, pa.list_(pa.string()))

    return F.arrow_udf(tokenize, "array<string>")(host, path)


def _segment_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` in ``tokens`` into ``words`` and sum their ``log_odds``."""

    def segment_batch(names: pa.Array, entries: pa.Array) -> pa.Array:
        word_lists, log_odds_sums = [], []
        for name, name_entries in zip(names.to_pylist(), entries, strict=True):
            rows = [tuple(entry.values()) for entry in name_entries.as_py() or ()]
            words = segment(
                name, {word: value for word, value, _ in rows if value is not None}
            )
            log_odds = {word: value for word, _, value in rows}
            word_lists.append(words)
            log_odds_sums.append(sum(log_odds.get(word, 0.0) for word in words))
        columns = pa.array(word_lists, pa.list_(pa.string())), pa.array(
            log_odds_sums, "float64"
        )
        return pa.StructArray.from_arrays(columns, ["words", "log_odds"])

    distinct_tokens = _distinct_with_ids(tokens, "name")
    sliding_windows = F.regexp_extract_all(
        "name", F.lit(f"(?=(.{{1,{MAX_WORD_CHARS}}}))"), 1
    )
    substrings = distinct_tokens.select(
        "id", F.explode(F.array_distinct(sliding_windows)).alias("onset")
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("onset")), lambda n: F.left("onset", n)
    )
    matches = salted_join(
        substrings.select("id", F.explode(prefixes).alias("word")), lexicon, ["word"]
    )
    entries = F.collect_set(F.struct("word", "log_probability", "log_odds")).alias(
        "entries"
    )
    with_entries = distinct_tokens.join(
        matches.groupBy("id").agg(entries), "id", "left"
    )
    segmentation = F.arrow_udf(segment_batch, "words array<string>, log_odds double")(
        "name", "entries"
    )
    return with_struct_fields(with_entries, segmentation).select(
        "name", "words", "log_odds"
    )


def _score_urls(pages: DataFrame, classifier: UrlClassifier) -> DataFrame:
    """Add ``words`` and ``block_probability``, computed from each row's ``host`` and ``path``."""
    tokens_col = unique_column_name(pages, "names")
    segments_col = unique_column_name(pages, "readings")
    tokenized = pages.withColumn(
        tokens_col, _extract_url_tokens(F.col("host"), F.col("path"))
    )
    urls = _distinct_with_ids(tokenized, tokens_col)
    tokens = urls.select("id", F.posexplode(tokens_col).alias("at", "name"))
    segmented = salted_join(
        tokens, _segment_words(tokens, classifier.lexicon), ["name"]
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("at", "words", "log_odds"))
    ).alias(segments_col)
    url_segments = urls.join(segmented.groupBy("id").agg(sorted_segments), "id").drop(
        "id"
    )

    words = F.coalesce(F.flatten(F.col(segments_col).words), F.array())
    log_odds_sum = F.aggregate(
        F.col(segments_col).log_odds, F.lit(0.0), lambda acc, x: acc + x
    )
    logit = math.log(classifier.prior / (1 - classifier.prior)) + F.coalesce(
        log_odds_sum, F.lit(0.0)
    )
    score = F.struct(
        words.alias("words"), ((1 + F.tanh(logit / 2)) / 2).alias("block_probability")
    )
    return with_struct_fields(
        salted_join(tokenized, url_segments, [tokens_col], "left"), score
    ).drop(tokens_col, segments_col)


def _distinct_with_ids(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, each with a surrogate ``id`` for its exploded rows."""
    values = df.select(column).distinct()
    return stored(values.withColumn("id", F.monotonically_increasing_id()), "names")
