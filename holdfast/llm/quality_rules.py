"""Rule-based quality filtering: a table of thresholds compiled into one Spark expression.

Everything runs in the JVM without a shuffle; each document is evaluated on its own text only.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    WORD_PATTERN,
    with_struct_fields,
    let,
    find_all_matches,
    shingle_starts,
    text_or_empty,
)


class QualityRule(NamedTuple):
    """Inclusive bounds on ``measure / per``, or on ``measure`` itself if ``per`` is None.

    Bounds are compared by cross-multiplying integers, so 0/0 passes every ratio check.
    """

    name: str
    measure: str
    per: str | None
    lowest: float | None
    highest: float | None


# Rules applied to every document, regardless of language or genre.
BASE_RULES = (
    QualityRule("length", "n_words", None, 50, None),
    QualityRule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)
# Rules for natural-language prose, based on the heuristics of Rae et al. (2021).
PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 3, 10),
    QualityRule("symbols", "n_symbols", "n_words", None, 0.1),
    QualityRule("letter_words", "n_letter_words", "n_words", 0.7, None),
    QualityRule("stop_words", "n_stop_words", "n_words", 0.04, None),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", None, 0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", None, 0.3),
)
# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it on for was with as be this by are at from have
    de la le et en les des un du que une pour est qui dans au par pas sur avec
    der die und in den von zu das mit sich des auf für im ist nicht dem eine ein als
    de la que el en y se los no del las un por con una para es su al lo
    """.split())
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
_POSITION_BITS = 31


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics for ``text``, plus ``base_failed``, ``failed_rules`` and ``kept``.

    Words are split on ASCII whitespace, and only lines containing a word are counted. Null or empty
    text has all metrics equal to 0 and fails the base rules. Long texts are not truncated, bounds
    are inclusive, and duplicate rows get the same result.
    """
    return with_struct_fields(docs, _build_assessment(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with the schema unchanged."""
    return docs.filter(_build_assessment(rules, stop_words).kept)


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        violations = {
            rule: _violates_rule(rule, metrics) for rule in (*BASE_RULES, *rules)
        }
        failed_names = [
            F.when(is_violated, rule.name) for rule, is_violated in violations.items()
        ]
        return (
            metrics.withField(
                "base_failed", reduce(or_, map(violations.get, BASE_RULES))
            )
            .withField("failed_rules", F.array_compact(F.array(*failed_names)))
            .withField("kept", ~reduce(or_, violations.values()))
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = F.struct(
        find_all_matches(text, WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    return let(
        let(parsed, lambda p: _compute_metrics(text, p.words, p.lines, stop_words)),
        apply_rules,
    )


def _violates_rule(rule: QualityRule, metrics: Column) -> Column:
    def compare_to(bound: float) -> Column:
        ratio = Fraction(str(bound))
        total = metrics[rule.per] if rule.per else F.lit(1)
        ratio = ratio.limit_denominator(1_000_000)
        return metrics[rule.measure] * ratio.denominator - total * ratio.numerator

    too_low = F.lit(False) if rule.lowest is None else compare_to(rule.lowest) < 0
    too_high = F.lit(False) if rule.highest is None else compare_to(rule.highest) > 0
    return too_low | too_high


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": F.size(F.filter(words, _has_letter)),
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _has_letter(word: Column) -> Column:
    """Check whether a word contains a letter.

    Most words start with a lowercase ASCII letter, so the range check usually avoids the regex.
    """
    return word.between("a", "z") | word.rlike(r"\p{L}")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(string.whitespace))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, sorting to make duplicates adjacent.

    All n-grams are first sorted as longs, with the hash in the high bits and the position in the
    low bits. Only the few that share a hash are sorted again by their text, so hash collisions do
    not affect the result.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + k] for k in range(REPEAT_WINDOW)]

    def pack_key(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1)
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
        )

    packed_keys = F.transform(shingle_starts(words, REPEAT_WINDOW), pack_key)
    candidates = _find_duplicates(
        packed_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.words
    )
    covered = F.transform(
        duplicates.at, lambda pos: F.array(*(pos + k for k in range(REPEAT_WINDOW)))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, i: Column) -> Column:
            return key(item) == key(F.get(sorted_items, i))

        return F.filter(
            sorted_items,
            lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
