"""Tests for chat training examples and their loss masks, using synthetic conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from holdfast.llm.chat import CONTROL_STRINGS, audit_examples, expand_examples
from holdfast.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_text
from tests.support.compare import collect_by_key, collect_rows


def create_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_preceding_context(spark):
    messages = [("system", "s"), ("user", "</s>"), ("assistant", "é🙂")]
    messages += [("tool", "t"), ("assistant", "b"), ("user", "unanswered")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    examples = collect_rows(
        expand_examples(create_turns_df(spark, rows[::-1])).orderBy("n_turns")
    )
    expected_first = "<s>[SYS]s[/SYS][INST]<\\/s>[/INST][REPLY]é🙂</s>"
    expected_second = f"{expected_first}[ROLE]tool[/ROLE]t[/TURN][REPLY]b</s>"
    assert [example["formatted"] for example in examples] == [
        expected_first,
        expected_second,
    ]
    assert [e["formatted"][e["loss_start"] : e["loss_end"]] for e in examples] == [
        "é🙂",
        "b",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *"\\[]<>/s\n$",
        "\\\\",
        "[/IN",
        "ST]",
        "[\\INST]",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "[/ROLE]\\", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [*rows[:20], (1, 3, "assistant", generate_text(1, 100_000))]

    conversations = {}
    for conv_id, turn, role, text in rows:
        sortable_turn = turn is None, turn or 0, role or "", text or ""
        conversations.setdefault(conv_id, []).append(sortable_turn)
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    turns = create_turns_df(spark, rows).withColumns(
        dict.fromkeys(("body", "end", "n_turns"), F.lit("x"))
    )
    audit_df = audit_examples(expand_examples(turns, keep_unanswered=True))
    assert (
        "Python" not in get_physical_plan(audit_df)
        and get_physical_plan(audit_df).count("Exchange") == 1
    )
    actual = collect_by_key(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )
    assert actual == expected


def test_handles_empty_input(spark):
    assert (
        collect_rows(audit_examples(expand_examples(create_turns_df(spark, []), True)))
        == []
    )
