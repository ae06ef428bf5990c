"""Convert conversations to prefix-target training examples using only DataFrame functions.

Each conversation is rendered once. Every example is a prefix of the rendered text that ends with an
assistant turn, and the loss mask covers only the text of that turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import with_struct_fields, text_or_empty

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"
# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Turns with any other role include the role name: [ROLE]tool[/ROLE]text[/TURN].
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)


def escape(text: Column) -> Column:
    """Double all backslashes, then insert one after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn from ``(conv_id, turn, role, text)`` rows.

    Returns ``conv_id``, ``n_turns`` (in this example), ``formatted``, the loss mask as the code
    point range ``[loss_start, loss_end)``, and ``is_complete`` (whether the example contains the
    whole conversation). With ``keep_unanswered``, a conversation that does not end with an
    assistant turn gets an extra example with an empty mask, so that no turn is dropped.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), then role and
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Nothing is truncated: each conversation must fit in a
    single row, as its last example does.
    """
    role = text_or_empty("role")
    opening = _role_marker(
        role, 0, F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    )
    closing = _role_marker(role, 1, F.lit(TURN_CLOSE))
    body = F.col("body")
    rendered = F.concat(opening, "body", closing)
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text_or_empty()
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("body", escape(text_or_empty()))
        .withColumn("n_turns", F.row_number().over(turn_window).cast("long"))
        .withColumn(
            "end", F.sum(F.length(rendered)).over(cumulative_window) + len(BOS_TOKEN)
        )
    )
    loss_end = F.col("end") - F.length(closing)
    reply_bounds = _example_bounds(
        F.col("n_turns"), F.col("end"), loss_end - F.length(body), loss_end
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_turns", rendered.alias("rendered")))
    )
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.concat_ws("", F.lit(BOS_TOKEN), sorted_turns.rendered).alias("whole"),
        F.collect_list(F.when(role == ASSISTANT, reply_bounds)).alias("cuts"),
        F.max("n_turns").alias("all_turns"),
        F.max("end").alias("size"),
    )
    bounds = F.col("cuts")
    total_turns = F.col("all_turns")
    length = F.col("size")
    if keep_unanswered:
        with_unanswered = F.array_append(
            bounds, _example_bounds(total_turns, length, length, length)
        )
        bounds = F.when(
            F.array_contains(bounds.n_turns, total_turns), bounds
        ).otherwise(with_unanswered)
    return conversations.select(
        "conv_id", "whole", "all_turns", F.inline(bounds)
    ).select(
        "conv_id",
        "n_turns",
        F.left("whole", F.col("end").cast("int")).alias("formatted"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == total_turns).alias("is_complete"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of ``(role, text)`` structs."""

    def parse_turn(segment: Column) -> Column:
        role = unescape(
            _strip_prefix(F.substring_index(segment, ROLE_CLOSE, 1), ROLE_OPEN)
        )
        body = F.substring_index(segment, ROLE_CLOSE, -1)
        for name, (opening, _) in ROLE_MARKERS.items():
            role = F.when(segment.startswith(opening), name).otherwise(role)
            body = F.when(
                segment.startswith(opening), _strip_prefix(segment, opening)
            ).otherwise(body)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    closing_markers = [TURN_CLOSE, *(closing for _, closing in ROLE_MARKERS.values())]
    segments = F.split(
        _strip_prefix(formatted, BOS_TOKEN), "|".join(map(re.escape, closing_markers))
    )
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("formatted", start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of examples built with ``keep_unanswered``.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each parsed turn;
    ``loss_chars`` and ``loss_sha256`` cover the loss-masked texts in order.
    """
    turns = F.when(F.col("is_complete"), parse_turns(F.col("formatted")))
    parsed = with_struct_fields(
        examples, F.struct(turns.alias("turns"), extract_loss_text().alias("trained"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("n_turns", "trained"))).trained
    )
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _role_marker(role: Column, marker_index: int, marker: Column) -> Column:
    for name, markers in ROLE_MARKERS.items():
        marker = F.when(role == name, markers[marker_index]).otherwise(marker)
    return marker


def _example_bounds(
    n_turns: Column, end: Column, loss_start: Column, loss_end: Column
) -> Column:
    return F.struct(
        n_turns.alias("n_turns"),
        end.alias("end"),
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
