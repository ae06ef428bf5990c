"""Extract the main content of a web page by classifying its text blocks with a decision tree.

The features are the word count and link density of a block and its two neighbours, plus the
block's place in the page structure. The tree is trained with MLlib, then applied to each page row
as a ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    arrow_schema,
    with_struct_fields,
    text_or_empty,
    unique_column_name,
)
from holdfast.llm.html_blocks import extract_text_blocks

BLOCK_SEPARATOR = "\n\n"
MAX_DEPTH, MIN_LEAF_BLOCKS = 7, 20
# Each feature is a field of the previous (-1), current (0) or next (1) block.
FEATURES = (
    *((offset, field) for offset in (0, -1, 1) for field in ("words", "link_density")),
    *((0, field) for field in ("heading", "placement", "core")),
)

_BLOCK_SCHEMA = (
    "text string, words int, link_density double, heading int, placement int, core int"
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are bools indicating whether a block is main text."""

    feature: int
    cut: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def fit_block_tree(examples: DataFrame, max_depth: int = MAX_DEPTH) -> SplitNode | bool:
    """Train the block classifier on ``(html, main_text)`` rows.

    A block is labeled positive if it equals a paragraph of ``main_text``. If there are no training
    blocks, the returned tree keeps everything.
    """
    paragraphs = F.split(text_or_empty("main_text"), BLOCK_SEPARATOR)
    blocks = F.col("blocks")
    pages = with_struct_fields(
        examples,
        F.struct(_extract_blocks().alias("blocks"), paragraphs.alias("paragraphs")),
    )
    features = F.array(
        *(_block_feature(blocks, F.col("pos"), i) for i in range(len(FEATURES)))
    )
    train_df = pages.select(blocks, "paragraphs", F.posexplode(blocks)).select(
        array_to_vector(features).alias("features"),
        F.array_contains("paragraphs", F.col("col.text")).cast("double").alias("label"),
    )
    train_df.persist()
    try:
        if not train_df.count():
            return True
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=MIN_LEAF_BLOCKS, maxBins=128, seed=0
        )
        return _parse_tree(
            iter(classifier.fit(train_df).toDebugString.splitlines()[1:])
        )
    finally:
        train_df.unpersist()


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` classified as main text, in page order.

    The full HTML is parsed, character references are decoded and whitespace is collapsed. A single
    ``<br>`` counts as whitespace and two in a row end a block. Null or empty HTML and pages without
    main text yield an empty string. Malformed markup is parsed leniently, and duplicate rows get
    the same text.
    """
    temp_col = unique_column_name(pages, "blocks")
    blocks = F.col(temp_col)

    def compile_tree(node: SplitNode | bool, pos: Column) -> Column:
        if isinstance(node, bool):
            return F.lit(node)
        is_left = _block_feature(blocks, pos, node.feature) <= node.cut
        return F.when(is_left, compile_tree(node.at_most, pos)).otherwise(
            compile_tree(node.above, pos)
        )

    main_blocks = F.filter(blocks, lambda _, pos: compile_tree(tree, pos))
    parsed_df = with_struct_fields(pages, F.struct(_extract_blocks().alias(temp_col)))
    return parsed_df.withColumn(
        "text", F.array_join(main_blocks.text, BLOCK_SEPARATOR)
    ).drop(temp_col)


def _extract_blocks() -> Column:
    arrow_type = pa.list_(pa.struct(arrow_schema(_BLOCK_SCHEMA)))

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page.as_py()) for page in pages], arrow_type
        )

    return F.arrow_udf(parse_pages, f"array<struct<{_BLOCK_SCHEMA}>>")(
        text_or_empty("html")
    )


def _block_feature(blocks: Column, pos: Column, feature_idx: int) -> Column:
    """Return one feature of the block at ``pos``, defaulting to 0 for a missing neighbour."""
    offset, field = FEATURES[feature_idx]
    return F.coalesce(F.get(blocks, pos + offset)[field].cast("double"), F.lit(0.0))


def _parse_tree(lines: Iterator[str]) -> SplitNode | bool:
    """Parse MLlib debug lines: ``If (feature 3 <= 0.5)``, ``Else (...)`` and ``Predict: 1.0``."""
    tokens = next(lines).rstrip(")").split()
    if tokens[0] == "Predict:":
        return float(tokens[1]) == 1
    left = _parse_tree(lines)
    next(lines)
    return SplitNode(int(tokens[2]), float(tokens[4]), left, _parse_tree(lines))
