"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. The first stage drops null and empty texts, and the second drops duplicate rows. An empty
input table produces an empty output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.frames import stored, text_or_empty
from holdfast.llm.quality_rules import filter_by_quality
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.suffix_dedup import strip_repeats
from holdfast.sources.tables import read_table, spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first row of each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return strip_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (empty for null text), the token count and a round-trip decoding check."""
    vocabulary = bpe.Vocabulary.load()
    token_ids = F.col("token_ids")
    check_columns = {
        "n_tokens": F.size(token_ids).cast("long"),
        "round_trips": bpe.decode(token_ids, vocabulary)
        == text_or_empty().cast("binary"),
    }
    return bpe.encode(spread(docs), vocabulary).withColumns(check_columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
