"""Report jobs that run each operator over a full table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, quality_rules, simhash, suffix_dedup, warc
from holdfast.llm.capture_index import CaptureIndex
from holdfast.llm.decontamination import flag_contaminated
from holdfast.llm.frames import text_or_empty
from holdfast.llm.html_examples import generate_example_pages
from holdfast.llm.main_text import extract_main_text, fit_block_tree
from holdfast.llm.toxicity import fit_toxicity
from holdfast.llm.url_examples import generate_example_urls
from holdfast.llm.url_filter import UrlRule, fit_url_classifier, classify_urls
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_table, spread

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Hold out the label of one in every N documents when training the toxicity model.
HOLDOUT_MODULUS = 5


def token_report(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(rank_file)
    token_ids = F.col("token_ids")
    return bpe.encode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base quality metrics, whether it is kept, and its failed rules."""
    return quality_rules.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and a digest of the remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the holdout labels."""
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(
        0
    )
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a ``benchmark`` passage, and how many items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "fewest_edits",
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using page text to segment hostnames."""
    pages = _read_pages(spark, data_dir)
    corpus = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    classified = classify_urls(
        pages, fit_url_classifier(generate_example_urls(spark), corpus), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def archive_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each URL and report the WARC records read back.

    Writes the ``archives`` directory and the capture index.
    """
    workspace = Workspace(spark, out_dir)
    pages = _read_pages(spark, data_dir)
    archive_dir = workspace.zone("archives")
    index = CaptureIndex(workspace).build(warc.write_archives(pages, archive_dir))
    records = warc.read_records(index.lookup(pages), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    tree = fit_block_tree(generate_example_pages(spark))
    return extract_main_text(_read_pages(spark, data_dir), tree).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
