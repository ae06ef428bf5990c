"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Following Norouzi, Punjani and Fleet (2012), each half of a fingerprint is the key of one hash table.
Two fingerprints within ``d`` bits are within ``d // 2`` bits in one half, so probing that small
Hamming ball in both tables and verifying the full distance finds every near-duplicate pair.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import flatten_list_column, split_by_weight, segment_sum
from holdfast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_star_edges,
)
from holdfast.llm.frames import (
    WORD_PATTERN,
    join_by_document,
    let,
    find_all_matches,
    shingles,
    text_key,
    text_or_empty,
    unique_column_name,
)
from holdfast.operators.skew import salted_join
from holdfast.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Above this bucket size, enumerating Hamming neighbours is cheaper than pairwise comparison.
MAX_BUCKET_SIZE = 1_024

_BITS, _SEGMENT_BITS = 64, 32
_HASH_BATCH_SIZE = 1 << 16


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the SimHash ``fingerprint`` of each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties
    give 0. Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has ``fingerprint`` 0.
    """

    def hash_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words - 1)
        single_shingle = F.array(F.concat_ws(" ", words))
        doc_shingles = F.when(is_short, single_shingle).otherwise(
            shingles(words, shingle_words)
        )
        return F.transform(doc_shingles, lambda shingle: F.xxhash64(shingle))

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(2, "fingerprint", _majority_bits(batch["hashes"]))

    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashed = docs.select(
        F.col("doc_id").cast("long"),
        text_key(),
        let(find_all_matches(lowered, WORD_PATTERN), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        compute_fingerprints, "doc_id long, text_key long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``is_first``
    marks that document. Null and empty texts have fingerprint 0 and are matched like any other.
    A null ``doc_id`` sorts last. Rows that share a ``doc_id`` are connected only through their
    texts. Other columns are ignored.
    """
    fingerprinted = materialize(fingerprint_documents(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance, max_bucket)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_keys = (
        distinct.join(labels, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").alias("head"))
    )
    canonical = distinct.join(
        salted_join(labels, min_keys, ["label"]), "fingerprint", "left"
    )
    canonical = canonical.select(
        "fingerprint", F.coalesce("head", "first").alias("head")
    )
    return salted_join(fingerprinted, canonical, ["fingerprint"]).select(
        *fingerprinted.columns,
        F.col("head.doc_id").alias("component_id"),
        (F.col("head") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with the smallest ``doc_id``, preserving all columns."""
    canonical = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    temp_col = unique_column_name(docs, "first")
    matched = join_by_document(
        docs, canonical.groupBy("doc_id", "text_key").count(), temp_col, "inner"
    )
    is_unique = F.col(temp_col)["count"] == 1
    deduplicated = matched.filter(~is_unique).dropDuplicates([temp_col])
    return matched.filter(is_unique).union(deduplicated).drop(temp_col)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    fingerprint = F.col("fingerprint")
    halves = [
        F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << _SEGMENT_BITS) - 1)
        for shift in range(0, _BITS, _SEGMENT_BITS)
    ]
    bucket_cols = ["segment", "key"]
    entries = fingerprints.select(
        fingerprint, F.posexplode(F.array(*halves)).alias(*bucket_cols)
    )
    # The larger key of a pair probes for the smaller one, so half of each Hamming ball is enough.
    probes = (
        entries.withColumn(
            "flip",
            F.explode(_hamming_ball_masks(_SEGMENT_BITS, max_distance // len(halves))),
        )
        .filter("(key ^ flip) <= key")
        .selectExpr("fingerprint", "segment", "key ^ flip AS key")
    )
    oversized = materialize(
        entries.groupBy(*bucket_cols).count().filter(F.col("count") > max_bucket)
    )
    has_oversized = not oversized.isEmpty()
    if has_oversized:
        entries = salted_join(entries, oversized, bucket_cols, "left_anti")
    buckets = entries.groupBy(*bucket_cols).agg(
        F.collect_list(fingerprint).alias("members")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(
                batch["members"].value_lengths().to_numpy(), 16 * _HASH_BATCH_SIZE
            ):
                members, sizes = flatten_list_column(batch["members"][chunk])
                queries = np.repeat(batch["fingerprint"][chunk].to_numpy(), sizes)
                is_match = (
                    np.bitwise_count((queries ^ members).view(np.uint64))
                    <= max_distance
                )
                yield reduce_to_star_edges(queries[is_match], members[is_match])

    candidates = probes.join(buckets, bucket_cols).select("fingerprint", "members")
    edges = candidates.mapInArrow(verify_candidates, EDGE_SCHEMA)
    if not has_oversized:
        return edges
    skewed = (
        salted_join(probes, oversized, bucket_cols, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return edges.union(_link_oversized_buckets(skewed, max_distance))


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges for fingerprints in or near oversized buckets, without pairwise comparison.

    Two fingerprints are within ``max_distance`` if and only if the Hamming ball of half that radius
    around one intersects the ball of the remaining radius around the other. Fingerprints whose
    balls intersect at a point connect to one hub, so the work per fingerprint is constant
    regardless of bucket size.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        with_masks = fingerprints.withColumn(
            "flip", F.explode(_hamming_ball_masks(_BITS, radius))
        )
        return with_masks.selectExpr(
            "fingerprint AS node", "fingerprint ^ flip AS point"
        )

    hubs = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("node").alias("other"))
    )
    return (
        expand_hamming_ball(max_distance - max_distance // 2)
        .join(hubs, "point")
        .drop("point")
        .distinct()
    )


def _hamming_ball_masks(bits: int, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    flips = (
        positions
        for size in range(radius + 1)
        for positions in combinations(range(bits), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    )
    return F.from_json(F.lit(str(masks.view(np.int64).tolist())), "array<long>")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(hashes), np.int64)
    for chunk in split_by_weight(hashes.value_lengths().to_numpy(), _HASH_BATCH_SIZE):
        values, lengths = flatten_list_column(hashes[chunk])
        for bit in range(_BITS):
            has_majority = 2 * segment_sum((values >> bit) & 1, lengths) > lengths
            fingerprints[chunk] |= has_majority.astype(np.int64) << bit
    return pa.array(fingerprints)
