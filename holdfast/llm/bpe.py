"""Byte-level byte-pair encoding (BPE) with Spark's higher-order functions, and decoding.

Each word starts as an array of byte token ids. An aggregate then repeatedly merges the adjacent
pair with the lowest rank in a constant map. The corpus's most frequent words are encoded once into
a size-bounded cache that is sent to every task; all other words are encoded inline. Documents are
therefore never exploded or shuffled, and only word counts cross the network.

The rank map and word cache are scalar subqueries, which Spark turns into literals at execution
time. Embedding them in the plan directly would add megabytes to every plan description.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    flatten_binary_column,
    flatten_list_column,
    split_by_weight,
)
from holdfast.llm.frames import (
    with_struct_fields,
    let,
    find_all_matches,
    text_or_empty,
    unique_column_name,
)
from holdfast.runtime import materialize, get_shuffle_partitions

# Pre-tokenization regex used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern, reordered so that ordinary words match without trying seven contractions first.
_OPTIMIZED_SPLIT_PATTERN = (
    r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# These two limits cap the word cache at about 70 MB; typical words need a third of that.
WORD_CACHE_SIZE = 400_000
MAX_CACHED_WORD_BYTES = 24
# Spark map lookups are linear scans, so large maps are hash-bucketed into arrays of small maps.
_KEYS_PER_MAP = 3
# Bit width of ids and ranks, so that two fit in a long. The maximum value means "no merge".
_ID_BITS = 24
_NO_MERGE = (1 << _ID_BITS) - 1
# Sentinel that follows the last byte of a word.
_END_OF_WORD = 256
# Up to this many pieces, merging repeated pairs one at a time is cheaper than rebuilding the word.
_SHORT_WORD_PIECES = 64
_DECODE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a trained byte-level BPE, indexed by rank, which is also the token id."""

    pieces: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({piece for piece in self.pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 piece and rank per line, by default from ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, rank)`` for each multi-byte piece.

        Rank files do not list merges, so each is recovered by applying the lower-ranked merges to
        the piece's bytes.
        """
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        for piece, rank in ranks.items():
            parts = [piece[i : i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank) for left, right in pairwise(parts)
                ]
                if min(pair_ranks) >= rank:
                    raise ValueError(
                        f"The piece {piece!r} is not a merge of earlier ones"
                    )
                i = pair_ranks.index(min(pair_ranks))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                yield ranks[parts[0]], ranks[parts[1]], rank


def encode(
    docs: DataFrame, vocabulary: Vocabulary, cache_size: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    Null or empty text yields an empty array, and duplicate rows get the same ids. Among pairs of
    equal rank, the leftmost is merged first. ``cache_size`` is the number of most frequent words to
    pre-encode; it affects performance but never the ids. The letter and digit classes in the split
    pattern follow the JVM's Unicode version.
    """
    ranks_col = unique_column_name(docs, "merge_ranks")
    cache_col = unique_column_name(docs, "folded_words")
    rank_maps = _build_rank_maps(docs.sparkSession, vocabulary).scalar()
    byte_cells_col = unique_column_name(docs, "byte_cells")
    n_rank_maps = _rank_map_count(vocabulary)
    constants = {
        ranks_col: rank_maps,
        byte_cells_col: _build_byte_cells(docs.sparkSession, vocabulary).scalar(),
    }

    def apply_bpe(word: Column) -> Column:
        cells = _initial_cells(word, F.col(byte_cells_col))
        return let(
            F.col(ranks_col), lambda maps: _encode_word(cells, maps, n_rank_maps)
        )

    pattern = (
        _OPTIMIZED_SPLIT_PATTERN
        if vocabulary.pattern == SPLIT_PATTERN
        else vocabulary.pattern
    )
    words = find_all_matches(text_or_empty(), f"(?U){pattern}")
    frequent_words = (
        docs.select(F.explode(words).alias("word"))
        .filter(F.octet_length("word") <= MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(cache_size)
        .repartition(get_shuffle_partitions(docs.sparkSession))
        .withColumns(constants)
    )
    word_cache = materialize(
        frequent_words.select("word", apply_bpe(F.col("word")).alias("ids"))
    )
    n_word_maps = word_cache.count() // _KEYS_PER_MAP + 1

    def lookup_or_encode(word: Column) -> Column:
        cached_ids = F.try_element_at(
            F.col(cache_col)[F.pmod(F.hash(word), F.lit(n_word_maps))], word
        )
        return F.coalesce(cached_ids, apply_bpe(word))

    # Subqueries are not allowed in lambdas, but Catalyst inlines a column that is used only once.
    encoded = (
        docs.withColumns(
            {**constants, cache_col: _build_word_maps(word_cache, n_word_maps).scalar()}
        )
        .withColumn("token_ids", F.flatten(F.transform(words, lookup_or_encode)))
        .drop(*constants, cache_col)
    )
    return with_struct_fields(encoded, F.struct("token_ids"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null yields empty bytes, and an unknown id raises."""
    return _concat_pieces(token_ids, vocabulary.pieces)


def pack_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the token shard format."""
    ids = range(len(vocabulary.pieces))
    return _concat_pieces(
        token_ids, [token_id.to_bytes(4, "little") for token_id in ids]
    )


def _concat_pieces(token_ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up and concatenate the pieces for each row's token ids.

    Arrow stores the pieces of many rows contiguously, so each row is a slice of one buffer.
    """
    lookup_table = pa.array(pieces, pa.large_binary())

    def concatenate(rows: pa.Array) -> pa.Array:
        results = []
        rows = rows.fill_null([]) if rows.null_count else rows
        for chunk in split_by_weight(
            rows.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
        ):
            ids, lengths = flatten_list_column(rows[chunk])
            data, offsets = flatten_binary_column(lookup_table.take(ids))
            results += map(bytes, np.split(data, offsets[np.cumsum(lengths)[:-1]]))
        return pa.array(results, pa.binary())

    return F.arrow_udf(concatenate, "binary")(token_ids)


def _build_byte_cells(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a one-row lookup array with a cell for each byte and next byte (or end of word)."""
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    single_bytes = [bytes([byte]) for byte in range(256)]
    cells = []
    for left in single_bytes:
        merge_ranks = [
            *(ranks.get(left + right, _NO_MERGE) for right in single_bytes),
            _NO_MERGE,
        ]
        cells += [rank << _ID_BITS | ranks[left] for rank in merge_ranks]
    return materialize(spark.createDataFrame(pa.table({"cells": [cells]})))


def _rank_map_count(vocabulary: Vocabulary) -> int:
    return len(vocabulary.pieces) // _KEYS_PER_MAP | 1


def _build_rank_maps(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a one-row array of maps from packed id pair to merge rank, bucketed by pair."""
    maps = [[] for _ in range(_rank_map_count(vocabulary))]
    for left, right, rank in vocabulary.merges():
        pair = left << _ID_BITS | right
        maps[pair % len(maps)].append((pair, rank))
    column = pa.array([maps], pa.list_(pa.map_(pa.int64(), pa.int64())))
    return materialize(spark.createDataFrame(pa.table({"maps": column})))


def _build_word_maps(word_cache: DataFrame, n_maps: int) -> DataFrame:
    """Build a one-row array of maps from word to token ids, bucketed by word hash."""
    bucket_id = F.pmod(F.hash("word"), F.lit(n_maps)).alias("id")
    entries = word_cache.groupBy(bucket_id).agg(
        F.collect_list(F.struct("word", "ids")).alias("entries")
    )
    buckets = word_cache.sparkSession.range(n_maps).join(entries, "id", "left")
    sorted_buckets = F.sort_array(F.collect_list(F.struct("id", "entries")))
    maps = F.transform(
        sorted_buckets, lambda bucket: F.map_from_entries(bucket.entries)
    )
    return buckets.agg(maps.alias("maps"))


def _initial_cells(word: Column, byte_cells: Column) -> Column:
    """Return the cell for each byte of a word, by direct array indexing rather than map lookup."""

    def to_cells(byte_values: Column) -> Column:
        def lookup_cell(byte: Column, i: Column) -> Column:
            next_byte = F.coalesce(F.get(byte_values, i + 1), F.lit(_END_OF_WORD))
            return F.get(byte_cells, byte * (_END_OF_WORD + 1) + next_byte)

        return F.transform(byte_values, lookup_cell)

    # Latin-1 has one character per byte.
    characters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    return let(F.transform(characters, lambda char: F.ascii(char)), to_cells)


def _encode_word(initial_cells: Column, rank_maps: Column, n_maps: int) -> Column:
    """Apply BPE merges to one word and return its token ids.

    The state holds one *cell* per piece: a long that packs the rank of merging the piece with the
    next one (high bits) and the piece's own id (low bits). Each step merges the leftmost pair with
    the lowest rank or, in a long word, all pairs with that rank. The two are equivalent because
    training ranks a piece after its parts, and the latter avoids quadratic time on long words.
    """

    def make_cell(left: Column, right: Column) -> Column:
        pair = _pack_pair(left, right)
        rank = F.try_element_at(rank_maps[pair % n_maps], pair)
        return _pack_pair(F.coalesce(rank, F.lit(_NO_MERGE)), left)

    def to_cells(ids: Column) -> Column:
        return F.transform(ids, lambda left, i: make_cell(left, F.get(ids, i + 1)))

    def merge_at(cells: Column, pos: Column, merged_id: Column) -> Column:
        """Merge the pair at ``pos``, shifting later cells left so the next step reads one fewer."""
        return F.transform(
            F.slice(cells, 2, _SHORT_WORD_PIECES),
            lambda next_cell, k: F.when(k > pos, next_cell)
            .when(k + 1 < pos, F.get(cells, k))
            .when(k == pos, make_cell(merged_id, _unpack_id(F.get(cells, k + 2))))
            .otherwise(make_cell(_unpack_id(F.get(cells, k)), merged_id)),
        )

    def merge_step(cells: Column, _: Column) -> Column:
        def merge(min_cell: Column) -> Column:
            merged_id = _unpack_rank(min_cell)
            pos = _position(cells, min_cell)
            return (
                F.when(merged_id == _NO_MERGE, cells)
                .when(
                    F.size(cells) <= _SHORT_WORD_PIECES,
                    let(pos, lambda k: merge_at(cells, k, merged_id)),
                )
                .otherwise(let(_merge_pairs(cells, merged_id), to_cells))
            )

        return let(F.array_min(cells), merge)

    def to_token_ids(cells: Column) -> Column:
        return F.transform(
            F.array_compact(cells), lambda cell: _unpack_id(cell).cast("int")
        )

    return let(
        initial_cells, lambda cells: F.aggregate(cells, cells, merge_step, to_token_ids)
    )


def _position(cells: Column, target: Column) -> Column:
    """Return the zero-based index of the first cell equal to ``target``.

    Avoids ``array_position``, which inside a lambda ends its search with a costly JVM exception.
    """
    return F.array_min(F.transform(cells, lambda cell, i: F.when(cell == target, i)))


def _merge_pairs(cells: Column, rank: Column) -> Column:
    """Merge every pair with the given rank and return the resulting token ids."""
    pair_starts = F.transform(
        cells, lambda cell: F.when(_unpack_rank(cell) == rank, "L").otherwise("-")
    )
    # Replacement runs left to right, so the leftmost of overlapping pairs takes precedence.
    tags = F.replace(F.concat_ws("", pair_starts), F.lit("LL"), F.lit("LR"))
    tags = F.replace(tags, F.lit("L-"), F.lit("LR")).cast("binary")

    def apply_merges(tags: Column) -> Column:
        def new_id(cell: Column, i: Column) -> Column:
            tag = F.substring(tags, i + 1, 1)
            return F.when(tag == F.lit(b"-"), _unpack_id(cell)).when(
                tag == F.lit(b"L"), rank
            )

        return F.array_compact(F.transform(cells, new_id))

    return let(tags, apply_merges)


def _pack_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high, _ID_BITS).bitwiseOR(low)


def _unpack_rank(cell: Column) -> Column:
    return F.shiftright(cell, _ID_BITS)


def _unpack_id(cell: Column) -> Column:
    return cell.bitwiseAND(_NO_MERGE)
