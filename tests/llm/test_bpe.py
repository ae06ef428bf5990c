"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from holdfast.llm import bpe
from holdfast.llm.frames import find_all_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import collect_rows


def edge_case_texts():
    rng = random.Random(0)
    alphabet = [
        *"aabsteA01 .'=-\n\t",
        "  ",
        "é",
        "ß",
        "語",
        "🙂",
        "\u2028",
        "\x1c",
        "٣",
        "'ll",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)
    ]
    repeated_chars = [char * length for char in "a= \n0" for length in (2, 3, 7, 33)]
    long_texts = [generate_text(1, 30_000), "ab" * 10_000, " " * 5_000 + "x"]
    return [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's I'M",
        *random_texts,
        *repeated_chars,
        *long_texts,
        "same",
        "same",
    ]


@pytest.mark.parametrize(
    ("file", "shared_words"),
    [
        ("byte_bpe_50k.tiktoken", bpe.WORD_CACHE_SIZE),
        ("byte_bpe_multi_50k.tiktoken", 0),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, file, shared_words):
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = documents(spark, [(None, text) for text in edge_case_texts()])
    docs_df = docs_df.withColumns(
        dict.fromkeys(("token_ids", "folded_words", "word"), F.lit("mine"))
    )
    token_ids = F.col("token_ids")
    derived_cols = {
        "decoded": bpe.decode(token_ids, vocabulary),
        "packed": bpe.pack_token_ids(token_ids, vocabulary),
    }
    rows = collect_rows(
        bpe.encode(docs_df, vocabulary, shared_words).withColumns(derived_cols)
    )
    assert len(rows) == len(edge_case_texts()) and rows[0].keys() == {
        *docs_df.columns,
        *derived_cols,
    }
    for row in rows:
        expected = reference_encoding.encode_ordinary(row["text"] or "")
        assert row["token_ids"] == expected, row["text"][:80]
        assert row["decoded"] == (row["text"] or "").encode()
        assert row["packed"] == struct.pack(f"<{len(expected)}I", *expected)
        assert row["folded_words"] == row["word"] == "mine"


def test_encode_handles_empty_input_and_does_not_copy_lookup_tables_into_rows(spark):
    encoded_df = bpe.encode(
        documents(spark, []), bpe.Vocabulary([bytes([b]) for b in range(256)])
    )
    assert not any(
        name in get_physical_plan(encoded_df)
        for name in ("folded_words", "merge_ranks", "Python")
    )
    assert collect_rows(encoded_df) == []


def test_optimized_split_pattern_matches_original(spark):
    patterns = bpe.SPLIT_PATTERN, bpe._OPTIMIZED_SPLIT_PATTERN
    original_matches, optimized_matches = (
        find_all_matches(F.col("text"), f"(?U){pattern}") for pattern in patterns
    )
    texts = [*edge_case_texts(), "it's 'tis we're 've I'm we'll he'd ''s 'r 'l'd"]
    docs_df = documents(spark, [(None, text) for text in texts])
    assert docs_df.filter(~original_matches.eqNullSafe(optimized_matches)).isEmpty()


def test_initial_cells_use_precomputed_byte_pair_ranks(spark):
    vocabulary = bpe.Vocabulary(
        [*(bytes([255 - b]) for b in range(256)), "é".encode(), b"ab"]
    )
    lookup_df = bpe._build_byte_cells(spark, vocabulary)
    cells = lookup_df.select(
        bpe._initial_cells(F.lit("abé\0"), F.col("cells"))
    ).first()[0]
    no_merge = bpe._NO_MERGE
    assert [cell >> bpe._ID_BITS for cell in cells] == [
        257,
        no_merge,
        256,
        no_merge,
        no_merge,
    ]
    assert [cell & no_merge for cell in cells] == [
        255 - byte for byte in "abé\0".encode()
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary([b"a", b"b", b"ab"])
