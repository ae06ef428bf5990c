"""Test the string merge against a plain sort, and removed spans against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import string_runs, suffix_dedup
from holdfast.llm.suffix_dedup import remove_repeats, strip_repeats
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import collect_by_key, collect_rows


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 40),
    st.integers(1, 300),
    st.sampled_from([1, 9, 50]),
)
def test_front_coded_runs_merge_into_sorted_order(seed, n_runs, max_run_size, length):
    rng, runs = np.random.default_rng(seed), []
    for size in rng.integers(1, max_run_size + 1, n_runs):
        run = rng.choice(np.uint8([0, 1, 255]), (size, length), p=[0.92, 0.04, 0.04])
        runs.append(run[np.argsort(string_runs.as_sort_keys(run))])
    strings = np.concatenate(runs)
    lcps = np.concatenate(list(map(string_runs.common_prefixes, runs)))
    decoded = string_runs.front_decode(
        string_runs.front_encode(strings, lcps), lcps, length
    )
    assert np.array_equal(decoded, strings)

    order, merged_lcps = string_runs.merge_runs(
        decoded, lcps, np.cumsum([0, *map(len, runs)])
    )
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
    assert np.array_equal(merged_lcps, string_runs.common_prefixes(strings[order]))


@pytest.mark.parametrize("length", [1, 7, 50])
def test_argsort_strings_matches_stable_sort(length):
    strings = np.random.default_rng(0).choice(
        np.uint8([0, 0, 0, 1, 255]), (3_000, length)
    )
    expected = sorted(range(len(strings)), key=lambda row: bytes(strings[row]))
    assert string_runs.argsort_strings(strings).tolist() == expected


def collect_starts_across_passes(data, length, parts_per_range):
    count = len(data) - length + 1
    doc = {"doc_id": 1, "text_key": 1, "bytes": data, "start": [0], "count": [count]}
    keys = np.sort(np.array([data[i : i + length] for i in range(count)], f"S{length}"))
    sorter = suffix_dedup._DistributedMergeSort(
        length, 1_000, keys[::500], parts_per_range
    )
    runs = [
        run
        for n in range(4)
        for run in sorter.runs([pa.RecordBatch.from_pylist([doc])], n, 4)
    ]
    origins = suffix_dedup._decompress_arrays(
        pa.Table.from_batches(runs)["origins"], suffix_dedup._ORIGIN_DTYPE
    )
    return sorted(np.concatenate(origins)["start"])


@pytest.mark.parametrize(
    ("length", "parts_per_range"), [(1, 1), (3, 2), (12, 1), (50, 3)]
)
def test_each_suffix_is_processed_in_exactly_one_pass(length, parts_per_range):
    data = (
        bytes(random.Random(0).choices([0, 1, 255], k=3_000))
        + bytes(600)
        + b"\xff" * 600
    )
    assert collect_starts_across_passes(data, length, parts_per_range) == [
        *range(len(data) - length + 1)
    ]


def test_pass_does_not_partition_suffixes_of_other_passes(monkeypatch):
    original_parts = suffix_dedup._DistributedMergeSort._parts
    batch_sizes = []

    def spy_parts(sorter, strings):
        batch_sizes.append(len(strings))
        return original_parts(sorter, strings)

    monkeypatch.setattr(suffix_dedup._DistributedMergeSort, "_parts", spy_parts)
    starts = collect_starts_across_passes(random.Random(0).randbytes(4_000), 50, 1)
    assert starts == [*range(3_951)] and sum(batch_sizes) < 1.01 * len(starts)


def generate_overlapping_texts(seed, length):
    """Generate ``(doc_id, text)`` rows with shared substrings shorter and longer than ``length``."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 9_000), "ab" * 200, "z" * 300]
    for i in range(120):
        segments = [generate_text(1_000 + i, 6)]
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            segments.append(
                source[start : start + rng.choice([length - 2, length, 4 * length])]
            )
        texts.append("".join(rng.sample(segments, len(segments))))
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        texts[0][7:],
        "q" * length,
        "q" * length,
        "q" * (length - 1),
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    return [*zip(ids, texts), (ids[5], texts[5]), (ids[6], texts[9]), (None, texts[7])]


@pytest.mark.parametrize(("length", "run_suffixes"), [(50, 300_000), (12, 400)])
def test_removed_spans_match_brute_force(spark, monkeypatch, length, run_suffixes):
    if run_suffixes < suffix_dedup.SUFFIXES_PER_RUN:
        monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 8)
        monkeypatch.setattr(suffix_dedup, "_MIN_PASS_BYTES", 200_000)
    rows = generate_overlapping_texts(length, length)
    expected = dict(zip(rows, brute_force.repeated_spans(rows, length)))
    actual = collect_rows(remove_repeats(documents(spark, rows), length, run_suffixes))
    assert len(actual) == len(rows)
    for row in actual:
        spans, text_bytes = (
            expected[row["doc_id"], row["text"]],
            (row["text"] or "").encode(),
        )
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        offsets = [0, *(offset for span in spans for offset in span), len(text_bytes)]
        segments = [
            text_bytes[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert row["kept_bytes"] == b"".join(segments)
        assert row["kept_text"] == "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def test_heavily_duplicated_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(1, 60)
    rows = [(doc_id, f"{doc_id}{passage}") for doc_id in range(1, 10)]
    rows += [(0, None), *((doc_id, passage) for doc_id in range(10, 3_000))]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(("kept_text", "row"), F.lit("mine"))
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    expected_texts = {
        0: None,
        1: f"1{passage}",
        **{doc_id: str(doc_id) for doc_id in range(2, 10)},
    }
    expected = {doc_id: (text, "mine") for doc_id, text in expected_texts.items()}
    assert collect_by_key(stripped_df, "doc_id", "text", "kept_text") == expected


def test_empty_table(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
