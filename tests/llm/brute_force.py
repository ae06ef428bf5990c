"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash of the text's three-word shingles."""
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distances."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, other in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    stack.append(other_id)
    return component_ids


def repeated_spans(rows: list[tuple], min_length: int) -> list[list[tuple[int, int]]]:
    """For each ``(doc_id, text)`` row, return the byte spans covered by substrings of an earlier document."""
    encoded_docs = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, text_bytes in encoded_docs:
        for i in range(len(text_bytes) - min_length + 1):
            window = text_bytes[i : i + min_length]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    result = []
    for doc_id, text_bytes in encoded_docs:
        duplicate_mask = bytearray(len(text_bytes))
        for i in range(len(text_bytes) - min_length + 1):
            if min_doc_ids[text_bytes[i : i + min_length]] < doc_id:
                duplicate_mask[i : i + min_length] = b"\x01" * min_length
        result.append([match.span() for match in re.finditer(b"\x01+", duplicate_mask)])
    return result


def normalize_text(text: str | None) -> str:
    """Lowercase the text and join its alphanumeric runs with single spaces."""
    runs = groupby((text or "").lower(), str.isalnum)
    return " ".join("".join(run) for is_word, run in runs if is_word)


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
