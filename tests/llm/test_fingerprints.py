"""Tests for piecewise hash fingerprints, using a byte-by-byte reference implementation and edited texts."""

import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.arrays import splitmix64
from fleetgauge.llm.fingerprints import (
    edit_distance,
    fingerprint_of,
    likeness_of,
    with_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, generate_text

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def compute_text_similarity(left: str, right: str) -> float:
    return likeness_of(fingerprint_of(left.encode()), fingerprint_of(right.encode()))


def reference_signature(data: bytes, block_size: int) -> str:
    window, hashes, is_boundary = b"\xff" * 7, [], True
    for byte in data:
        window = window[1:] + bytes([byte])
        rolling_hash = int(splitmix64(np.frombuffer(b"\xff" + window, "<u8"))[0])
        hashes += [0] * is_boundary
        hashes[-1] = (hashes[-1] + rolling_hash) % 2**64
        is_boundary = rolling_hash * block_size < 2**64
    return "".join(
        BASE64_ALPHABET[chunk_hash % 64]
        for i, chunk_hash in enumerate(hashes)
        if hashes[:i].count(chunk_hash) < 8
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:-1], generate_text(900, 1), "the same line again\n" * 300],
    ids=range(10),
)
def test_signatures_match_bytewise_reference(text):
    block_size, fine, coarse = fingerprint_of(text.encode()).split(":")
    assert (fine, coarse) == (
        reference_signature(text.encode(), int(block_size)),
        reference_signature(text.encode(), 2 * int(block_size)),
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i]
                if left_char == right_char
                else min(prev_row[i + 1], row[-1]) + 1
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("length", [20, 300, 20_000])
def test_similarity_approximates_overlap_fraction(length):
    texts = [generate_text(length, seed) for seed in range(21)]
    pairs = list(zip(texts, texts[1:]))
    for overlap in (0.5, 0.75, 0.95):
        edited_pairs = [
            (a, a[: int(overlap * len(a))] + b[: int((1 - overlap) * len(a))])
            for a, b in pairs
        ]
        assert np.mean(
            [compute_text_similarity(*pair) for pair in edited_pairs]
        ) == pytest.approx(overlap, abs=0.1)
    assert all(
        compute_text_similarity(text, "inserted " + text) > 0.7 for text in texts
    )
    assert not any(compute_text_similarity(*pair) for pair in pairs)


def test_repeated_prefix_does_not_dominate_similarity():
    line = generate_text(60, 1) + "\n"
    suffix = generate_text(3000, 2)
    assert (
        compute_text_similarity(
            line * 300 + suffix, generate_text(60, 3) * 300 + suffix
        )
        > 0.7
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, text, text or "") for text in EDGE_CASE_TEXTS * 2]
    actual = with_fingerprints(
        make_dataframe(spark, rows, "doc_id bigint, text string, later string"),
        ["later"],
    ).collect()
    assert [row.fingerprint for row in actual] == [
        fingerprint_of(later.encode()) for *_, later in rows
    ]
    assert all(
        row.near_later == 1 and row.later_fingerprint == row.fingerprint
        for row in actual
    )
    assert compute_text_similarity("", "x") == 0 and likeness_of(None, "2::") is None


def test_handles_empty_input(no_documents):
    assert with_fingerprints(no_documents).isEmpty()
