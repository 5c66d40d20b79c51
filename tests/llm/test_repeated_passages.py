"""Tests for repeated passage removal against a brute-force reference that indexes every window."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm.corpus import read_documents
from fleetgauge.llm.queries import removed_repeats
from fleetgauge.llm.repeated_passages import TaskSizes, remove_repeated_passages
from fleetgauge.llm.suffix_levels import TieredSuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_dataframe,
    generate_text,
)


def without_repeats(rows, window: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                != doc_id
            ):
                is_removed[start : start + window] = b"\1" * window
        retained_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", is_removed)
        )
        results.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                tuple(match.span() for match in re.finditer(b"\1+", is_removed)),
            )
        )
    return results


def make_overlapping_documents() -> list[tuple]:
    """Build documents with excerpts near the minimum repeat length, a widely shared passage, and periodic text."""
    rng = random.Random(0)
    source = generate_text(400, 1, "abcdé")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 40, 45, 49, 50, 51, 120])]

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 5))) for _ in range(150)
    ]
    texts += [
        f"{generate_text(8, seed)} {source[:90]} {generate_text(8, -seed)}"
        for seed in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "ab" * 300,
        "ba" * 30,
        generate_text(40, 500) * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-3),
        (900, generate_text(40, 501)),
        (900, generate_text(40, 501)),
        (None, source),
    ]


TASK_SIZE_CASES = {
    "one block": TaskSizes(),
    "many blocks": TaskSizes(30_000, 200),
    "hot keys": TaskSizes(30_000, 1000, 100),
}


@pytest.mark.parametrize(
    ("window", "sizes"), [*((50, name) for name in TASK_SIZE_CASES), (8, "hot keys")]
)
def test_removal_matches_brute_force_reference(spark, window, sizes):
    rows = make_overlapping_documents()
    actual = remove_repeated_passages(
        make_dataframe(spark, rows), window, TASK_SIZE_CASES[sizes]
    ).collect()
    assert Counter((*row[:3], tuple(row.removed)) for row in actual) == Counter(
        without_repeats(rows, window)
    )


def test_suffix_index_keeps_one_sorted_level_per_size_tier():
    text = np.random.default_rng(0).integers(0, 3, 6409, np.uint8)
    index = TieredSuffixIndex(text, 10)
    first_positions = {}
    for batch in np.split(np.arange(6400), 100):
        assert index.add(batch).tolist() == [
            first_positions.setdefault(text[pos : pos + 10].tobytes(), pos)
            for pos in batch
        ]
        assert len({len(level).bit_length() for level in index.levels}) == len(
            index.levels
        )
    for level in index.levels:
        assert level.tolist() == sorted(level, key=lambda pos: text[pos:].tobytes())


def test_handles_null_text_empty_text_and_empty_corpus(spark, no_documents):
    actual = index_by_id(
        remove_repeated_passages(make_dataframe(spark, [(1, None), (2, "")]))
    )
    assert actual == {1: (1, 0, b"", []), 2: (2, 0, b"", [])}
    assert remove_repeated_passages(no_documents).isEmpty()


def test_sample_report_matches_reference(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert index_by_id(removed_repeats(spark, sample_dir)) == {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, removed_spans in without_repeats(rows, 50)
    }
