"""Tests for PII detection and masking. All names, numbers and credentials here are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.corpus import read_documents
from fleetgauge.llm.pii import (
    fit_detector_on_synthetic_data,
    mask_personal_data,
    with_personal_data,
)
from fleetgauge.llm.pii_examples import planted_example
from fleetgauge.llm.pii_patterns import find_pattern_spans
from fleetgauge.llm.queries import personal_data_spans
from fleetgauge.llm.semi_crf import SemiMarkovCrf, SpanFeatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_dataframe,
    generate_text,
)


@pytest.fixture(scope="module")
def detector(spark, sample_dir):
    return fit_detector_on_synthetic_data(read_documents(spark, sample_dir))


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def is_valid_card(value):
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a@b.c",
    "@",
    ".",
    "_",
    " ",
    "-",
    "+1",
    "(2)",
    "1.2.3",
    "255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "é",
    "x",
]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def enumerate_segmentations(start: int, end: int):
    if start == end:
        yield []
    for length, label in [(1, 0), *itertools.product((1, 2, 3), (1, 2))]:
        if start + length <= end:
            yield from (
                [(start, length, label), *rest]
                for rest in enumerate_segmentations(start + length, end)
            )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = SemiMarkovCrf(3)
    crf.weights[:50], crf.transitions[:] = rng.normal(size=(50, 3)), rng.normal(
        size=(3, 3)
    )
    features = SpanFeatures(
        list(rng.integers(0, 50, (2, 1, 6, 3))), rng.random((1, 6, 3)) < 0.8
    )
    scores = crf.scores(features)[0]
    segmentations = list(enumerate_segmentations(0, 6))

    def score_segmentation(segments):
        transitions = itertools.pairwise([0, *(label for *_, label in segments)])
        return sum(scores[a, n - 1, label] for a, n, label in segments) + sum(
            crf.transitions[pair] for pair in transitions
        )

    assert crf.decode(features) == [
        [
            segment
            for segment in max(segmentations, key=score_segmentation)
            if segment[2]
        ]
    ]
    potentials = np.exp([score_segmentation(segments) for segments in segmentations])
    expected = np.zeros(scores.shape)
    for segments, probability in zip(segmentations, potentials / potentials.sum()):
        for start, length, label in segments:
            expected[start, length - 1, label] += probability
    np.testing.assert_allclose(crf.marginals(features)[0][0], expected, atol=1e-4)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Größe 🙂 jo@example.com or 192.0.2.7.", "Größe 🙂 [EMAIL] or [IP]."),
        ("we asked Dr. Quillfeather about it", "we asked Dr. [NAME] about it"),
        (
            "and Laura Brindle lives at 12 Maple Road now",
            "and [NAME] lives at [ADDRESS] now",
        ),
        ("she was born on March 3, 1971 there", "she was born on [BIRTH_DATE] there"),
        (
            'set token = "9f8e7d6c5b4a39281706f5e4" first',
            'set token = "[SECRET]" first',
        ),
        (
            "write to jo at example dot org or (202) 555-0143",
            "write to [SPELLED_EMAIL] or [PHONE_NUMBER]",
        ),
        (
            "so +1 (202) 555-0143 4111111111111111 then",
            "so [PHONE_NUMBER] [CARD_NUMBER] then",
        ),
        ("set lists = [[3], [5], [7]] with [sign][z][0] up to 2147483647", None),
        ("Licensed under the Apache License, Version 2.0.", None),
        (
            "General Public License, version 3. In 2019 it cost $1,250.00, or 12% more.",
            None,
        ),
    ],
)
def test_masking(detector, text, masked):
    assert detector.mask(pa.array([text])).to_pylist() == [masked or text]


def test_held_out_precision_and_recall(detector):
    examples = [
        planted_example(generate_text(40, seed), seed)
        for seed in range(10**6, 10**6 + 1500)
    ]
    examples = [
        (text, spans) for text, spans in examples if not find_pattern_spans(text)
    ]
    predictions = detector.find(pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives > 0.93 * sum(
        map(len, predictions)
    ) and true_positives > 0.93 * sum(len(spans) for _, spans in examples)


def test_scans_long_texts_without_truncation(detector):
    assert detector.mask(pa.array(["ring (202) 555-0143 or " * 500])).to_pylist() == [
        "ring [PHONE_NUMBER] or " * 500
    ]
    assert not find_pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1")


def test_edge_case_rows_without_pii_are_unchanged(spark, detector):
    rows = [(1, text, len(text or "")) for text in EDGE_CASE_TEXTS] + [
        (None, "to jo@example.com", 17)
    ] * 2
    documents = make_dataframe(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    )
    masked = mask_personal_data(documents, detector)
    assert (
        masked.dtypes == documents.dtypes
        and masked.collect()[:-2] == documents.collect()[:-2]
    )
    assert [row[:3] for row in masked.tail(2)] == [(None, "to [EMAIL]", 10)] * 2
    spans = [row.spans for row in with_personal_data(documents, detector).collect()]
    assert spans == [[]] * 10 + [[("email", 3, 17)]] * 2


def test_handles_empty_input(no_documents):
    assert mask_personal_data(
        no_documents, fit_detector_on_synthetic_data(no_documents, examples=50)
    ).isEmpty()


def test_report_includes_all_pattern_spans_and_limits_false_positives(
    spark, sample_dir
):
    report = index_by_id(personal_data_spans(spark, sample_dir))
    for document in read_documents(spark, sample_dir).collect():
        spans, row = reference_pii_spans(document.text or ""), report[document.doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            serialized.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert row.spans == serialized or re.search(r"\d{4}|=|AKIA", document.text)
