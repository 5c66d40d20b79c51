"""Tests for language identification, using a prediction by partial matching (PPM) reference and held-out data."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fleetgauge.llm.corpus import read_documents
from fleetgauge.llm.language import train_language_models, with_language
from fleetgauge.llm.queries import predicted_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, generate_text

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"one": "abcä", "two": "cdé語"}
EXAMPLES = [
    (seed, generate_text(60, seed, ALPHABETS[lang]), lang)
    for seed, lang in enumerate(["one", "two"] * 4)
]


def contexts(text: str, order: int):
    data = b"\xff" * order + text.encode()
    for end in range(order, len(data)):
        yield data[end], [data[end - length : end] for length in range(order, -1, -1)]


def reference_code_length(text: str, examples: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for byte, suffixes in (
        step for example in examples for step in contexts(example, order)
    ):
        for context in suffixes:
            counts_by_context[context][byte] += 1
    for byte, suffixes in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, suffixes)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_across_slice_boundaries(
    spark, monkeypatch, order
):
    monkeypatch.setattr("fleetgauge.llm.language.SLICE_BYTES", 100)
    models = train_language_models(make_dataframe(spark, EXAMPLES, SCHEMA), order)
    texts = ["", "z", EXAMPLES[0][1], generate_text(80, 77, "abcdéx\0"), ""]
    for text, lengths in zip(texts, models.code_lengths(pa.array(texts))):
        expected = [
            reference_code_length(
                text, [row[1] for row in EXAMPLES if row[2] == lang], order
            )
            for lang in ALPHABETS
        ]
        assert lengths.tolist() == pytest.approx(expected)


def test_handles_edge_case_rows_and_ties(spark):
    invalid_rows = [
        (20, None, "null"),
        (21, "", "empty"),
        (22, "abc", None),
        (None, "abc", "no id"),
    ]
    tied_rows = [(30, "Größe", "twin b"), (31, "Größe", "twin a")]
    models = train_language_models(
        make_dataframe(spark, EXAMPLES + invalid_rows + tied_rows, SCHEMA)
    )
    assert list(models.trees) == ["one", "twin a", "twin b", "two"]
    rows = with_language(
        make_dataframe(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "Größe", "Größe"]]
        ),
        models,
    ).collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, row.text or "")) for row in rows
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert [(row.lang_pred, round(row.score, 3)) for row in rows[-2:]] == [
        ("twin a", 0.5)
    ] * 2


def test_handles_empty_input(spark, no_documents):
    models = train_language_models(no_documents)
    assert with_language(no_documents, models).isEmpty()
    assert (
        with_language(make_dataframe(spark, [(1, "text")]), models).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    held_out = (
        predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(read_documents(spark, sample_dir), "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
