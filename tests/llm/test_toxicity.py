"""Tests for the toxicity lexicon. The insults and their obfuscated variants are synthetic."""

import math
import random

import pytest

from fleetgauge.llm.corpus import read_labels
from fleetgauge.llm.queries import toxicity_scores
from fleetgauge.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    with_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, generate_text, words


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT, Loser!",
        "1d10t 1o5er",
        "id!ot lo$er",
        "іdіоt lοser",
        "ｉｄｉｏｔ lo​ser",
        "idiot$$$ @loser",
        "«idiot»—l0s3r",
    ],
)
def test_obfuscated_text_scores_same_as_plain_text(disguised):
    assert (
        Lexicon().score(disguised)
        == Lexicon().score("idiot loser")
        > TOXICITY_THRESHOLD
    )


def test_terms_match_whole_words_outside_exception_phrases():
    lexicon = Lexicon({"trash": 1, "ass": 1, "shut up": 1}, ["trash can"])
    assert lexicon.score("the class trashed 455 Trash  Can") == 0
    assert (
        lexicon.score("trash can trash")
        == lexicon.score("that is trash")
        == lexicon.score("oh shut\nup")
        > 0
    )


def test_stems_match_short_suffixes_without_double_counting():
    lexicon = Lexicon({"idiot*": 0.5, "idiots": 1}, ["idiot proof", "idiotia"])
    assert (
        lexicon.score("idiot")
        == lexicon.score("1diotas")
        == Lexicon({"x": 0.5}).score("x")
    )
    assert lexicon.score("idiots") == Lexicon({"x": 1}).score("x")
    assert lexicon.score("idiotype antidiot idiotia idiot proof") == 0


def test_scores_match_term_count_reference():
    weights = {term: (i % 4 + 1) / 4 for i, term in enumerate(set(words(30, 1, "abc")))}
    for seed in range(20):
        tokens = words(5 * seed, seed, "abcd")
        weighted_sum = sum(
            weight * math.sqrt(tokens.count(term)) for term, weight in weights.items()
        )
        expected = 1 - math.exp(-weighted_sum / math.sqrt(1 + len(tokens) / 2000))
        assert Lexicon(weights).score(" ".join(tokens)) == pytest.approx(expected)


def test_long_text_is_fully_scanned_and_length_normalized():
    assert (
        0
        < Lexicon().score(generate_text(30_000, 1) + " idiot moron")
        < TOXICITY_THRESHOLD
    )


def test_learn_lexicon_finds_new_terms_without_bias_from_duplicates(spark):
    rng = random.Random(0)
    insults = ["zorblat", "wuxé", "kryn"]
    texts = [
        generate_text(40, seed)
        + (f" {rng.choice(insults)} {generate_text(5, -seed)}" * (seed % 5 == 0))
        for seed in range(300)
    ]
    texts += ["a zorblat met a harmless gardener"] * 40
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)
    ] + [(1, None), (None, 1)]
    lexicon = learn_lexicon(
        make_dataframe(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    assert set(lexicon.weights) - set(Lexicon().weights) == set(insults)


def test_learns_stem_from_rare_forms_unless_a_common_form_is_non_toxic(spark):
    forms = [
        f"{stem}{suffix}"
        for stem in ("zorblat", "wuxelm")
        for suffix in ("a", "as", "o", "os", "e", "en", "i")
    ]
    texts = [
        f"{generate_text(20, seed)} {form} {generate_text(5, -seed)}"
        for seed, form in enumerate(forms + ["wuxelmu"] * 100)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 14)) for doc_id in range(114)],
        "doc_id bigint, toxic int",
    )
    lexicon = learn_lexicon(
        make_dataframe(spark, enumerate(texts)), labels_df, Lexicon({"Kryn*": 0.5})
    )
    assert (
        lexicon.score("zorblatum zorblaty") > TOXICITY_THRESHOLD
        and lexicon.score("wuxelmu wuxelma") == 0
    )
    assert lexicon.weights["kryn*"] == 0.5


def test_edge_case_rows_are_scored_and_only_toxic_rows_are_dropped(spark):
    documents_df = make_dataframe(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "fine"),
            (50, "stupid moron"),
            (50, "stupid moron"),
        ],
    )
    assert (
        sorted(row.score > 0 for row in with_toxicity(documents_df).collect())
        == [False] * 11 + [True] * 2
    )
    assert drop_toxic(documents_df).collect() == documents_df.collect()[:-2]


def test_empty_corpus(spark, no_documents, sample_dir):
    assert learn_lexicon(no_documents, read_labels(spark, sample_dir)) == Lexicon()
    assert with_toxicity(no_documents).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    rows = held_out_df.collect()
    assert all(row.predicted == (row.score >= TOXICITY_THRESHOLD) for row in rows)
    assert not any(row.predicted for row in rows if not row.toxic)
    assert sum(row.predicted == row.toxic for row in rows) / len(rows) > 0.92
