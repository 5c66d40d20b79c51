"""Tests for near-duplicate detection, using a brute-force pairwise comparison as the reference."""

import itertools
import random
import re

import pytest

from fleetgauge.llm.components import EDGE_SCHEMA, find_connected_components
from fleetgauge.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleetgauge.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_dataframe,
    generate_text,
    smallest_connected,
    words,
)


def reference_shingles(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def make_near_duplicate_texts() -> list[str | None]:
    """Generate copies near the similarity threshold, a chain of overlapping texts and short boilerplate-heavy texts."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\ttwo ",
        "two one",
        "Ä b",
        "ä b",
    ]
    for seed, num_copies in enumerate([150, 30, 5, 5, 2, 2, 2]):
        base_words = words(rng.choice([30, 120, 200]), seed)
        for copy_id in range(num_copies):
            edits = {rng.randrange(len(base_words)) for _ in range(rng.randint(0, 5))}
            texts.append(
                " ".join(
                    f"edit{copy_id}" if i in edits else word
                    for i, word in enumerate(base_words)
                )
            )
    chain = words(400, 50)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(60, 60 + seed % 2)} {generate_text(seed % 25, 100 + seed)}"
        for seed in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(85, 400), (85, 12), (60, 25)]
)
def test_groups_match_brute_force_reference(
    spark, concurrently, percent, block_documents
):
    def check(percent, block_documents):
        texts = dict(enumerate(make_near_duplicate_texts(), start=-5))
        shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
        overlaps = (
            (a, b, len(shingles[a] & shingles[b]))
            for a, b in itertools.combinations(shingles, 2)
        )
        edges = [
            (a, b)
            for a, b, n in overlaps
            if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
        ]
        roots = smallest_connected(shingles, edges)
        actual = index_by_id(
            find_near_duplicate_groups(
                make_dataframe(spark, texts.items()),
                SimilarityConfig(percent),
                block_documents,
            )
        )
        assert actual == {
            key: (key, len(shingles[key]), roots[key], key == roots[key])
            for key in shingles
        }

    concurrently(check)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(200, 1)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, None),
        (5, "one"),
        (5, "other"),
        (None, "no id"),
    ]
    documents = make_dataframe(spark, rows)
    deduplicated = index_by_id(drop_near_duplicates(documents))
    assert sorted(deduplicated) == [1, 3, 4, 5] and set(deduplicated.values()) <= set(
        documents.collect()
    )


def test_handles_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).isEmpty()


def test_long_chain_across_partitions_forms_one_component(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = random.Random(0).sample(range(300), 300)
    edges = session.createDataFrame(
        [(max(pair), min(pair)) for pair in itertools.pairwise(ids)], EDGE_SCHEMA
    )
    assert sorted(find_connected_components(edges).collect()) == [
        (node, 0) for node in range(1, 300)
    ]
