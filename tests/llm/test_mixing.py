"""Tests for source mixing: target allocation against an iterative reference, and schedule proportions."""

import itertools
import random
from collections import Counter

import pytest

from fleetgauge.llm.mixing import (
    allocate_capped_targets,
    apply_mix,
    plan_mix,
    cyclic_weights,
    extract_scheduled_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_dataframe,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, source string"


def redistribute_capped_weights(sizes: list[int], weights: list[int]) -> list[float]:
    capped: set[int] = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        words_per_weight = (sum(sizes) - 3 * sum(sizes[i] for i in capped)) / sum(
            weights[i] for i in uncapped
        )
        if not (
            over_cap := {
                i for i in uncapped if words_per_weight * weights[i] > 3 * sizes[i]
            }
        ):
            return [
                3 * size if i in capped else words_per_weight * weights[i]
                for i, size in enumerate(sizes)
            ]
        capped |= over_cap


@pytest.mark.parametrize("seed", range(10))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    sizes = [int(10 ** rng.uniform(-1, 5)) for _ in range(12)]
    weights = rng.choices([1, 2, 5], k=12)
    assert list(
        map(float, allocate_capped_targets(sizes, weights, sum(sizes), 3))
    ) == pytest.approx(redistribute_capped_weights(sizes, weights))


def make_corpus() -> list[tuple]:
    sources = (
        ["hot"] * 300 + ["a"] * 150 + ["B"] * 100 + ["é"] * 60 + [None] * 40 + ["tiny"]
    )
    rows = [(i, generate_text(i % 90, i), source) for i, source in enumerate(sources)]
    return [
        *rows,
        *((1000 + i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (2000, None, "empty"),
    ]


@pytest.fixture(scope="module")
def planned(spark):
    documents = make_dataframe(
        spark, [*make_corpus(), make_corpus()[5], (None, "no id", "a")], SCHEMA
    )
    return documents, plan_mix(documents, cyclic_weights(5, 2, 1), block_words=64)


def test_each_source_meets_target_word_count(planned):
    rows_by_id = index_by_id(planned[1].documents)
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in make_corpus()
    }
    assert {doc_id: row.size for doc_id, row in rows_by_id.items()} == sizes
    names = ["B", "a", "empty", "hot", "tiny", "é", None]
    source_rows = [
        [rows_by_id[doc_id] for doc_id, _, source in make_corpus() if source == name]
        for name in names
    ]
    totals = [sum(row.size for row in rows) for rows in source_rows]
    for rows, total, target in zip(
        source_rows, totals, redistribute_capped_weights(totals, [5, 2, 1, 5, 2, 1, 5])
    ):
        assert all(
            row.source_size == total and row.target == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        assert all(row.taken <= 3 * row.size for row in rows)
        assert all(
            abs(row.taken / row.size - target / total) < 1 for row in rows if row.size
        )


def test_every_schedule_prefix_preserves_source_proportions(planned):
    source_by_id = {doc_id: source for doc_id, _, source in make_corpus()}
    slots = []
    for _, entries in itertools.groupby(
        sorted(planned[1].schedule.collect()), lambda entry: entry.slot
    ):
        entries = list(entries)
        (source,) = {source_by_id[entry.doc_id] for entry in entries}
        *positions, word_count = itertools.accumulate(
            (entry.words for entry in entries), initial=0
        )
        assert [entry.position for entry in entries] == positions
        slots.append((source, word_count))
    slot_counts = Counter(source for source, _ in slots)
    running_counts = Counter()
    for i, (source, word_count) in enumerate(slots, start=1):
        running_counts[source] += 1
        assert word_count == 64 or running_counts[source] == slot_counts[source]
        assert all(
            abs(running_counts[name] - i * count / len(slots)) < 5
            for name, count in slot_counts.items()
        )


def test_schedule_is_independent_of_partitioning(planned):
    documents, mix = planned
    repartitioned_mix = plan_mix(
        documents.repartition(3), cyclic_weights(5, 2, 1), block_words=64
    )
    assert sorted(repartitioned_mix.schedule.collect()) == sorted(
        mix.schedule.collect()
    )


def test_apply_mix_replicates_whole_rows(planned):
    documents, mix = planned
    rows = apply_mix(documents, mix).collect()
    assert set(rows) <= set(documents.collect())
    expected = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.documents.filter("size > 0").collect()
    }
    assert Counter(row.doc_id for row in rows) == Counter(expected)


def test_passages_contain_scheduled_words(planned):
    documents, mix = planned
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text, _ in make_corpus()
    }
    passages = extract_scheduled_passages(documents, mix).collect()
    assert sorted(row[:-1] for row in passages) == sorted(mix.schedule.collect())
    assert all(
        row.text.encode().split()
        == words_by_id[row.doc_id][row.first_word :][: row.words]
        for row in passages
    )


def test_single_epoch_passages_reconstruct_original_texts(spark):
    documents = make_dataframe(
        spark, [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)], SCHEMA
    )
    passages = extract_scheduled_passages(
        documents, plan_mix(documents, {None: 1}, block_words=7)
    )
    passages_by_doc = itertools.groupby(
        passages.orderBy("doc_id", "first_word").collect(), lambda row: row.doc_id
    )
    expected = {
        i: text for i, text in enumerate(EDGE_CASE_TEXTS) if text and not text.isspace()
    }
    assert {
        doc_id: "".join(row.text for row in rows) for doc_id, rows in passages_by_doc
    } == expected


def test_sources_without_weights_are_not_sampled(planned):
    mix = plan_mix(planned[0], {"a": 1}, share=0.1)
    assert {row.doc_id for row in mix.documents.filter("taken > 0").collect()} <= set(
        range(300, 450)
    )


def test_handles_empty_input(no_documents):
    mix = plan_mix(no_documents, cyclic_weights(1))
    assert (
        mix.documents.isEmpty()
        and extract_scheduled_passages(no_documents, mix).isEmpty()
    )
