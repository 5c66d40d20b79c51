"""Tests for the embedding similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from fleetgauge.llm.similar_vectors import similar_vector_groups
from tests.llm.corpora import index_by_id, make_dataframe, smallest_connected

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_vectors"),
    [(3, 0.99, 10), (6, 0.9, 20), (32, 0.9, 100), (8, -0.2, 60)],
)
def test_links_match_brute_force_reference(
    spark, concurrently, dimensions, min_cosine, block_vectors
):
    def check(dimensions, min_cosine, block_vectors):
        rng = np.random.default_rng(dimensions)
        vectors = rng.normal(size=(900, dimensions))
        vectors[:300] = vectors[0] + rng.choice([0, 0.01, 0.3], (300, 1)) * rng.normal(
            size=(300, dimensions)
        )
        vectors[300:400] = 3 * vectors[400:500] + rng.normal(size=(100, dimensions))
        rng.shuffle(vectors)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        roots = smallest_connected(range(900), np.argwhere(adjacency).tolist())
        groups_df = similar_vector_groups(
            make_dataframe(spark, enumerate(vectors.tolist()), SCHEMA),
            min_cosine,
            block_vectors,
        )
        assert index_by_id(groups_df) == {
            vec_id: (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
            for vec_id, root in roots.items()
        }

    concurrently(check)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (23, [3.0, 4.0, 0.0]),
    ]
    # The cosine similarity of vectors 30 and 31 is exactly 0.9.
    boundary_rows = [
        (30, [1.0, 0.0, 0.0, 0.0]),
        (31, [9.0, 3.0, 3.0, 1.0]),
        (32, [8.9999999, -3.0, -3.0, -1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        *boundary_rows,
        (None, [3.0, 4.0]),
    ]
    actual = index_by_id(similar_vector_groups(make_dataframe(spark, rows, SCHEMA)))
    expected_linked = {20: (2, 20), 21: (2, 20), 22: (2, 20), 30: (1, 30), 31: (1, 30)}
    assert {vec_id: row[1:3] for vec_id, row in actual.items()} == {
        vec_id: (0, vec_id) for vec_id in [*range(12), 23, 32]
    } | expected_linked


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors(spark, rows):
    assert similar_vector_groups(make_dataframe(spark, rows, SCHEMA)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
