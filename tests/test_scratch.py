"""Test scratch storage for the intermediate results of multi-step jobs."""

from pathlib import Path

import pytest

from fleetgauge.sources import scratch
from fleetgauge.sources.scratch import materialize, materialize_steps


@pytest.fixture
def stored(tmp_path, monkeypatch):
    """Return a function that lists the paths materialized during the test that still exist."""
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(tmp_path))
    return lambda: set(Path(tmp_path).glob("*/rows-*"))


def doubled(rows):
    return materialize(rows).selectExpr("2 * id AS id")


def test_only_previous_step_output_is_retained(spark, stored):
    path_counts = []

    def step(rows):
        path_counts.append(len(stored()))
        return doubled(rows)

    assert sorted(materialize_steps(spark.range(3), [step] * 3).collect()) == [
        (0,),
        (8,),
        (16,),
    ]
    assert path_counts == [0, 1, 1] and len(stored()) == 1


def test_cleanup_preserves_data_materialized_by_other_calls(spark, stored):
    input_df = materialize(spark.range(1, 2))
    first_df = materialize_steps(input_df, [doubled])
    second_df = materialize_steps(
        first_df, [lambda rows: materialize_steps(rows, [doubled]).union(rows)]
    )
    assert [sorted(rows.collect()) for rows in (input_df, first_df, second_df)] == [
        [(1,)],
        [(2,)],
        [(2,), (4,)],
    ]
    assert len(stored()) == 3
