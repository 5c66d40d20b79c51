"""Tests that approximate queries stay within their error bounds and that sampling is uniform and deterministic."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from fleetgauge.analytics import queries, sampling, sketches
from fleetgauge.definitions import load_definition
from fleetgauge.schemas import METRICS
from fleetgauge.sources.datasets import read_valid_readings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import timestamp_at, make_reading, silver, values

STRATUM_COLUMNS = ("location", "server_type", "metric_date")


@pytest.fixture(scope="module")
def readings(awkward_dir) -> list[dict]:
    return run_sql(load_definition("valid_readings"), awkward_dir).to_pylist()


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def test_active_servers_are_counted_per_day_and_trailing_week(
    spark, awkward_dir, readings
):
    daily_readings = group_rows(readings, "location", "metric_date")

    def count_servers(location, day, window_days: int) -> int:
        return len(
            {
                row["server_id"]
                for n in range(window_days)
                for row in daily_readings.get((location, day - timedelta(n)), [])
            }
        )

    actual = {
        row[:2]: row[2:]
        for row in queries.approx_active_servers(spark, awkward_dir).collect()
    }
    assert actual == {
        key: (len(rows), count_servers(*key, 1), count_servers(*key, 7))
        for key, rows in daily_readings.items()
    }


def test_compact_sketches_estimate_high_cardinality_within_five_percent(
    spark, warehouse
):
    daily_servers_df = spark.range(300_000).selectExpr(
        "'asia' AS location",
        "date_add(DATE'2025-03-01', int(id div 100000)) AS metric_date",
        "string(id - 50000 * (id div 100000)) AS server_id",
    )
    sketches_df = sketches.store_server_sketches(daily_servers_df, warehouse)
    assert all(len(sketch) < 20_000 for sketch in values(sketches_df, "servers"))
    estimates = values(
        sketches.estimate_active_servers(sketches_df), "weekly_servers", "daily_servers"
    )
    np.testing.assert_allclose(
        estimates,
        [(100_000, 100_000), (150_000, 100_000), (200_000, 100_000)],
        rtol=0.05,
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, awkward_dir, readings):
    sorted_values = {
        (*stratum, metric): finite_values
        for stratum, rows in group_rows(readings, *STRATUM_COLUMNS).items()
        for metric in METRICS
        if (
            finite_values := sorted(
                row[metric] for row in rows if row[metric] not in (None, math.inf)
            )
        )
    }
    actual = {
        row[:4]: row
        for row in queries.approx_usage_percentiles(spark, awkward_dir).collect()
    }
    assert actual.keys() == sorted_values.keys()
    for key, row in actual.items():
        assert row.value_count == len(sorted_values[key])
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            min_rank = max(math.floor((quantile - 0.005) * row.value_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.value_count) + 1, row.value_count
            )
            assert (
                sorted_values[key][min_rank - 1]
                <= estimate
                <= sorted_values[key][max_rank - 1]
            )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    server_id_expr = "if(id < 2100, 'early', if(id < 3000, 'light', if(id < 150000, string(id), '')))"
    df = spark.range(200_000).selectExpr(
        f"{server_id_expr} AS server_id", "timestamp_seconds(0) AS ingest_timestamp"
    )
    assert values(
        sketches.find_heavy_hitters(df), "server_id", "estimated_rows", "total_rows"
    ) == [
        ("", pytest.approx(50_000, abs=200), 200_000),
        ("early", pytest.approx(2100, abs=200), 200_000),
    ]


def test_sample_draws_source_rows_from_every_stratum_regardless_of_partitioning(
    spark, awkward_dir, readings
):
    sample = queries.stratified_reading_sample(spark, awkward_dir).toArrow()
    strata = group_rows(readings, *STRATUM_COLUMNS)
    sampled_strata = group_rows(sample.to_pylist(), *STRATUM_COLUMNS)

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                row[name]
                for name in ("server_id", "server_name", "timestamp", *METRICS)
            )
            for row in rows
        )

    assert sampled_strata.keys() == strata.keys()
    for key, rows in sampled_strata.items():
        stratum_size = len(strata[key])
        assert sorted(row["sample_number"] for row in rows) == list(
            range(1, min(stratum_size, 100) + 1)
        )
        assert {(row["stratum_rows"], row["sample_weight"]) for row in rows} == {
            (stratum_size, stratum_size / len(rows))
        }
        assert to_multiset(rows) <= to_multiset(strata[key])
    assert_same_rows(
        sampling.stratified_sample(
            read_valid_readings(spark, awkward_dir).repartition(5)
        ),
        sample,
    )


def test_duplicates_are_sampled_proportionally_and_sample_depends_on_seed(spark):
    duplicate_rows = [make_reading("copied")] * 300
    unique_rows = [make_reading("other", timestamp_at(seconds=n)) for n in range(600)]
    silver_df = silver(
        spark,
        [
            row | {"location": str(location)}
            for row in duplicate_rows + unique_rows
            for location in range(20)
        ],
    )
    samples = [
        values(
            sampling.stratified_sample(silver_df, seed=seed), "location", "server_id"
        )
        for seed in (1, 2)
    ]
    duplicate_counts = [
        count
        for (_, server), count in Counter(samples[0]).items()
        if server == "copied"
    ]
    assert (
        len(duplicate_counts) == 20
        and np.mean(duplicate_counts) == pytest.approx(100 / 3, abs=3)
        and 2 < np.std(duplicate_counts) < 8
    )
    assert samples[0] != samples[1]
