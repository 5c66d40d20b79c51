"""Tests that operators which split large groups match their unpartitioned reference implementations."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from fleetgauge.analytics import anomalies, baseline, capacity, series, utilization
from fleetgauge.definitions import load_definition
from fleetgauge.functions import clock
from fleetgauge.operators import ranking
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.runs import get_slice_duration_micros
from fleetgauge.quality import senders
from fleetgauge.sources.datasets import read_valid_readings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import timestamp_at, make_reading, silver, values


def create_session(spark, settings: dict[str, object]):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


# Run each operator as on a large cluster, where the readings of the highest-volume servers do not fit in one array.
CHUNKED_OPERATORS = {
    "high_utilization_episodes": utilization.episodes,
    "high_utilization_duration": utilization.daily_duration,
    "stuck_sensors": senders.stuck_sensors,
    "rolling_anomalies": anomalies.rolling_anomalies,
    "server_usage_percentiles": capacity.usage_percentiles,
    "robust_baselines": lambda readings_df: baseline.robust_baselines(
        readings_df, small_server=3
    ),
}


@pytest.mark.parametrize("name", CHUNKED_OPERATORS)
def test_smaller_chunks_do_not_change_results(spark, awkward_dir, concurrently, name):
    def check(name):
        large_cluster_session = create_session(
            spark, {"spark.sql.shuffle.partitions": 2000}
        )
        assert get_slice_duration_micros(large_cluster_session) < 3 * clock.MINUTE
        actual_df = CHUNKED_OPERATORS[name](
            read_valid_readings(large_cluster_session, awkward_dir)
        )
        assert_same_rows(actual_df, run_sql(load_definition(name), awkward_dir))

    concurrently(check)


def test_running_totals_accumulate_across_partitions(spark):
    uncoalesced_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    groups = {None: range(3), "hot": range(500), "small": range(1)}
    rows = [{"key": key, "n": n} for key, numbers in groups.items() for n in numbers]
    unordered_df = uncoalesced_session.createDataFrame(
        pa.Table.from_pylist(random.Random(1).sample(rows, len(rows)))
    )

    totals_df = ranking.with_running_totals(
        unordered_df, ["key"], [col("n")], {"sum": col("n")}
    )
    expected = [
        (key, n, n * (n + 1) // 2, sum(numbers))
        for key, numbers in groups.items()
        for n in numbers
    ]
    assert values(totals_df, "key", "n", "sum", "sum_total") == expected


@pytest.mark.parametrize("size", [0, 1, 300, 20_000])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, size):
    df = spark.range(10_000)
    assert ranking.hash_sample(df, "id", size).collect() == df.orderBy(
        xxhash64("id")
    ).take(size)


def test_values_at_ranks_match_sorted_list(spark):
    rng = random.Random(2)
    groups = {
        "close": [1 + n * 1e-12 for n in range(300)],
        "none": [None, None],
        "one": [5.0, None],
        "ties": rng.choices([-1.0, 0.0, 2.0], k=100),
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(501)
        ],
    }
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"key": k, "value": v} for k in groups for v in groups[k]]
        )
    )
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 95, 100)}
    ranks = {
        name: ranking.percentile_rank(percentile)
        for name, percentile in percentiles.items()
    }

    def compute_expected_percentiles(numbers: list[float | None]) -> list[float | None]:
        sorted_values = sorted(number for number in numbers if number is not None) or [
            None
        ]
        return [
            sorted_values[(percentile * len(sorted_values) + 99) // 100 - 1]
            for percentile in percentiles.values()
        ]

    actual_df = ranking.values_at_ranks(
        ranking.count_values(df, ["key"]), ["key"], ranks
    )
    assert values(actual_df, "key", *ranks) == [
        (key, *compute_expected_percentiles(numbers)) for key, numbers in groups.items()
    ]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = [(node, link) for node in range(300) for link in (node, node + 1)]
    star = [(node, -1) for node in range(1000, 3000)]
    isolated = [(5000, -2), (5000, -3)]
    nodes, links = zip(*chain, *star, *isolated)
    components_df = connected_components(
        spark.createDataFrame(pa.table({"node": nodes, "link": links}))
    )

    rows_by_component = itertools.groupby(
        values(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert sorted([node for _, node in rows] for _, rows in rows_by_component) == [
        list(range(300)),
        list(range(1000, 3000)),
    ]


def test_clipping_iterates_until_no_outliers_remain(spark):
    rows = [make_reading(cpu_usage=0.0)] * 40 + [
        make_reading(cpu_usage=100 / 5**step) for step in range(10)
    ]
    baselines_df = baseline.robust_baselines(
        silver(spark, rows + [make_reading("young")] * 9)
    )
    assert values(baselines_df, *baselines_df.columns) == [
        ("a", 50, 40, 10, pytest.approx(0), pytest.approx(0))
    ]


def test_exponential_smoothing_matches_recurrence_across_years_and_long_gaps(spark):
    rng, hour, level, expected, rows = random.Random(4), 0, None, [], []
    for _ in range(2500):
        gap_hours = rng.choices([1, 2, 9, 7000], weights=[500, 200, 300, 1])[0]
        cpu = rng.uniform(0, 100)
        decay = 0.5 ** (gap_hours / 6)
        hour, level = hour + gap_hours, (
            cpu if level is None else decay * level + (1 - decay) * cpu
        )
        rows.append(make_reading("a", timestamp_at(hours=hour), cpu_usage=cpu))
        expected.append(level)
    smoothed = values(
        series.smoothed_hours(silver(spark, rows)), "hour_start", "smoothed_cpu"
    )
    assert [level for _, level in smoothed] == pytest.approx(expected, rel=1e-9)
