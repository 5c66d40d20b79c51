"""Tests for reports, using datasets small enough to verify by hand."""

import random
from datetime import UTC, datetime

import pytest

from fleetgauge.analytics import anomalies, capacity, peers, series
from fleetgauge.analytics.queries import co_moving_servers
from fleetgauge.dashboard import queries as dashboard
from fleetgauge.definitions import load_definition
from fleetgauge.models import queries as models
from fleetgauge.operators import gold
from fleetgauge.plans import retention
from fleetgauge.quality import drift, faults, timeliness
from fleetgauge.sources.datasets import read_valid_readings
from fleetgauge.streaming.ingest import messages_to_readings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    timestamp_at,
    make_dataframe,
    make_message,
    make_reading,
    silver,
    values,
    write_tables,
)

UNSET_TIMESTAMP = datetime(1970, 1, 1, tzinfo=UTC)


def test_clock_skew_detection_ignores_jitter_and_single_outlier(spark):
    clock_offsets = {
        "jittery": [1] * 40,
        "stray": [5000] + [-20] * 39,
        "ahead": [3000] * 40,
    }
    rows = [
        make_reading(
            server_id,
            timestamp_at(seconds=step + 0.5),
            ingest_timestamp=timestamp_at(seconds=step + 0.5, milliseconds=-offset_ms),
        )
        for server_id, offsets_ms in clock_offsets.items()
        for step, offset_ms in enumerate(offsets_ms)
    ]
    faults_df = faults.clock_faults(
        silver(spark, [*rows, make_reading("unset", UNSET_TIMESTAMP)])
    )
    assert values(faults_df, "server_id", "runs_ahead", "ahead_by_ms") == [
        ("ahead", True, 3000),
        ("unset", False, 0),
    ]


def test_canonical_label_is_chosen_by_server_count_and_whitespace_variants_are_flagged(
    spark,
):
    rows = [
        make_reading("a"),
        make_reading("b"),
        make_reading("tab", server_type="\tweb\n"),
    ]
    rows += [make_reading("busy", server_type="Web ")] * 9
    variants_df = faults.label_variants(gold.server_health(silver(spark, rows)))
    assert values(variants_df, "spelling", "usual_spelling", "readings") == [
        ("\tweb\n", "web", 1),
        ("Web ", "web", 9),
    ]


def test_reporting_gap_ends_metric_outage(spark):
    timestamps = [
        UNSET_TIMESTAMP,
        *(timestamp_at(hours=hour) for hour in (0, 1, 10, 11, 14)),
    ]
    outages_df = faults.metric_outages(
        silver(
            spark,
            [make_reading("a", timestamp, disk_io=None) for timestamp in timestamps],
        )
    )
    assert values(outages_df, *outages_df.columns) == [
        ("a", "disk_io", timestamp_at(hours=10), timestamp_at(hours=15), 3, True)
    ]


def make_attempt(
    start_minute: int,
    task_name: str,
    state: str = "success",
    number: int = 1,
    lasts: int = 5,
) -> dict:
    timestamps = dict.fromkeys(
        ["scheduled_at", "started_at"], timestamp_at(minutes=start_minute)
    ) | {"ended_at": timestamp_at(minutes=start_minute + lasts)}
    return timestamps | {
        "attempt_id": number,
        "task_name": task_name,
        "try_number": number,
        "run_state": state,
    }


def test_freshness_lag_ends_at_first_run_that_reads_and_publishes_reading(spark):
    runs = [(15, "success", 45), (30, "success", 5), (45, "failed", 5)]
    attempts = [
        make_attempt(minute, "gold_health", state, lasts=duration_minutes)
        for minute, state, duration_minutes in runs
    ]
    attempts += [make_attempt(minute, "silver") for minute, *_ in runs]
    readings_df = silver(
        spark,
        [
            make_reading(ingest_timestamp=timestamp_at(minutes=minute))
            for minute in (10, 30, 31)
        ],
    )
    freshness_df = timeliness.refresh_freshness(
        readings_df, make_dataframe(spark, attempts, "refresh_attempts")
    )
    assert values(freshness_df, *freshness_df.columns) == [
        (timestamp_at(), 3, 1, 15 * 60, 25 * 60)
    ]


def test_run_status_uses_latest_attempt_of_each_task(spark):
    attempts = [
        make_attempt(0, task_name)
        for task_name in ("gold_hourly", "gold_health", "gold_location")
    ]
    attempts += [
        make_attempt(0, "silver", "failed"),
        make_attempt(0, "silver", number=2, lasts=15),
        make_attempt(15, "other"),
    ]
    attempts += [
        make_attempt(45, "gold_hourly", "failed", 2, 16),
        make_attempt(45, "gold_health", "failed", 2),
        make_attempt(61, "silver"),
    ]
    runs_df = timeliness.refresh_runs(
        make_dataframe(spark, attempts, "refresh_attempts")
    )
    assert values(runs_df, *runs_df.columns) == [
        (timestamp_at(), "success", None, 1, 900, False, 0),
        (
            timestamp_at(minutes=45),
            "failed",
            "gold_health,gold_hourly",
            2,
            960,
            True,
            2,
        ),
        (timestamp_at(minutes=61), "unfinished", None, 0, 300, False, 1),
    ]


def test_rolling_baseline_lookback_is_exactly_one_day(spark):
    rows = [
        make_reading(timestamp=timestamp_at(minutes=minute), cpu_usage=10.0)
        for minute in range(10)
    ]
    rows += [
        make_reading(timestamp=timestamp_at(days=1), cpu_usage=14.0),
        make_reading(timestamp=timestamp_at(days=1, minutes=2), cpu_usage=99.0),
    ]
    anomalies_df = anomalies.rolling_anomalies(silver(spark, rows))
    assert values(anomalies_df, *anomalies_df.columns) == [
        ("a", timestamp_at(days=1), 14.0, 10, 10.0, 4.0)
    ]


def test_level_shift_requires_ten_point_change_and_one_day_on_each_side(spark):
    cpu_series = {
        "shifted": [20.0] * 30 + [30.0] * 24,
        "slight": [20.0] * 30 + [29.0] * 24,
    }
    cpu_series["short"] = [0.0] * 24 + [90.0] * 23
    rows = [
        make_reading(server_id, timestamp_at(hours=hour), cpu_usage=cpu)
        for server_id in cpu_series
        for hour, cpu in enumerate(cpu_series[server_id])
    ]
    (actual,) = values(
        series.level_shifts(silver(spark, rows)),
        "server_id",
        "shift_hour",
        "mean_before",
        "mean_after",
    )
    assert actual == (
        "shifted",
        timestamp_at(hours=30),
        pytest.approx(20),
        pytest.approx(30),
    )


def test_peer_outlier_score_uses_median_absolute_deviation(spark):
    rows = [
        make_reading(str(cpu), cpu_usage=cpu)
        for cpu in (10.0, 12.0, 14.0, 16.0, 18.0, 60.0)
    ]
    actual = values(
        anomalies.peer_outliers(silver(spark, rows)),
        "avg_cpu",
        "peer_median",
        "peer_mad",
        "robust_z",
    )
    assert actual == [(60.0, 15.0, 3.0, pytest.approx(45 / 3 / 1.4826))]


def test_drift_detects_distribution_change_with_same_mean(spark):
    cpu_by_day = {0: [99.0], 1: [40.0, 50.0, 60.0], 8: [10.0, 90.0]}
    rows = [
        make_reading(timestamp=timestamp_at(days=day), cpu_usage=cpu)
        for day, cpu_values in cpu_by_day.items()
        for cpu in cpu_values
    ]
    drift_df = drift.distribution_drift(silver(spark, rows)).where(
        "metric_name = 'cpu_usage'"
    )
    assert values(drift_df, "day_values", "baseline_values", "drift", "at_value") == [
        (2, 3, 0.5, 10.0),
        (3, 1, 1.0, 60.0),
    ]


def test_location_failover_requires_remaining_servers_and_cpu_within_limit(spark):
    rows = [
        make_reading("a", cpu_usage=60.0),
        make_reading("b", location="europe", cpu_usage=30.0),
        make_reading("a", timestamp_at(hours=1)),
    ]
    headroom_df = capacity.failover_headroom(silver(spark, rows))
    actual = values(
        headroom_df, "location", "worst_hour", "projected_cpu", "can_absorb"
    )
    assert actual == [
        ("asia", timestamp_at(hours=1), None, False),
        ("europe", timestamp_at(), 90.0, True),
    ]


def test_co_moving_servers_match_exact_neighbors_for_small_fleet(
    spark, sample_dir, tmp_path
):
    assert_same_rows(
        co_moving_servers(spark, sample_dir),
        run_sql(load_definition("nearest_peers"), sample_dir),
    )
    assert co_moving_servers(spark, write_tables(tmp_path)).isEmpty()


def test_approximate_peer_search_closely_matches_exact_search(spark, tmp_path):
    rng, rows = random.Random(3), []
    latent_signals = [[rng.gauss(0, 5) for _ in range(96)] for _ in range(40)]
    for server in range(400):
        shared_signal = latent_signals[server % 40] if server < 200 else [0] * 96
        rows += [
            make_reading(
                str(server),
                timestamp_at(hours=n),
                cpu_usage=50 + shared_signal[n] + rng.gauss(0, 3),
            )
            for n in range(96)
        ]
    data_dir = write_tables(tmp_path, raw_readings=rows)
    exact_pdf = run_sql(load_definition("nearest_peers"), data_dir).to_pandas()
    approx_pdf = (
        peers.find_co_moving_servers(
            read_valid_readings(spark, data_dir), list_servers=10
        )
        .toArrow()
        .to_pandas()
    )
    joined_pdf = exact_pdf.merge(approx_pdf, on=["server_id", "position"])
    assert (
        len(joined_pdf) == 1200
        and (joined_pdf.peer_id_x == joined_pdf.peer_id_y).mean() > 0.8
    )
    assert (joined_pdf.similarity_x - joined_pdf.similarity_y).between(
        -1e-9, 0.05
    ).mean() > 0.95


def test_peer_search_expands_when_peers_are_in_distant_clusters(spark):
    # Each synthetic server pair shares a weak latent signal that the centroids do not capture.
    cpu_expr = "50 + (xxhash64(id) + 0.7 * xxhash64(id div 600, id % 300)) / 1e18"
    readings_df = spark.range(1200 * 300).selectExpr(
        "string(id div 300) AS server_id",
        "timestamp_seconds(id % 300 * 3600) AS timestamp",
        f"{cpu_expr} AS cpu_usage",
    )
    nearest_peers = peers.find_co_moving_servers(
        readings_df, peers=1, list_servers=25
    ).collect()
    assert (
        sum(int(row.server_id) ^ 1 == int(row.peer_id) for row in nearest_peers)
        > 0.9 * 1200
    )


def test_jobs_handle_year_10000_timestamp(spark, warehouse):
    payloads = [
        make_reading("now"),
        make_reading("far") | {"timestamp": "9999-12-31T23:59:59-05:00"},
    ]
    warehouse.bronze.append(
        messages_to_readings(
            make_dataframe(
                spark,
                [make_message(1, payload) for payload in payloads],
                "metric_messages",
            )
        )
    )
    export_df = dashboard.dashboard_export(spark, warehouse.root).selectExpr(
        "string(metric_date)"
    )
    assert set(values(export_df, "metric_date")) == {"+10000-01-01"}
    assert values(
        dashboard.panel_worst_servers(spark, warehouse.root), "server_name"
    ) == ["name-far"]
    assert models.cpu_forecast(spark, warehouse.root).isEmpty()
    assert models.overload_risk(spark, warehouse.root).isEmpty()

    retention.archive_expired(warehouse)
    assert [
        values(table.read(), "server_id")
        for table in (warehouse.bronze, warehouse.archive)
    ] == [["far"], ["now"]]
    assert values(
        dashboard.panel_worst_servers(spark, warehouse.root), "server_name"
    ) == ["name-far"]
