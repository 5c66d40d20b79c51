"""Tests for the silver and gold transformations, using inputs small enough to verify by hand."""

import math
from datetime import UTC, date, datetime

import pytest

from fleetgauge.operators import gold
from fleetgauge.operators.silver import (
    deduplicate_readings,
    invalid_rows,
    valid_readings,
)
from fleetgauge.schemas import BRONZE_COLUMNS, METRICS, PERCENT_METRICS, VOLUME_METRICS
from fleetgauge.sources.datasets import read_raw_readings
from tests.comparison import assert_same_rows
from tests.samples import timestamp_at, make_dataframe, make_reading, silver, values


def test_bounds_are_inclusive_and_null_metrics_are_valid(spark):
    rows = [
        make_reading(**{name: value})
        for name in METRICS
        for value in (None, 0.0, 100.0)
    ]
    rows += [make_reading(**{name: math.inf}) for name in VOLUME_METRICS] + [
        make_reading(server_id="")
    ]
    assert silver(spark, rows).count() == len(rows)


def test_single_invalid_value_rejects_row_and_reports_failed_column(spark):
    invalid_cases = [
        (name, value) for name in METRICS for value in (-0.125, math.nan, -math.inf)
    ]
    invalid_cases += [(name, 100.125) for name in PERCENT_METRICS] + [
        ("server_id", None),
        ("timestamp", None),
    ]
    bronze_df = make_dataframe(
        spark, [make_reading(**{name: value}) for name, value in invalid_cases]
    )
    assert valid_readings(bronze_df).isEmpty()
    assert values(invalid_rows(bronze_df), "failed_columns") == sorted(
        name for name, _ in invalid_cases
    )


def test_union_of_valid_and_invalid_rows_equals_bronze(spark, awkward_dir):
    bronze_df = read_raw_readings(spark, awkward_dir)
    union_df = (
        valid_readings(bronze_df)
        .select(*BRONZE_COLUMNS)
        .union(invalid_rows(bronze_df).select(*BRONZE_COLUMNS))
    )
    assert_same_rows(union_df, bronze_df)


def test_high_utilization_flag_uses_exclusive_threshold_and_is_never_null(spark):
    expected = {
        (90.0, 90.0): False,
        (90.125, 0.0): True,
        (None, 95.0): True,
        (None, 5.0): False,
        (None, None): False,
    }
    silver_df = silver(
        spark,
        [make_reading(cpu_usage=cpu, memory_usage=memory) for cpu, memory in expected],
    )
    assert {
        row[:2]: row[2]
        for row in values(silver_df, *PERCENT_METRICS, "is_high_utilization")
    } == expected


def test_delay_is_truncated_toward_zero(spark):
    event_time = timestamp_at(microseconds=1900)
    ingest_times = [
        timestamp_at(microseconds=2100),
        timestamp_at(),
        timestamp_at(seconds=2),
        None,
    ]
    silver_df = silver(
        spark,
        [
            make_reading(timestamp=event_time, ingest_timestamp=ingest_time)
            for ingest_time in ingest_times
        ],
    )
    assert values(silver_df, "processing_delay_ms") == [None, -1, 0, 1998]


def test_date_and_hour_use_utc_including_pre_epoch_timestamps(spark):
    timestamps = [
        timestamp_at(days=1, microseconds=-1),
        timestamp_at(days=1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    actual = values(
        silver(spark, [make_reading(timestamp=timestamp) for timestamp in timestamps]),
        "metric_date",
        "hour_of_day",
    )
    assert actual == [
        (date(1969, 12, 31), 23),
        (date(2025, 3, 1), 23),
        (date(2025, 3, 2), 0),
    ]


def test_health_score_weights_cpu_memory_and_high_utilization_percentage(spark):
    usage = [(100.0, 50.0), (20.0, None), (None, 10.0), (30.0, 30.0)]
    health_df = gold.server_health(
        silver(
            spark,
            [make_reading(cpu_usage=cpu, memory_usage=memory) for cpu, memory in usage],
        )
    )
    row = health_df.first()
    assert (
        row.total_metrics,
        row.high_utilization_minutes,
        row.high_utilization_percentage,
    ) == (4, 1, 25.0)
    assert (row.avg_daily_cpu, row.avg_daily_memory, row.peak_cpu) == (
        50.0,
        30.0,
        100.0,
    )
    assert row.server_health_score == pytest.approx(100 - 20 - 12 - 5)


def test_all_null_metric_aggregates_to_null_but_rows_are_counted(spark):
    row = gold.server_health(
        silver(spark, [make_reading(cpu_usage=None, network_in=None)] * 2)
    ).first()
    assert (
        row.avg_daily_cpu,
        row.peak_cpu,
        row.server_health_score,
        row.daily_network_in,
    ) == (None,) * 4
    assert (
        row.total_metrics,
        row.high_utilization_minutes,
        row.high_utilization_percentage,
    ) == (2, 0, 0.0)


def test_label_grouping_is_case_sensitive_and_keeps_null_group(spark):
    hourly_df = gold.hourly_metrics(
        silver(
            spark,
            [
                make_reading(server_type=server_type)
                for server_type in ("web", "Web", None, None)
            ],
        )
    )
    assert values(hourly_df, "server_type", "num_metrics") == [
        (None, 2),
        ("Web", 1),
        ("web", 1),
    ]


def test_location_averages_are_weighted_by_reading_count_and_renamed_server_counts_once(
    spark,
):
    rows = [make_reading(server_name=name, cpu_usage=0.0) for name in "xyz"] + [
        make_reading("b", cpu_usage=100.0)
    ]
    row = gold.location_performance(silver(spark, rows)).first()
    assert (row.num_servers, row.avg_cpu_usage, row.high_utilization_percentage) == (
        2,
        25.0,
        25.0,
    )


def test_deduplication_ignores_only_ingest_timestamp(spark):
    rows = [
        make_reading(ingest_timestamp=ingest_time)
        for ingest_time in (timestamp_at(hours=2), None, timestamp_at(hours=1))
    ] + [make_reading(disk_io=None)]
    actual = values(
        deduplicate_readings(silver(spark, rows)),
        "copies",
        "ingest_timestamp",
        "last_ingest_timestamp",
    )
    assert actual == [
        (1, timestamp_at(seconds=1), timestamp_at(seconds=1)),
        (3, timestamp_at(hours=1), timestamp_at(hours=2)),
    ]
