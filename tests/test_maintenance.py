"""Tests that compaction, retention, backfill, quarantine, purge and expiry never lose or duplicate rows."""

import math
from datetime import timedelta
from pathlib import Path

import pytest

from fleetgauge.plans import (
    compaction,
    curation,
    expiry,
    incremental,
    purge,
    refresh,
    retention,
)
from fleetgauge.plans.backfill import backfill
from fleetgauge.sources.tables import filter_folders_by_date
from tests.comparison import assert_same_rows
from tests.samples import (
    timestamp_at,
    write_stream_files,
    make_dataframe,
    make_message,
    make_reading,
    values,
)
from tests.test_refresh import assert_gold_matches_rebuild

HISTORICAL_READINGS = [
    make_reading("a", timestamp_at(days=day)) for day in (0, 1, 2, 11)
] + [
    make_reading("undated", None),
    make_reading("invalid", cpu_usage=-1.0),
    make_reading("invalid", timestamp_at(days=30), cpu_usage=-1.0),
]


def test_compaction_writes_one_file_per_partition_and_is_idempotent(
    spark, warehouse, tmp_path
):
    rows = [
        make_reading("a"),
        make_reading("b", timestamp_at(days=1)),
        make_reading(None, None),
    ]
    bronze = warehouse.bronze
    bronze.attach([write_stream_files(tmp_path / "small", rows, rows)])
    bronze.append(make_dataframe(spark, rows))
    compaction.compact(bronze)
    assert_same_rows(bronze.read(), make_dataframe(spark, rows * 3))
    assert values(
        compaction.summarize_bronze_layout(bronze),
        "num_servers",
        "stored_rows",
        "file_count",
    ) == [
        (0, 3, 1),
        (1, 3, 1),
        (1, 3, 1),
    ]
    compacted_snapshot = bronze.snapshot()
    compaction.compact(bronze)
    assert bronze.snapshot() == compacted_snapshot


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, warehouse):
    warehouse.bronze.append(make_dataframe(spark, [make_reading()] * 1200))
    compaction.compact(warehouse.bronze, target_file_bytes=2500)
    row_counts = [
        spark.read.parquet(path).count()
        for path in warehouse.bronze.read().inputFiles()
    ]
    assert (
        sum(row_counts) == 1200
        and len(row_counts) > 1
        and max(row_counts) - min(row_counts) <= 2
    )


def test_compaction_that_loses_rows_is_not_published(spark, warehouse, monkeypatch):
    bronze = warehouse.bronze
    original_stage = warehouse.bronze.stage
    bronze.append(make_dataframe(spark, [make_reading("a"), make_reading("b")]))
    monkeypatch.setattr(
        bronze,
        "stage",
        lambda rows, label: original_stage(rows.filter("server_id = 'a'"), label),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(bronze)
    assert values(bronze.read(), "server_id") == ["a", "b"]


def summary(warehouse) -> list[tuple]:
    retention_df = retention.retention_summary(warehouse)
    rows = values(
        retention_df, "metric_date", "bronze_rows", "archived_rows", "gold_readings"
    )
    return [(metric_date and metric_date.day, *counts) for metric_date, *counts in rows]


EXPECTED_ARCHIVE_COUNTS = [
    (None, 0, 1, 0),
    (1, 0, 2, 1),
    (2, 0, 1, 1),
    (3, 1, 0, 1),
    (12, 1, 0, 1),
    (31, 1, 0, 0),
]


def test_gold_retains_archived_dates_and_includes_late_arriving_readings(
    spark, warehouse
):
    warehouse.bronze.append(make_dataframe(spark, HISTORICAL_READINGS))
    retention.archive_expired(warehouse)
    archive_snapshot = warehouse.archive.snapshot()
    retention.archive_expired(warehouse)
    assert warehouse.archive.snapshot() == archive_snapshot
    assert summary(warehouse) == EXPECTED_ARCHIVE_COUNTS

    warehouse.bronze.append(make_dataframe(spark, [make_reading("late")]))
    refresh.refresh(warehouse)
    assert summary(warehouse) == [
        EXPECTED_ARCHIVE_COUNTS[0],
        (1, 1, 2, 2),
        *EXPECTED_ARCHIVE_COUNTS[2:],
    ]
    retention.archive_expired(warehouse)
    incremental.refresh_incrementally(warehouse)
    assert summary(warehouse) == [
        EXPECTED_ARCHIVE_COUNTS[0],
        (1, 0, 3, 2),
        *EXPECTED_ARCHIVE_COUNTS[2:],
    ]


def test_retention_failure_after_archiving_loses_no_rows_and_is_retryable(
    spark, warehouse, monkeypatch
):
    def raise_os_error(*_) -> None:
        raise OSError("made to fail")

    warehouse.bronze.append(make_dataframe(spark, HISTORICAL_READINGS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(warehouse.bronze, "swap", raise_os_error)
        retention.archive_expired(warehouse)
    assert (warehouse.bronze.read().count(), warehouse.archive.read().count()) == (
        len(HISTORICAL_READINGS),
        4,
    )
    retention.archive_expired(warehouse)
    assert summary(warehouse) == EXPECTED_ARCHIVE_COUNTS


def test_backfill_inserts_each_missing_reading_once(spark, warehouse):
    existing_rows = [
        make_reading("held", cpu_usage=math.nan, location=None, disk_io=0.0),
        make_reading(None, None),
    ]
    # These rows have the same values in different columns, so their fingerprints collide.
    colliding_rows = [
        make_reading("b", cpu_usage=None, memory_usage=1.0),
        make_reading("b", cpu_usage=1.0, memory_usage=None),
    ]
    warehouse.bronze.append(
        make_dataframe(spark, [*existing_rows, *existing_rows, colliding_rows[0]])
    )
    payloads = [
        existing_rows[0] | {"disk_io": -0.0},
        existing_rows[1],
        make_reading("new"),
        make_reading("new"),
        *colliding_rows,
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(*id_and_payload) for id_and_payload in enumerate(payloads)],
        "metric_messages",
    )

    assert values(backfill(messages_df, warehouse.bronze), "first_message_id") == [2, 5]
    backfilled_snapshot = warehouse.bronze.snapshot()
    assert backfill(messages_df, warehouse.bronze).isEmpty()
    assert warehouse.bronze.snapshot() == backfilled_snapshot
    assert warehouse.bronze.read().filter("ingest_timestamp IS NOT NULL").count() == 7


def test_silver_and_quarantine_are_not_published_when_reconciliation_fails(
    spark, warehouse, monkeypatch
):
    original_invalid_rows = curation.invalid_rows
    monkeypatch.setattr(
        curation,
        "invalid_rows",
        lambda rows: original_invalid_rows(rows).filter("timestamp IS NULL"),
    )
    warehouse.bronze.append(make_dataframe(spark, HISTORICAL_READINGS))
    with pytest.raises(curation.ReconciliationError):
        curation.rebuild_with_quarantine(warehouse)
    assert not warehouse.has("silver") and not warehouse.has("silver_quarantine")


def test_purge_covers_all_layers_skips_unaffected_partitions_and_is_retryable(
    spark, warehouse, monkeypatch
):
    def raise_os_error(*_, **__) -> None:
        raise OSError("made to fail")

    def list_table_folders() -> list[list[str]]:
        return [
            table.snapshot().folders
            for table in (warehouse.bronze, warehouse.silver, *warehouse.gold.values())
        ]

    rows_to_purge = [
        make_reading("", cpu_usage=95.0),
        make_reading("", timestamp_at(days=11), location="moon"),
        make_reading("", None),
    ]
    warehouse.bronze.append(make_dataframe(spark, HISTORICAL_READINGS + rows_to_purge))
    retention.archive_expired(warehouse)
    warehouse.bronze.append(
        make_dataframe(
            spark, [make_reading("", timestamp_at(days=11)), make_reading(None)]
        )
    )
    purge_list_df = make_dataframe(spark, [make_reading(""), make_reading(None)])
    folders_before = list_table_folders()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(warehouse.gold["gold_hourly"], "replace", raise_os_error)
        purge.purge_servers(warehouse, purge_list_df)
    purge.purge_servers(warehouse, purge_list_df)

    assert_same_rows(
        warehouse.bronze.read().union(warehouse.archive.read()),
        make_dataframe(spark, [*HISTORICAL_READINGS, make_reading(None)]),
    )
    assert_gold_matches_rebuild(warehouse, HISTORICAL_READINGS)
    folders_after = list_table_folders()
    assert [
        filter_folders_by_date(folders, ["2025-03-03"]) for folders in folders_after
    ] == [filter_folders_by_date(folders, ["2025-03-03"]) for folders in folders_before]
    purge.purge_servers(warehouse, purge_list_df)
    assert list_table_folders() == folders_after

    warehouse.bronze.append(make_dataframe(spark, [make_reading("late")]))
    incremental.refresh_incrementally(warehouse)
    assert_gold_matches_rebuild(warehouse, [*HISTORICAL_READINGS, make_reading("late")])


NO_GRACE_PERIOD = timedelta(seconds=-5)


def test_expiry_reclaims_storage_from_repeated_refreshes_after_grace_period(
    spark, warehouse, tmp_path
):
    def count_stored_paths() -> int:
        return sum(
            1
            for name in ("silver", *warehouse.gold)
            for _ in Path(warehouse.root, name).rglob("*")
        )

    warehouse.bronze.attach(
        [write_stream_files(tmp_path / "attached", HISTORICAL_READINGS)]
    )
    path_counts = []
    for grace_period in (NO_GRACE_PERIOD, expiry.GRACE_PERIOD, NO_GRACE_PERIOD):
        refresh.refresh(warehouse)
        expiry.expire_own_writes(warehouse, grace_period)
        path_counts.append(count_stored_paths())
    assert path_counts[0] == path_counts[2] < path_counts[1]
    assert_gold_matches_rebuild(warehouse, HISTORICAL_READINGS)
    assert_same_rows(
        warehouse.bronze.read(), make_dataframe(spark, HISTORICAL_READINGS)
    )


def test_expiry_retains_data_pending_incremental_processing(spark, warehouse):
    warehouse.bronze.append(make_dataframe(spark, HISTORICAL_READINGS))
    incremental.refresh_incrementally(warehouse)
    warehouse.bronze.append(make_dataframe(spark, [make_reading("new")]))
    compaction.compact(warehouse.bronze)
    compaction.compact(warehouse.silver)
    expiry.expire_own_writes(warehouse, NO_GRACE_PERIOD)
    incremental.refresh_incrementally(warehouse)
    assert_gold_matches_rebuild(warehouse, [*HISTORICAL_READINGS, make_reading("new")])
