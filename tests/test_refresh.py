"""Tests for refresh task ordering, retries and recovery, and for incremental updates matching a full rebuild."""

from datetime import timedelta

import pytest

from fleetgauge import schemas
from fleetgauge.operators import gold
from fleetgauge.plans import incremental, rebuild, refresh
from fleetgauge.plans.compaction import compact
from fleetgauge.quality.timeliness import refresh_freshness
from fleetgauge.sources.tables import Batch, filter_folders_by_date
from fleetgauge.sources.warehouse import Warehouse, without_bookkeeping
from tests.comparison import assert_same_rows
from tests.samples import timestamp_at, make_dataframe, make_reading, silver, values

NO_DELAY = timedelta(0)

INITIAL_READINGS = [
    make_reading("a"),
    make_reading("a", timestamp_at(days=1), cpu_usage=None),
    make_reading("b", timestamp_at(days=2), location=None),
]
NEW_READINGS = [
    make_reading("a", cpu_usage=95.0),
    INITIAL_READINGS[2],
    make_reading("c", timestamp_at(days=3)),
    make_reading("a", timestamp_at(days=1), disk_io=-1.0),
]


def make_mock_tasks(calls: list[str], **failure_counts: int) -> dict[str, refresh.Task]:
    """Return mock tasks that record their calls and each fail the given number of times before succeeding."""

    def make_task(name: str) -> refresh.Task:
        def run(_: Warehouse) -> None:
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError("made to fail")

        return run

    return {name: make_task(name) for name in refresh.TASKS}


def assert_gold_matches_rebuild(
    warehouse: Warehouse, rows: list[dict], table_names=tuple(schemas.GOLD_SCHEMAS)
) -> None:
    for name in table_names:
        stored_df = without_bookkeeping(warehouse.gold[name])
        assert_same_rows(
            stored_df,
            gold.AGGREGATES[name](silver(warehouse.spark, rows)).select(
                stored_df.columns
            ),
        )


def test_silver_runs_first_and_failed_task_is_retried_after_delay(warehouse):
    calls, retry_delay = [], timedelta(seconds=0.3)
    outcomes = refresh.refresh(warehouse, retry_delay, make_mock_tasks(calls, silver=1))
    assert calls[:2] == ["silver", "silver"] and sorted(calls[2:]) == sorted(
        schemas.GOLD_SCHEMAS
    )
    assert set(outcomes.values()) == {"success"}

    attempts_df = warehouse.refresh_attempts.read().filter("task_name = 'silver'")
    first, second = values(
        attempts_df, "try_number", "run_state", "started_at", "ended_at"
    )
    assert (first[:2], second[:2]) == ((1, "failed"), (2, "success"))
    assert second[2] - first[3] >= retry_delay


def test_silver_failure_skips_gold_tasks_and_resume_runs_all_tasks(warehouse):
    calls = []
    tasks = make_mock_tasks(calls, silver=2)
    with pytest.raises(refresh.RefreshError) as exc_info:
        refresh.refresh(warehouse, NO_DELAY, tasks)
    assert calls == ["silver", "silver"]
    assert exc_info.value.outcomes == {"silver": "failed"} | dict.fromkeys(
        schemas.GOLD_SCHEMAS, "upstream_failed"
    )

    assert refresh.resume(warehouse, NO_DELAY, tasks) == dict.fromkeys(
        refresh.TASKS, "success"
    )
    assert refresh.resume(warehouse, NO_DELAY, tasks) == {}
    assert len(set(values(warehouse.refresh_attempts.read(), "scheduled_at"))) == 1


def test_killed_refresh_resumes_from_interrupted_task(spark, warehouse):
    def raise_system_exit(_: Warehouse) -> None:
        raise SystemExit

    with pytest.raises(SystemExit):
        refresh.refresh(
            warehouse,
            NO_DELAY,
            make_mock_tasks([]) | {"gold_hourly": raise_system_exit},
        )
    assert refresh.resume(
        Warehouse(spark, warehouse.root), NO_DELAY, make_mock_tasks([])
    ) == {"gold_hourly": "success"}

    attempts_df = warehouse.refresh_attempts.read()
    assert values(attempts_df, "task_name", "run_state") == sorted(
        (name, "success") for name in refresh.TASKS
    )
    assert set(
        values(
            refresh_freshness(silver(spark, INITIAL_READINGS), attempts_df),
            "pending_readings",
        )
    ) == {0}


def test_failed_gold_task_keeps_previous_snapshot_and_does_not_block_other_tasks(
    spark, warehouse
):
    warehouse.bronze.append(make_dataframe(spark, INITIAL_READINGS))
    refresh.refresh(warehouse, NO_DELAY)
    warehouse.bronze.append(make_dataframe(spark, NEW_READINGS))
    failing_task = make_mock_tasks([], gold_health=2)["gold_health"]
    with pytest.raises(refresh.RefreshError, match="gold_health: failed"):
        refresh.refresh(
            warehouse, NO_DELAY, {**refresh.TASKS, "gold_health": failing_task}
        )
    assert_gold_matches_rebuild(warehouse, INITIAL_READINGS, ["gold_health"])
    assert_gold_matches_rebuild(
        warehouse, INITIAL_READINGS + NEW_READINGS, ["gold_hourly", "gold_location"]
    )

    assert refresh.resume(warehouse, NO_DELAY) == {"gold_health": "success"}
    assert_gold_matches_rebuild(
        warehouse, INITIAL_READINGS + NEW_READINGS, ["gold_health"]
    )
    assert None not in values(warehouse.silver.read(), "silver_processing_timestamp")
    assert None not in values(
        warehouse.gold["gold_health"].read(), "gold_processing_timestamp"
    )


def test_incremental_refresh_rebuilds_only_affected_partitions_and_matches_full_rebuild(
    spark, warehouse
):
    def list_unaffected_folders() -> list[list[str]]:
        return [
            filter_folders_by_date(table.snapshot().folders, ["2025-03-02"])
            for table in warehouse.gold.values()
        ]

    warehouse.bronze.append(make_dataframe(spark, INITIAL_READINGS))
    incremental.refresh_incrementally(warehouse)
    silver_folders_before = warehouse.silver.snapshot().folders
    gold_folders_before = list_unaffected_folders()
    warehouse.bronze.append(make_dataframe(spark, NEW_READINGS))

    assert incremental.refresh_incrementally(warehouse) == {
        "2025-03-01",
        "2025-03-03",
        "2025-03-04",
    }
    assert incremental.refresh_incrementally(warehouse) == set()
    assert set(silver_folders_before) < set(warehouse.silver.snapshot().folders)
    assert list_unaffected_folders() == gold_folders_before
    assert_gold_matches_rebuild(warehouse, INITIAL_READINGS + NEW_READINGS)


def test_interrupted_append_and_compaction_do_not_duplicate_silver_rows(
    spark, warehouse, monkeypatch
):
    bronze_table = warehouse.bronze
    silver_table = warehouse.silver
    bronze_table.append(make_dataframe(spark, INITIAL_READINGS))
    incremental.append_to_silver(bronze_table, silver_table)
    bronze_table.append(make_dataframe(spark, NEW_READINGS))
    with monkeypatch.context() as patch:
        patch.setattr(silver_table, "publish", lambda *_, **__: None)
        incremental.append_to_silver(bronze_table, silver_table)
    compact(bronze_table)

    assert incremental.append_to_silver(bronze_table, silver_table).count() == 3
    assert incremental.append_to_silver(bronze_table, silver_table).isEmpty()
    stored_df = without_bookkeeping(silver_table)
    assert_same_rows(
        stored_df,
        silver(spark, INITIAL_READINGS + NEW_READINGS).select(stored_df.columns),
    )


def test_incremental_refresh_fully_rebuilds_tables_built_from_other_sources(
    spark, warehouse
):
    warehouse.bronze.append(make_dataframe(spark, INITIAL_READINGS))
    incremental.refresh_incrementally(warehouse)
    rebuild.rebuild_silver(make_dataframe(spark, NEW_READINGS), warehouse.silver)
    rebuild.rebuild_gold(silver(spark, NEW_READINGS), warehouse, "gold_health")
    incremental.refresh_incrementally(warehouse)
    assert_gold_matches_rebuild(warehouse, INITIAL_READINGS)


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    rebuild.rebuild_gold(silver(spark, INITIAL_READINGS), warehouse, "gold_hourly")
    hourly_table = warehouse.gold["gold_hourly"]
    batch = Batch("arrivals", 1)

    changes_df = incremental.upsert_hourly(
        hourly_table, silver(spark, NEW_READINGS), batch
    )
    assert values(
        changes_df,
        "server_id",
        "merge_action",
        "added_metrics",
        "num_metrics",
        "avg_cpu_usage",
    ) == [
        ("a", "update", 1, 2, 52.5),
        ("b", "update", 1, 2, 10.0),
        ("c", "insert", 1, 1, 10.0),
    ]
    assert incremental.upsert_hourly(
        hourly_table, silver(spark, NEW_READINGS), batch
    ).isEmpty()
    assert_gold_matches_rebuild(
        warehouse, INITIAL_READINGS + NEW_READINGS, ["gold_hourly"]
    )
