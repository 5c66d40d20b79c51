"""Tests that each live table matches its SQL definition regardless of batch boundaries, crashes and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.definitions import load_definition
from fleetgauge.plans.compaction import compact
from fleetgauge.sources.backlog import build_ordered_backlog
from fleetgauge.sources.streams import read_bronze_stream
from fleetgauge.sources.tables import Table
from fleetgauge.sources.warehouse import Warehouse, without_bookkeeping
from fleetgauge.streaming import alerts, live, live_gold, queries, status, windows
from tests import awkward_fleet
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    START,
    timestamp_at,
    write_stream_files,
    make_dataframe,
    make_message,
    make_reading,
    values,
    write_tables,
)

# Definition name -> (job start function, output table getter, column its batches must be ordered by, if any).
JOBS = {
    "hourly_metrics": (
        live_gold.start_hourly,
        lambda warehouse: live_gold.live_table(warehouse, "gold_hourly"),
        None,
    ),
    "server_health": (
        live_gold.start_health,
        lambda warehouse: live_gold.live_table(warehouse, "gold_health"),
        None,
    ),
    "location_performance": (
        live_gold.start_location,
        lambda warehouse: live_gold.live_table(warehouse, "gold_location"),
        None,
    ),
    "sliding_load": (windows.start_sliding_load, windows.sliding_load_table, None),
    "latest_state": (status.start_latest_state, status.latest_state_table, None),
    "reporting_sessions": (status.start_sessions, status.sessions_table, None),
    "closed_hours": (
        windows.start_closed_hours,
        windows.closed_hours_table,
        "ingest_timestamp",
    ),
    "overload_alerts": (
        alerts.start_overload_alerts,
        alerts.overload_alerts_table,
        "timestamp",
    ),
}


class CrashingWarehouse(Warehouse):
    """Warehouse whose tables raise immediately after publishing a change, to simulate a job crash."""

    def table(self, *args, **kwargs) -> Table:
        return self._doomed(super().table(*args, **kwargs))

    def folded_table(self, *args, **kwargs) -> Table:
        return self._doomed(super().folded_table(*args, **kwargs))

    def _doomed(self, table: Table) -> Table:
        original_publish = table.publish

        def publish_and_fail(*args, **kwargs) -> None:
            original_publish(*args, **kwargs)
            raise OSError("made to fail")

        table.publish = publish_and_fail
        return table


def run_streaming_job(start_job, warehouse: Warehouse, *batches: list[dict]) -> None:
    input_dir = write_stream_files(Path(warehouse.root + "-inbox"), *batches)
    start_job(
        read_bronze_stream(warehouse.spark, input_dir, batch_bytes=1), warehouse
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_crash_and_compaction(
    spark, awkward_dir, tmp_path, concurrently, name
):
    def check(name):
        start_job, get_table, sort_column = JOBS[name]
        rows = sorted(
            awkward_fleet.generate_readings(),
            key=lambda row: row.get(sort_column) or START,
        )
        first_batch = rows[: len(rows) // 2]
        second_batch = rows[len(rows) // 2 : -1500]
        third_batch = rows[-1500:]
        warehouse = Warehouse(spark, str(tmp_path / name))

        run_streaming_job(start_job, warehouse, first_batch)
        with pytest.raises(StreamingQueryException, match="made to fail"):
            run_streaming_job(
                start_job, CrashingWarehouse(spark, warehouse.root), second_batch
            )
        for table in live.get_merge_on_read_tables(warehouse).values():
            compact(table)
        run_streaming_job(start_job, warehouse, [], third_batch)

        stored_df = without_bookkeeping(get_table(warehouse))
        result_df = (
            status.with_liveness(stored_df)
            if name == "reporting_sessions"
            else stored_df
        )
        assert_same_rows(result_df, run_sql(load_definition(name), awkward_dir))

    concurrently(check)


def test_late_reading_merges_sessions_across_dates(warehouse):
    initial_batch = [
        make_reading("a", timestamp_at(hours=23.5)),
        make_reading("a", timestamp_at(hours=25.5)),
        make_reading("b", timestamp_at(hours=23)),
    ]
    run_streaming_job(
        status.start_sessions,
        warehouse,
        initial_batch,
        [make_reading("a", timestamp_at(hours=24.5))],
    )
    sessions_df = status.with_liveness(status.sessions_table(warehouse).read())
    assert values(sessions_df, *sessions_df.columns) == [
        ("a", timestamp_at(hours=23.5), timestamp_at(hours=25.5), 3, True),
        ("b", timestamp_at(hours=23), timestamp_at(hours=23), 1, False),
    ]


def test_closed_hour_is_never_rewritten_and_late_readings_are_stored_separately(
    warehouse,
):
    closed_table = windows.closed_hours_table(warehouse)
    run_streaming_job(
        windows.start_closed_hours,
        warehouse,
        [
            make_reading("on-time"),
            make_reading("late", ingest_timestamp=timestamp_at(hours=3)),
        ],
    )
    published_dirs = closed_table.snapshot().folders
    run_streaming_job(
        windows.start_closed_hours,
        warehouse,
        [make_reading("out-of-order"), make_reading("open", timestamp_at(hours=3))],
    )
    assert closed_table.snapshot().folders == published_dirs
    assert values(closed_table.read(), "server_id") == ["on-time"]
    assert values(windows.late_readings_table(warehouse).read(), "server_id") == [
        "late",
        "out-of-order",
    ]


def test_alert_opens_clears_and_reopens_when_timestamp_spans_batches(warehouse):
    def process_batch(*readings: tuple[int, float]) -> list[tuple]:
        run_streaming_job(
            alerts.start_overload_alerts,
            warehouse,
            [
                make_reading("a", timestamp_at(days=day), cpu_usage=cpu)
                for day, cpu in readings
            ],
        )
        return values(
            alerts.overload_alerts_table(warehouse).read(),
            "opened_at",
            "cleared_at",
            "high_instants",
        )

    assert process_batch((0, 95.0), (1, 95.0), (2, 5.0)) == []
    assert process_batch((2, 95.0), (3, 95.0), (4, 95.0), (5, 95.0), (6, 5.0)) == [
        (timestamp_at(days=2), timestamp_at(days=6), 6)
    ]
    assert process_batch((6, 95.0), (1, 5.0)) == [(timestamp_at(days=2), None, 7)]
    assert values(alerts.out_of_order_table(warehouse).read(), "timestamp") == [
        timestamp_at(days=1)
    ]


def test_alerts_are_independent_of_batch_boundaries(warehouse, tmp_path):
    rng, batches = random.Random(8), [[], [], [], []]
    for server in range(400):
        timestamps = sorted(
            timestamp_at(minutes=40 * step) for step in [*range(20)] * 2
        )
        batch_indices = sorted(rng.choices(range(len(batches)), k=len(timestamps)))
        overload_probability = rng.random()
        for timestamp, batch_index in zip(timestamps, batch_indices):
            batches[batch_index].append(
                make_reading(
                    str(server),
                    timestamp,
                    cpu_usage=95.0 if rng.random() < overload_probability else 5.0,
                )
            )
    run_streaming_job(alerts.start_overload_alerts, warehouse, *batches)

    combined_dir = write_tables(
        tmp_path / "together", raw_readings=[row for batch in batches for row in batch]
    )
    assert_same_rows(
        alerts.overload_alerts_table(warehouse).read(),
        run_sql(load_definition("overload_alerts"), combined_dir),
    )


@pytest.mark.parametrize(
    "name", ["reporting_sessions", "closed_hours", "location_performance"]
)
def test_result_is_unaffected_by_small_batches_around_midnight(
    spark, tmp_path, concurrently, name
):
    def check(name):
        rng, (start_job, get_table, sort_column) = random.Random(9), JOBS[name]
        rows = [
            make_reading(
                str(n % 150), timestamp_at(hours=18, minutes=30 * rng.randrange(24))
            )
            for n in range(1500)
        ]
        for row in rows:
            row["ingest_timestamp"] = row["timestamp"] + timedelta(
                minutes=30 * rng.randrange(-2, 8)
            )
        rows.sort(key=lambda row: row.get(sort_column) or START)
        warehouse = Warehouse(spark, str(tmp_path / name))
        run_streaming_job(
            start_job,
            warehouse,
            *[rows[offset : offset + 300] for offset in range(0, len(rows), 300)],
        )

        stored_df = without_bookkeeping(get_table(warehouse))
        expected = run_sql(
            load_definition(name),
            write_tables(tmp_path / f"{name}-together", raw_readings=rows),
        )
        assert_same_rows(stored_df, expected.select(stored_df.columns))

    concurrently(check)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"closed_hours"}))
def test_single_server_batch_does_not_rewrite_other_servers(
    spark, tmp_path, concurrently, name
):
    def check(name):
        (start_job, get_table, _), warehouse = JOBS[name], Warehouse(
            spark, str(tmp_path / name)
        )
        initial_batch = [
            make_reading(
                str(n % 500), timestamp_at(seconds=n), cpu_usage=95.0, location=str(n)
            )
            for n in range(2000)
        ]
        run_streaming_job(start_job, warehouse, initial_batch)
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        run_streaming_job(
            start_job,
            warehouse,
            [make_reading("7", timestamp_at(minutes=40), cpu_usage=95.0)],
        )
        new_files = set(Path(warehouse.root).rglob("*.parquet")) - existing_files
        assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= 6

        uncompacted_df = without_bookkeeping(get_table(warehouse))
        compact(get_table(warehouse))
        assert_same_rows(without_bookkeeping(get_table(warehouse)), uncompacted_df)

    concurrently(check)


def test_backlog_contains_every_row_once_in_bounded_ascending_batches(spark, tmp_path):
    rows = [
        make_reading(str(n), timestamp_at(minutes=0 if n % 3 == 0 else n * 37 % 500))
        for n in range(600)
    ]
    backlog = build_ordered_backlog(
        make_dataframe(spark, rows), "timestamp", str(tmp_path), batch_rows=100
    )
    assert (
        build_ordered_backlog(make_dataframe(spark, []), "timestamp", str(tmp_path))
        == backlog
    )

    batch_count = len(list(tmp_path.glob("*/ticket-*")))
    batches = [
        values(backlog.batch(spark, batch_index), "timestamp")
        for batch_index in range(batch_count)
    ]
    assert max(map(len, batches)) <= 100 and sum(batches, []) == sorted(
        row["timestamp"] for row in rows
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.stream_closed_hours, "closed_hours"),
        (queries.stream_overload_alerts, "overload_alerts"),
    ],
)
def test_result_is_unaffected_by_unordered_files_across_batches(
    spark, awkward_dir, tmp_path, concurrently, query, name
):
    def check(query, name):
        rows = awkward_fleet.generate_readings()
        data_dir = tmp_path / name
        data_dir.mkdir()
        write_stream_files(
            data_dir / "raw_readings.parquet", rows[::3], rows[1::3], rows[2::3]
        )
        assert_same_rows(
            query(spark, str(data_dir), batch_rows=len(rows) // 3),
            run_sql(load_definition(name), awkward_dir),
        )

    concurrently(check)


def test_backlog_is_sorted_before_new_messages_are_streamed(warehouse, tmp_path):
    def process_messages(*minutes: int) -> list[tuple]:
        batches = [
            [
                make_message(
                    minute,
                    make_reading("a", timestamp_at(minutes=minute), cpu_usage=95.0),
                )
            ]
            for minute in minutes
        ]
        live.watch_overloads(
            warehouse,
            write_stream_files(tmp_path / "in box", *batches, table="metric_messages"),
            2,
            batch_bytes=1,
        )
        return values(
            alerts.overload_alerts_table(warehouse).read(), "opened_at", "high_instants"
        )

    assert process_messages(3, 1, 2) == [(timestamp_at(minutes=3), 3)]
    assert process_messages(4) == [(timestamp_at(minutes=3), 4)]
    assert alerts.out_of_order_table(warehouse).read().isEmpty()
