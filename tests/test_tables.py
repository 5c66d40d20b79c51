"""Test that table writes are atomic, idempotent per batch, and limited to the affected date partitions."""

import os
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from fleetgauge.concurrency import run_concurrently
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import (
    NULL_DATE_PARTITION,
    Batch,
    ConcurrentWriteError,
    get_partition_dates,
    filter_folders_by_date,
)
from fleetgauge.sources.warehouse import Warehouse
from tests.samples import (
    timestamp_at,
    write_stream_files,
    make_dataframe,
    make_reading,
    values,
)


def test_table_reads_as_empty_before_first_write(warehouse):
    assert not warehouse.has("bronze")
    assert warehouse.bronze.read().schema == warehouse.bronze.schema
    assert warehouse.bronze.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.open("bronze")


def test_batch_append_is_idempotent_across_writers(spark, warehouse):
    df = make_dataframe(spark, [make_reading()])
    restarted_warehouse = Warehouse(spark, warehouse.root)
    warehouse.bronze.append(df, Batch("consumer", 0))
    restarted_warehouse.bronze.append(df, Batch("consumer", 0))
    restarted_warehouse.bronze.append(df, Batch("consumer", 1))
    warehouse.bronze.append(df, Batch("consumer", 1))
    assert warehouse.bronze.read().count() == 2


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, warehouse):
    table = warehouse.bronze
    table.append(make_dataframe(spark, [make_reading("old")]))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            make_dataframe(spark, [make_reading()]).withColumn(
                "location", raise_error("made to fail")
            )
        )
    old_snapshot_df = table.read()
    table.replace(make_dataframe(spark, [make_reading("new")]))
    assert (
        values(old_snapshot_df, "server_id"),
        values(table.read(), "server_id"),
    ) == (["old"], ["new"])


def test_concurrent_appends_succeed_but_stale_commit_is_rejected(spark, warehouse):
    table = warehouse.bronze
    stale_snapshot = warehouse.bronze.snapshot()
    run_concurrently(
        spark,
        *[
            partial(table.append, make_dataframe(spark, [make_reading(server_id)]))
            for server_id in "abcd"
        ]
    )
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_snapshot, [])
    assert values(table.read(), "server_id") == list("abcd")


def test_date_filter_covers_managed_and_attached_files_including_null_partition(
    spark, warehouse, tmp_path
):
    rows = [
        make_reading("first"),
        make_reading("second", timestamp_at(days=1)),
        make_reading("undated", None),
    ]
    table = warehouse.bronze
    table.append(make_dataframe(spark, rows))
    external_path = write_stream_files(tmp_path / "attached", rows)
    table.attach([external_path])
    table.attach([external_path])
    assert table.dates_in(table.read()) == {
        "2025-03-01",
        "2025-03-02",
        NULL_DATE_PARTITION,
    }
    assert (
        values(table.read(["2025-03-02", NULL_DATE_PARTITION]), "server_id")
        == ["second"] * 2 + ["undated"] * 2
    )


def test_merge_rewrites_only_affected_date_partitions(spark, warehouse):
    table = warehouse.bronze
    table.append(
        make_dataframe(
            spark, [make_reading("a"), make_reading("b", timestamp_at(days=1))]
        )
    )
    folders_before = table.snapshot().folders
    table.merge(
        make_dataframe(spark, [make_reading("c", timestamp_at(days=1))]),
        DataFrame.union,
    )
    assert get_partition_dates(set(folders_before) - set(table.snapshot().folders)) == {
        "2025-03-02"
    }
    assert len(filter_folders_by_date(table.snapshot().folders, ["2025-03-02"])) == 1
    assert values(table.read(), "server_id") == ["a", "b", "c"]


def test_unused_paths_lists_replaced_and_orphaned_paths_past_retention(
    spark, warehouse
):
    table = warehouse.bronze
    df = make_dataframe(spark, [make_reading()])
    yesterday = datetime.now(UTC) - timedelta(days=1)
    for label in ("replaced", "previous"):
        table.publish(
            table.snapshot(), table.stage(df, label), table.snapshot().folders
        )
    table.stage(df, "abandoned")
    for path in Path(warehouse.root).glob("bronze/*/*"):
        os.utime(path, (1, 1))
    table.replace(df)
    table.stage(df, "underway")

    unused_names = [
        Path(path).name.partition("-")[0] for path in table.unused_paths(yesterday)
    ]
    assert unused_names == ["000000000001.json", "write=abandoned", "write=replaced"]


def test_idle_writer_finds_latest_snapshot_after_old_snapshots_expire(spark, warehouse):
    idle_writer = warehouse.bronze
    active_writer = Warehouse(spark, warehouse.root).bronze
    idle_writer.create()
    for step in range(3):
        active_writer.mark({"busy": step})
    for path in active_writer.unused_paths(datetime.now(UTC) + timedelta(minutes=1)):
        Path(path.removeprefix("file:")).unlink()
    idle_writer.mark({"idle": 1})
    assert active_writer.snapshot().marks == {"busy": 2, "idle": 1}


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = materialize(make_dataframe(spark, [make_reading()]))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, "server_id") == ["a"]


def test_replaced_partitions_are_expired_individually_and_only_by_their_writer(
    spark, warehouse
):
    table = warehouse.bronze
    cutoff = datetime.now(UTC) + timedelta(minutes=1)
    table.append(
        make_dataframe(
            spark,
            [make_reading("replaced"), make_reading("kept", timestamp_at(days=1))],
        )
    )
    table.replace(make_dataframe(spark, [make_reading("new")]), dates=["2025-03-01"])
    Warehouse(spark, warehouse.root).bronze.expire(cutoff)
    assert [Path(path).name for path in table.unused_paths(cutoff)] == [
        "000000000001.json",
        "timestamp_date=2025-03-01",
    ]
    table.expire(cutoff)
    assert table.unused_paths(cutoff) == [] and values(table.read(), "server_id") == [
        "kept",
        "new",
    ]
