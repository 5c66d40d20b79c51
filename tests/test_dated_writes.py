"""Tests that date-partitioned writes do not buffer a task's rows in memory, even with a caller-provided session."""

import pytest

from fleetgauge.plans import queries
from fleetgauge.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.samples import (
    timestamp_at,
    make_dataframe,
    make_reading,
    values,
    write_tables,
)
from tests.task_metrics import collect_task_metrics
from tests.wrong_clocks import UNSORTED_WRITE_MEMORY_LIMIT, NUM_VALID_READINGS

NUM_DAYS = 20


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write one reading per day for each of two servers, plus one reading with a null timestamp."""
    rows = [
        make_reading(server_id, timestamp_at(days=day))
        for server_id in "ab"
        for day in range(NUM_DAYS)
    ]
    return write_tables(
        tmp_path / "data", raw_readings=[*rows, make_reading("undated", None)]
    )


def test_preserves_user_configured_max_concurrent_writers(plain_spark):
    plain_spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    Warehouse.temporary(plain_spark).bronze.append(
        make_dataframe(plain_spark, [make_reading()])
    )
    assert plain_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_preserves_rows_when_date_partitions_exceed_max_concurrent_writers(plain_spark):
    bronze = Warehouse.temporary(plain_spark).bronze
    timestamps = [timestamp_at(days=day) for day in range(40)] * 2
    bronze.append(
        make_dataframe(
            plain_spark, [make_reading("a", ts) for ts in timestamps]
        ).coalesce(1)
    )
    assert values(bronze.read(), "timestamp") == sorted(timestamps)


def test_retention_writes_without_sorting(plain_spark, data_dir, tmp_path):
    def run():
        assert (
            sum(
                values(queries.bronze_retention(plain_spark, data_dir), "archived_rows")
            )
            == 2 * (NUM_DAYS - 10) + 1
        )

    assert collect_task_metrics(plain_spark, tmp_path / "log", run).sorted_writes == 0


def test_quarantine_writes_without_sorting(plain_spark, data_dir, tmp_path):
    def run():
        assert values(
            queries.silver_quarantine(plain_spark, data_dir), "server_id"
        ) == ["undated"]

    assert collect_task_metrics(plain_spark, tmp_path / "log", run).sorted_writes == 0


def test_silver_rebuild_does_not_buffer_rows_in_memory(plain_spark, data_dir, tmp_path):
    def run():
        assert (
            len(queries.silver_rebuild(plain_spark, data_dir).collect()) == 2 * NUM_DAYS
        )

    assert collect_task_metrics(plain_spark, tmp_path / "log", run).task_memory == 0


def test_skips_repartitioning_when_every_task_has_few_dates(spark, warehouse):
    df = spark.range(90, numPartitions=3).selectExpr(
        "timestamp_seconds(id * 86400) AS timestamp"
    )
    assert warehouse.bronze.gather_rare_dates(df) is df


@pytest.mark.parametrize("undated", [0, 1, 3])
def test_repartitioning_rare_dates_preserves_rows_and_avoids_sort(
    plain_spark, tmp_path, undated
):
    plain_spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 4)
    bronze = Warehouse.temporary(plain_spark).bronze
    timestamps = [None] * undated + [timestamp_at(days=day) for day in range(4)] * 2
    df = make_dataframe(
        plain_spark, [make_reading("a", ts) for ts in timestamps]
    ).coalesce(1)
    metrics = collect_task_metrics(
        plain_spark,
        tmp_path / "log",
        lambda: bronze.append(bronze.gather_rare_dates(df)),
    )
    assert metrics.writer_memory == 0
    assert_same_rows(bronze.read(), df)


def test_clock_skew_does_not_trigger_input_sort_in_quarantine(
    plain_spark, wrong_clocks_dir, tmp_path
):
    def run():
        assert values(
            queries.silver_quarantine(plain_spark, wrong_clocks_dir), "server_id"
        ) == ["undated"]

    assert (
        collect_task_metrics(plain_spark, tmp_path / "log", run).writer_memory
        < UNSORTED_WRITE_MEMORY_LIMIT
    )


def test_clock_skew_does_not_trigger_input_sort_in_rebuild(
    plain_spark, wrong_clocks_dir, tmp_path
):
    def run():
        assert (
            queries.silver_rebuild(plain_spark, wrong_clocks_dir).count()
            == NUM_VALID_READINGS
        )

    assert (
        collect_task_metrics(plain_spark, tmp_path / "log", run).writer_memory
        < UNSORTED_WRITE_MEMORY_LIMIT
    )
