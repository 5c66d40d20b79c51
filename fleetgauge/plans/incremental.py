"""Keeping silver and gold current at a cost that follows the new rows instead of the whole history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from fleetgauge import schemas
from fleetgauge.concurrency import run_concurrently
from fleetgauge.operators import gold
from fleetgauge.operators.joins import join_null_safe, union_all
from fleetgauge.operators.silver import build_silver_rows
from fleetgauge.plans.rebuild import (
    BRONZE_VERSION_KEY,
    SILVER_VERSION_KEY,
    rebuild_gold_dates,
    revalidate_bronze,
)
from fleetgauge.sources.tables import Batch, Snapshot, Table, get_partition_dates
from fleetgauge.sources.warehouse import Warehouse


def append_to_silver(bronze: Table, silver: Table) -> DataFrame:
    """Validate the unprocessed bronze rows, append the valid ones to silver and return them.

    New rows are identified by bronze version, not by timestamp, and compaction does not cause reprocessing.
    The rows and the last processed version are committed atomically, so no row is appended twice.
    """
    base_snapshot = silver.snapshot()
    if not base_snapshot.marks.get(BRONZE_VERSION_KEY):
        revalidate_bronze(bronze, silver)
        return silver.read()

    new_versions = range(
        base_snapshot.marks[BRONZE_VERSION_KEY] + 1, bronze.snapshot().version + 1
    )
    new_folders = [
        folder
        for version in new_versions
        for folder in bronze.snapshot(version).appended
    ]
    staged_folders = (
        silver.stage(
            silver.gather_rare_dates(build_silver_rows(bronze.scan(new_folders)))
        )
        if new_folders
        else []
    )
    if new_versions:
        silver.publish(
            base_snapshot, staged_folders, marks={BRONZE_VERSION_KEY: new_versions[-1]}
        )
    return silver.scan(staged_folders)


def rebuild_touched_dates(warehouse: Warehouse, name: str) -> set[str]:
    """Rebuild only the partitions of a gold table whose silver data changed since its last build. Return their dates.

    The date is part of every gold key, so the result matches a full rebuild even with late-arriving readings.
    """
    silver = warehouse.silver.snapshot()
    last_processed_version = (
        warehouse.gold[name].snapshot().marks.get(SILVER_VERSION_KEY)
    )
    if not last_processed_version:
        return rebuild_gold_dates(warehouse, name, silver)
    if last_processed_version == silver.version:
        return set()
    changed_folders = set(silver.folders).symmetric_difference(
        warehouse.silver.snapshot(last_processed_version).folders
    )
    return rebuild_gold_dates(
        warehouse, name, silver, get_partition_dates(changed_folders)
    )


def _run_silver_task(warehouse: Warehouse) -> None:
    append_to_silver(warehouse.bronze, warehouse.silver)


# Tasks for running `refresh.refresh` incrementally.
TASKS = {"silver": _run_silver_task} | {
    name: partial(rebuild_touched_dates, name=name) for name in schemas.GOLD_SCHEMAS
}


def refresh_incrementally(warehouse: Warehouse) -> set[str]:
    """Append to silver, then rebuild the affected partitions of every gold table and return their dates."""
    _run_silver_task(warehouse)
    rebuild_tasks = [
        partial(rebuild_touched_dates, warehouse, name) for name in warehouse.gold
    ]
    return set().union(*run_concurrently(warehouse.spark, *rebuild_tasks))


def upsert_hourly(hourly: Table, new_readings: DataFrame, batch: Batch) -> DataFrame:
    """Upsert valid readings into the hourly table and return the rows that changed.

    Uses the stored sums and counts instead of rereading old readings. Replaying a batch is a no-op.
    """
    old_snapshot = hourly.snapshot()
    updates_df = gold.with_processing_timestamp(gold.HOURLY_ROLLUP.build(new_readings))
    hourly.merge(
        updates_df,
        lambda existing_df, new_df: gold.with_processing_timestamp(
            gold.HOURLY_ROLLUP.merge(existing_df, new_df)
        ),
        batch,
    )
    return _diff_hourly_rows(hourly, old_snapshot, hourly.snapshot())


def _diff_hourly_rows(
    hourly: Table, old_snapshot: Snapshot, new_snapshot: Snapshot
) -> DataFrame:
    keys = gold.HOURLY_ROLLUP.keys
    new_df = hourly.scan(sorted(set(new_snapshot.folders) - set(old_snapshot.folders)))
    old_df = hourly.scan(sorted(set(old_snapshot.folders) - set(new_snapshot.folders)))
    joined_df = join_null_safe(
        new_df, old_df.selectExpr(*keys, "num_metrics AS stored"), keys, "left"
    )
    return joined_df.filter("num_metrics IS DISTINCT FROM stored").selectExpr(
        *keys,
        "if(stored IS NULL, 'insert', 'update') AS merge_action",
        "num_metrics - coalesce(stored, 0) AS added_metrics",
        "num_metrics",
        "high_utilization_count",
        "avg_cpu_usage",
        "max_cpu_usage",
        "avg_memory_usage",
        "total_network_in",
    )


def reconcile_silver_append(
    before_df: DataFrame, added_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count silver rows per server and date before an append, added by it and stored after it."""
    dfs_by_state = {
        "rows_before": before_df,
        "rows_added": added_df,
        "rows_after": after_df,
    }
    combined_df = union_all(
        df.select("server_id", "metric_date", lit(state).alias("state"))
        for state, df in dfs_by_state.items()
    )
    count_exprs = [
        count_if(col("state") == state).alias(state) for state in dfs_by_state
    ]
    return combined_df.groupBy("server_id", "metric_date").agg(*count_exprs)


def summarize_location_rebuild(
    warehouse: Warehouse, rebuilt_dates: set[str]
) -> DataFrame:
    """Return the key metrics of the gold location table, flagging the rows in `rebuilt_dates`."""
    table = warehouse.gold["gold_location"]
    return table.read().select(
        "location",
        "server_type",
        "metric_date",
        "num_servers",
        "avg_cpu_usage",
        "total_network_in",
        "high_utilization_count",
        table.falls_on(rebuilt_dates).alias("rebuilt"),
    )
