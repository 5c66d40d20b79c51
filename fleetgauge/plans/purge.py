"""Purge servers from every layer, such as those that should never have sent readings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetgauge.concurrency import run_concurrently
from fleetgauge.functions import health, validation
from fleetgauge.operators import gold
from fleetgauge.operators.joins import join_null_safe, union_all
from fleetgauge.plans.incremental import append_to_silver
from fleetgauge.plans.rebuild import ARCHIVE_VERSION_KEY, BRONZE_VERSION_KEY
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import Table, is_attached, filter_folders_by_date
from fleetgauge.sources.warehouse import Warehouse


def find_unregistered_servers(bronze_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Return the server IDs in bronze that are missing from the fleet configuration."""
    return (
        bronze_df.select("server_id")
        .dropna()
        .distinct()
        .join(fleet_df, "server_id", "left_anti")
    )


def purge_servers(warehouse: Warehouse, servers_df: DataFrame) -> None:
    """Delete all rows whose `server_id` is in `servers_df` from bronze, its archive, silver and gold.

    Only date partitions and attached files with matching rows are rewritten. Each step derives its work
    from the current table state, so rerunning completes an interrupted purge. The replaced files
    remain until they are expired.
    """
    listed = materialize(servers_df.select("server_id").dropna().distinct())
    if warehouse.silver.snapshot().marks.get(BRONZE_VERSION_KEY):
        # Catch silver up first, or unprocessed bronze versions would reintroduce the purged rows.
        append_to_silver(warehouse.bronze, warehouse.silver)
    independent_tables = [
        warehouse.bronze,
        warehouse.silver,
        warehouse.gold["gold_health"],
    ]
    steps = [
        partial(_purge_hourly_and_locations, warehouse),
        partial(_purge_archive, warehouse),
    ]
    steps += [partial(_purge_table, table) for table in independent_tables]
    run_concurrently(warehouse.spark, *[partial(step, listed) for step in steps])


def _filter_to_servers(df: DataFrame, listed: DataFrame) -> DataFrame:
    return join_null_safe(df, listed, ["server_id"], "left_semi")


def _exclude_servers(df: DataFrame, listed: DataFrame) -> DataFrame:
    return join_null_safe(df, listed, ["server_id"], "left_anti")


def _purge_table(table: Table, listed: DataFrame) -> None:
    folders = table.snapshot().folders
    managed_folders = [folder for folder in folders if not is_attached(folder)]
    affected_folders = filter_folders_by_date(
        managed_folders,
        table.dates_in(_filter_to_servers(table.scan(managed_folders), listed)),
    )
    affected_folders += [
        folder
        for folder in filter(is_attached, folders)
        if not _filter_to_servers(table.scan([folder]), listed).isEmpty()
    ]
    if affected_folders:
        table.swap(
            affected_folders,
            table.stage(_exclude_servers(table.scan(affected_folders), listed)),
        )


def _purge_hourly_and_locations(warehouse: Warehouse, listed: DataFrame) -> None:
    """Recompute location aggregates from the remaining servers' hourly rows, then purge the hourly table.

    The hourly table is purged last because it identifies the affected dates.
    """
    hourly = warehouse.gold["gold_hourly"]
    if dates := hourly.dates_in(_filter_to_servers(hourly.read(), listed)):
        remaining_df = _exclude_servers(hourly.read(dates), listed)
        server_rollup_df = gold.LOCATION_SERVERS_ROLLUP.merge(
            remaining_df.withColumnRenamed("num_metrics", "readings")
        )
        warehouse.gold["gold_location"].replace(
            gold.with_processing_timestamp(
                gold.aggregate_by_location(server_rollup_df)
            ),
            dates=dates,
        )
        hourly.replace(remaining_df, dates=dates)


def _purge_archive(warehouse: Warehouse, listed: DataFrame) -> None:
    """Purge the archive, then point the archive version recorded in bronze and silver to the purged version."""
    archive = warehouse.archive
    if not (version := warehouse.bronze.snapshot().marks.get(ARCHIVE_VERSION_KEY)):
        return
    latest_snapshot = archive.snapshot()
    referenced_folders = archive.snapshot(version).folders
    if affected_folders := filter_folders_by_date(
        referenced_folders,
        archive.dates_in(_filter_to_servers(archive.scan(referenced_folders), listed)),
    ):
        new_folders = sorted(
            set(referenced_folders) - set(affected_folders)
        ) + archive.stage(_exclude_servers(archive.scan(affected_folders), listed))
        archive.publish(
            latest_snapshot, new_folders, latest_snapshot.folders, new_rows=False
        )
        version = latest_snapshot.version + 1
    for table in (warehouse.bronze, warehouse.silver):
        table.mark({ARCHIVE_VERSION_KEY: version})


def read_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return `table_name`, `metric_date` and `high_readings` for every current row in bronze, silver and gold."""
    layers = {
        "bronze": (
            warehouse.bronze,
            validation.is_valid() & health.is_high_utilization(),
        ),
        "silver": (warehouse.silver, col("is_high_utilization")),
        "gold_hourly": (warehouse.gold["gold_hourly"], col("high_utilization_count")),
        "gold_health": (warehouse.gold["gold_health"], col("high_utilization_minutes")),
        "gold_location": (
            warehouse.gold["gold_location"],
            col("high_utilization_count"),
        ),
    }
    columns = ("table_name", "metric_date", "high_readings")
    return union_all(
        table.read()
        .select(lit(name), table.date, high_readings.cast("bigint"))
        .toDF(*columns)
        for name, (table, high_readings) in layers.items()
    )


def summarize_purge(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return row counts before and after a purge, and the remaining high-utilization readings, per table and date.

    Both inputs come from `read_layer_rows`.
    """
    combined_df = before_df.withColumn("is_after", lit(False)).union(
        after_df.withColumn("is_after", lit(True))
    )
    return combined_df.groupBy("table_name", "metric_date").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
        expr("sum(if(is_after, high_readings, 0)) AS high_readings"),
    )
