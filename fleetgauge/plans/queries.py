"""Entry points that run each batch job once on a data directory, writing to a temporary warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans import (
    backfill,
    curation,
    incremental,
    purge,
    rebuild,
    refresh,
    retention,
)
from fleetgauge.sources.datasets import (
    read_fleet_servers,
    read_messages,
    read_raw_readings,
    read_valid_readings,
    create_temporary_warehouse,
)
from fleetgauge.sources.warehouse import Warehouse, without_bookkeeping


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver: every valid reading with its delay, high-utilization flag, date and hour."""
    warehouse = Warehouse.temporary(spark)
    rebuild.rebuild_silver(read_raw_readings(spark, data_dir), warehouse.silver)
    return without_bookkeeping(warehouse.silver)


def _rebuild_and_read_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    rebuild.rebuild_gold(read_valid_readings(spark, data_dir), warehouse, name)
    return without_bookkeeping(warehouse.gold[name])


def gold_hourly_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the gold table of load and traffic per server and hour."""
    return _rebuild_and_read_gold(spark, data_dir, "gold_hourly")


def gold_health_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the gold table of daily server health, scored from 0 (worst) to 100 (best)."""
    return _rebuild_and_read_gold(spark, data_dir, "gold_health")


def gold_location_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the gold table of daily performance per location and server type."""
    return _rebuild_and_read_gold(spark, data_dir, "gold_location")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of silver and gold and return control totals per table and date."""
    warehouse = create_temporary_warehouse(spark, data_dir)
    refresh.refresh(warehouse, retry_delay=timedelta(0))
    return refresh.control_totals(warehouse)


def bronze_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending messages into bronze and return the inserted readings."""
    return backfill.backfill(
        read_messages(spark, data_dir),
        create_temporary_warehouse(spark, data_dir).bronze,
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired readings, rebuild the hourly gold table and report where each date's rows are stored."""
    warehouse = create_temporary_warehouse(spark, data_dir)
    retention.archive_expired(warehouse)
    rebuild.rebuild_gold_dates(warehouse, "gold_hourly", warehouse.silver.snapshot())
    return retention.retention_summary(warehouse)


def server_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge unregistered servers and return each layer's row counts per date before and after."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze.append(
        warehouse.bronze.gather_rare_dates(read_raw_readings(spark, data_dir))
    )
    incremental.refresh_incrementally(warehouse)
    before_df = purge.read_layer_rows(warehouse)
    unregistered_df = purge.find_unregistered_servers(
        warehouse.bronze.read(), read_fleet_servers(spark, data_dir)
    )
    purge.purge_servers(warehouse, unregistered_df)
    return purge.summarize_purge(before_df, purge.read_layer_rows(warehouse))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that fail validation, each with its failed columns."""
    return curation.rebuild_with_quarantine(create_temporary_warehouse(spark, data_dir))


def silver_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid readings, each with its delivery count and first and last ingest timestamps."""
    return curation.rebuild_deduplicated(
        read_valid_readings(spark, data_dir), Warehouse.temporary(spark)
    )


def server_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each server's name, type and location."""
    return curation.rebuild_identity_history(
        read_valid_readings(spark, data_dir), Warehouse.temporary(spark)
    )
