"""Readers for report inputs, stored as Parquet files or directories in a single data directory.

A warehouse can also serve as the data directory. In that case, bronze provides `raw_readings`, the refresh job's
log provides `refresh_attempts`, and existing silver and gold tables are read instead of recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge import schemas
from fleetgauge.functions import clock
from fleetgauge.operators import gold
from fleetgauge.operators.silver import get_latest_date, valid_readings
from fleetgauge.sources.warehouse import Warehouse, without_bookkeeping


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset `name`."""
    return f"{data_dir}/{name}.parquet"


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(dataset_path(data_dir, name))


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw readings, including invalid records and duplicates."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.bronze.read()
        if warehouse.has("bronze")
        else _read_dataset(spark, data_dir, "raw_readings", schemas.BRONZE_SCHEMA)
    )


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table if it exists; otherwise validate the raw readings on the fly."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has("silver"):
        return without_bookkeeping(warehouse.silver)
    return valid_readings(read_raw_readings(spark, data_dir))


def read_gold(
    spark: SparkSession, data_dir: str, name: str, day: clock.Day | None = None
) -> DataFrame:
    """Read a gold table, optionally for a single day. If the table does not exist, aggregate on the fly."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(name):
        return warehouse.gold[name].read(
            None if day is None else [clock.format_date(day)]
        )
    readings_df = read_valid_readings(spark, data_dir)
    if day is not None:
        readings_df = readings_df.filter(
            clock.falls_on("timestamp", clock.date_literal(day))
        )
    return gold.AGGREGATES[name](readings_df)


def get_latest_reading_date(spark: SparkSession, data_dir: str) -> clock.Day | None:
    """Return the latest date with a valid reading."""
    readings_df = read_valid_readings(spark, data_dir)
    if Warehouse(spark, data_dir).has("silver"):
        return get_latest_date(readings_df)
    # The latest raw date almost always has a valid reading. Trying it first scans one column instead of seven.
    latest_midnight_df = read_raw_readings(spark, data_dir).select(
        clock.midnight(F.max(clock.utc_date("timestamp")))
    )
    latest_date = get_latest_date(
        readings_df.filter(col("timestamp") >= latest_midnight_df.scalar())
    )
    return get_latest_date(readings_df) if latest_date is None else latest_date


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending messages, one row per delivery."""
    return _read_dataset(spark, data_dir, "metric_messages", schemas.MESSAGES_SCHEMA)


def read_fleet_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the producer configuration, one row per server."""
    return _read_dataset(spark, data_dir, "fleet_servers", schemas.FLEET_SERVERS_SCHEMA)


def read_panel_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard filter settings, one row per request."""
    return _read_dataset(
        spark, data_dir, "panel_selections", schemas.PANEL_SELECTIONS_SCHEMA
    )


def read_refresh_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refresh log, one row per task attempt."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has("refresh_attempts"):
        return warehouse.refresh_attempts.read()
    return _read_dataset(
        spark, data_dir, "refresh_attempts", schemas.REFRESH_ATTEMPTS_SCHEMA
    )


def create_temporary_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose bronze table references the readings in `data_dir` without copying them."""
    source_warehouse = Warehouse(spark, data_dir)
    temp_warehouse = Warehouse.temporary(spark)
    if source_warehouse.has("bronze"):
        temp_warehouse.bronze.attach(
            map(
                source_warehouse.bronze.locate,
                source_warehouse.bronze.snapshot().folders,
            )
        )
    else:
        temp_warehouse.bronze.attach([dataset_path(data_dir, "raw_readings")])
    return temp_warehouse
