"""Rebuild silver from bronze and gold from silver.

Each table's snapshot records the source version it was built from, which the incremental jobs use to
find unprocessed data. Version 0 means the source is unknown and makes them run a full rebuild.
"""

from pyspark.sql import DataFrame

from fleetgauge.operators import gold
from fleetgauge.operators.silver import build_silver_rows
from fleetgauge.sources.tables import (
    TableProperties,
    Snapshot,
    Table,
    get_partition_dates,
    filter_folders_by_date,
)
from fleetgauge.sources.warehouse import Warehouse

BRONZE_VERSION_KEY = "bronze_version"
SILVER_VERSION_KEY = "silver_version"

# The archive version that, together with the table carrying this property, holds every row exactly once.
ARCHIVE_VERSION_KEY = "archive_version"


def build_silver_properties(bronze_snapshot: Snapshot) -> TableProperties:
    """Return the table properties for a silver table built from the given bronze snapshot."""
    return {
        BRONZE_VERSION_KEY: bronze_snapshot.version,
        ARCHIVE_VERSION_KEY: bronze_snapshot.marks.get(ARCHIVE_VERSION_KEY, 0),
    }


def rebuild_silver(
    bronze_df: DataFrame, silver: Table, bronze_snapshot: Snapshot | None = None
) -> None:
    """Create or overwrite silver with the valid rows of `bronze_df`, recording `bronze_snapshot` as the source if given."""
    silver.replace(
        silver.gather_rare_dates(build_silver_rows(bronze_df)),
        marks=build_silver_properties(bronze_snapshot or Snapshot()),
    )


def revalidate_bronze(bronze: Table, silver: Table) -> None:
    """Create or overwrite silver with the valid rows of the bronze table."""
    bronze_snapshot = bronze.snapshot()
    rebuild_silver(bronze.scan(bronze_snapshot.folders), silver, bronze_snapshot)


def rebuild_gold(readings: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Create or overwrite a gold table by aggregating the given silver readings."""
    aggregated_df = gold.with_processing_timestamp(gold.AGGREGATES[name](readings))
    warehouse.gold[name].replace(aggregated_df, marks={SILVER_VERSION_KEY: 0})


def rebuild_gold_dates(
    warehouse: Warehouse,
    name: str,
    silver_snapshot: Snapshot,
    dates: set[str] | None = None,
) -> set[str]:
    """Rebuild a gold table's date partitions (all by default) from a silver snapshot. Return the rebuilt dates.

    Gold keeps its rows for fully archived dates. If a late-arriving reading brings an archived date
    back into silver, that date is rebuilt from both silver and the archive.
    """
    table = warehouse.gold[name]
    base_snapshot = table.snapshot()
    archive_folders = warehouse.archive.snapshot(
        silver_snapshot.marks.get(ARCHIVE_VERSION_KEY, 0)
    ).folders
    if not base_snapshot.version:
        dates = get_partition_dates([*silver_snapshot.folders, *archive_folders])
    else:
        archive_only_dates = get_partition_dates(archive_folders) - get_partition_dates(
            silver_snapshot.folders
        )
        dates = (
            get_partition_dates([*silver_snapshot.folders, *base_snapshot.folders])
            if dates is None
            else dates
        ) - archive_only_dates

    readings = warehouse.silver.scan(
        filter_folders_by_date(silver_snapshot.folders, dates)
    )
    if matching_archive_folders := filter_folders_by_date(archive_folders, dates):
        readings = readings.unionByName(
            build_silver_rows(warehouse.archive.scan(matching_archive_folders))
        )
    table.replace(
        gold.with_processing_timestamp(gold.AGGREGATES[name](readings)),
        marks={SILVER_VERSION_KEY: silver_snapshot.version},
        dates=dates,
    )
    return dates
