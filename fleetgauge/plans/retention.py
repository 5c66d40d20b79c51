"""Retention policy: archive old readings to bound the size of bronze and the cost of each refresh."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetgauge.concurrency import run_concurrently
from fleetgauge.functions import clock
from fleetgauge.operators.joins import union_all
from fleetgauge.operators.silver import get_latest_date
from fleetgauge.plans.incremental import refresh_incrementally
from fleetgauge.plans.rebuild import ARCHIVE_VERSION_KEY, BRONZE_VERSION_KEY
from fleetgauge.sources.tables import (
    NULL_DATE_PARTITION,
    get_partition_dates,
    is_attached,
    filter_folders_by_date,
)
from fleetgauge.sources.warehouse import Warehouse

RETENTION_DAYS = 10


def archive_expired(warehouse: Warehouse, retention_days: int = RETENTION_DAYS) -> None:
    """Archive bronze rows that have a null timestamp or precede the latest `retention_days` days.

    The retention window ends on the date of the latest valid reading. Gold is refreshed first and retains
    the archived dates. Only expired partitions are scanned, except for attached files, which are split once.
    """
    bronze = warehouse.bronze
    archive = warehouse.archive
    silver = warehouse.silver
    refresh_incrementally(warehouse)
    silver_snapshot = silver.snapshot()
    latest_date = get_latest_date(silver.scan(silver_snapshot.folders))
    if latest_date is None:
        return
    cutoff = latest_date - (retention_days - 1)

    # Pin the processed bronze version. Later rows have not reached gold, so they are left for the next run.
    bronze_snapshot = bronze.snapshot(silver_snapshot.marks[BRONZE_VERSION_KEY])
    expired_dates = {
        day
        for day in get_partition_dates(
            bronze_snapshot.folders + silver_snapshot.folders
        )
        - {NULL_DATE_PARTITION}
        if np.datetime64(day) < cutoff
    }
    attached_folders = [
        folder for folder in bronze_snapshot.folders if is_attached(folder)
    ]
    folders_to_remove = (
        filter_folders_by_date(
            bronze_snapshot.folders, expired_dates | {NULL_DATE_PARTITION}
        )
        + attached_folders
    )
    if not folders_to_remove:
        return

    is_retained = col("timestamp") >= clock.midnight(clock.date_literal(cutoff))
    is_expired = col("timestamp").isNull() | ~is_retained
    staged_expired, staged_retained = run_concurrently(
        warehouse.spark,
        lambda: archive.stage(
            archive.gather_rare_dates(bronze.scan(folders_to_remove).filter(is_expired))
        ),
        lambda: bronze.stage(
            bronze.gather_rare_dates(bronze.scan(attached_folders).filter(is_retained))
        ),
    )

    # A crash between the archive and bronze commits leaves rows in both tables; drop any such duplicates here.
    latest_archive = archive.snapshot()
    checkpointed_archive = archive.snapshot(
        bronze_snapshot.marks.get(ARCHIVE_VERSION_KEY, 0)
    )
    archive.publish(
        latest_archive,
        staged_expired,
        remove=set(latest_archive.folders) - set(checkpointed_archive.folders),
    )
    marks = {ARCHIVE_VERSION_KEY: latest_archive.version + 1}
    bronze.swap(folders_to_remove, staged_retained, marks)
    silver.swap(
        filter_folders_by_date(silver_snapshot.folders, expired_dates), [], marks
    )


def retention_summary(warehouse: Warehouse) -> DataFrame:
    """Count bronze rows, archived rows and readings aggregated in gold per reading date."""
    sources = {
        "bronze_rows": (warehouse.bronze, lit(1)),
        "archived_rows": (warehouse.archive, lit(1)),
        "gold_readings": (warehouse.gold["gold_hourly"], col("num_metrics")),
    }
    weighted_rows = union_all(
        table.read().select(table.date.alias("metric_date"), weight.alias(name))
        for name, (table, weight) in sources.items()
    )
    agg_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in sources]
    return weighted_rows.groupBy("metric_date").agg(*agg_exprs)
