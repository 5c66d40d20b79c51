"""Auxiliary silver tables: quarantined rows, deduplicated readings and server identity history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge import schemas
from fleetgauge.concurrency import run_concurrently
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import with_running_totals
from fleetgauge.operators.runs import find_runs, max_per_timestamp
from fleetgauge.operators.silver import (
    deduplicate_readings,
    invalid_rows,
    build_silver_rows,
)
from fleetgauge.plans.rebuild import build_silver_properties
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.warehouse import Warehouse

_SERVER_ATTRIBUTE_COLUMNS = ("server_name", "server_type", "location")


class ReconciliationError(RuntimeError):
    """Raised when the silver and quarantine row counts don't sum to bronze's. Neither table is replaced."""


def rebuild_with_quarantine(warehouse: Warehouse) -> DataFrame:
    """Overwrite silver with the valid rows and the quarantine table with the rest. Return the quarantined rows."""
    silver = warehouse.silver
    quarantine = warehouse.table("silver_quarantine", schemas.QUARANTINE_SCHEMA)
    bronze_snapshot = warehouse.bronze.snapshot()
    silver_snapshot = silver.snapshot()
    quarantine_snapshot = quarantine.snapshot()
    bronze_df = warehouse.bronze.scan(bronze_snapshot.folders)

    valid_folders, invalid_folders = run_concurrently(
        warehouse.spark,
        lambda: silver.stage(silver.gather_rare_dates(build_silver_rows(bronze_df))),
        partial(quarantine.stage, invalid_rows(bronze_df)),
    )
    total_count, valid_count, invalid_count = run_concurrently(
        warehouse.spark,
        bronze_df.count,
        silver.scan(valid_folders).count,
        quarantine.scan(invalid_folders).count,
    )
    if valid_count + invalid_count != total_count:
        raise ReconciliationError(
            f"{valid_count} valid and {invalid_count} invalid rows, but {total_count} in bronze"
        )

    quarantine.publish(
        quarantine_snapshot, invalid_folders, quarantine_snapshot.folders
    )
    silver.publish(
        silver_snapshot,
        valid_folders,
        silver_snapshot.folders,
        build_silver_properties(bronze_snapshot),
    )
    return quarantine.read()


def rebuild_deduplicated(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the deduplicated readings table. Silver itself retains duplicates."""
    table = warehouse.table("silver_deduplicated", schemas.DEDUPLICATED_SILVER_SCHEMA)
    table.replace(deduplicate_readings(readings))
    return table.read()


def identity_versions(readings: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each server's name, type and location, with validity intervals.

    Readings with a null in any of the three are skipped. When readings with the same timestamp conflict,
    the maximum tuple is used, so the result is independent of arrival order.
    """
    versions_df = find_runs(
        max_per_timestamp(_find_change_candidates(readings), _SERVER_ATTRIBUTE_COLUMNS),
        same=_SERVER_ATTRIBUTE_COLUMNS,
    )
    numbered_df = with_running_totals(
        versions_df.select(
            "server_id", *_SERVER_ATTRIBUTE_COLUMNS, "started_at", "next_at"
        ),
        keys=["server_id"],
        order=[col("started_at")],
        amounts={"version_number": lit(1)},
    )
    return numbered_df.selectExpr(
        "server_id",
        "version_number",
        *_SERVER_ATTRIBUTE_COLUMNS,
        "started_at AS valid_from",
        "next_at AS valid_to",
        "next_at IS NULL AS is_current",
    )


def _find_change_candidates(readings: DataFrame) -> DataFrame:
    """Return readings that may start a new version. A server-day with constant attributes contributes only its first."""
    server_day_keys = ["server_id", "metric_date"]
    attributes_df = readings.select(
        *server_day_keys, *_SERVER_ATTRIBUTE_COLUMNS, "timestamp"
    ).dropna()
    first_seen_df = materialize(
        attributes_df.groupBy(*server_day_keys, *_SERVER_ATTRIBUTE_COLUMNS).agg(
            F.min("timestamp").alias("timestamp")
        )
    )
    changed_days_df = materialize(
        first_seen_df.groupBy(server_day_keys)
        .count()
        .filter("count > 1")
        .select(server_day_keys)
    )
    return first_seen_df.union(
        join_null_safe(attributes_df, changed_days_df, server_day_keys, "left_semi")
    )


def rebuild_identity_history(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the server identity history table with the output of `identity_versions` and return it."""
    return warehouse.store("server_identity_history", identity_versions(readings))
