"""Dashboard panel queries over a data directory, backed by its gold tables or only the readings each panel needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.concurrency import run_concurrently
from fleetgauge.dashboard import bulk, panels
from fleetgauge.dashboard.export import export_dashboard
from fleetgauge.dashboard.selection import Selection
from fleetgauge.operators.silver import get_latest_date
from fleetgauge.plans.rebuild import rebuild_gold
from fleetgauge.sources.datasets import (
    get_latest_reading_date,
    read_gold,
    read_panel_selections,
    read_valid_readings,
)
from fleetgauge.sources.warehouse import Warehouse


def _read_latest_day(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, Selection]:
    """Return a gold table's rows for the latest date and a matching selection. The scan prunes other dates."""
    table_exists = Warehouse(spark, data_dir).has(table)
    day = (
        get_latest_date(read_gold(spark, data_dir, table))
        if table_exists
        else get_latest_reading_date(spark, data_dir)
    )
    return read_gold(spark, data_dir, table, day), Selection(metric_date=day)


def _read_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gold(spark, data_dir, "gold_health")


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold tables, export every panel of the default dashboard and return the plotted values."""
    warehouse = Warehouse.temporary(spark)
    readings = read_valid_readings(spark, data_dir)
    run_concurrently(
        spark,
        *[partial(rebuild_gold, readings, warehouse, name) for name in warehouse.gold]
    )
    return export_dashboard(warehouse).plotted_numbers()


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options and defaults for the server type, location and date filters."""
    return panels.filter_options(_read_health(spark, data_dir))


def panel_worst_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 least healthy servers on the latest date."""
    return panels.worst_servers(*_read_latest_day(spark, data_dir, "gold_health"))


def panel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean health, CPU and memory for the 20 least healthy servers, with display text and colour."""
    return panels.kpis(panel_worst_servers(spark, data_dir))


def panel_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load and traffic by server type and hour for the latest date."""
    return panels.hourly_load(*_read_latest_day(spark, data_dir, "gold_hourly"))


def panel_traffic_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound traffic by server type and hour for the latest date, one row per direction."""
    return panels.traffic_long(panel_hourly_load(spark, data_dir))


def panel_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load and high utilization by location and server type for the latest date."""
    return panels.location_summary(*_read_latest_day(spark, data_dir, "gold_location"))


def panel_cpu_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CPU per location for the latest date, pivoted by server type."""
    return panels.cpu_heatmap(panel_location_summary(spark, data_dir))


def health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each server-day a red, orange or green band for health, CPU and memory."""
    return panels.health_bands(_read_health(spark, data_dir))


def selections_worst_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-servers panel for every recorded dashboard request."""
    return bulk.worst_servers(
        read_panel_selections(spark, data_dir), _read_health(spark, data_dir)
    )


def selections_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly load panel for every recorded dashboard request."""
    return bulk.hourly_load(
        read_panel_selections(spark, data_dir),
        read_gold(spark, data_dir, "gold_hourly"),
    )


def selections_cpu_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heatmap for every recorded dashboard request, with one column per selected type that has readings."""
    return bulk.cpu_heatmap(
        read_panel_selections(spark, data_dir),
        read_gold(spark, data_dir, "gold_hourly"),
    )


def selections_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and fleet coverage of every recorded dashboard request."""
    return bulk.overview(
        read_panel_selections(spark, data_dir), _read_health(spark, data_dir)
    )
