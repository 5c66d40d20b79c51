"""Dashboard panels, each a lazy transformation of a gold table or of another panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    format_number,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from fleetgauge.dashboard.selection import DEFAULT_SELECTION, Selection
from fleetgauge.functions.health import health_band, usage_band, worst_first_order
from fleetgauge.schemas import LABEL_COLUMNS, SERVER_TYPES

# Maximum number of servers in the health panel, and of recent dates in the date filter.
WORST_SERVERS_LIMIT = 20
MAX_DATE_OPTIONS = 10

HEALTH_MEASURES = (
    "server_health_score",
    "avg_daily_cpu",
    "avg_daily_memory",
    "high_utilization_percentage",
)

# Hourly panel measures, mapped to their source columns in the hourly gold table.
HOURLY_MEANS = {
    "avg_cpu": "avg_cpu_usage",
    "avg_memory": "avg_memory_usage",
    "avg_disk_io": "avg_disk_io",
}
HOURLY_SUMS = {"total_net_in": "total_network_in", "total_net_out": "total_network_out"}


def filter_options(health: DataFrame) -> DataFrame:
    """Return the filter options: every server type and location, including null, and the ten latest dates."""
    options = health.selectExpr(
        """stack(3,
            'server_type', server_type, NULL,
            'location', location, NULL,
            'metric_date', NULL, metric_date) AS (filter_name, label, metric_date)"""
    ).distinct()
    filter_window = Window.partitionBy("filter_name").orderBy(
        desc("metric_date"), asc_nulls_first("label")
    )
    ranked_options = options.withColumn(
        "position", row_number().over(filter_window).cast("bigint")
    )
    return ranked_options.filter(
        f"metric_date IS NULL OR position <= {MAX_DATE_OPTIONS}"
    ).selectExpr(
        "filter_name",
        "position",
        "coalesce(label, string(metric_date)) AS option_value",
        "metric_date IS NULL OR position = 1 AS is_default",
    )


def worst_servers(
    health: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    limit: int = WORST_SERVERS_LIMIT,
) -> DataFrame:
    """Return the least healthy server-days. Null scores sort first in the table and last in the bar chart."""
    worst = selection.apply(health).orderBy(worst_first_order()).limit(limit)
    date_window = Window.partitionBy("metric_date")
    table_position = row_number().over(date_window.orderBy(worst_first_order()))
    chart_position = row_number().over(
        date_window.orderBy(isnull("server_health_score"), *worst_first_order())
    )
    return worst.select(
        table_position.cast("bigint").alias("position"),
        "server_name",
        "server_type",
        "location",
        *HEALTH_MEASURES,
        chart_position.cast("bigint").alias("bar_position"),
    ).orderBy("position")


def kpis(worst: DataFrame) -> DataFrame:
    """Compute the mean health, CPU and memory gauges over the `worst_servers` rows, not the whole fleet."""

    def build_gauge(name: str, measure: str, unit: str, band_fn) -> Column:
        value = avg(measure)
        return struct(
            lit(name).alias("kpi"),
            value.alias("kpi_value"),
            concat(format_number(value, 2), lit(unit)).alias("display_text"),
            band_fn(value).alias("band"),
        )

    gauges = array(
        build_gauge("health", "server_health_score", "", health_band),
        build_gauge("cpu", "avg_daily_cpu", "%", usage_band),
        build_gauge("memory", "avg_daily_memory", "%", usage_band),
    )
    return worst.agg(when(count("*") > 0, gauges).alias("gauges")).select(
        inline("gauges")
    )


def hourly_load(
    hourly: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Aggregate load and traffic per server type and hour. Server-hours are not weighted by reading count."""
    means = [avg(column).alias(name) for name, column in HOURLY_MEANS.items()]
    sums = [F.sum(column).alias(name) for name, column in HOURLY_SUMS.items()]
    group_keys = ["server_type", "hour_of_day"]
    return (
        selection.apply(hourly)
        .groupBy(group_keys)
        .agg(*means, *sums)
        .orderBy(group_keys)
    )


def traffic_long(load: DataFrame) -> DataFrame:
    """Unpivot the traffic columns of `hourly_load` to one row per direction for the grouped bar chart."""
    return load.unpivot(
        ["server_type", "hour_of_day"],
        list(HOURLY_SUMS),
        "traffic_type",
        "traffic_volume",
    )


def location_summary(
    locations: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return load and high utilization per location and server type. For one date, gold is already at this grain."""
    sorted_locations = selection.apply(locations).orderBy("location", "server_type")
    return sorted_locations.selectExpr(
        "location",
        "server_type",
        "avg_cpu_usage AS avg_cpu",
        "avg_memory_usage AS avg_memory",
        "high_utilization_count AS high_util_count",
        "high_utilization_percentage AS high_util_pct",
    )


def cpu_heatmap(
    summary: DataFrame, server_types: Sequence[str] = SERVER_TYPES
) -> DataFrame:
    """Pivot the mean CPU of `location_summary` to one column per given server type. Empty cells are null."""
    filtered_summary = summary.filter(col("server_type").isin(list(server_types)))
    return (
        filtered_summary.groupBy("location")
        .pivot("server_type", list(server_types))
        .max("avg_cpu")
    )


def heatmap_rows(summary: DataFrame) -> DataFrame:
    """Collect the mean CPU of `location_summary` into a `cells` array per location, sorted by server type.

    Server types are free text and could collide as column names. Types without readings at a location are omitted.
    """
    cells = sort_array(collect_list(struct("server_type", "avg_cpu")))
    return summary.groupBy("location").agg(cells.alias("cells"))


def health_bands(health: DataFrame) -> DataFrame:
    """Return every server-day with its colour bands for the health, CPU and memory gauges."""
    return health.select(
        *LABEL_COLUMNS,
        "metric_date",
        "server_health_score",
        "avg_daily_cpu",
        "avg_daily_memory",
        health_band("server_health_score").alias("health_band"),
        usage_band("avg_daily_cpu").alias("cpu_band"),
        usage_band("avg_daily_memory").alias("memory_band"),
    )
