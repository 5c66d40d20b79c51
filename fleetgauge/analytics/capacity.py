"""Capacity planning: server right-sizing, memory exhaustion forecasts and failover headroom."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from fleetgauge.functions import clock
from fleetgauge.functions.health import (
    HIGH_UTILIZATION,
    MIDDLE_BAND,
    TOP_BAND,
    round_for_comparison,
)
from fleetgauge.operators import ranking
from fleetgauge.operators.hours import hourly_means
from fleetgauge.operators.ranking import PERCENTILES, percentile_rank
from fleetgauge.sources.scratch import materialize

# The memory trend is fitted to a server's last week and requires at least two days of hourly data points.
TREND_HOURS = 168
MIN_TREND_HOURS = 48

# In percentage points per day.
MIN_GROWTH = 0.5

_RESOURCES = ("cpu", "memory")

# Percentages have low cardinality, so even wide bands contain few rows.
_BANDS_PER_LOG_UNIT = 16


def usage_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact CPU and memory percentiles over each server's full history, and classify its sizing.

    A single scan builds per-server value counts, followed by a distributed rank lookup over bands of values.
    """
    keys = ["server_id", "resource"]
    usage = readings.selectExpr(
        "server_id", *[f"{resource}_usage AS {resource}" for resource in _RESOURCES]
    )
    unpivoted = usage.unpivot("server_id", list(_RESOURCES), "resource", "value")
    value_counts = materialize(ranking.count_values(unpivoted, keys))
    ranks = {f"p{percent}": percentile_rank(percent) for percent in PERCENTILES}
    percentiles = ranking.values_at_ranks(
        value_counts, keys, ranks, {"readings": lit(True)}, _BANDS_PER_LOG_UNIT
    )
    servers = percentiles.groupBy("server_id", "readings").agg(
        *[
            expr(
                f"max({rank}) FILTER (WHERE resource = '{resource}') AS {resource}_{rank}"
            )
            for resource in _RESOURCES
            for rank in ranks
        ]
    )

    max_p95 = greatest("cpu_p95", "memory_p95")
    sizing = (
        when(max_p95 >= TOP_BAND, "undersized")
        .when(isnull("cpu_p95") | isnull("memory_p95"), "unknown")
        .when(max_p95 < MIDDLE_BAND, "oversized")
        .otherwise("fitting")
    )
    return servers.withColumn("sizing", sizing)


def memory_growth(readings: DataFrame) -> DataFrame:
    """Find servers with rising hourly memory usage by linear regression, and project the days until it reaches 100%."""
    hourly = hourly_means(readings, memory="memory_usage")
    with_last_hour = hourly.withColumn(
        "last", F.max("hour").over(Window.partitionBy("server_id"))
    )
    recent = with_last_hour.filter(f"last - hour < {TREND_HOURS}").withColumn(
        "days", expr("(hour - last) / 24")
    )
    trends = recent.groupBy("server_id").agg(
        clock.start_of_hour(F.max("hour")).alias("last_hour"),
        expr("count(*) AS hours_used"),
        expr("regr_slope(memory, days) AS growth_per_day"),
        expr("regr_intercept(memory, days) AS fitted_memory"),
    )
    growing = trends.filter(
        (col("hours_used") >= MIN_TREND_HOURS) & (col("growth_per_day") >= MIN_GROWTH)
    )
    return growing.withColumn(
        "days_to_full", expr("greatest((100 - fitted_memory) / growth_per_day, 0)")
    )


def failover_headroom(readings: DataFrame) -> DataFrame:
    """Find the hour with the highest projected failover load for each location, server type and day.

    `projected_cpu` distributes the type's total load for that hour evenly across its servers in the other locations.
    """
    complete_readings = readings.dropna(subset=["cpu_usage", "server_type", "location"])
    keys = ["location", "server_type", "metric_date"]
    by_server_hour = complete_readings.groupBy(
        *keys, clock.hour_start("timestamp").alias("worst_hour"), "server_id"
    )
    by_location_hour = by_server_hour.agg(avg("cpu_usage").alias("cpu")).groupBy(
        *keys, "worst_hour"
    )
    hourly = by_location_hour.agg(
        count("*").alias("lost_servers"), F.sum("cpu").alias("cpu")
    )

    fleet_window = Window.partitionBy("server_type", "worst_hour")
    hourly = hourly.withColumn(
        "surviving_servers",
        F.sum("lost_servers").over(fleet_window) - col("lost_servers"),
    )
    hourly = hourly.withColumn(
        "projected_cpu",
        try_divide(F.sum("cpu").over(fleet_window), "surviving_servers"),
    )
    rounded_cpu = round_for_comparison("projected_cpu")
    worst_hours = ranking.top_per_group(
        hourly, keys, [rounded_cpu.desc_nulls_first(), col("worst_hour")], 1
    )
    return worst_hours.drop("cpu", "position").withColumn(
        "can_absorb", (rounded_cpu <= HIGH_UTILIZATION).eqNullSafe(True)
    )
