"""High-utilization analytics: episodes, daily durations and location-wide overloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from fleetgauge.functions import clock, health
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.runs import (
    find_runs,
    aggregate_utilization_by_timestamp,
    with_streak,
)

# Maximum time for which a server's observed state remains valid.
INSTANT_LIFETIME = clock.HOUR

# Minimum count and fraction of reporting servers that must be overloaded to flag a location-hour.
MIN_OVERLOADED_SERVERS = 2
OVERLOAD_FRACTION = 0.5


def episodes(readings: DataFrame) -> DataFrame:
    """Return each server's runs of consecutive high-utilization observations, with start, end and peak values."""
    peak_columns = ["peak_cpu", "peak_memory"]
    observations = aggregate_utilization_by_timestamp(readings)
    runs = find_runs(
        observations,
        same=["is_high"],
        keep=col("is_high"),
        max_gap=INSTANT_LIFETIME,
        peaks=peak_columns,
    )
    return runs.select("server_id", "started_at", "ended_at", "instants", *peak_columns)


def daily_duration(readings: DataFrame) -> DataFrame:
    """Compute the minutes covered by readings and the minutes of high utilization per server and day.

    Each observed state is carried forward to the next observation, for at most `INSTANT_LIFETIME`.
    """
    runs = find_runs(
        aggregate_utilization_by_timestamp(readings),
        same=["is_high"],
        max_gap=INSTANT_LIFETIME,
    )
    intervals = runs.selectExpr(
        "server_id",
        "is_high",
        "unix_micros(started_at) AS since",
        f"least(unix_micros(coalesce(next_at, ended_at)), unix_micros(ended_at) + {INSTANT_LIFETIME}) AS until",
    ).filter("until > since")

    day_starts = expr(
        f"sequence(since - pmod(since, {clock.DAY}), until - 1, {clock.DAY})"
    )
    daily_intervals = intervals.withColumn("midnight", explode(day_starts)).withColumns(
        {
            "metric_date": clock.utc_date("timestamp_micros(midnight)"),
            "micros": expr(
                f"least(until, midnight + {clock.DAY}) - greatest(since, midnight)"
            ),
        }
    )
    daily_totals = daily_intervals.groupBy("server_id", "metric_date").agg(
        expr(f"sum(micros) / {clock.MINUTE} AS covered_minutes"),
        expr(f"sum(if(is_high, micros, 0)) / {clock.MINUTE} AS high_minutes"),
    )
    return daily_totals.withColumn(
        "high_time_percentage", health.percentage("high_minutes", "covered_minutes")
    )


def location_overload_windows(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a location meets both overloaded-server thresholds."""
    hour = clock.period_number("timestamp", clock.HOUR).alias("hour")
    readings_with_location = readings.filter("location IS NOT NULL")
    server_hours = readings_with_location.groupBy("location", hour, "server_id").agg(
        expr("any(is_high_utilization) AS is_overloaded")
    )
    location_hours = server_hours.groupBy("location", "hour").agg(
        expr("count(*) AS reporting"), expr("count_if(is_overloaded) AS overloaded")
    )
    overloaded_hours = location_hours.filter(
        f"overloaded >= {MIN_OVERLOADED_SERVERS} AND overloaded >= reporting * {OVERLOAD_FRACTION}"
    )
    overload_windows = with_streak(overloaded_hours, "location", col("hour"))

    affected_server_hours = join_null_safe(
        server_hours.filter("is_overloaded"), overload_windows, ["location", "hour"]
    )
    return (
        affected_server_hours.groupBy("location", "streak")
        .agg(
            clock.start_of_hour(F.min("hour")).alias("window_start"),
            clock.start_of_hour(F.max("hour") + 1).alias("window_end"),
            expr("max(overloaded) AS peak_overloaded"),
            expr("count(DISTINCT server_id) AS affected_servers"),
        )
        .drop("streak")
    )
