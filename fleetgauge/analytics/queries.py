"""Entry points that run the fleet reports against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import (
    anomalies,
    baseline,
    capacity,
    fleet,
    health,
    machines,
    peers,
    sampling,
    series,
    sketches,
    utilization,
)
from fleetgauge.sources.datasets import (
    read_gold,
    read_raw_readings,
    read_valid_readings,
)
from fleetgauge.sources.warehouse import Warehouse


def high_utilization_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's high-utilization episodes, with start time, end time and peak usage."""
    return utilization.episodes(read_valid_readings(spark, data_dir))


def high_utilization_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed minutes of high utilization per server and day."""
    return utilization.daily_duration(read_valid_readings(spark, data_dir))


def location_overload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which most of a location's servers are highly utilized at the same time."""
    return utilization.location_overload_windows(read_valid_readings(spark, data_dir))


def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's daily health score with the previous day and the trailing week."""
    return health.compute_health_trend(read_valid_readings(spark, data_dir))


def unhealthy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers that stay in the red health band for consecutive days."""
    return health.unhealthy_streaks(read_valid_readings(spark, data_dir))


def worst_servers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's three least healthy servers per day, with the location's average score."""
    return health.rank_worst_by_location(read_gold(spark, data_dir, "gold_health"))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide aggregates with all subtotals by location, server type and date."""
    return fleet.compute_rollup(read_valid_readings(spark, data_dir))


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servers by daily network traffic, with their cumulative share of the total."""
    return fleet.traffic_concentration(read_valid_readings(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between CPU, memory, disk and network metrics per server type."""
    return fleet.metric_correlations(read_valid_readings(spark, data_dir))


def server_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact CPU and memory percentiles per server, and classify its sizing."""
    return capacity.usage_percentiles(read_valid_readings(spark, data_dir))


def memory_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers with growing memory usage, and project the days until memory is full."""
    return capacity.memory_growth(read_valid_readings(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each server's CPU to a regular hourly series, with short gaps interpolated and flagged."""
    return series.filled_hours(read_valid_readings(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample CPU to four actual readings per server and hour, preserving spikes in line charts."""
    return series.chart_points(read_valid_readings(spark, data_dir))


def smoothed_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's exponentially smoothed hourly CPU usage."""
    return series.smoothed_hours(read_valid_readings(spark, data_dir))


def cpu_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hour at which a sustained shift in a server's CPU level began."""
    return series.level_shifts(read_valid_readings(spark, data_dir))


def rolling_cpu_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU readings that are outliers against the same server's previous 24 hours."""
    return anomalies.rolling_anomalies(read_valid_readings(spark, data_dir))


def peer_cpu_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers whose daily mean CPU is an outlier among servers of the same type."""
    return anomalies.peer_outliers(read_valid_readings(spark, data_dir))


def robust_cpu_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's CPU baseline and alert limit, excluding spikes and overloads."""
    return baseline.robust_baselines(read_valid_readings(spark, data_dir))


def logical_server_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the server ids that belong to the same machine across restarts, renames and moves."""
    return machines.logical_groups(read_valid_readings(spark, data_dir))


def approx_active_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct servers per location for each day and trailing week, from stored daily sketches."""
    daily_sketches = sketches.store_server_sketches(
        read_valid_readings(spark, data_dir), Warehouse.temporary(spark)
    )
    return sketches.estimate_active_servers(daily_sketches)


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of all five metrics per location, server type and day."""
    return sketches.estimate_usage_percentiles(read_valid_readings(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter servers by ingestion volume, with estimated row counts."""
    return sketches.find_heavy_hitters(read_raw_readings(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of readings, stratified by location, server type and day."""
    return sampling.stratified_sample(read_valid_readings(spark, data_dir))


def co_moving_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each server's three most similar peers by hourly CPU, after removing daily seasonality."""
    return peers.find_co_moving_servers(read_valid_readings(spark, data_dir))


def location_failover_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the other locations could have absorbed each location's CPU load, per server type and day."""
    return capacity.failover_headroom(read_valid_readings(spark, data_dir))
