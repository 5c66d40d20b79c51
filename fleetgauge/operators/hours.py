"""Aggregations and window specs for per-server hourly time series.

Readings are partially aggregated by hour on the map side. After aggregation, a server has at most 8,760
rows per year regardless of its reporting rate, so windows partitioned by server are safe from skew.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import avg

from fleetgauge.functions import clock


def group_by_server_hour(readings: DataFrame) -> GroupedData:
    """Group readings by `server_id` and `hour` (whole hours since the epoch)."""
    return readings.groupBy(
        "server_id", clock.period_number("timestamp", clock.HOUR).alias("hour")
    )


def hourly_means(readings: DataFrame, **metrics: str) -> DataFrame:
    """Average `metrics` (given as alias=column) per `server_id` and `hour`, dropping rows with any null mean."""
    means = group_by_server_hour(readings).agg(
        *[avg(metric).alias(name) for name, metric in metrics.items()]
    )
    return means.filter(" AND ".join(f"{name} IS NOT NULL" for name in metrics))


def server_hour_window() -> WindowSpec:
    """Return a window partitioned by server and ordered by hour."""
    return Window.partitionBy("server_id").orderBy("hour")


def cumulative_hour_window() -> WindowSpec:
    """Return a window over a server's hours up to and including the current row."""
    return server_hour_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_hour_window() -> WindowSpec:
    """Return a window over all of a server's hours, ordered so that it shares a sort with the other two windows."""
    return server_hour_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
