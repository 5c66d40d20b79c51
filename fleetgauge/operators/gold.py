"""Gold-layer aggregates: per server and hour, per server and day, and per location, server type and day.

Each is defined once, as mergeable measures and the metrics derived from them, so full rebuilds, upserts
and streaming produce consistent results. All use map-side partial aggregation, so even a server that
sends most of the readings contributes only a few rows per task to the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, current_timestamp, expr

from fleetgauge.functions import health
from fleetgauge.schemas import LABEL_COLUMNS

Aggregate = Callable[[DataFrame], DataFrame]

USAGE_TOTALS = {
    "cpu_sum": "sum(cpu_usage)",
    "cpu_count": "count(cpu_usage)",
    "memory_sum": "sum(memory_usage)",
    "memory_count": "count(memory_usage)",
}
DISK_TOTALS = {"disk_sum": "sum(disk_io)", "disk_count": "count(disk_io)"}
NETWORK_TOTALS = {
    "total_network_in": "sum(network_in)",
    "total_network_out": "sum(network_out)",
}
HIGH_UTILIZATION_COUNT_EXPR = "count_if(is_high_utilization)"


@dataclass(frozen=True)
class Rollup:
    """An aggregate that can be built from readings or merged from partial aggregates."""

    keys: tuple[str, ...]
    totals: dict[str, str]
    maxima: dict[str, str] = field(default_factory=dict)
    figures: Callable[[], dict[str, Column]] = dict

    def build(self, readings: DataFrame) -> DataFrame:
        """Aggregate valid readings."""
        max_exprs = {name: f"max({column})" for name, column in self.maxima.items()}
        return self._aggregate(readings, self.totals | max_exprs)

    def merge(self, *partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from disjoint sets of readings."""
        columns = [*self.keys, *self.totals, *self.maxima]
        combined = partial_aggs[0].select(columns)
        for partial_agg in partial_aggs[1:]:
            combined = combined.union(partial_agg.select(columns))
        sum_exprs = {name: f"sum({name})" for name in self.totals}
        return self._aggregate(
            combined, sum_exprs | {name: f"max({name})" for name in self.maxima}
        )

    def _aggregate(self, df: DataFrame, measures: dict[str, str]) -> DataFrame:
        agg_exprs = [expr(f"{measure} AS {name}") for name, measure in measures.items()]
        return df.groupBy(*self.keys).agg(*agg_exprs).withColumns(self.figures())


def mean_from_totals(metric: str) -> Column:
    """Compute the mean from `<metric>_sum` and `<metric>_count`, or null if the count is zero."""
    return expr(f"try_divide({metric}_sum, {metric}_count)")


def _mean_columns() -> dict[str, Column]:
    return {
        "avg_cpu_usage": mean_from_totals("cpu"),
        "avg_memory_usage": mean_from_totals("memory"),
        "avg_disk_io": mean_from_totals("disk"),
    }


def _health_metric_columns() -> dict[str, Column]:
    avg_cpu = mean_from_totals("cpu")
    avg_memory = mean_from_totals("memory")
    high_utilization_pct = health.percentage(
        "high_utilization_minutes", "total_metrics"
    )
    return {
        "avg_daily_cpu": avg_cpu,
        "avg_daily_memory": avg_memory,
        "high_utilization_percentage": high_utilization_pct,
        "server_health_score": health.health_score(
            avg_cpu, avg_memory, high_utilization_pct
        ),
    }


HOURLY_ROLLUP = Rollup(
    keys=(*LABEL_COLUMNS, "metric_date", "hour_of_day"),
    totals={
        "num_metrics": "count(*)",
        "high_utilization_count": HIGH_UTILIZATION_COUNT_EXPR,
        **NETWORK_TOTALS,
        **USAGE_TOTALS,
        **DISK_TOTALS,
    },
    maxima={"max_cpu_usage": "cpu_usage", "max_memory_usage": "memory_usage"},
    figures=_mean_columns,
)

# Despite its name, high_utilization_minutes counts readings; see analytics.utilization for actual minutes.
HEALTH_ROLLUP = Rollup(
    keys=(*LABEL_COLUMNS, "metric_date"),
    totals={
        "total_metrics": "count(*)",
        "high_utilization_minutes": HIGH_UTILIZATION_COUNT_EXPR,
        "daily_network_in": "sum(network_in)",
        "daily_network_out": "sum(network_out)",
        **USAGE_TOTALS,
    },
    maxima={"peak_cpu": "cpu_usage", "peak_memory": "memory_usage"},
    figures=_health_metric_columns,
)

# Distinct counts are not additive, so location totals are kept at server grain and servers are counted from those.
LOCATION_SERVERS_ROLLUP = Rollup(
    keys=("location", "server_type", "metric_date", "server_id"),
    totals={
        "readings": "count(*)",
        "high_utilization_count": HIGH_UTILIZATION_COUNT_EXPR,
        **NETWORK_TOTALS,
        **USAGE_TOTALS,
        **DISK_TOTALS,
    },
)


def hourly_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate load and traffic per server and hour."""
    return HOURLY_ROLLUP.build(readings)


def server_health(readings: DataFrame) -> DataFrame:
    """Compute load, traffic and health score per server and day."""
    return HEALTH_ROLLUP.build(readings)


def location_performance(readings: DataFrame) -> DataFrame:
    """Compute server count, load and traffic per location, server type and day. Means weight readings equally."""
    return aggregate_by_location(LOCATION_SERVERS_ROLLUP.build(readings))


def aggregate_by_location(server_totals: DataFrame) -> DataFrame:
    """Compute `location_performance` from the per-server rows of `LOCATION_SERVERS_ROLLUP`."""
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in LOCATION_SERVERS_ROLLUP.totals
    ]
    grouped = server_totals.groupBy("location", "server_type", "metric_date")
    return with_location_metrics(
        grouped.agg(count("*").alias("num_servers"), *sum_exprs)
    )


def with_location_metrics(totals: DataFrame) -> DataFrame:
    """Add the means and high-utilization percentage to summed `LOCATION_SERVERS_ROLLUP` totals."""
    high_utilization_pct = health.percentage("high_utilization_count", "readings")
    return totals.withColumns(
        _mean_columns() | {"high_utilization_percentage": high_utilization_pct}
    )


def with_processing_timestamp(df: DataFrame) -> DataFrame:
    """Add the processing timestamp stored in the gold tables."""
    return df.withColumn("gold_processing_timestamp", current_timestamp())


AGGREGATES: dict[str, Aggregate] = {
    "gold_hourly": hourly_metrics,
    "gold_health": server_health,
    "gold_location": location_performance,
}
