"""Shared model features derived from the five metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log1p

from fleetgauge.functions.validation import finite_or_null
from fleetgauge.schemas import METRICS, PERCENT_METRICS

# Server profile columns: the mean of `level` for each metric, in `METRICS` order.
PROFILE_FEATURES = ("avg_cpu", "avg_memory", "log_disk", "log_in", "log_out")


def level(metric: str) -> Column:
    """Return the feature value for `metric`, which is never infinite.

    Percentages are unchanged. Volumes span orders of magnitude, so they are transformed with ln(1 + x).
    """
    return col(metric) if metric in PERCENT_METRICS else log1p(finite_or_null(metric))


def server_profiles(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `PROFILE_FEATURES` and `extra_aggs` per server. Features of unreported metrics are null."""
    means = [
        avg(level(metric)).alias(name)
        for name, metric in zip(PROFILE_FEATURES, METRICS)
    ]
    return readings.groupBy("server_id").agg(*means, *extra_aggs)
