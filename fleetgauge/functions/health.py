"""Column expressions for high utilization, health scores and gauge colour bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

# A reading counts as high utilization when CPU or memory is strictly above this percentage.
HIGH_UTILIZATION = 90

# Penalty weights for mean CPU, mean memory and the percentage of high-utilization readings. A perfect score is 100.
CPU_WEIGHT = 0.4
MEMORY_WEIGHT = 0.4
HIGH_SHARE_WEIGHT = 0.2

# Inclusive lower bounds of the middle and top bands on every gauge.
MIDDLE_BAND = 50
TOP_BAND = 80


def is_high_utilization() -> Column:
    """Check whether CPU or memory exceeds the threshold. Missing metrics evaluate to false, never null."""
    return expr(
        f"coalesce(cpu_usage > {HIGH_UTILIZATION} OR memory_usage > {HIGH_UTILIZATION}, false)"
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`."""
    return try_divide(part, total) * 100


def health_score(avg_cpu: Column, avg_memory: Column, high_util_pct: Column) -> Column:
    """Compute the health score, from 0 (worst) to 100 (best). Null if CPU or memory was never reported."""
    return 100 - (
        avg_cpu * CPU_WEIGHT
        + avg_memory * MEMORY_WEIGHT
        + high_util_pct * HIGH_SHARE_WEIGHT
    )


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point summation order cannot change a rank or colour band."""
    return F.round(value, 9)


def worst_first_order() -> list[Column]:
    """Return sort keys that order server-days by ascending health score, nulls first, with ties broken by label."""
    tie_breakers = ["server_name", "server_id", "server_type", "location"]
    return [round_for_comparison("server_health_score"), *map(col, tie_breakers)]


def _band(value: Column | str, bottom: str, top: str) -> Column:
    rounded = round_for_comparison(value)
    return (
        when(rounded < MIDDLE_BAND, bottom)
        .when(rounded < TOP_BAND, "orange")
        .when(rounded >= TOP_BAND, top)
    )


def health_band(score: Column | str) -> Column:
    """Map a health score to red (low), orange or green (high). Null if the score is null."""
    return _band(score, bottom="red", top="green")


def usage_band(usage: Column | str) -> Column:
    """Map CPU or memory usage to green (low), orange or red (high). Null if the usage is null."""
    return _band(usage, bottom="green", top="red")
