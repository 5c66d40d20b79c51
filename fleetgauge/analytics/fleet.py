"""Fleet-wide aggregates: subtotals, traffic concentration and metric correlations."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, grouping, lit, when, zeroifnull

from fleetgauge.functions.validation import finite_or_null
from fleetgauge.operators import gold
from fleetgauge.operators.ranking import with_running_totals
from fleetgauge.schemas import METRICS

_SUBTOTAL_FLAGS = {
    "location": "all_locations",
    "server_type": "all_types",
    "metric_date": "all_dates",
}

_METRIC_PAIRS = tuple(itertools.combinations(METRICS, 2))


def compute_rollup(readings: DataFrame) -> DataFrame:
    """Compute all subtotals by location, server type and date, with exact server counts and reading-weighted means.

    The cube expands its input eightfold, so readings are pre-aggregated per server and day.
    """
    totals = (
        gold.LOCATION_SERVERS_ROLLUP.build(readings)
        .cube(*_SUBTOTAL_FLAGS)
        .agg(
            *[
                (grouping(column) == 1).alias(flag)
                for column, flag in _SUBTOTAL_FLAGS.items()
            ],
            expr("count(DISTINCT server_id) AS num_servers"),
            *[
                expr(f"sum({name}) AS {name}")
                for name in gold.LOCATION_SERVERS_ROLLUP.totals
            ],
        )
    )
    return gold.with_location_metrics(totals).select(
        *_SUBTOTAL_FLAGS.values(),
        *_SUBTOTAL_FLAGS,
        "num_servers",
        "readings",
        "avg_cpu_usage",
        "avg_memory_usage",
        "total_network_in",
        "total_network_out",
        "high_utilization_percentage",
    )


def traffic_concentration(readings: DataFrame) -> DataFrame:
    """Rank servers by daily network traffic, with share and cumulative share. Non-finite values are ignored."""
    total_traffic = zeroifnull(finite_or_null("network_in")) + zeroifnull(
        finite_or_null("network_out")
    )
    daily_traffic = readings.groupBy("metric_date", "server_id").agg(
        F.round(F.sum(total_traffic), 2).alias("traffic")
    )
    ranked = with_running_totals(
        daily_traffic.filter("traffic > 0"),
        keys=["metric_date"],
        order=[desc("traffic"), asc("server_id")],
        amounts={"position": lit(1), "carried": col("traffic")},
    )
    return ranked.selectExpr(
        *daily_traffic.columns,
        "position",
        "traffic / carried_total AS traffic_share",
        "carried / carried_total AS cumulative_share",
    )


def metric_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per server type and metric pair, over readings where both are finite.

    To avoid exploding each reading into ten pairs, moments are aggregated once per null pattern (at most 32).
    Each pair then pools the patterns in which both of its metrics are present.
    """
    finite_metrics = readings.select(
        "server_type", *[finite_or_null(metric).alias(metric) for metric in METRICS]
    )
    presence_mask = expr(
        " + ".join(
            f"if({metric} IS NULL, 0, {2**bit})" for bit, metric in enumerate(METRICS)
        )
    )
    pattern_stats = finite_metrics.groupBy("server_type", presence_mask).agg(
        expr("count(*) AS readings"),
        *map(_moments, METRICS),
        *[expr(f"covar_pop({a}, {b}) AS {a}_{b}") for a, b in _METRIC_PAIRS],
    )

    stack_args = ", ".join(
        f"'{a}', '{b}', {a}_moments, {b}_moments, {a}_{b}" for a, b in _METRIC_PAIRS
    )
    pairs = pattern_stats.selectExpr(
        "server_type",
        "readings",
        f"stack({len(_METRIC_PAIRS)}, {stack_args}) AS (metric_a, metric_b, a, b, covariance)",
    )
    has_both = col("covariance").isNotNull()
    pairs = pairs.withColumns(
        {name: when(has_both, col(name)) for name in ("readings", "a", "b")}
    )

    keys = ["server_type", "metric_a", "metric_b"]
    pair_window = Window.partitionBy(keys)
    weight = col("readings")

    def offset_from_pooled_mean(side: str) -> Column:
        mean = col(f"{side}.mean")
        return mean - F.sum(mean * weight).over(pair_window) / F.sum(weight).over(
            pair_window
        )

    centered = pairs.withColumns(
        {f"{side}_offset": offset_from_pooled_mean(side) for side in "ab"}
    )
    pooled = centered.groupBy(keys).agg(
        expr("coalesce(sum(readings), 0) AS pair_count"),
        expr("min(a.low) < max(a.high) AND min(b.low) < max(b.high) AS both_vary"),
        expr("sum(readings * (covariance + a_offset * b_offset)) AS products"),
        expr("sum(readings * (a.variance + a_offset * a_offset)) AS a_squares"),
        expr("sum(readings * (b.variance + b_offset * b_offset)) AS b_squares"),
    )
    coefficient = finite_or_null(
        "try_divide(products, sqrt(a_squares) * sqrt(b_squares))"
    )
    return pooled.select(
        *keys, "pair_count", when(col("both_vary"), coefficient).alias("correlation")
    )


def _moments(metric: str) -> Column:
    return expr(
        f"struct(avg({metric}) AS mean, var_pop({metric}) AS variance, "
        f"min({metric}) AS low, max({metric}) AS high) AS {metric}_moments"
    )
