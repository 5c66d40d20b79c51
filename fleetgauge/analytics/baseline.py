"""Per-server CPU baselines and alert limits, computed by sigma clipping until convergence.

Values are first aggregated into a histogram. Percentages with two decimals give even the busiest server only about
ten thousand distinct values, so clipping can run to convergence in a single array expression. If a server exceeds
the array size limit, its values stay distributed and each iteration runs as a separate job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from fleetgauge.functions.outliers import Z_SCORE_THRESHOLD
from fleetgauge.operators.joins import join_null_safe, union_all
from fleetgauge.operators.ranking import MAX_SMALL_GROUP_ROWS, split_by_group_size
from fleetgauge.sources.scratch import materialize

MIN_VALUES = 10

# Added to the clipping margin so that floating-point error never discards values from a constant series.
TOLERANCE = 1e-6

# A fit retains values between `low` and `high`. The first iteration only computes statistics, so `clips` starts at -1.
_INITIAL_FIT = """
    struct(0D AS low, 100D AS high, 0L AS kept, -1L AS clips, 0D AS mean, 0D AS deviation, false AS is_final)"""


def robust_baselines(
    readings: DataFrame, small_server: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Compute each server's sigma-clipped mean CPU and an alert limit three standard deviations above it."""
    cpu_readings = readings.filter("cpu_usage IS NOT NULL").selectExpr(
        "server_id", "cpu_usage AS cpu"
    )
    histogram = materialize(
        cpu_readings.groupBy("server_id", "cpu").agg(F.count("*").alias("copies"))
    )
    small_groups, large_groups = split_by_group_size(
        histogram, ["server_id"], small_server
    )
    fits = _clip_in_arrays(small_groups)
    if large_groups is not None:
        fits = fits.unionByName(_clip_iteratively(materialize(large_groups)))
    return fits.selectExpr(
        "server_id",
        "total_values",
        "fit.kept AS kept_values",
        "fit.clips AS rounds",
        "fit.mean AS baseline_cpu",
        f"fit.mean + {Z_SCORE_THRESHOLD} * fit.deviation AS alert_limit",
    )


def _aggregate_eligible_servers(histogram: DataFrame, *extra_aggs: Column) -> DataFrame:
    servers = histogram.groupBy("server_id").agg(
        F.sum("copies").alias("total_values"), *extra_aggs
    )
    return servers.filter(col("total_values") >= MIN_VALUES)


def _moment_terms(fit: Column, cpu: Column, frequency: Column) -> list[Column]:
    """Return a value's contribution to the count, sum and sum of squares, centered on the previous mean."""
    delta = cpu - fit.mean
    return [frequency, frequency * delta, frequency * delta * delta]


def _next_fit(
    fit: Column, count: Column, delta_sum: Column, sum_squares: Column
) -> Column:
    mean = fit.mean + delta_sum / count
    stddev = sqrt(
        greatest(sum_squares - delta_sum * delta_sum / count, lit(0)) / (count - 1)
    )
    margin = stddev * Z_SCORE_THRESHOLD + TOLERANCE
    return struct(
        greatest(fit.low, mean - margin).alias("low"),
        least(fit.high, mean + margin).alias("high"),
        count.cast("bigint").alias("kept"),
        (fit.clips + (count != fit.kept).cast("int")).alias("clips"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        (count == fit.kept).alias("is_final"),
    )


def _clip_in_arrays(histogram: DataFrame) -> DataFrame:
    def clip(fit: Column, _: Column) -> Column:
        def add_moments(acc: Column, value: Column) -> Column:
            return array(
                [
                    acc[i] + term
                    for i, term in enumerate(
                        _moment_terms(fit, value.cpu, value.copies)
                    )
                ]
            )

        inliers = F.filter("values", lambda value: value.cpu.between(fit.low, fit.high))
        refitted = aggregate(
            inliers,
            lit([0.0] * 3),
            add_moments,
            lambda acc: _next_fit(fit, acc[0], acc[1], acc[2]),
        )
        return when(fit.is_final, fit).otherwise(refitted)

    # Every iteration except the first and last discards a value, so size(values) + 1 iterations guarantee convergence.
    final_fit = aggregate(expr("sequence(0, size(values))"), expr(_INITIAL_FIT), clip)
    servers = _aggregate_eligible_servers(
        histogram, expr("collect_list(struct(cpu, copies)) AS values")
    )
    return servers.select("server_id", "total_values", final_fit.alias("fit"))


def _clip_iteratively(histogram: DataFrame) -> DataFrame:
    fit = col("fit")
    moment_sums = [
        F.sum(term) for term in _moment_terms(fit, col("cpu"), col("copies"))
    ]
    active = _aggregate_eligible_servers(histogram).withColumn(
        "fit", expr(_INITIAL_FIT)
    )
    converged = []
    while True:
        inliers = join_null_safe(histogram, active, ["server_id"]).filter(
            "cpu BETWEEN fit.low AND fit.high"
        )
        refitted = inliers.groupBy(active.columns).agg(
            _next_fit(fit, *moment_sums).alias("next_fit")
        )
        fits = materialize(
            refitted.selectExpr("server_id", "total_values", "next_fit AS fit")
        )
        converged.append(fits.filter("fit.is_final"))
        active = fits.filter("NOT fit.is_final")
        if active.isEmpty():
            return union_all(converged)
