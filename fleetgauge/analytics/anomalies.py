"""CPU anomaly detection against a server's trailing 24 hours or against other servers of the same type."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, timestamp_micros, try_divide, zeroifnull

from fleetgauge.functions import clock, outliers
from fleetgauge.operators.joins import join_null_safe, union_all
from fleetgauge.operators.ranking import compute_medians
from fleetgauge.operators.runs import get_slice_duration_micros
from fleetgauge.sources.scratch import materialize

MIN_BASELINE_POINTS = 10

MIN_PEERS = 5
MIN_PEER_DEVIATION = 1e-6

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826

# Center values on the midpoint of the CPU range to keep sums small and limit precision loss when subtracting them.
_CPU_OFFSET = 50
_MOMENTS = {
    "points": "1L",
    "total": f"cpu_usage - {_CPU_OFFSET}",
    "squares": f"(cpu_usage - {_CPU_OFFSET}) * (cpu_usage - {_CPU_OFFSET})",
}


def rolling_anomalies(readings: DataFrame) -> DataFrame:
    """Return the points whose CPU usage is a z-score outlier against the same server's previous 24 hours.

    A sliding window frame would sort a server's full history in one task and re-aggregate a day of points per row.
    Instead, each server is partitioned into time-of-day buckets, so both ends of a point's baseline fall in its own
    bucket. The time slices in between are added to that bucket as one pre-aggregated row, ordered just before the
    point's slice.
    """
    slice_micros = get_slice_duration_micros(readings.sparkSession)
    cpu_readings = readings.filter("cpu_usage IS NOT NULL")
    deduplicated = cpu_readings.groupBy("server_id", "timestamp").agg(
        F.max("cpu_usage").alias("cpu_usage")
    )
    moment_exprs = [f"{expr} AS {name}" for name, expr in _MOMENTS.items()]
    points = deduplicated.selectExpr(
        "server_id", "cpu_usage", "unix_micros(timestamp) AS at", *moment_exprs
    )

    slices = points.groupBy(
        "server_id", F.expr(f"at - pmod(at, {slice_micros})").alias("at")
    )
    slice_sums = slices.agg(*[F.sum(name).alias(name) for name in _MOMENTS])
    trailing_sums = slice_sums.withColumns(
        _trailing_moments(Window.partitionBy("server_id"), clock.DAY - slice_micros)
    )

    bucket = F.expr(f"pmod(at, {clock.DAY}) div {slice_micros}")
    bucketed = union_all(
        [
            points.withColumn("part", bucket),
            trailing_sums.withColumns({"part": bucket, "at": col("at") - 1}),
        ]
    )
    baselines = bucketed.withColumns(
        _trailing_moments(Window.partitionBy("server_id", "part"), clock.DAY)
    )

    eligible_points = baselines.filter(
        f"cpu_usage IS NOT NULL AND points >= {MIN_BASELINE_POINTS}"
    )
    mean = f"({_CPU_OFFSET} + try_divide(total, points))"
    stddev = "sqrt(greatest(try_divide(squares - total * try_divide(total, points), points - 1), 0))"
    return eligible_points.select(
        "server_id",
        timestamp_micros("at").alias("timestamp"),
        "cpu_usage",
        col("points").alias("baseline_points"),
        F.expr(mean).alias("baseline_mean"),
        outliers.z_score("cpu_usage", mean, stddev).alias("z_score"),
    ).filter(outliers.is_outlier("z_score"))


def _trailing_moments(window: WindowSpec, lookback_micros: int) -> dict[str, Column]:
    """Sum the moments over the `lookback_micros` before each row, in one pass, by subtracting running sums."""

    def running_sum(name: str, lag: int) -> Column:
        return zeroifnull(
            F.sum(name).over(
                window.orderBy("at").rangeBetween(Window.unboundedPreceding, -lag)
            )
        )

    return {
        name: running_sum(name, 1) - running_sum(name, lookback_micros + 1)
        for name in _MOMENTS
    }


def peer_outliers(readings: DataFrame) -> DataFrame:
    """Return the servers whose daily mean CPU is an outlier for their type, using a median/MAD robust z-score."""
    peer_keys = ["server_type", "metric_date"]
    cpu_readings = readings.filter("cpu_usage IS NOT NULL AND server_type IS NOT NULL")
    daily_cpu = materialize(
        cpu_readings.groupBy("server_id", *peer_keys).agg(
            avg("cpu_usage").alias("avg_cpu")
        )
    )

    medians = compute_medians(
        daily_cpu.withColumnRenamed("avg_cpu", "value"), peer_keys
    )
    medians = medians.selectExpr(
        *peer_keys, "value_count AS peer_count", "median AS peer_median"
    )
    with_median = join_null_safe(
        daily_cpu,
        materialize(medians.filter(col("peer_count") >= MIN_PEERS)),
        peer_keys,
    )

    peer_mads = compute_medians(
        with_median.withColumn("value", F.expr("abs(avg_cpu - peer_median)")), peer_keys
    )
    peer_mads = peer_mads.selectExpr(*peer_keys, "median AS peer_mad").filter(
        col("peer_mad") > MIN_PEER_DEVIATION
    )
    robust_z = try_divide(
        F.expr("avg_cpu - peer_median"), col("peer_mad") * MAD_TO_STDDEV
    )
    scored = join_null_safe(with_median, peer_mads, peer_keys).withColumn(
        "robust_z", robust_z
    )
    return scored.filter(F.abs("robust_z") > outliers.Z_SCORE_THRESHOLD)
