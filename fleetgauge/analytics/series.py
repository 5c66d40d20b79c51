"""Per-server CPU time series: interpolation, downsampling, smoothing and level shift detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    var_pop,
    zeroifnull,
)

from fleetgauge.functions import clock
from fleetgauge.operators.hours import (
    unbounded_hour_window,
    hourly_means,
    cumulative_hour_window,
    server_hour_window,
)

# Interpolate linearly between values at most this many hours apart.
MAX_FILLED_HOURS = 24

HALF_LIFE_HOURS = 6

# Level shift thresholds: hourly values on each side, and the difference in means in percentage points.
MIN_SIDE_HOURS = 24
MIN_SHIFT = 10

# Weights reach 2 to this power before they reset, which keeps their sum within the range of a double.
_HALF_LIVES_PER_ERA = 1000


def filled_hours(readings: DataFrame) -> DataFrame:
    """Return an hourly CPU series per server, with short gaps linearly interpolated and flagged."""
    hourly_with_next = hourly_means(readings, cpu="cpu_usage").withColumns(
        {
            "distance": lead("hour").over(server_hour_window()) - col("hour"),
            "next_cpu": lead("cpu").over(server_hour_window()),
        }
    )
    hour_offsets = expr(
        f"sequence(0L, if(distance <= {MAX_FILLED_HOURS}, distance - 1, 0L))"
    )
    return hourly_with_next.withColumn("step", explode(hour_offsets)).select(
        "server_id",
        clock.start_of_hour(col("hour") + col("step")).alias("hour_start"),
        expr(
            "if(step = 0, cpu, cpu + (next_cpu - cpu) * step / distance) AS hourly_cpu"
        ),
        expr("step > 0 AS is_filled"),
    )


def chart_points(readings: DataFrame) -> DataFrame:
    """Downsample to the first, last, minimum and maximum CPU reading per server-hour, preserving spikes."""
    cpu_readings = readings.filter("cpu_usage IS NOT NULL").selectExpr(
        "server_id", "timestamp AS at", "cpu_usage AS cpu"
    )
    hourly = cpu_readings.groupBy(
        "server_id", clock.hour_start("at").alias("hour_start")
    ).agg(
        expr("count(*) AS readings"),
        expr("min(struct(at, cpu)) AS first"),
        expr("max(struct(at, cpu)) AS last"),
        expr("min(struct(cpu, at)) AS min"),
        expr("min(struct(-cpu AS rank, at, cpu)) AS max"),
    )
    point_names = ("first", "last", "min", "max")
    point_exprs = [
        f"{point}.{field} AS {point}_{field}"
        for point in point_names
        for field in ("at", "cpu")
    ]
    return hourly.selectExpr("server_id", "hour_start", "readings", *point_exprs)


def smoothed_hours(
    readings: DataFrame, half_life_hours: int = HALF_LIFE_HOURS
) -> DataFrame:
    """Compute an exponentially weighted moving average of each server's hourly CPU.

    Decay depends on elapsed time, so values before a long gap have little effect. The recurrence is
    unrolled into a running sum of each hour's contribution times a weight that doubles every half-life,
    divided by the current weight. To avoid overflow, weights reset at fixed intervals (`era`). Values
    older than the previous interval have decayed by at least 2^-1000 and are ignored.
    """
    era_hours = half_life_hours * _HALF_LIVES_PER_ERA
    gap_hours = col("hour") - lag("hour").over(server_hour_window())
    era_offset = pmod("hour", lit(era_hours))
    hourly = hourly_means(readings, hourly_cpu="cpu_usage").withColumns(
        {
            "share": 1 - zeroifnull(F.pow(0.5, gap_hours / half_life_hours)),
            "weight": F.pow(2.0, era_offset / half_life_hours),
            "era": col("hour") - era_offset,
            "lowest": F.min("hourly_cpu").over(cumulative_hour_window()),
            "highest": F.max("hourly_cpu").over(cumulative_hour_window()),
        }
    )
    weighted_sum = expr("sum(hourly_cpu * share * weight)")
    current_era_window = Window.partitionBy("server_id", "era").orderBy("hour")
    previous_era_window = (
        Window.partitionBy("server_id")
        .orderBy("era")
        .rangeBetween(-era_hours, -era_hours)
    )
    carryover = (
        zeroifnull(weighted_sum.over(previous_era_window)) * 0.5**_HALF_LIVES_PER_ERA
    )
    ewma = (weighted_sum.over(current_era_window) + carryover) / col("weight")
    return hourly.select(
        "server_id",
        clock.start_of_hour(col("hour")).alias("hour_start"),
        "hourly_cpu",
        least(greatest(ewma, "lowest"), "highest").alias("smoothed_cpu"),
    )


def level_shifts(readings: DataFrame) -> DataFrame:
    """Return the best change point in each server's hourly CPU, if the mean shifts by at least `MIN_SHIFT`.

    Running sums give the residual sum of squares of every candidate split in a single pass per server.
    """
    hourly = hourly_means(readings, cpu="cpu_usage").withColumns(
        {
            "mean": avg("cpu").over(unbounded_hour_window()),
            "variance": var_pop("cpu").over(unbounded_hour_window()),
            "hours": count("*").over(unbounded_hour_window()),
        }
    )
    preceding_window = server_hour_window().rowsBetween(Window.unboundedPreceding, -1)
    splits = hourly.withColumns(
        {
            "hours_before": count("*").over(preceding_window),
            "excess": expr("sum(cpu - mean)").over(preceding_window),
        }
    ).withColumn("hours_after", expr("hours - hours_before"))

    split_stats = struct(
        expr(
            "round(hours * (variance - excess * excess / hours_before / hours_after), 6) AS error"
        ),
        clock.start_of_hour(col("hour")).alias("shift_hour"),
        "hours_before",
        "hours_after",
        expr("mean + excess / hours_before AS mean_before"),
        expr("mean - excess / hours_after AS mean_after"),
    )
    valid_splits = splits.filter(least("hours_before", "hours_after") >= MIN_SIDE_HOURS)
    best_splits = (
        valid_splits.groupBy("server_id")
        .agg(F.min(split_stats).alias("best"))
        .select("server_id", "best.*")
    )
    return best_splits.filter(
        f"round(abs(mean_after - mean_before), 9) >= {MIN_SHIFT}"
    ).drop("error")
