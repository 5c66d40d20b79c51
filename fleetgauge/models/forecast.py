"""Day-ahead forecasts of each server's hourly CPU usage, based on its daily seasonality.

The forecast is the server's median for that hour of the day plus the median of its recent residuals.
Medians are robust to spikes and overloads, and the residual correction tracks level shifts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    median,
    row_number,
    when,
)

from fleetgauge.functions import clock
from fleetgauge.models.evaluation import EvaluationMetrics
from fleetgauge.operators.hours import (
    unbounded_hour_window,
    hourly_means,
    server_hour_window,
)

# At least three days of hourly values are needed to distinguish seasonality from noise.
MIN_HISTORY_HOURS = 72

# Number of most recent hourly values per server used for the level correction.
RECENT_HOURS = 48


def forecast_day(readings: DataFrame, day: clock.Day | None) -> DataFrame:
    """Forecast hourly CPU usage for `day` using only earlier dates.

    Each row also includes the actual value and the server's historical mean as a naive baseline.
    """
    first_hour = clock.first_hour_of(day)
    hourly = hourly_means(readings, cpu="cpu_usage").filter(
        col("hour") < first_hour + 24
    )
    history = hourly.withColumn(
        "past", when(col("hour") < first_hour, col("cpu"))
    ).withColumns(
        {
            "past_hours": count("past").over(unbounded_hour_window()),
            "naive_cpu": avg("past").over(unbounded_hour_window()),
            "last_hour": F.max("hour").over(unbounded_hour_window()),
            "place": row_number().over(server_hour_window()),
        }
    )
    eligible = history.filter(
        (col("past_hours") >= MIN_HISTORY_HOURS) & (col("last_hour") >= first_hour)
    )

    hour_of_day_window = Window.partitionBy("server_id", expr("pmod(hour, 24)"))
    seasonal = eligible.withColumn(
        "usual", coalesce(median("past").over(hour_of_day_window), "naive_cpu")
    )
    recent_residual = expr(
        f"median(if(place > past_hours - {RECENT_HOURS}, past - usual, NULL))"
    )
    with_correction = seasonal.withColumn(
        "excess", recent_residual.over(Window.partitionBy("server_id"))
    )
    return with_correction.filter("past IS NULL").select(
        "server_id",
        clock.start_of_hour(col("hour")).alias("hour_start"),
        col("cpu").alias("actual_cpu"),
        "naive_cpu",
        expr("least(greatest(usual + excess, 0), 100) AS forecast_cpu"),
    )


def forecast_errors(forecasts: DataFrame) -> EvaluationMetrics:
    """Return the number of evaluated hours and the mean absolute errors of the forecast and naive baseline."""
    errors = forecasts.selectExpr(
        "count(*) AS tested_hours",
        "avg(abs(forecast_cpu - actual_cpu)) AS forecast_error",
        "avg(abs(naive_cpu - actual_cpu)) AS naive_error",
    )
    return errors.first().asDict()
