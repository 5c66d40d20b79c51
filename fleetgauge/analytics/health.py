"""Health score trends, unhealthy streaks and per-location rankings."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, unix_date

from fleetgauge.functions.health import health_band, worst_first_order
from fleetgauge.operators import gold
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.operators.runs import with_streak
from fleetgauge.schemas import LABEL_COLUMNS
from fleetgauge.sources.scratch import materialize

WEEK_DAYS = 7


def compute_daily_scores(readings: DataFrame) -> DataFrame:
    """Compute `health_score` per server and day. Unlike in the gold table, labels are not part of the grouping key."""
    daily_health = replace(gold.HEALTH_ROLLUP, keys=("server_id", "metric_date")).build(
        readings
    )
    return daily_health.selectExpr(
        "server_id", "metric_date", "server_health_score AS health_score"
    )


def compute_health_trend(readings: DataFrame) -> DataFrame:
    """Return each daily score with the previous calendar day's score and the trailing 7-day average."""
    server_window = Window.partitionBy("server_id").orderBy("day")
    week_window = server_window.rangeBetween(1 - WEEK_DAYS, 0)
    previous_score = F.max("health_score").over(server_window.rangeBetween(-1, -1))
    scores = compute_daily_scores(readings)
    return scores.withColumn("day", unix_date("metric_date")).select(
        *scores.columns,
        previous_score.alias("previous_score"),
        (col("health_score") - previous_score).alias("score_change"),
        avg("health_score").over(week_window).alias("week_score"),
        count("health_score").over(week_window).alias("week_days"),
    )


def unhealthy_streaks(readings: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least `min_days` consecutive calendar days on which a server is in the red health band."""
    scores = materialize(compute_daily_scores(readings))
    red_days = scores.filter(health_band("health_score") == "red")
    streaks = with_streak(red_days, "server_id", unix_date("metric_date")).groupBy(
        "server_id", "streak"
    )
    streak_stats = streaks.agg(
        expr("min(metric_date) AS first_date"),
        expr("max(metric_date) AS last_date"),
        expr("count(*) AS red_days"),
        expr("min(health_score) AS lowest_score"),
    )
    is_ongoing = col("last_date") == scores.agg(F.max("metric_date")).scalar()
    return (
        streak_stats.filter(col("red_days") >= min_days)
        .withColumn("is_ongoing", is_ongoing)
        .drop("streak")
    )


def rank_worst_by_location(health: DataFrame, limit: int = 3) -> DataFrame:
    """Return the health table's lowest-scoring servers per location and day, with the location's average score."""
    keys = ["location", "metric_date"]
    scores = health.select(*LABEL_COLUMNS, "metric_date", "server_health_score")
    non_null_scores = scores.filter("server_health_score IS NOT NULL")
    location_averages = non_null_scores.groupBy(keys).agg(
        expr("count(*) AS scored_servers"),
        expr("avg(server_health_score) AS location_avg_score"),
    )
    worst_servers = top_per_group(
        non_null_scores, keys, worst_first_order(), limit
    ).select(
        *keys,
        "position",
        "server_id",
        "server_name",
        "server_type",
        "server_health_score",
    )
    return join_null_safe(worst_servers, location_averages, keys)
