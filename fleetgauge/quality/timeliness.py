"""Timeliness reports: ingest delay, refresh runs and dashboard data freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from fleetgauge.functions import clock
from fleetgauge.operators.ranking import (
    PERCENTILES,
    count_values,
    percentile_rank,
    values_at_ranks,
)
from fleetgauge.schemas import GOLD_SCHEMAS
from fleetgauge.sources.scratch import materialize

_REFRESH_TASKS = ("silver", *GOLD_SCHEMAS)


def ingest_delay_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and early and late arrival counts per location and ingest date.

    A delay is negative when the sender's clock runs ahead. A reading is late if its delay exceeds one refresh period.
    """
    delays = readings.filter("ingest_timestamp IS NOT NULL").select(
        "location",
        clock.utc_date("ingest_timestamp").alias("ingest_date"),
        col("processing_delay_ms").alias("value"),
    )
    ranks = {
        "min_ms": lambda count: lit(1),
        **{
            f"p{percentile}_ms": percentile_rank(percentile)
            for percentile in PERCENTILES
        },
        "max_ms": lambda count: count,
    }
    count_conditions = {
        "negative_delays": col("value") < 0,
        "late_readings": col("value") > clock.REFRESH_PERIOD // clock.MILLISECOND,
    }
    group_keys = ["location", "ingest_date"]
    delay_stats = values_at_ranks(
        count_values(delays, group_keys), group_keys, ranks, count_conditions
    )
    return delay_stats.selectExpr(
        *group_keys, "value_count AS readings", *ranks, *count_conditions
    )


def refresh_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each refresh run: its outcome, retries, duration and the runs missed since the previous one."""
    task_stats = (
        attempts.filter(col("task_name").isin(*_REFRESH_TASKS))
        .groupBy("scheduled_at", "task_name")
        .agg(
            expr("max(struct(try_number, attempt_id, run_state)) AS last_try"),
            expr("count_if(try_number > 1) AS retries"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
        )
    )
    has_failed = expr("last_try.run_state = 'failed' AND last_try.try_number >= 2")
    runs = task_stats.groupBy("scheduled_at").agg(
        array_join(
            sort_array(collect_list(when(has_failed, col("task_name")))), ","
        ).alias("failed"),
        expr(
            f"count_if(last_try.run_state = 'success') = {len(_REFRESH_TASKS)} AS is_complete"
        ),
        expr("sum(retries) AS retries"),
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
    )
    # An unpartitioned window is safe here: the schedule limits it to 96 rows per day.
    schedule_window = Window.orderBy("scheduled_at")
    previous_run_slot = lag(
        clock.period_number("scheduled_at", clock.REFRESH_PERIOD)
    ).over(schedule_window)
    expected_previous_slot = clock.period_number(
        "timestamp_micros(unix_micros(scheduled_at) - 1)", clock.REFRESH_PERIOD
    )
    return runs.select(
        "scheduled_at",
        expr(
            "if(failed != '', 'failed', if(is_complete, 'success', 'unfinished')) AS run_outcome"
        ),
        expr("nullif(failed, '') AS failed_tasks"),
        "retries",
        (clock.micros_between("started_at", "ended_at") / clock.SECOND).alias(
            "duration_seconds"
        ),
        (clock.micros_between("scheduled_at", "ended_at") > clock.REFRESH_PERIOD)
        .eqNullSafe(True)
        .alias("overran"),
        zeroifnull(expected_previous_slot - previous_run_slot).alias("missed_before"),
    )


def refresh_freshness(readings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute ingest-to-publish latency and the number of pending readings per ingest hour.

    This is an as-of join. The refresh log is converted to disjoint ingest-time intervals and exploded
    by hour, so each reading is compared only with the few intervals that overlap its ingest hour.
    """
    intervals = materialize(_build_visibility_intervals(attempts))
    first_hour = intervals.agg(F.min("hour")).scalar()
    arrivals = readings.filter("ingest_timestamp IS NOT NULL").select(
        "ingest_timestamp",
        greatest(clock.period_number("ingest_timestamp", clock.HOUR), first_hour).alias(
            "arrival_hour"
        ),
    )
    join_condition = expr(
        "arrival_hour = hour AND ingest_timestamp <= read_at "
        "AND (previous_read_at IS NULL OR ingest_timestamp > previous_read_at)"
    )
    wait_seconds = clock.micros_between("ingest_timestamp", "visible_at") / clock.SECOND
    return (
        arrivals.join(intervals, join_condition, "left")
        .groupBy(clock.hour_start("ingest_timestamp").alias("ingest_hour"))
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(visible_at IS NULL) AS pending_readings"),
            avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def _build_visibility_intervals(attempts: DataFrame) -> DataFrame:
    """Map each ingest interval (`previous_read_at`, `read_at`] to its `visible_at` time, one row per hour spanned."""
    attempts_by_run = attempts.filter("run_state = 'success'").groupBy("scheduled_at")
    published_runs = attempts_by_run.agg(
        expr("min(started_at) FILTER (WHERE task_name = 'silver') AS read_at"),
        expr("min(ended_at) FILTER (WHERE task_name = 'gold_health') AS published_at"),
    ).dropna()

    # There are 96 runs per day regardless of fleet size, so a single-partition window is safe.
    # A later run may finish before a slow one, so use the earliest publish time of this and all later runs.
    latest_first_window = Window.orderBy(desc("read_at"))
    intervals = published_runs.select(
        lead("read_at").over(latest_first_window).alias("previous_read_at"),
        "read_at",
        F.min("published_at").over(latest_first_window).alias("visible_at"),
    )
    first_hour = clock.period_number("coalesce(previous_read_at, read_at)", clock.HOUR)
    return intervals.withColumn(
        "hour",
        explode(sequence(first_hour, clock.period_number("read_at", clock.HOUR))),
    )
