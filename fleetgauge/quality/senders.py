"""Checks that servers report as configured: fleet coverage, reporting gaps and stuck sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    try_multiply,
    when,
)

from fleetgauge.functions import clock
from fleetgauge.operators.runs import find_runs, max_per_timestamp
from fleetgauge.schemas import PERCENT_METRICS
from fleetgauge.sources.scratch import materialize

# A server is marked "silent" when its latest reading lags the fleet's latest by more than this.
INACTIVITY_THRESHOLD = clock.HOUR

# A server's gap threshold is this many reporting intervals, with a floor of MIN_GAP_THRESHOLD.
GAP_THRESHOLD_PERIODS = 5
MIN_GAP_THRESHOLD = clock.REFRESH_PERIOD
UNREGISTERED_GAP_THRESHOLD = clock.HOUR

MIN_STUCK_SAMPLES = 5


def fleet_coverage(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each configured or reporting server's status and its actual vs. expected count of distinct timestamps."""
    distinct_timestamps = readings.select("server_id", "timestamp").distinct()
    server_stats = materialize(
        distinct_timestamps.groupBy("server_id").agg(
            expr("count(*) AS instants"),
            expr("min(timestamp) AS first_seen"),
            expr("max(timestamp) AS last_seen"),
        )
    )
    latest_timestamp = server_stats.agg(F.max("last_seen")).scalar()
    status = (
        when(isnull("is_registered"), "unregistered")
        .when(isnull("instants"), "never_reported")
        .when(
            clock.micros_between("last_seen", latest_timestamp) > INACTIVITY_THRESHOLD,
            "silent",
        )
        .otherwise("reporting")
    )
    uptime_ms = greatest(clock.whole_millis_between("started_at", "last_seen"), lit(0))
    expected_count = when(
        expr("frequency_ms > 0 AND last_seen IS NOT NULL"),
        call_function("div", uptime_ms, col("frequency_ms")) + 1,
    )
    servers = server_stats.join(
        fleet.withColumn("is_registered", lit(True)), "server_id", "full"
    )
    return servers.select(
        "server_id",
        "producer_id",
        status.alias("coverage_status"),
        expr("coalesce(instants, 0) AS instants"),
        "first_seen",
        "last_seen",
        expected_count.alias("expected_instants"),
        (col("instants") / expected_count).alias("completeness"),
    )


def reporting_gaps(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Find gaps between a server's consecutive timestamps that exceed its gap threshold.

    No reportable gap fits within a time bucket as wide as the minimum threshold, so only each bucket's min and max
    timestamps are shuffled: 96 rows per day even for the busiest server.
    """
    buckets = readings.groupBy(
        "server_id", clock.period_number("timestamp", MIN_GAP_THRESHOLD)
    ).agg(expr("min(timestamp) AS first_at"), expr("max(timestamp) AS gap_start"))
    server_window = Window.partitionBy("server_id").orderBy("first_at")
    gap_micros = clock.micros_between("gap_start", "gap_end")
    candidate_gaps = buckets.withColumn(
        "gap_end", lead("first_at").over(server_window)
    ).filter(gap_micros > MIN_GAP_THRESHOLD)

    # If a very long reporting interval overflows the threshold, it becomes null and no gap is reported.
    period_ms = greatest(
        "frequency_ms",
        lit(MIN_GAP_THRESHOLD // clock.MILLISECOND // GAP_THRESHOLD_PERIODS),
    )
    threshold_ms = when(
        isnull("frequency_ms"), UNREGISTERED_GAP_THRESHOLD // clock.MILLISECOND
    ).otherwise(try_multiply(period_ms, lit(GAP_THRESHOLD_PERIODS)))
    return (
        candidate_gaps.join(fleet, "server_id", "left")
        .withColumn("limit_ms", threshold_ms)
        .filter(gap_micros > try_multiply("limit_ms", lit(clock.MILLISECOND)))
        .select(
            "server_id",
            "gap_start",
            "gap_end",
            (gap_micros / clock.SECOND).alias("gap_seconds"),
            "limit_ms",
        )
    )


def stuck_sensors(
    readings: DataFrame, min_instants: int = MIN_STUCK_SAMPLES
) -> DataFrame:
    """Find runs of consecutive samples in which a server's CPU and memory values do not change."""
    samples = max_per_timestamp(readings, PERCENT_METRICS)
    stuck_runs = find_runs(
        samples, same=PERCENT_METRICS, keep=col("instants") >= min_instants
    )
    return stuck_runs.select(
        "server_id", "started_at", "ended_at", "instants", *PERCENT_METRICS
    )
