"""Sender faults that pass validation but distort gold: clock errors, inconsistent labels and missing metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    first,
    lag,
    lead,
    lower,
    regexp_replace,
    when,
)

from fleetgauge.functions import clock
from fleetgauge.operators.hours import (
    cumulative_hour_window,
    group_by_server_hour,
    server_hour_window,
)
from fleetgauge.schemas import METRICS

# An unset clock starts at the Unix epoch, so timestamps before this cutoff are implausible.
MIN_PLAUSIBLE_TIMESTAMP = "TIMESTAMP'2000-01-01 00:00:00Z'"

# Minimum number of readings, all on whole seconds, needed to infer that a clock lacks sub-second precision.
MIN_COARSE_READINGS = 10

# Even synchronized clocks differ by a few milliseconds. A clock is flagged as ahead only if at least this
# percentage of its server's readings have an event time at least this far after their ingest time.
MIN_CLOCK_SKEW_MS = 1000
MIN_EARLY_PERCENT = 5

MIN_OUTAGE_HOURS = 3

# A server with no readings for more whole hours than this has stopped reporting, which ends a metric outage.
MAX_SILENT_HOURS = 2


def clock_faults(readings: DataFrame) -> DataFrame:
    """Find servers with faulty clocks, whose readings fall in the wrong hour or share a timestamp.

    A reading cannot be ingested before it is taken, so the most negative delay gives a lower bound on clock skew.
    """
    server_stats = readings.groupBy("server_id").agg(
        expr("count(*) AS readings"),
        expr(f"count_if(timestamp < {MIN_PLAUSIBLE_TIMESTAMP}) AS unset_readings"),
        expr(
            f"count_if(processing_delay_ms <= -{MIN_CLOCK_SKEW_MS}) AS early_readings"
        ),
        expr("greatest(-min(processing_delay_ms), 0) AS ahead_by_ms"),
        expr(
            f"count(*) >= {MIN_COARSE_READINGS} AND every(timestamp = timestamp_seconds(unix_seconds(timestamp)))"
        ).alias("ticks_in_seconds"),
    )
    flagged_servers = server_stats.withColumn(
        "runs_ahead", expr(f"100 * early_readings >= {MIN_EARLY_PERCENT} * readings")
    )
    return flagged_servers.filter(
        "unset_readings > 0 OR runs_ahead OR ticks_in_seconds"
    )


def label_variants(health: DataFrame) -> DataFrame:
    """Find server type and location variants in the health table and map each to its `usual_spelling`.

    Gold groups by exact label, so a variant gets separate rows and dashboard filters miss its servers.
    Among spellings that differ only in case or whitespace, the canonical one is used by the most servers;
    reading count only breaks ties.
    """
    labels = health.unpivot(
        ["server_id", "total_metrics"], ["server_type", "location"], "label", "spelling"
    )
    spelling_counts = labels.groupBy("label", "spelling").agg(
        expr("count(DISTINCT server_id) AS servers"),
        expr("sum(total_metrics) AS readings"),
    )
    variant_window = Window.partitionBy(
        "label", lower(regexp_replace("spelling", r"[\s\p{Z}]", ""))
    )
    canonical_spelling = first("spelling").over(
        variant_window.orderBy(desc("servers"), desc("readings"), "spelling")
    )
    with_canonical = spelling_counts.select(
        "label",
        "spelling",
        canonical_spelling.alias("usual_spelling"),
        "servers",
        "readings",
    )
    return with_canonical.filter("spelling != usual_spelling")


def metric_outages(readings: DataFrame, min_hours: int = MIN_OUTAGE_HOURS) -> DataFrame:
    """Find runs of hours in which a server keeps reporting but a metric is always null.

    A day without CPU or memory values has a null health score, which sorts first in the worst-servers ranking.
    `is_ongoing` is true if the outage extends to the server's latest reading.
    """
    hourly = group_by_server_hour(readings).agg(
        *[expr(f"count({metric}) > 0 AS {metric}") for metric in METRICS]
    )
    is_after_gap = (
        col("hour") - lag("hour").over(server_hour_window()) > MAX_SILENT_HOURS + 1
    )
    hourly = hourly.withColumns(
        {
            "is_cut_off": is_after_gap,
            "is_last": lead("hour").over(server_hour_window()).isNull(),
        }
    )
    # Gaps and islands: the running count of populated hours and reporting gaps is constant within an outage.
    outage_ids = {
        metric: count_if(col(metric) | col("is_cut_off")).over(cumulative_hour_window())
        for metric in METRICS
    }
    with_outage_ids = hourly.withColumns(
        {
            metric: when(~col(metric), outage_id)
            for metric, outage_id in outage_ids.items()
        }
    )
    unpivoted = with_outage_ids.unpivot(
        ["server_id", "hour", "is_last"], list(METRICS), "metric_name", "outage"
    )

    outage_groups = unpivoted.filter("outage IS NOT NULL").groupBy(
        "server_id", "metric_name", "outage"
    )
    outages = outage_groups.agg(
        clock.start_of_hour(F.min("hour")).alias("outage_start"),
        clock.start_of_hour(F.max("hour") + 1).alias("outage_end"),
        expr("count(*) AS reporting_hours"),
        expr("any(is_last) AS is_ongoing"),
    )
    return outages.filter(col("reporting_hours") >= min_hours).drop("outage")
