"""Approximate aggregates from fixed-size, mergeable sketches. Tasks shuffle one sketch per group, not rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from fleetgauge.functions import clock
from fleetgauge.functions.validation import finite_or_null
from fleetgauge.operators.ranking import PERCENTILES
from fleetgauge.schemas import METRICS
from fleetgauge.sources.warehouse import Warehouse

# 2^14 HyperLogLog buckets take about 8 KB, for a standard error of 0.8%.
SERVER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Servers above 1% of a day's rows must be reported and those below 0.5% excluded. With this many counters
# the count error is under 0.1% of the rows, so a threshold halfway between the two is safe.
SENDER_COUNTERS = 4096
HEAVY_HITTER_FRACTION = 0.0075


def store_server_sketches(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the table of active-server HyperLogLog sketches, one per location and date."""
    # Hash the IDs because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("server_id"), SERVER_SKETCH_BITS).alias("servers")
    daily_sketches = readings.groupBy("location", "metric_date").agg(
        count("*").alias("readings"), sketch
    )
    return warehouse.store("active_server_sketches", daily_sketches)


def estimate_active_servers(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct servers per location for each day and its trailing window, using only the sketches."""
    trailing_window = (
        Window.partitionBy("location")
        .orderBy(unix_date("metric_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return sketches.select(
        "location",
        "metric_date",
        "readings",
        hll_sketch_estimate("servers").alias("daily_servers"),
        hll_sketch_estimate(hll_union_agg("servers").over(trailing_window)).alias(
            "weekly_servers"
        ),
    )


def estimate_usage_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of each metric's finite values per location, server type and day."""
    group_keys = ["location", "server_type", "metric_date"]
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(metric).alias("metric_name"),
            count(metric).alias("value_count"),
            percentile_approx(metric, quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        for metric in METRICS
    ]
    finite_values = readings.select(
        *group_keys, *[finite_or_null(metric).alias(metric) for metric in METRICS]
    )
    metric_stats = (
        finite_values.groupBy(group_keys)
        .agg(array(summaries).alias("metrics"))
        .select(*group_keys, inline("metrics"))
    )
    percentile_exprs = [
        f"estimates[{index}] AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    ]
    return metric_stats.filter("value_count > 0").selectExpr(
        *group_keys, "metric_name", "value_count", *percentile_exprs
    )


def find_heavy_hitters(bronze: DataFrame) -> DataFrame:
    """Return estimated row counts for servers that sent about 1% or more of a day's ingested rows, valid or not."""
    rows = bronze.filter("server_id IS NOT NULL AND ingest_timestamp IS NOT NULL")
    top_k = round(2 / HEAVY_HITTER_FRACTION)
    daily_counts = rows.groupBy(
        clock.utc_date("ingest_timestamp").alias("ingest_date")
    ).agg(
        expr("count(*) AS total_rows"),
        expr(f"approx_top_k(server_id, {top_k}, {SENDER_COUNTERS}) AS senders"),
    )
    top_servers = daily_counts.selectExpr(
        "ingest_date", "inline(senders) AS (server_id, estimated_rows)", "total_rows"
    )
    return top_servers.filter(
        col("estimated_rows") >= col("total_rows") * HEAVY_HITTER_FRACTION
    )
