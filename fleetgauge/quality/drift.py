"""Distribution drift: the Kolmogorov-Smirnov (KS) distance between a metric's daily values and the prior week's.

The distance is exact but avoids sorting a full distribution. Values are counted in narrow bins. The cumulative
counts at the bin edges bound the CDF difference within each bin, so only bins that may hold the maximum are searched.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
)

from fleetgauge.functions.validation import finite_or_null
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import count_values
from fleetgauge.schemas import METRICS
from fleetgauge.sources.scratch import materialize

BASELINE_DAYS = 7

_BINS_PER_LOG_UNIT = 64
_SERIES_KEYS = ("server_type", "metric_name")
_GROUP_KEYS = (*_SERIES_KEYS, "metric_date")
_SAMPLE_FILTERS = {"day": "age = 0", "baseline": "age > 0"}


def distribution_drift(
    readings: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the KS distance per server type, metric and date that has a baseline.

    `drift` ranges from 0 to 1, and `at_value` is the smallest value at which it is reached.
    """
    metric_values = readings.select(
        "server_type",
        col("metric_date").alias("day"),
        *[finite_or_null(m).alias(m) for m in METRICS],
    )
    metric_values = metric_values.unpivot(
        ["server_type", "day"], list(METRICS), "metric_name", "value"
    ).dropna(subset="value")
    bin_index = floor(log1p("value") * _BINS_PER_LOG_UNIT)
    value_counts = materialize(
        count_values(metric_values, [*_SERIES_KEYS, "day"]).withColumn(
            "band", bin_index
        )
    )
    day_offsets = explode(sequence(lit(0), lit(baseline_days)))
    sample_counts = {
        sample: expr(f"sum(if({predicate}, copies, 0))")
        for sample, predicate in _SAMPLE_FILTERS.items()
    }

    daily_bins = value_counts.groupBy(*_SERIES_KEYS, "day", "band").agg(
        F.sum("copies").alias("copies")
    )
    exploded_bins = daily_bins.withColumn("age", day_offsets).withColumn(
        "metric_date", date_add("day", "age")
    )
    bins = exploded_bins.groupBy(*_GROUP_KEYS, "band").agg(
        *[count.alias(sample) for sample, count in sample_counts.items()]
    )
    group_window = Window.partitionBy(*_GROUP_KEYS)
    for sample in _SAMPLE_FILTERS:
        cumulative_count = F.sum(sample).over(group_window.orderBy("band"))
        bins = bins.withColumns(
            {
                f"{sample}_values": F.sum(sample).over(group_window),
                f"{sample}_before": cumulative_count - col(sample),
            }
        )
    day_before = col("day_before")
    baseline_before = col("baseline_before")
    upper_bound = greatest(
        _scaled_cdf_difference(day_before + col("day"), baseline_before),
        _scaled_cdf_difference(day_before, baseline_before + col("baseline")),
    )
    max_edge_diff = F.max(
        _scaled_cdf_difference(
            day_before + col("day"), baseline_before + col("baseline")
        )
    ).over(group_window)
    flagged_bins = bins.filter("day_values > 0 AND baseline_values > 0").withColumn(
        "is_searched", upper_bound >= max_edge_diff
    )

    candidate_bins = (
        flagged_bins.filter("is_searched")
        .withColumn("age", day_offsets)
        .withColumn("day", date_sub("metric_date", "age"))
    )
    cumulative_window = Window.partitionBy(*_GROUP_KEYS, "band").orderBy("value")
    cdf_diff = _scaled_cdf_difference(
        day_before + sample_counts["day"].over(cumulative_window),
        baseline_before + sample_counts["baseline"].over(cumulative_window),
    )
    candidate_values = join_null_safe(
        value_counts, candidate_bins, [*_SERIES_KEYS, "day", "band"]
    ).withColumn("gap", cdf_diff)
    max_diffs = candidate_values.groupBy(
        *_GROUP_KEYS, "day_values", "baseline_values"
    ).agg(expr("min(struct(-gap AS rank, value, gap)) AS widest"))
    drift = col("widest.gap").cast("double") / _scaled_cdf_difference(
        col("day_values"), lit(0)
    ).cast("double")
    return max_diffs.withColumns(
        {"drift": drift, "at_value": col("widest.value")}
    ).drop("widest")


def _scaled_cdf_difference(day_count: Column, baseline_count: Column) -> Column:
    """Return the absolute CDF difference at the given cumulative counts.

    The difference is scaled by both sample sizes so that it is an exact integer.
    """

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18)")

    return F.abs(
        to_decimal(day_count) * to_decimal(col("baseline_values"))
        - to_decimal(baseline_count) * to_decimal(col("day_values"))
    )
