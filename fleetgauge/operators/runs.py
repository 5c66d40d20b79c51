"""Find runs of consecutive timestamps in each server's time series (gaps and islands).

Readings can be heavily skewed towards one server, so its series is never sorted in a single task. It is
split into time slices, and runs are found in each slice independently. Only a slice's first and last runs
can extend into an adjacent slice, so only those two are merged across the server's slices.
"""

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fleetgauge.functions import clock

# Bounds on how many times a day is halved, giving slices from 90 minutes down to about ten seconds.
_MIN_HALVINGS = 4
_MAX_HALVINGS = 13


def get_slice_duration_micros(spark: SparkSession) -> int:
    """Return the time span of one server's series that a task sorts at once, in microseconds. It divides a day evenly.

    More shuffle partitions give shorter slices, so that a single day spreads over a quarter of the partitions.
    """
    slices_per_day = int(spark.conf.get("spark.sql.shuffle.partitions")) / 4
    return clock.DAY >> min(
        max(math.ceil(math.log2(slices_per_day)), _MIN_HALVINGS), _MAX_HALVINGS
    )


def aggregate_utilization_by_timestamp(readings: DataFrame) -> DataFrame:
    """Return peak CPU and memory per server and timestamp, with `is_high` set if any reading has high utilization."""
    return readings.groupBy("server_id", "timestamp").agg(
        bool_or("is_high_utilization").alias("is_high"),
        F.max("cpu_usage").alias("peak_cpu"),
        F.max("memory_usage").alias("peak_memory"),
    )


def max_per_timestamp(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum tuple of `columns` per server and timestamp, ignoring readings where any of them is null."""
    non_null_df = readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    max_df = non_null_df.groupBy("server_id", "timestamp").agg(
        F.max(struct(*columns)).alias("_greatest")
    )
    return max_df.select("server_id", "timestamp", "_greatest.*")


def find_runs(
    df: DataFrame,
    same: Sequence[str],
    *,
    keep: Column | None = None,
    max_gap: int | None = None,
    peaks: Sequence[str] = (),
    opening: int = 1,
    weight: Column | None = None,
) -> DataFrame:
    """Return each server's maximal runs of consecutive rows with equal values in the non-null columns `same`.

    `df` must have one row per `server_id` and `timestamp`. Each run has `started_at`, `ended_at`, its
    timestamp count in `instants`, and `next_at`, the server's first timestamp after the run, if any.

    keep: filter on the runs to return; passing it here avoids shuffling the discarded runs.
    max_gap: a gap longer than this, in microseconds, also ends a run.
    peaks: columns whose maximum over the run is returned.
    opening: number of the run's leading timestamps to return in the `opening` array.
    weight: number of timestamps a row represents; 1 by default, and must be 1 within a run's opening.
    """
    keep = lit(True) if keep is None else keep
    window = _partial_run_window()
    continues_run = functools.reduce(
        operator.and_, [col(name).eqNullSafe(lag(name).over(window)) for name in same]
    )
    if max_gap is not None:
        continues_run &= (
            clock.micros_between(lag("ended_at").over(window), "started_at") <= max_gap
        )
    next_start = lead("started_at").over(window)

    single_row_runs_df = df.withColumns(
        {
            "_slice": clock.period_number(
                "timestamp", get_slice_duration_micros(df.sparkSession)
            ),
            "started_at": col("timestamp"),
            "ended_at": col("timestamp"),
            "instants": lit(1) if weight is None else weight,
            "opening": array("timestamp"),
        }
    )
    adjacency_columns = {
        "_joins": continues_run,
        "next_at": next_start,
        "_opens_slice": row_number().over(window) == 1,
    }
    slice_runs_df = _merge_partial_runs(
        single_row_runs_df, adjacency_columns, same, peaks, opening
    )

    # Null out `_slice` on boundary runs so they share a window partition; interior runs are already final.
    is_boundary = col("_opens_slice") | col("next_at").isNull()
    regrouped_df = slice_runs_df.filter(is_boundary | keep).withColumn(
        "_slice", when(~is_boundary, col("_slice"))
    )
    adjacency_columns = {
        "_joins": continues_run & col("_opens_slice"),
        "next_at": coalesce("next_at", next_start),
    }
    return (
        _merge_partial_runs(regrouped_df, adjacency_columns, same, peaks, opening)
        .filter(keep)
        .drop("_slice", "_run", "_opens_slice")
    )


def _partial_run_window() -> WindowSpec:
    return Window.partitionBy("server_id", "_slice").orderBy("started_at")


def _merge_partial_runs(
    partial_runs_df: DataFrame,
    adjacency_columns: dict[str, Column],
    same: Sequence[str],
    peaks: Sequence[str],
    opening: int,
) -> DataFrame:
    """Within each slice, merge every partial run where `_joins` is true into the preceding run."""
    window = _partial_run_window()
    lookahead = concat(
        *[
            coalesce(lead("opening", offset).over(window), array())
            for offset in range(opening)
        ]
    )
    annotated_df = partial_runs_df.withColumns(
        adjacency_columns | {"_ahead": lookahead}
    )

    starts_run = ~col("_joins")
    run_start = F.max(when(starts_run, col("started_at"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    leading_timestamps = array(
        [F.min(when(starts_run, get("_ahead", index))) for index in range(opening)]
    )
    grouped_runs = annotated_df.withColumn("_run", run_start).groupBy(
        "server_id", "_slice", "_run", *same
    )
    return grouped_runs.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("instants").alias("instants"),
        max_by("next_at", "started_at").alias("next_at"),
        F.slice(
            leading_timestamps, 1, least(F.sum("instants"), lit(opening)).cast("int")
        ).alias("opening"),
        bool_or("_opens_slice").alias("_opens_slice"),
        *[F.max(name).alias(name) for name in peaks],
    )


def with_streak(df: DataFrame, key: str, period_index: Column) -> DataFrame:
    """Add `streak`, an ID shared by exactly those rows of a key that have consecutive `period_index` values.

    Intended for one row per key and hour or day, so the date range bounds the size of each window partition.
    """
    return df.withColumn(
        "streak",
        period_index - row_number().over(Window.partitionBy(key).orderBy(period_index)),
    )
