"""Transform bronze rows into validated, enriched readings."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    lit,
    unix_date,
    when,
    xxhash64,
)

from fleetgauge.functions import clock, health, validation
from fleetgauge.schemas import READING_FIELDS

# Target rows per deduplication task, and how many of them are sampled to plan the partitioning.
ROWS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 200


def valid_readings(bronze: DataFrame) -> DataFrame:
    """Keep valid rows, including duplicates, and derive processing delay, high-utilization flag, date and hour."""
    return bronze.filter(validation.is_valid()).withColumns(
        {
            "processing_delay_ms": clock.whole_millis_between(
                "timestamp", "ingest_timestamp"
            ),
            "is_high_utilization": health.is_high_utilization(),
            "metric_date": clock.utc_date("timestamp"),
            "hour_of_day": clock.utc_hour("timestamp"),
        }
    )


def build_silver_rows(bronze: DataFrame) -> DataFrame:
    """Return the valid readings with a processing timestamp, matching the silver table's schema."""
    return valid_readings(bronze).withColumn(
        "silver_processing_timestamp", current_timestamp()
    )


def invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that `valid_readings` drops, each with its `failed_columns`."""
    return bronze.filter(~validation.is_valid()).withColumn(
        "failed_columns", validation.failed_columns()
    )


def deduplicate_readings(
    readings: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per distinct reading, with its delivery count and first and last ingest timestamps.

    Nearly all readings are unique, so map-side aggregation would only hold a whole input split in memory.
    Rows are first repartitioned into tasks of about `task_rows`. Only hot keys, with enough duplicates to
    overload a task, are aggregated map-side. A sample determines the partition count and the hot keys;
    it does not affect the result.
    """
    fingerprint = xxhash64(*READING_FIELDS)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    sample_counts_df = (
        readings.sample(sample_fraction, seed=0)
        .groupBy(fingerprint.alias("fingerprint"))
        .count()
    )
    hot_key = when(col("count") > sample_fraction * task_rows / 4, col("fingerprint"))
    sample_size, hot_keys = sample_counts_df.agg(
        F.sum("count"), collect_list(hot_key)
    ).first()
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((sample_size or 0) / sample_fraction / task_rows)
    )

    is_hot_key = fingerprint.isin(hot_keys) if hot_keys else lit(False)
    repartitioned_df = readings.filter(~is_hot_key).repartition(
        num_partitions, *READING_FIELDS
    )
    return _merge_duplicates(repartitioned_df).union(
        _merge_duplicates(readings.filter(is_hot_key))
    )


def _merge_duplicates(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*READING_FIELDS).agg(
        F.min("ingest_timestamp").alias("ingest_timestamp"),
        F.max("ingest_timestamp").alias("last_ingest_timestamp"),
        count("*").alias("copies"),
    )


def get_latest_date(df: DataFrame) -> np.datetime64 | None:
    """Return the latest `metric_date` in a silver or gold DataFrame, or None if it is empty."""
    epoch_day = df.agg(unix_date(F.max("metric_date"))).first()[0]
    return None if epoch_day is None else np.datetime64(epoch_day, "D")
