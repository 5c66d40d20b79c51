"""Entry points that run the data quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.quality import bronze, drift, faults, messages, senders, timeliness
from fleetgauge.sources.datasets import (
    read_fleet_servers,
    read_gold,
    read_messages,
    read_raw_readings,
    read_refresh_attempts,
    read_valid_readings,
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by validation per ingest date and location, broken down by rule."""
    return bronze.validation_report(read_raw_readings(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column with null, distinct and non-finite counts and min/max values."""
    return bronze.column_profile(read_raw_readings(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that senders publish, including those that bronze ignores."""
    return messages.schema_drift(read_messages(spark, data_dir))


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, republished and misattributed messages per hour."""
    return messages.delivery_audit(read_messages(spark, data_dir))


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile configured and reporting servers to find those unregistered, never seen, inactive or missing data."""
    return senders.fleet_coverage(
        read_valid_readings(spark, data_dir), read_fleet_servers(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server sent nothing for much longer than its configured reporting interval."""
    return senders.reporting_gaps(
        read_valid_readings(spark, data_dir), read_fleet_servers(spark, data_dir)
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server keeps reporting identical CPU and memory values."""
    return senders.stuck_sensors(read_valid_readings(spark, data_dir))


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest delay percentiles per location and ingest date."""
    return timeliness.ingest_delay_percentiles(read_valid_readings(spark, data_dir))


def refresh_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from ingestion until a refresh makes readings visible, per ingest hour."""
    attempts = read_refresh_attempts(spark, data_dir)
    return timeliness.refresh_freshness(read_valid_readings(spark, data_dir), attempts)


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refresh runs, including failures after retry, overruns and missed runs."""
    return timeliness.refresh_runs(read_refresh_attempts(spark, data_dir))


def metric_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's daily distribution drift against the prior week, per server type."""
    return drift.distribution_drift(read_valid_readings(spark, data_dir))


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers whose clock is unset, runs ahead or lacks sub-second precision."""
    return faults.clock_faults(read_valid_readings(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server types and locations that differ from a more common spelling only in case or whitespace."""
    return faults.label_variants(read_gold(spark, data_dir, "gold_health"))


def metric_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server keeps reporting but one of its metrics is missing."""
    return faults.metric_outages(read_valid_readings(spark, data_dir))
