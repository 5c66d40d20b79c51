"""Entry points that train and apply each model on a data directory, logging evaluation metrics where available."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import (
    clustering,
    forecast,
    load_shapes,
    multivariate,
    overload,
    server_types,
)
from fleetgauge.models.evaluation import publish_with_metrics
from fleetgauge.sources.datasets import get_latest_reading_date, read_valid_readings
from fleetgauge.sources.warehouse import Warehouse


def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's forecast and actual hourly CPU usage for the latest date, training on earlier dates."""
    forecasts = forecast.forecast_day(
        read_valid_readings(spark, data_dir), get_latest_reading_date(spark, data_dir)
    )
    return publish_with_metrics(
        Warehouse.temporary(spark), "cpu_forecast", forecasts, forecast.forecast_errors
    )


def overload_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-hour overload risk and actual outcome for each server-hour of the latest date."""
    risks = overload.predict_overload_risk(
        read_valid_readings(spark, data_dir), get_latest_reading_date(spark, data_dir)
    )
    return publish_with_metrics(
        Warehouse.temporary(spark), "overload_risk", risks, overload.ranking_quality
    )


def server_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's reported type and the type predicted from its load."""
    predictions = server_types.infer_server_types(read_valid_readings(spark, data_dir))
    return publish_with_metrics(
        Warehouse.temporary(spark),
        "server_types",
        predictions,
        server_types.held_out_accuracy,
    )


def workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers into five clusters by CPU, memory, disk and network usage."""
    return clustering.cluster_workloads(read_valid_readings(spark, data_dir))


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose combination of the five metrics is an outlier for their server type."""
    return multivariate.detect_multivariate_outliers(
        read_valid_readings(spark, data_dir)
    )


def unusual_load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six-hour windows by their deviation from the fleet's baseline load shapes."""
    return load_shapes.rank_anomalous_windows(read_valid_readings(spark, data_dir))
