"""One-off runs of the streaming jobs. Each processes a data directory into a temporary warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions import clock, validation
from fleetgauge.schemas import LABEL_COLUMNS
from fleetgauge.sources.backlog import (
    DEFAULT_BATCH_ROWS,
    Backlog,
    build_ordered_backlog,
)
from fleetgauge.sources.datasets import (
    dataset_path,
    read_messages,
    read_raw_readings,
    read_valid_readings,
    create_temporary_warehouse,
)
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.streams import read_message_stream, read_bronze_stream
from fleetgauge.sources.warehouse import Warehouse, without_bookkeeping
from fleetgauge.streaming import alerts, ingest, live_gold, replay, status, windows
from fleetgauge.streaming.runner import StreamSource


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, dataset_path(data_dir, "metric_messages"))


def _read_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze_stream(spark, dataset_path(data_dir, "raw_readings"))


def _ordered_readings_backlog(
    spark: SparkSession, data_dir: str, by: str, batch_rows: int
) -> Backlog:
    """Build a backlog of valid readings for jobs that need ordered batches, as the source files are unordered."""
    readings = (
        read_raw_readings(spark, data_dir)
        .filter(validation.is_valid())
        .dropna(subset=by)
    )
    return build_ordered_backlog(
        readings, by, new_scratch_path(spark, "backlog"), batch_rows
    )


def _run_to_completion(
    start: Callable[[StreamSource, Warehouse], StreamingQuery], source: StreamSource
) -> Warehouse:
    warehouse = Warehouse.temporary(
        source.spark if isinstance(source, Backlog) else source.sparkSession
    )
    start(source, warehouse).awaitTermination()
    return warehouse


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending messages and return one bronze row per accepted delivery."""
    warehouse = _run_to_completion(ingest.start_ingest, _messages(spark, data_dir))
    return warehouse.bronze.read().drop("ingest_timestamp")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected during ingestion, with their rejection reasons."""
    warehouse = _run_to_completion(ingest.start_ingest, _messages(spark, data_dir))
    return ingest.summarize_rejected_messages(warehouse.rejected_messages.read())


def ingest_batch_report(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Aggregate batch reports into stored row and rejected delivery counts per six hours of publish time."""
    period = clock.period_number("publish_time", ingest.REPORT_PERIOD)
    messages = read_messages(spark, data_dir)
    backlog_path = new_scratch_path(spark, "backlog")
    warehouse = _run_to_completion(
        ingest.start_ingest,
        build_ordered_backlog(
            messages, "publish_time", backlog_path, batch_rows, period
        ),
    )
    return ingest.aggregate_reports_by_period(
        ingest.batch_reports_table(warehouse).read()
    )


def rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected messages with lenient parsing and return the recovered readings."""
    warehouse = _run_to_completion(ingest.start_ingest, _messages(spark, data_dir))
    replay.replay_rejects(warehouse)
    return replay.recovered_readings(warehouse).read().drop("ingest_timestamp")


def messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending messages to bronze, rebuild silver and gold, and return daily server health."""
    warehouse = create_temporary_warehouse(spark, data_dir)
    ingest.drain_to_gold(
        _messages(spark, data_dir), warehouse, retry_delay=timedelta(0)
    )
    metric_columns = [
        "total_metrics",
        "high_utilization_minutes",
        "server_health_score",
    ]
    return (
        warehouse.gold["gold_health"]
        .read()
        .select(*LABEL_COLUMNS, "metric_date", *metric_columns)
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending messages during ingestion and return the resulting silver rows."""
    warehouse = _run_to_completion(
        ingest.start_silver_ingest, _messages(spark, data_dir)
    )
    return without_bookkeeping(warehouse.silver).drop(
        "ingest_timestamp", "processing_delay_ms"
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries and return one bronze row per accepted message."""
    warehouse = _run_to_completion(
        ingest.start_deduplicating_ingest, _messages(spark, data_dir)
    )
    return ingest.stored_messages_table(warehouse).read().drop("ingest_timestamp")


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load and traffic per server and hour from the stream."""
    warehouse = _run_to_completion(
        live_gold.start_hourly, _read_readings_stream(spark, data_dir)
    )
    return without_bookkeeping(live_gold.live_table(warehouse, "gold_hourly"))


def stream_gold_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily server health from the stream."""
    warehouse = _run_to_completion(
        live_gold.start_health, _read_readings_stream(spark, data_dir)
    )
    return without_bookkeeping(live_gold.live_table(warehouse, "gold_health"))


def stream_gold_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily performance per location and server type from the stream."""
    warehouse = _run_to_completion(
        live_gold.start_location, _read_readings_stream(spark, data_dir)
    )
    return without_bookkeeping(live_gold.live_table(warehouse, "gold_location"))


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's load over 15-minute windows that slide every five minutes."""
    warehouse = _run_to_completion(
        windows.start_sliding_load, _read_readings_stream(spark, data_dir)
    )
    return without_bookkeeping(windows.sliding_load_table(warehouse))


def stream_closed_hours(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Return finalized hourly aggregates per server, each emitted after its two-hour grace period."""
    warehouse = _run_to_completion(
        windows.start_closed_hours,
        _ordered_readings_backlog(spark, data_dir, "ingest_timestamp", batch_rows),
    )
    return windows.closed_hours_table(warehouse).read()


def stream_overload_alerts(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Return one alert per period of sustained high utilization on a server, with its open and clear times."""
    warehouse = _run_to_completion(
        alerts.start_overload_alerts,
        _ordered_readings_backlog(spark, data_dir, "timestamp", batch_rows),
    )
    return alerts.overload_alerts_table(warehouse).read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each server."""
    warehouse = _run_to_completion(
        status.start_latest_state, _read_readings_stream(spark, data_dir)
    )
    return status.latest_state_table(warehouse).read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's reporting sessions, flagging those that are still live."""
    warehouse = _run_to_completion(
        status.start_sessions, _read_readings_stream(spark, data_dir)
    )
    return status.with_liveness(status.sessions_table(warehouse).read())


def stream_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending messages whose CPU value is an outlier relative to their server's historical baseline."""
    warehouse = Warehouse.temporary(spark)
    alerts.learn_cpu_baselines(read_valid_readings(spark, data_dir), warehouse)
    alerts.start_cpu_alerts(_messages(spark, data_dir), warehouse).awaitTermination()
    return alerts.cpu_alerts_table(warehouse).read().drop("publish_time")
