"""Time windows over a stream of bronze rows: sliding ones that stay open, and hours that close for good."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.concurrency import run_concurrently
from fleetgauge.functions import clock
from fleetgauge.operators.gold import (
    HIGH_UTILIZATION_COUNT_EXPR,
    USAGE_TOTALS,
    Rollup,
    mean_from_totals,
)
from fleetgauge.operators.silver import valid_readings
from fleetgauge.sources.tables import Batch, MergeOnReadTable, Table
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming.runner import StreamSource, cached, start

WINDOW_LENGTH = 15 * clock.MINUTE
WINDOW_SLIDE = 5 * clock.MINUTE
GRACE_PERIOD = 2 * clock.HOUR

# The mark that holds the greatest ingest time seen so far, in microseconds.
_CLOSED_UNTIL_KEY = "closed_until"
_MIN_TIMESTAMP_MICROS = -(2**63)

_SLIDING_LOAD_SCHEMA = f"""
    location string, window_start timestamp, window_end timestamp, readings bigint, high_readings bigint,
    avg_cpu_usage double, max_cpu_usage double, avg_memory_usage double, {schemas.USAGE_TOTALS_SCHEMA}"""
_HOURLY_BASE_SCHEMA = "server_id string, hour_start timestamp, num_metrics bigint, high_utilization_count bigint"
_CLOSED_HOURS_SCHEMA = (
    f"{_HOURLY_BASE_SCHEMA}, avg_cpu_usage double, avg_memory_usage double"
)
_OPEN_HOURS_SCHEMA = f"{_HOURLY_BASE_SCHEMA}, {schemas.USAGE_TOTALS_SCHEMA}, is_late boolean, last_arrival timestamp"


def _avg_usage_columns() -> dict[str, Column]:
    return {
        "avg_cpu_usage": mean_from_totals("cpu"),
        "avg_memory_usage": mean_from_totals("memory"),
    }


def _derived_window_columns() -> dict[str, Column]:
    return _avg_usage_columns() | {
        "window_end": timestamp_micros(unix_micros("window_start") + WINDOW_LENGTH)
    }


_LOAD_ROLLUP = Rollup(
    keys=("location", "window_start"),
    totals={
        "readings": "count(*)",
        "high_readings": HIGH_UTILIZATION_COUNT_EXPR,
        **USAGE_TOTALS,
    },
    maxima={"max_cpu_usage": "cpu_usage"},
    figures=_derived_window_columns,
)

_SERVER_HOURLY_ROLLUP = Rollup(
    keys=("server_id", "hour_start", "is_late"),
    totals={
        "num_metrics": "count(*)",
        "high_utilization_count": HIGH_UTILIZATION_COUNT_EXPR,
        **USAGE_TOTALS,
    },
    maxima={"last_arrival": "ingest_timestamp"},
    figures=_avg_usage_columns,
)


def sliding_load_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Each location's load per sliding window."""
    return warehouse.folded_table(
        "sliding_load", _SLIDING_LOAD_SCHEMA, "window_start", _LOAD_ROLLUP.merge
    )


def sliding_load(readings: DataFrame) -> DataFrame:
    """Load per location and window. Readings are added up once per step, and only the steps fan out."""
    step_start = timestamp_micros(
        clock.period_number("timestamp", WINDOW_SLIDE) * WINDOW_SLIDE
    )
    steps = _LOAD_ROLLUP.build(readings.withColumn("window_start", step_start))
    starts = [
        timestamp_micros(unix_micros("window_start") - earlier)
        for earlier in range(0, WINDOW_LENGTH, WINDOW_SLIDE)
    ]
    return _LOAD_ROLLUP.merge(steps.withColumn("window_start", explode(array(starts))))


def start_sliding_load(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep each location's load current in 15-minute windows that start every five minutes."""
    table = sliding_load_table(warehouse)

    def handle(readings: DataFrame, batch: Batch) -> None:
        table.append(sliding_load(readings), batch)

    used = ["location", "timestamp", "cpu_usage", "memory_usage", "is_high_utilization"]
    return start(
        valid_readings(rows).select(used),
        warehouse.checkpoint("sliding_load"),
        handle,
        every,
    )


def closed_hours_table(warehouse: Warehouse) -> Table:
    """Final server-hours, each appended once."""
    return warehouse.table(
        "closed_hours", _CLOSED_HOURS_SCHEMA, by_date="hour_start", rebalance=True
    )


def late_readings_table(warehouse: Warehouse) -> Table:
    """Readings that came after their hour had closed."""
    return warehouse.table(
        "late_readings", schemas.BRONZE_SCHEMA, by_date="ingest_timestamp"
    )


def start_closed_hours(
    rows: StreamSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Publish each server-hour once, two hours after its end by the clock of the ingest times.

    Lateness is judged by each reading's own ingest time, so batch boundaries don't matter as long as
    batches follow the order of ingest. A reading that breaks this order and finds its hour published
    goes to the late readings too.
    """
    closed = closed_hours_table(warehouse)
    late = late_readings_table(warehouse)
    still_open = warehouse.table("open_hours", _OPEN_HOURS_SCHEMA, rebalance=True)
    closes_at = unix_micros("hour_start") + clock.HOUR + GRACE_PERIOD

    def handle(readings: DataFrame, batch: Batch) -> None:
        before = still_open.snapshot().marks.get(
            _CLOSED_UNTIL_KEY, _MIN_TIMESTAMP_MICROS
        )
        arrival = greatest(unix_micros("ingest_timestamp"), lit(before))
        judged = readings.withColumn("is_late", arrival >= closes_at)

        with cached(
            _SERVER_HOURLY_ROLLUP.merge(
                _SERVER_HOURLY_ROLLUP.build(judged), still_open.read()
            )
        ) as hours:
            now = hours.agg(
                greatest(unix_micros(F.max("last_arrival")), lit(before))
            ).first()[0]
            on_time = hours.filter("NOT is_late")
            run_concurrently(
                warehouse.spark,
                partial(late.append, judged.filter("is_late"), batch),
                partial(closed.append, on_time.filter(closes_at <= now), batch),
            )
            # Last, so that a repeated batch starts from the same open hours as its first try.
            still_open.replace(
                on_time.filter(closes_at > now), batch, {_CLOSED_UNTIL_KEY: now}
            )

    return start(
        rows.transform(_prepare_incoming_readings),
        warehouse.checkpoint("closed_hours"),
        handle,
        every,
    )


def _prepare_incoming_readings(rows: DataFrame) -> DataFrame:
    arrived = valid_readings(rows).filter("ingest_timestamp IS NOT NULL")
    return arrived.withColumn("hour_start", clock.hour_start("timestamp"))
