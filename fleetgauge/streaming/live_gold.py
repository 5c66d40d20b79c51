"""Gold aggregates updated after every micro-batch of bronze rows, including arbitrarily late data.

They are stored in separate `live_gold_*` tables, because a refresh and a stream writing to the same table
would double-count readings.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.operators import gold
from fleetgauge.operators.silver import valid_readings
from fleetgauge.sources.tables import Batch, MergeOnReadTable
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming.runner import StreamSource, start


def _with_timestamp_aggregate(rollup: gold.Rollup) -> gold.Rollup:
    """Return a copy of the rollup that also tracks when a batch last updated each row."""
    return replace(
        rollup,
        maxima=rollup.maxima | {"gold_processing_timestamp": "current_timestamp()"},
    )


# Partial aggregates appended by each batch. Location totals are stored per server to keep server counts exact.
_PARTIAL_ROLLUPS = {
    "gold_hourly": _with_timestamp_aggregate(gold.HOURLY_ROLLUP),
    "gold_health": _with_timestamp_aggregate(gold.HEALTH_ROLLUP),
    "gold_location": gold.LOCATION_SERVERS_ROLLUP,
}


def live_table(warehouse: Warehouse, name: str) -> MergeOnReadTable:
    """Return the streaming counterpart of the gold table `name`."""
    schema = schemas.GOLD_SCHEMAS[name]
    finalize = None
    if name == "gold_location":
        schema = schemas.LOCATION_SERVERS_SCHEMA
        finalize = _build_gold_location
    return warehouse.folded_table(
        f"live_{name}", schema, "metric_date", _PARTIAL_ROLLUPS[name].merge, finalize
    )


def _build_gold_location(servers: DataFrame) -> DataFrame:
    return gold.with_processing_timestamp(gold.aggregate_by_location(servers)).select(
        StructType.fromDDL(schemas.GOLD_LOCATION_SCHEMA).names
    )


def _select_rollup_columns(rows: DataFrame) -> DataFrame:
    """Validate readings and select the rollup columns up front, as Spark cannot prune across `foreachBatch`."""
    columns = [
        *schemas.LABEL_COLUMNS,
        *schemas.METRICS,
        "is_high_utilization",
        "metric_date",
        "hour_of_day",
    ]
    return valid_readings(rows).selectExpr(*columns)


def _start_rollup(
    rows: StreamSource, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    table = live_table(warehouse, name)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        table.append(_PARTIAL_ROLLUPS[name].build(readings), batch)

    return start(
        rows.transform(_select_rollup_columns),
        warehouse.checkpoint(f"live_{name}"),
        process_batch,
        every,
    )


def start_hourly(
    rows: StreamSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates load and traffic per server and hour, including the hour in progress."""
    return _start_rollup(rows, warehouse, "gold_hourly", every)


def start_health(
    rows: StreamSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each server's daily health score."""
    return _start_rollup(rows, warehouse, "gold_health", every)


def start_location(
    rows: StreamSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the location aggregates, with exact server counts."""
    return _start_rollup(rows, warehouse, "gold_location", every)
