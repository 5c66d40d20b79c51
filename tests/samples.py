"""Builders for synthetic test readings and messages."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.silver import valid_readings
from fleetgauge.schemas import LABEL_COLUMNS, METRICS

START = datetime(2025, 3, 1, tzinfo=UTC)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
STRING_LIST_TYPE = pa.list_(pa.string())
LABEL_TYPES = dict.fromkeys(LABEL_COLUMNS, pa.string())
SCHEMAS = {
    "raw_readings": LABEL_TYPES
    | {
        "timestamp": TIMESTAMP_TYPE,
        **dict.fromkeys(METRICS, pa.float64()),
        "ingest_timestamp": TIMESTAMP_TYPE,
    },
    "metric_messages": {
        "message_id": pa.int64(),
        "publish_time": TIMESTAMP_TYPE,
        "attr_server_id": pa.string(),
        "payload": pa.binary(),
    },
    "fleet_servers": LABEL_TYPES
    | {
        "producer_id": pa.int64(),
        "frequency_ms": pa.int64(),
        "started_at": TIMESTAMP_TYPE,
    },
    "panel_selections": {
        "selection_id": pa.int64(),
        "requested_at": TIMESTAMP_TYPE,
        "server_types": STRING_LIST_TYPE,
        "locations": STRING_LIST_TYPE,
        "metric_date": pa.date32(),
    },
    "refresh_attempts": {
        "attempt_id": pa.int64(),
        "scheduled_at": TIMESTAMP_TYPE,
        "task_name": pa.string(),
        "try_number": pa.int32(),
        "run_state": pa.string(),
        "started_at": TIMESTAMP_TYPE,
        "ended_at": TIMESTAMP_TYPE,
    },
}


def timestamp_at(**offset: float) -> datetime:
    """Return `START` plus `offset`, given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def make_reading(
    server_id: str | None = "a", timestamp: datetime | None = START, **overrides
) -> dict:
    """Build a default bronze row ingested one second after its event time, then apply `overrides`."""
    labels = {
        "server_id": server_id,
        "server_name": f"name-{server_id}",
        "server_type": "web",
        "location": "asia",
    }
    metrics = dict(zip(METRICS, (10.0, 20.0, 300.0, 400.0, 500.0)))
    ingest_timestamp = (timestamp or START) + timedelta(seconds=1)
    return (
        labels
        | {"timestamp": timestamp}
        | metrics
        | {"ingest_timestamp": ingest_timestamp}
        | overrides
    )


def encode_payload(row: dict) -> bytes:
    """Serialize a bronze row to the JSON payload its producer would publish."""
    payload = {name: value for name, value in row.items() if name != "ingest_timestamp"}
    return json.dumps(
        payload, default=lambda ts: ts.replace(tzinfo=None).isoformat()
    ).encode()


def make_message(message_id: int, content: dict | bytes, **overrides) -> dict:
    """Build a message row whose payload is an encoded reading or raw bytes."""
    is_reading = isinstance(content, dict)
    return {
        "message_id": message_id,
        "publish_time": timestamp_at(minutes=7 * message_id),
        "attr_server_id": content["server_id"] if is_reading else "a",
        "payload": encode_payload(content) if is_reading else content,
    } | overrides


def make_arrow_table(rows: Iterable[dict], table: str = "raw_readings") -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table: str = "raw_readings"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table)).coalesce(2)


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return valid_readings(make_dataframe(spark, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_stream_files(
    input_dir: Path, *batches: Iterable[dict], table: str = "raw_readings"
) -> str:
    """Add one file per batch to `input_dir`, with increasing modification times so a stream reads them in order."""
    input_dir.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(os.listdir(input_dir))):
        path = input_dir / f"{file_index:04d}.parquet"
        pq.write_table(make_arrow_table(rows, table), path)
        os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars or several as tuples, sorted by those columns with nulls first."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]
