"""Replay of rejected messages, many of which contain recoverable readings.

Lenient parsing accepts Latin-1, multiple JSON objects per message, epoch-millisecond timestamps, and
unparseable metrics, which become null. Recovery is all-or-nothing for each message.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    every,
    expr,
    posexplode,
    timestamp_millis,
)

from fleetgauge import schemas
from fleetgauge.operators.decode import decode_readings, with_arrival_time
from fleetgauge.shipping import ship_package
from fleetgauge.sources.tables import Batch, Table
from fleetgauge.sources.warehouse import Warehouse

_WRITER_ID = "rejects-replay"
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_JSON_OBJECTS_TYPE = pa.list_(
    pa.struct({"payload": pa.binary(), "epoch_millis": pa.int64()})
)

# Only 13-digit integers (epoch milliseconds) are needed; other integers may be too long to convert.
_JSON_DECODER = json.JSONDecoder(
    parse_int=lambda text: int(text) if len(text) == 13 and text.isdigit() else None
)


def recovered_readings(warehouse: Warehouse) -> Table:
    """Return the table of readings replayed into bronze, with each one's message ID and position in the message."""
    schema = f"message_id bigint, reading_number bigint, {schemas.BRONZE_SCHEMA}, nulled_metrics bigint"
    return warehouse.table("recovered_readings", schema, by_date="ingest_timestamp")


def get_unrecovered_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the rejected deliveries that no replay has recovered, with their original payloads."""
    recovered_ids = recovered_readings(warehouse).read().select("message_id")
    return warehouse.rejected_messages.read().join(
        recovered_ids, "message_id", "left_anti"
    )


def replay_rejects(warehouse: Warehouse) -> None:
    """Append recoverable readings to bronze. Reruns are idempotent, even after a failure."""
    recovered_table = recovered_readings(warehouse)
    base_snapshot = recovered_table.snapshot()
    messages = (
        get_unrecovered_rejects(warehouse).select("message_id", "payload").distinct()
    )
    if staged_folders := recovered_table.stage(
        with_arrival_time(repair_messages(messages))
    ):
        recovered_table.publish(base_snapshot, staged_folders)

    # Bronze tracks the last version copied from the recovered readings, so it can catch up after a failure.
    last_copied_version = warehouse.bronze.snapshot().marks.get(_WRITER_ID, 0)
    for version in range(
        last_copied_version + 1, recovered_table.snapshot().version + 1
    ):
        warehouse.bronze.append(
            recovered_table.scan(recovered_table.snapshot(version).appended),
            Batch(_WRITER_ID, version),
        )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object in each repairable message, with `reading_number` and `nulled_metrics`."""
    ship_package(messages.sparkSession)

    @arrow_udf("array<struct<payload: binary, epoch_millis: bigint>>")
    def split_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_json_objects, payloads.to_pylist()), _JSON_OBJECTS_TYPE
        )

    json_objects = messages.select("message_id", posexplode(split_payloads("payload")))
    decoded = decode_readings(
        json_objects.selectExpr("message_id", "pos + 1 AS reading_number", "col.*")
    )
    is_repaired = expr(
        "if(reason = 'bad_timestamp', epoch_millis IS NOT NULL, NOT reason <=> 'bad_json')"
    )
    flagged = decoded.withColumns(
        {
            "timestamp": coalesce("timestamp", timestamp_millis("epoch_millis")),
            "nulled_metrics": col("unreadable_metrics"),
            "is_whole": every(is_repaired).over(Window.partitionBy("message_id")),
        }
    )
    return flagged.filter("is_whole").select(
        "message_id", "reading_number", *schemas.READING_FIELDS, "nulled_metrics"
    )


def _extract_json_objects(payload: bytes) -> list[tuple[bytes, int | None]]:
    """Split a JSON array or sequence of objects into (object bytes, epoch milliseconds or None) pairs.

    Return an empty list for any other payload.
    """
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        text = payload.decode("latin-1")
    text = text.strip(" \t\n\r")
    text, separator = (
        (text[1:-1], ",") if text.startswith("[") and text.endswith("]") else (text, "")
    )

    json_objects, position = [], 0
    while True:
        start = _WHITESPACE_PATTERN.match(text, position).end()
        try:
            fields, end = _JSON_DECODER.raw_decode(text, start)
        except (ValueError, RecursionError):
            return []
        position = _WHITESPACE_PATTERN.match(text, end).end()
        if not isinstance(fields, dict) or not (
            position == len(text) or text.startswith(separator, position)
        ):
            return []
        timestamp = fields.get("timestamp")
        json_objects.append(
            (text[start:end].encode(), timestamp if type(timestamp) is int else None)
        )
        if position == len(text):
            return json_objects
        position += len(separator)
