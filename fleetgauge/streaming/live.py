"""Registry of the live tables and the streaming jobs that update them from messages."""

from functools import partial

from fleetgauge import schemas
from fleetgauge.sources import streams
from fleetgauge.sources.backlog import DEFAULT_BATCH_ROWS, build_ordered_backlog
from fleetgauge.sources.tables import MergeOnReadTable
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming import alerts, ingest, live_gold, status, windows

JOBS = {
    "gold_hourly": live_gold.start_hourly,
    "gold_health": live_gold.start_health,
    "gold_location": live_gold.start_location,
    "sliding_load": windows.start_sliding_load,
    "closed_hours": windows.start_closed_hours,
    "latest_state": status.start_latest_state,
    "reporting_sessions": status.start_sessions,
    "overload_alerts": alerts.start_overload_alerts,
}

MERGE_ON_READ_TABLES = {
    f"live_{name}": partial(live_gold.live_table, name=name)
    for name in schemas.GOLD_SCHEMAS
} | {
    "sliding_load": windows.sliding_load_table,
    "latest_state": status.latest_state_table,
    "reporting_sessions": status.sessions_table,
    "overload_alerts": alerts.overload_alerts_table,
    "overload_progress": alerts.overload_progress_table,
}


def get_merge_on_read_tables(warehouse: Warehouse) -> dict[str, MergeOnReadTable]:
    """Return the merge-on-read live tables by name. `Warehouse.open` would expose their unmerged change rows."""
    return {
        name: table_factory(warehouse)
        for name, table_factory in MERGE_ON_READ_TABLES.items()
    }


def watch_overloads(
    warehouse: Warehouse,
    inbox: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    batch_bytes: int = streams.DEFAULT_BATCH_BYTES,
    every: str | None = None,
) -> None:
    """Update the overload alerts from the message files in `inbox`.

    Files present at the first startup are backfilled in event-time order. Later files are processed as
    they arrive.
    """
    spark = warehouse.spark
    select_exprs = ("*", "_metadata.file_path AS source_file")
    pending_messages = (
        spark.read.schema(schemas.MESSAGES_SCHEMA)
        .parquet(inbox, recursiveFileLookup=True)
        .selectExpr(*select_exprs)
    )
    readings = ingest.messages_to_readings(pending_messages, "source_file").filter(
        "timestamp IS NOT NULL"
    )
    backlog = build_ordered_backlog(
        readings, "timestamp", warehouse.checkpoint("overload_alerts-rows"), batch_rows
    )
    alerts.start_overload_alerts(backlog, warehouse).awaitTermination()

    if not warehouse.has("overload_backlog_files"):
        warehouse.store(
            "overload_backlog_files", backlog.rows().select("source_file").distinct()
        )
    message_stream = streams.read_message_stream(spark, inbox, batch_bytes).selectExpr(
        *select_exprs
    )
    new_messages = message_stream.join(
        warehouse.open("overload_backlog_files").read(), "source_file", "left_anti"
    )
    alerts.start_overload_alerts(
        ingest.messages_to_readings(new_messages), warehouse, every
    ).awaitTermination()
