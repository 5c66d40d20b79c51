"""Streaming ingestion of messages and archived JSON lines into bronze.

Unparseable input is written to a reject table with its rejection reason, so it never blocks the stream.
"""

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    current_timestamp,
    length,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.concurrency import ensure_parallelism
from fleetgauge.functions import clock
from fleetgauge.operators.decode import (
    REJECTION_REASONS,
    filter_accepted,
    decode_readings,
    filter_rejected,
    with_arrival_time,
)
from fleetgauge.plans import refresh
from fleetgauge.plans.curation import ReconciliationError
from fleetgauge.plans.incremental import append_to_silver
from fleetgauge.sources.tables import Batch, Table
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming.runner import StreamSource, BatchHandler, cached, start

log = logging.getLogger(__name__)

# Length of the publish-time periods used to aggregate batch reports.
REPORT_PERIOD = 6 * clock.HOUR

_BATCH_COUNT_EXPRS = {
    "deliveries": "count(*)",
    "accepted_deliveries": "count_if(reason IS NULL)",
    "refused_deliveries": "count(reason)",
    **{reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS},
}


def start_ingest(
    messages: StreamSource,
    warehouse: Warehouse,
    every: str | None = None,
    store: BatchHandler | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Append accepted deliveries to bronze with an ingest timestamp, quarantine the rest, and report each batch.

    store: handler for a batch's accepted deliveries, replacing the default append to bronze.
    after_batch: callback invoked after each batch is fully written.
    """
    store, rejects_table, reports_table = (
        store or warehouse.bronze.append,
        warehouse.rejected_messages,
        batch_reports_table(warehouse),
    )

    def process_batch(deliveries: DataFrame, batch: Batch) -> None:
        # Only rejected payloads are stored, so null out the others before caching.
        decoded = decode_readings(ensure_parallelism(deliveries)).withColumn(
            "payload", F.expr("if(reason IS NULL, NULL, payload)")
        )
        observation = Observation()
        metric_exprs = _BATCH_COUNT_EXPRS | {
            "first_publish_time": "unix_micros(min(publish_time))"
        }
        with cached(decoded) as rows:
            store(filter_accepted(rows), batch)
            observed = rows.observe(
                observation,
                *[F.expr(expr).alias(name) for name, expr in metric_exprs.items()],
            )
            rejects_table.add(rejects_table.stage(filter_rejected(observed)), batch)
        _append_batch_report(reports_table, batch, observation.get)
        if after_batch:
            after_batch()

    warehouse.bronze.create()
    return start(
        messages.transform(with_arrival_time),
        warehouse.checkpoint("ingest"),
        process_batch,
        every,
    )


def batch_reports_table(warehouse: Warehouse) -> Table:
    """Return the table of per-batch delivery counts: total, accepted, and rejected by reason."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in _BATCH_COUNT_EXPRS)
    schema = f"batch_number bigint, ended_at timestamp, first_publish_time timestamp, {count_columns_ddl}"
    return warehouse.table("ingest_batches", schema, by_date="ended_at")


def _append_batch_report(
    reports_table: Table, batch: Batch, metrics: dict[str, int | None]
) -> None:
    log.info(
        "Batch %d: %d accepted, %d refused",
        batch.number,
        metrics["accepted_deliveries"],
        metrics["refused_deliveries"],
    )
    first_publish_time = timestamp_micros(
        lit(metrics["first_publish_time"]).cast("bigint")
    )
    batch_metadata = {
        "batch_number": batch.number,
        "ended_at": current_timestamp(),
        "first_publish_time": first_publish_time,
    }
    reports_table.append_row(metrics | batch_metadata, batch)


def aggregate_reports_by_period(reports: DataFrame) -> DataFrame:
    """Sum batch reports by the period of their first publish time, with a running total of bronze rows.

    Assumes the default ingest, which stores every accepted delivery.
    """
    period_start = timestamp_micros(
        clock.period_number("first_publish_time", REPORT_PERIOD) * REPORT_PERIOD
    )
    by_period = reports.filter("deliveries > 0").groupBy(
        period_start.alias("period_start")
    )
    period_totals = by_period.agg(
        count("*").alias("batches"),
        *[F.sum(name).alias(name) for name in _BATCH_COUNT_EXPRS],
    )
    # An unpartitioned window is safe here: there are at most four rows per day.
    running_total = F.sum("stored_rows").over(Window.orderBy("period_start"))
    return period_totals.withColumnRenamed(
        "accepted_deliveries", "stored_rows"
    ).withColumn("bronze_rows", running_total)


def start_silver_ingest(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest messages and append each batch to silver without waiting for the next refresh."""
    update_silver = partial(append_to_silver, warehouse.bronze, warehouse.silver)
    return start_ingest(messages, warehouse, every, after_batch=update_silver)


def stored_messages_table(warehouse: Warehouse) -> Table:
    """Return the table linking each bronze row from `start_deduplicating_ingest` to its source message."""
    return warehouse.table(
        "bronze_messages", schemas.BRONZE_MESSAGES_SCHEMA, by_date="publish_time"
    )


def start_deduplicating_ingest(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each accepted message exactly once, regardless of how often or how late the broker redelivers it."""
    messages_table = stored_messages_table(warehouse)

    def write_new_messages(deliveries: DataFrame, batch: Batch) -> None:
        staged_folders = messages_table.stage(
            filter_new_messages(deliveries, messages_table)
        )
        warehouse.bronze.append(messages_table.scan(staged_folders), batch)
        # Commit last, so a retried batch treats the same messages as new.
        messages_table.add(staged_folders, batch)

    return start_ingest(messages, warehouse, every, write_new_messages)


def filter_new_messages(deliveries: DataFrame, target_table: Table) -> DataFrame:
    """Return one row per `message_id` not yet in `target_table`, which must be partitioned by publish date.

    Redeliveries keep their `publish_time`, so only IDs in the batch's own date partitions need to be read.
    """
    messages = deliveries.select(target_table.schema.names).distinct()
    if not target_table.snapshot().folders:
        return messages
    # For a small batch, the semi join filters the existing IDs without shuffling them.
    existing_ids = target_table.read(target_table.dates_in(deliveries)).select(
        "message_id"
    )
    redelivered_ids = existing_ids.join(
        deliveries.select("message_id").distinct(), "message_id", "left_semi"
    )
    return messages.join(redelivered_ids, "message_id", "left_anti")


def rejected_lines_table(warehouse: Warehouse) -> Table:
    """Return the table of unparseable archive lines and their source files."""
    return warehouse.table(
        "rejected_lines", schemas.REJECTED_LINES_SCHEMA, by_date="loaded_at"
    )


def start_json_load(
    archive: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append archived JSON lines to bronze with their original ingest time. No file is loaded twice.

    Lines are parsed as strictly as messages. Each line, even if blank, produces exactly one bronze row or reject.
    """
    rejects_table = rejected_lines_table(warehouse)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        # Malformed lines are rare, so re-read a batch that has any instead of caching every batch.
        observation = Observation()
        decoded = decode_readings(lines, ("timestamp", "ingest_timestamp"))
        observed = decoded.observe(
            observation, count("*").alias("lines"), count("reason").alias("unreadable")
        )
        bronze_folders = warehouse.bronze.stage(filter_accepted(observed))
        rejected_lines = filter_rejected(decoded).withColumnRenamed(
            "payload", "unreadable_line"
        )
        reject_folders = (
            rejects_table.stage(rejected_lines) if observation.get["unreadable"] else []
        )
        row_counts = (
            warehouse.bronze.scan(bronze_folders).count(),
            rejects_table.scan(reject_folders).count(),
        )
        if sum(row_counts) != observation.get["lines"]:
            raise ReconciliationError(
                f"{observation.get['lines']} lines gave {row_counts[0]} rows and {row_counts[1]} rejects."
            )
        log.info("Batch %d: %d lines loaded, %d set aside", batch.number, *row_counts)
        rejects_table.add(reject_folders, batch)
        warehouse.bronze.add(bronze_folders, batch)

    return start(
        archive.withColumn("loaded_at", current_timestamp()),
        warehouse.checkpoint("json"),
        process_batch,
        every,
    )


def messages_to_readings(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode messages into bronze rows for the live tables, passing through any `extra_columns`."""
    return with_arrival_time(filter_accepted(decode_readings(messages))).select(
        *schemas.BRONZE_COLUMNS, *extra_columns
    )


def drain_to_gold(
    messages: DataFrame,
    warehouse: Warehouse,
    retry_delay: timedelta = refresh.RETRY_DELAY,
) -> None:
    """Run the pipeline once: ingest all pending messages, then rebuild silver and gold."""
    start_ingest(messages, warehouse).awaitTermination()
    refresh.refresh(warehouse, retry_delay)


def summarize_rejected_messages(rejected_messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, with its rejection reason, payload size and delivery count."""
    with_payload_size = rejected_messages.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    by_message = with_payload_size.groupBy(
        "message_id", "publish_time", "reason", "payload_bytes"
    )
    return by_message.agg(count("*").alias("deliveries"))


def count_rows_per_server_day(bronze: Table) -> DataFrame:
    """Return the bronze row count and timestamp range per server and reading date."""
    return (
        bronze.read()
        .groupBy("server_id", bronze.date.alias("metric_date"))
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("min(timestamp) AS first_timestamp"),
            F.expr("max(timestamp) AS last_timestamp"),
        )
    )
