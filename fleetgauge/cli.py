"""Command-line interface for running jobs from a shell or scheduler. Failed jobs exit with a non-zero status."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.analytics import queries as analytics_queries
from fleetgauge.dashboard import queries as dashboard_queries
from fleetgauge.dashboard.export import export_dashboard
from fleetgauge.dashboard.selection import Selection
from fleetgauge.models import queries as model_queries
from fleetgauge.plans import (
    backfill,
    compaction,
    curation,
    expiry,
    incremental,
    purge,
    rebuild,
    refresh,
    retention,
)
from fleetgauge.plans import queries as job_queries
from fleetgauge.quality import queries as quality_queries
from fleetgauge.session import build_session
from fleetgauge.sources import datasets, files, streams
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming import alerts, ingest, live, live_gold, replay
from fleetgauge.streaming import queries as stream_queries

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], None]

REPORTS = {
    name: report
    for module in (
        dashboard_queries,
        quality_queries,
        analytics_queries,
        model_queries,
        job_queries,
        stream_queries,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

_CURATED_TABLES = {
    "silver_deduplicated": curation.rebuild_deduplicated,
    "server_identity_history": curation.rebuild_identity_history,
}

_APPENDED_TABLES = (
    "bronze",
    "bronze_messages",
    "silver",
    "rejected_messages",
    "recovered_readings",
    "ingest_batches",
    "refresh_attempts",
    "closed_hours",
    "late_readings",
    "cpu_alerts",
    *live.MERGE_ON_READ_TABLES,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.command(Warehouse(spark, options.warehouse), options)
    except refresh.RefreshError as error:
        log.error(
            "The refresh is incomplete (%s). Finish it with `refresh --resume`.", error
        )
        return 1
    return 0


def _messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.kafka:
        return streams.read_kafka_message_stream(
            spark, *options.kafka, options.batch_messages
        )
    return streams.read_message_stream(spark, options.messages, options.batch_bytes)


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append messages to bronze and store rejected messages separately."""
    start_query = ingest.start_ingest
    if options.deduplicate:
        start_query = ingest.start_deduplicating_ingest
    elif options.silver:
        start_query = ingest.start_silver_ingest
    start_query(
        _messages(warehouse.spark, options), warehouse, options.every
    ).awaitTermination()


def _drain(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest pending messages, then rebuild silver and gold."""
    ingest.drain_to_gold(
        _messages(warehouse.spark, options), warehouse, options.retry_delay
    )


def _load_json(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append archived JSON lines to bronze, skipping files that were loaded before."""
    archive = streams.read_archive_stream(
        warehouse.spark, options.source, options.batch_bytes
    )
    ingest.start_json_load(archive, warehouse).awaitTermination()


def _attach(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add existing Parquet readings to bronze without copying them."""
    # Validate the path first, since attaching an invalid one would make bronze unreadable.
    warehouse.bronze.scan([files.qualify_path(warehouse.spark, options.source)]).first()
    warehouse.bronze.attach([options.source])


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replay stored messages, inserting only the readings missing from bronze."""
    backfill.backfill(
        warehouse.spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(options.source),
        warehouse.bronze,
    )


def _replay_rejects(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recover readings from repairable rejected messages and append them to bronze."""
    replay.replay_rejects(warehouse)


def _purge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete the servers listed in a Parquet table from bronze, silver and gold."""
    purge.purge_servers(warehouse, warehouse.spark.read.parquet(options.source))


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create or fully overwrite one table."""
    spark = warehouse.spark
    source = options.source or warehouse.root
    table = options.table
    if table in _CURATED_TABLES:
        _CURATED_TABLES[table](datasets.read_valid_readings(spark, source), warehouse)
    elif not options.source:
        refresh.TASKS[table](warehouse)
    elif table == "silver":
        rebuild.rebuild_silver(
            datasets.read_raw_readings(spark, source), warehouse.silver
        )
    else:
        rebuild.rebuild_gold(
            datasets.read_valid_readings(spark, source), warehouse, table
        )


def _quarantine(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild silver, quarantine the dropped rows, and reconcile both against bronze."""
    curation.rebuild_with_quarantine(warehouse)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh silver and the three gold tables. Intended to run every 15 minutes."""
    tasks = incremental.TASKS if options.incremental else refresh.TASKS
    run_refresh = refresh.resume if options.resume else refresh.refresh
    log.info("Refreshed: %s", run_refresh(warehouse, options.retry_delay, tasks))
    while options.repeat:
        expiry.expire_own_writes(warehouse, options.grace)
        time.sleep(-time.time() % options.repeat.total_seconds())
        log.info(
            "Refreshed: %s", refresh.refresh(warehouse, options.retry_delay, tasks)
        )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files of append-based tables per date, merging the deltas of live tables."""
    merge_on_read_tables = live.get_merge_on_read_tables(warehouse)
    for name in options.tables:
        if name in merge_on_read_tables or warehouse.has(name):
            compaction.compact(
                merge_on_read_tables.get(name) or warehouse.open(name),
                options.file_bytes,
            )


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move old readings from bronze to the archive; gold keeps their history."""
    retention.archive_expired(warehouse, options.days)


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the paths that a table has not used for the given number of days and no job needs. Nothing is deleted."""
    for path in expiry.unused_paths(
        warehouse, options.table, timedelta(days=options.days)
    ):
        print(path)


def _dashboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store every dashboard panel for one selection."""
    gold_tables = (
        {name: live_gold.live_table(warehouse, name) for name in schemas.GOLD_SCHEMAS}
        if options.live
        else None
    )
    dashboard = export_dashboard(
        warehouse,
        Selection(options.types, options.locations, options.date),
        gold_tables,
    )
    print(
        f"Stored the panels of {dashboard.selection.metric_date}."
        if dashboard.has_data
        else "No data."
    )


def _live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update one live table from the message stream."""
    if options.table == "overload_alerts" and options.messages:
        live.watch_overloads(
            warehouse,
            options.messages,
            options.batch_messages,
            options.batch_bytes,
            options.every,
        )
    else:
        readings = ingest.messages_to_readings(_messages(warehouse.spark, options))
        live.JOBS[options.table](readings, warehouse, options.every).awaitTermination()


def _watch_cpu(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store an alert for each message whose CPU is anomalous relative to its server's historical baseline."""
    if options.relearn or not alerts.cpu_baselines_table(warehouse).snapshot().version:
        alerts.learn_cpu_baselines(
            datasets.read_valid_readings(warehouse.spark, warehouse.root), warehouse
        )
    alerts.start_cpu_alerts(
        _messages(warehouse.spark, options), warehouse, options.every
    ).awaitTermination()


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report on a warehouse or a data folder."""
    _write_or_show(REPORTS[options.name](warehouse.spark, warehouse.root), options)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    warehouse.create_views()
    for name, table in live.get_merge_on_read_tables(warehouse).items():
        table.read().createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.set_defaults(command=handler)
        return subparser

    batch_args, message_args, trigger_args, retry_args, source_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    batch_args.add_argument(
        "--batch-bytes",
        type=int,
        default=streams.DEFAULT_BATCH_BYTES,
        help="of files per batch",
    )
    message_source = message_args.add_mutually_exclusive_group(required=True)
    message_source.add_argument(
        "--messages", metavar="PATH", help="Parquet files of deliveries"
    )
    message_source.add_argument(
        "--kafka",
        nargs=2,
        metavar=("BROKERS", "TOPIC"),
        help="needs Spark's Kafka connector",
    )
    message_args.add_argument(
        "--batch-messages",
        type=int,
        default=streams.DEFAULT_BATCH_MESSAGES,
        help="per batch",
    )
    trigger_args.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, end once caught up",
    )
    retry_args.add_argument(
        "--retry-delay", type=_seconds, default=refresh.RETRY_DELAY, metavar="SECONDS"
    )
    source_args.add_argument("--source", required=True, metavar="PATH")
    output_args.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows there, instead of showing the first few",
    )

    ingest_mode = add_command(
        "ingest", _ingest, message_args, batch_args, trigger_args
    ).add_mutually_exclusive_group()
    ingest_mode.add_argument(
        "--deduplicate",
        action="store_true",
        help="store a redelivered message only once",
    )
    ingest_mode.add_argument(
        "--silver", action="store_true", help="carry each batch on into silver"
    )
    add_command("drain", _drain, message_args, batch_args, retry_args)
    add_command("load-json", _load_json, source_args, batch_args)
    add_command("attach", _attach, source_args)
    add_command("backfill", _backfill, source_args)
    add_command("replay-rejects", _replay_rejects)
    add_command("purge", _purge, source_args)

    rebuild_parser = add_command("rebuild", _rebuild)
    rebuild_parser.add_argument(
        "table", choices=["silver", *schemas.GOLD_SCHEMAS, *_CURATED_TABLES]
    )
    rebuild_parser.add_argument(
        "--source",
        metavar="FOLDER",
        help="a data folder; by default, the warehouse itself",
    )
    add_command("quarantine", _quarantine)
    refresh_parser = add_command("refresh", _refresh, retry_args)
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="handle only new rows and the dates they touch",
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="run only what the last refresh left unfinished",
    )
    refresh_parser.add_argument(
        "--repeat",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and free what is replaced",
    )
    refresh_parser.add_argument(
        "--grace",
        type=_seconds,
        default=expiry.GRACE_PERIOD,
        metavar="SECONDS",
        help="for readers",
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--tables", nargs="+", choices=_APPENDED_TABLES, default=_APPENDED_TABLES
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    add_command("archive", _archive).add_argument(
        "--days", type=int, default=retention.RETENTION_DAYS, help="to keep"
    )
    unused_parser = add_command("unused", _unused)
    unused_parser.add_argument("table")
    unused_parser.add_argument("--days", type=float, default=7)

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--types",
        nargs="*",
        help="by default all that are not null; with no values, all",
    )
    dashboard_parser.add_argument(
        "--locations",
        nargs="*",
        help="by default all that are not null; with no values, all",
    )
    dashboard_parser.add_argument(
        "--date", type=date.fromisoformat, help="by default the newest"
    )
    dashboard_parser.add_argument(
        "--live",
        action="store_true",
        help="read the gold tables that `live` keeps current",
    )

    add_command("live", _live, message_args, batch_args, trigger_args).add_argument(
        "table", choices=live.JOBS
    )
    watch_cpu_parser = add_command(
        "watch-cpu", _watch_cpu, message_args, batch_args, trigger_args
    )
    watch_cpu_parser.add_argument(
        "--relearn", action="store_true", help="replace the stored baselines first"
    )
    report_parser = add_command("report", _report, output_args)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add_command("sql", _sql, output_args).add_argument("query")
    return parser


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
