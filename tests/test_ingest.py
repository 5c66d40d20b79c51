"""Tests that consumers store every delivery exactly once across micro-batches, crashes and restarts."""

import json
import logging
import math

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.definitions import load_definition
from fleetgauge.schemas import BRONZE_COLUMNS
from fleetgauge.sources.streams import (
    read_archive_stream,
    read_message_stream,
    messages_from_kafka,
)
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming import alerts, ingest, queries, replay
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    START,
    timestamp_at,
    write_stream_files,
    make_dataframe,
    make_message,
    make_reading,
    silver,
    values,
)

# Synthetic data: message 2 is deliberately malformed, and message 3 fails validation.
FIRST_BATCH = [
    make_message(1, make_reading("a")),
    make_message(2, b'{"server_id": "cut'),
]
SECOND_BATCH = [make_message(3, make_reading("b", cpu_usage=-1.0)), *FIRST_BATCH]
THIRD_BATCH = [
    make_message(4, make_reading("a")),
    make_message(400, make_reading("c")),
    FIRST_BATCH[0],
]


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that writes message files and opens a stream reading one file per micro-batch."""
    return lambda *batches: read_message_stream(
        spark, write_stream_files(tmp_path / "in", *batches, table="metric_messages"), 1
    )


def test_batches_are_bounded_and_rejected_payloads_are_stored_unchanged(
    warehouse, inbox
):
    bronze_counts = []

    def record_bronze_count() -> None:
        bronze_counts.append(warehouse.bronze.read().count())

    ingest.start_ingest(
        inbox(FIRST_BATCH, SECOND_BATCH, THIRD_BATCH),
        warehouse,
        after_batch=record_bronze_count,
    ).awaitTermination()
    assert bronze_counts == [1, 3, 6]
    assert all(
        timestamp > timestamp_at(days=30)
        for timestamp in values(warehouse.bronze.read(), "ingest_timestamp")
    )
    assert (
        values(warehouse.rejected_messages.read(), "reason", "payload")
        == [("bad_json", FIRST_BATCH[1]["payload"])] * 2
    )


@pytest.mark.parametrize(
    ("start", "bronze_ids", "silver_ids"),
    [
        (ingest.start_ingest, "aaaabc", ""),
        (ingest.start_silver_ingest, "aaaabc", "aaaac"),
        (ingest.start_deduplicating_ingest, "aabc", ""),
    ],
)
def test_consumer_preserves_exactly_once_semantics_after_mid_batch_crash(
    spark, warehouse, inbox, start, bronze_ids, silver_ids
):
    def fail_write(*_) -> None:
        raise OSError("made to fail")

    failing_warehouse = Warehouse(spark, warehouse.root)
    failing_warehouse.rejected_messages.add = fail_write
    with pytest.raises(StreamingQueryException, match="made to fail"):
        start(
            inbox(SECOND_BATCH, FIRST_BATCH + THIRD_BATCH), failing_warehouse
        ).awaitTermination()
    assert warehouse.bronze.read().count() == 2

    start(inbox(), warehouse).awaitTermination()
    recovered_snapshot = warehouse.bronze.snapshot()
    start(inbox(), warehouse).awaitTermination()
    assert warehouse.bronze.snapshot() == recovered_snapshot
    assert values(warehouse.bronze.read(), "server_id") == list(bronze_ids)
    assert values(warehouse.silver.read(), "server_id") == list(silver_ids)
    assert values(
        ingest.summarize_rejected_messages(warehouse.rejected_messages.read()),
        "deliveries",
    ) == [2]
    reports = values(
        ingest.batch_reports_table(warehouse).read(),
        "batch_number",
        "accepted_deliveries",
        "bad_json",
    )
    assert reports == [(0, 2, 1), (1, 4, 1)]


def test_running_consumer_ingests_new_files_and_preserves_session_config(
    warehouse, inbox
):
    original_conf = warehouse.spark.conf.getAll
    query = ingest.start_ingest(inbox(), warehouse, every="0 seconds")
    try:
        inbox(FIRST_BATCH)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.bronze.read(), "server_id") == ["a"]
    assert warehouse.spark.conf.getAll == original_conf


def test_archive_load_is_lossless_and_idempotent(spark, warehouse, tmp_path):
    edge_case_row = make_reading(
        ' "é\U0001f30d"\n',
        timestamp_at(microseconds=1),
        location="",
        cpu_usage=math.nan,
        disk_io=-math.inf,
    )
    rows = [
        make_reading(),
        make_reading(),
        edge_case_row,
        dict.fromkeys(BRONZE_COLUMNS),
    ]
    lines = [
        json.dumps(row, default=lambda timestamp: timestamp.isoformat()).encode()
        for row in rows
    ]
    partition_dir = tmp_path / "archive" / "day=1"
    partition_dir.mkdir(parents=True)
    # Synthetic malformed lines.
    malformed_lines = [
        b'{"cpu_usage": ',
        b'{"disk_io": "n/a"}',
        b'{"location": "\xfc"}',
    ]
    malformed_lines += [
        b"",
        b"[]",
        b"[{}, {}]",
        b"{} junk",
        b'{"server_id":"a"}{"server_id":"b"}',
        b'{"timestamp":"2025"}',
    ]
    (partition_dir / "readings.json").write_bytes(b"\n".join(lines + malformed_lines))

    for _ in range(2):
        ingest.start_json_load(
            read_archive_stream(spark, str(partition_dir.parent)), warehouse
        ).awaitTermination()
        (partition_dir / "empty.json").touch()
    assert_same_rows(warehouse.bronze.read(), make_dataframe(spark, rows))
    rejected_df = ingest.rejected_lines_table(warehouse).read()
    assert values(rejected_df, "unreadable_line") == sorted(malformed_lines)
    assert all(
        path.endswith("readings.json") for path in values(rejected_df, "source_file")
    )


def test_redelivered_anomaly_does_not_duplicate_alert_after_restart(
    spark, warehouse, inbox
):
    alerts.learn_cpu_baselines(
        silver(spark, [make_reading("a")] * 30 + [make_reading("young")] * 29),
        warehouse,
    )
    readings = [
        make_reading("a", cpu_usage=13.0),
        make_reading("a", cpu_usage=14.0),
        make_reading("young", cpu_usage=99.0),
    ]
    messages = [make_message(*id_and_payload) for id_and_payload in enumerate(readings)]
    for deliveries in (
        messages * 2,
        [*messages, make_message(9, make_reading("a", cpu_usage=0.0))],
    ):
        alerts.start_cpu_alerts(inbox(deliveries), warehouse).awaitTermination()
    assert values(
        alerts.cpu_alerts_table(warehouse).read(), "message_id", "z_score"
    ) == [(1, 4.0), (9, -10.0)]


def test_kafka_records_map_to_deliveries_with_unique_ids(spark):
    records = [(0, 7, START, b"a", b"{}"), (1, 7, START, b"\xff", None)]
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    deliveries_df = messages_from_kafka(spark.createDataFrame(records, schema))
    assert values(deliveries_df, *deliveries_df.columns) == [
        (7, START, "a", b"{}"),
        (2**48 + 7, START, None, b""),
    ]


@pytest.mark.parametrize("batch_rows", [40, 10_000])
def test_every_batch_is_reported_and_stays_within_its_period(
    spark, awkward_dir, caplog, batch_rows
):
    with caplog.at_level(logging.INFO, ingest.__name__):
        report_df = queries.ingest_batch_report(spark, awkward_dir, batch_rows)
    assert_same_rows(
        report_df.drop("batches"),
        run_sql(load_definition("deliveries_per_period"), awkward_dir),
    )
    assert all(
        batch_count * batch_rows >= row_count
        for batch_count, row_count in values(report_df, "batches", "deliveries")
    )
    assert caplog.text.count(" refused") == sum(values(report_df, "batches"))


# Synthetic rejected payloads, mapped to the (server_id, timestamp, nulled_metrics) of each recoverable reading.
REPAIR_CASES = {
    b'{"server_id": "L\xfcfter"}': [("Lüfter", None, 0)],
    b' [{} , {"server_id": "}{", "cpu_usage": "n/a", "disk_io": true}]': [
        (None, None, 0),
        ("}{", None, 2),
    ],
    b'{"timestamp": 1740787200001}\n{}{}': [
        (None, timestamp_at(milliseconds=1), 0),
        (None, None, 0),
        (None, None, 0),
    ],
    **dict.fromkeys(
        [
            b"",
            b"[]",
            b"[{},]",
            b"[{}{}]",
            b"{},{}",
            b"[{}][{}]",
            b"[{}, 1]",
            b"{} done",
            b'{}{"a": ',
        ],
        [],
    ),
    **{
        b'{}{"timestamp": %s}' % timestamp: []
        for timestamp in (b'"1740787200001"', b"1740787200", b"1740787200001.0")
    },
}


def test_interrupted_replay_recovers_complete_messages_exactly_once(
    spark, warehouse, inbox
):
    def fail_write(*_) -> None:
        raise OSError("made to fail")

    messages = [
        make_message(*id_and_payload) for id_and_payload in enumerate(REPAIR_CASES)
    ]
    ingest.start_ingest(
        inbox([*messages, *messages, make_message(99, make_reading("fine"))]), warehouse
    ).awaitTermination()
    failing_warehouse = Warehouse(spark, warehouse.root)
    failing_warehouse.bronze.append = fail_write
    with pytest.raises(OSError, match="made to fail"):
        replay.replay_rejects(failing_warehouse)
    for _ in range(2):
        replay.replay_rejects(warehouse)

    expected = [
        (message_id, reading_number, *row)
        for message_id, rows in enumerate(REPAIR_CASES.values())
        for reading_number, row in enumerate(rows, start=1)
    ]
    recovered_df = replay.recovered_readings(warehouse).read()
    assert (
        values(
            recovered_df,
            "message_id",
            "reading_number",
            "server_id",
            "timestamp",
            "nulled_metrics",
        )
        == expected
    )
    assert (
        warehouse.bronze.read().filter("ingest_timestamp IS NOT NULL").count()
        == len(expected) + 1
    )
    unrecoverable_payloads = [
        payload for payload, rows in REPAIR_CASES.items() if not rows
    ]
    assert values(replay.get_unrecovered_rejects(warehouse), "payload") == sorted(
        unrecoverable_payloads * 2
    )
