"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import shlex
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetgauge import cli
from fleetgauge.streaming import status
from tests.samples import (
    timestamp_at,
    write_stream_files,
    make_message,
    encode_payload,
    make_reading,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, warehouse):
    def run_command(command: str) -> int:
        subcommand, *options = shlex.split(command)
        return cli.main([subcommand, warehouse.root, *options])

    return run_command


def test_end_to_end_from_ingestion_to_dashboard_and_report(
    warehouse, tmp_path, run, capsys
):
    messages = [
        make_message(1, make_reading("sent", timestamp_at(days=20))),
        make_message(2, b""),
    ]
    input_dir = write_stream_files(
        tmp_path / "inbox", messages, table="metric_messages"
    )
    replay_dir = write_stream_files(
        tmp_path / "replay",
        [*messages, make_message(3, make_reading("missed", timestamp_at(days=20)))],
        table="metric_messages",
    )
    (tmp_path / "lines.json").write_bytes(encode_payload(make_reading("archived")))

    for command in [
        f"attach --source {write_stream_files(tmp_path / 'history', [make_reading('attached')])}",
        f"load-json --source {tmp_path / 'lines.json'}",
        f"drain --messages {input_dir} --batch-bytes 1000",
        f"ingest --messages {input_dir}",
        f"backfill --source {replay_dir}",
        "replay-rejects",
        f"purge --source {write_stream_files(tmp_path / 'unwanted', [make_reading('unknown')])}",
        "compact",
        "refresh --incremental",
        "archive",
        "dashboard --types --locations asia",
        f"live latest_state --messages {input_dir}",
        f"report health_trend --output {tmp_path / 'trend'}",
        "unused bronze --days 0",
        "sql 'SELECT reason, server_name FROM rejected_messages, latest_state'",
    ]:
        assert run(command) == 0, command

    assert values(warehouse.bronze.read(), "server_id") == ["missed", "sent"]
    assert values(warehouse.gold["gold_health"].read(), "server_id") == [
        "archived",
        "attached",
        "missed",
        "sent",
    ]
    assert values(status.latest_state_table(warehouse).read(), "server_id") == ["sent"]
    assert pq.read_table(tmp_path / "trend").num_rows == 2
    stdout = capsys.readouterr().out
    assert (
        "Stored the panels of 2025-03-21." in stdout
        and "/bronze/data/" in stdout
        and "bad_json" in stdout
    )


def test_rebuilds_table_from_external_source_directory(warehouse, tmp_path, run):
    source_dir = write_tables(
        tmp_path / "source", raw_readings=[make_reading("a"), make_reading(None)]
    )
    assert (
        run(f"rebuild silver --source {source_dir}")
        == run("rebuild gold_location")
        == 0
    )
    assert values(warehouse.gold["gold_location"].read(), "num_servers") == [1]


def test_curated_tables_alerts_and_empty_live_dashboard(
    warehouse, tmp_path, run, capsys
):
    history_dir = write_stream_files(
        tmp_path / "history", [make_reading("a")] * 30 + [make_reading(None)]
    )
    input_dir = write_stream_files(
        tmp_path / "inbox",
        [make_message(1, make_reading("a", cpu_usage=80.0))],
        table="metric_messages",
    )
    for command in [
        f"attach --source {history_dir}",
        "quarantine",
        "rebuild silver_deduplicated",
        "dashboard --live",
    ]:
        assert run(command) == 0, command
    assert run(f"watch-cpu --messages {input_dir}") == 0

    assert values(warehouse.open("silver_quarantine").read(), "failed_columns") == [
        "server_id"
    ]
    assert values(warehouse.open("silver_deduplicated").read(), "copies") == [30]
    assert values(warehouse.open("cpu_alerts").read(), "z_score") == [70.0]
    assert "No data." in capsys.readouterr().out


def test_attach_rejects_missing_path(warehouse, tmp_path, run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(f"attach --source {tmp_path / 'missing'}")
    assert not warehouse.has("bronze")


def test_failed_refresh_returns_nonzero_exit_code(tmp_path, run):
    run(f"attach --source {write_stream_files(tmp_path / 'history', [make_reading()])}")
    (tmp_path / "history" / "0000.parquet").write_bytes(
        b"Corrupted content, made up for the test."
    )
    assert run("refresh --retry-delay 0") == 1


def test_periodic_refresh_deletes_superseded_table_data(
    warehouse, tmp_path, run, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(
        cli, "time", SimpleNamespace(sleep=fake_sleep, time=lambda: 1000)
    )
    run(f"attach --source {write_stream_files(tmp_path / 'history', [make_reading()])}")
    with pytest.raises(KeyboardInterrupt):
        run("refresh --repeat 900 --grace 0")
    assert (
        sleep_calls == [800, 800]
        and len(list(Path(warehouse.root).glob("silver/data/*"))) == 1
    )
    assert values(warehouse.silver.read(), "server_id") == ["a"]
