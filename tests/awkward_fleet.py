"""A small synthetic fleet dataset with many edge cases: ties, boundary values and invalid rows.

Metrics are multiples of 1/8, so floating-point sums are exact in any order and ties compare equal.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from fleetgauge.schemas import BRONZE_COLUMNS, METRICS
from tests.samples import (
    START,
    timestamp_at,
    make_message,
    encode_payload,
    make_reading,
    write_tables,
)

SERVER_TYPES = [
    "web",
    "web",
    "web",
    "database",
    "cache",
    "file",
    "application",
    "Web",
    "",
    None,
]
LOCATIONS = [
    "asia",
    "asia",
    "europe",
    "europe ",
    'o"hare',
    "\uff21",
    "\U0001f30d",
    "",
    None,
]
EDGE_CASE_METRICS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.125,
    -0.0,
    0.0,
    90.0,
    100.0,
    100.125,
]
MICROSECOND = timedelta(microseconds=1)
READING_INTERVALS = [
    timedelta(minutes=minutes)
    for minutes in (0, 1, 15, 15, 30, 60, 60, 180, 24 * 60, 25 * 60)
]
INGEST_DELAYS = [
    timedelta(microseconds=micros)
    for micros in (200, -1900, 9e8, 9e8 + 1000, 2 * 36e8, 3 * 36e8, 2e11)
]

# Synthetic payloads that are malformed or unusual.
EDGE_CASE_PAYLOADS = [
    b"",
    b"{}",
    b"[]",
    b"null",
    b'{"server_id": "a"',
    b'{"server_id": "a"} done',
    b"{'server_id': 'a'}",
    b'{"note": "L\xfcfter"}',
    b'{"timestamp": "2025-02-30T00:00:00"}',
    b'{"timestamp": 1740787200, "cpu_usage": "n/a"}',
    b'{"cpu_usage": true}',
    b'{"server_id": 7, "cpu_usage": "12.5", "CPU_USAGE": 1, "tags": {"server_id": "b", "x": [1]}, "": null}',
    b'{"server_id": "a", "cpu_usage": "n/a", "server_id": "b", "cpu_usage": 1e1, "timestamp": "2025-03-09T02:30:00"}',
    b'\n{"server_id": "\\u00e9\\"", "timestamp": "2025-03-01T01:00:00.5+05:30", "roles": [], "on": false}\n',
]


def generate_readings() -> list[dict]:
    rng = random.Random(7)
    rows = [
        *_generate_steady_readings(rng),
        *_generate_erratic_readings(rng),
        *_generate_restart_readings(),
    ]
    rows += _generate_hot_key_readings(rng, len(rows) // 2)
    for row in rng.sample(rows, 400):
        row[rng.choice(METRICS)] = rng.choice(EDGE_CASE_METRICS)
    for row in rng.sample(rows, 400):
        row["ingest_timestamp"] = row["timestamp"] + rng.choice(INGEST_DELAYS)
    for row in rng.sample(rows, 150):
        row[rng.choice(BRONZE_COLUMNS)] = None
    rows += [row | {"cpu_usage": 95.0} for row in rng.sample(rows, 100)] + rng.sample(
        rows, 200
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    rows += [
        make_reading(
            "", epoch + step * MICROSECOND, cpu_usage=99.0, ingest_timestamp=START
        )
        for step in (-1, 0, 1)
    ]
    rows += [
        dict.fromkeys(BRONZE_COLUMNS),
        make_reading(
            "only-invalid", timestamp_at(days=40), cpu_usage=-1.0, ingest_timestamp=None
        ),
    ]
    rng.shuffle(rows)
    return rows


def _generate_metrics(rng: random.Random, cpu: float, memory: float) -> dict:
    means = (cpu, memory, 20 * cpu, 3000, 40 * memory)
    return {
        name: abs(round(8 * rng.gauss(mean, 3))) / 8
        for name, mean in zip(METRICS, means)
    }


def _generate_steady_readings(rng: random.Random) -> list[dict]:
    """Generate fixed-interval readings with a level shift, a memory leak, overloads and a flatline with null gaps."""
    load_profiles = {
        "shifting": lambda hour: (20 if hour < 100 else 60, 30),
        "leaking": lambda hour: (30, 20 + hour / 4),
        "overloaded": lambda hour: (92, 70) if hour // 24 != 5 else (10, 10),
        "strained": lambda hour: (30, 90),
        "calm": lambda hour: (31, 40),
    }
    rows = [
        make_reading(
            name,
            timestamp_at(hours=hour),
            **_generate_metrics(rng, *profile(hour)),
            location="asia" if len(name) < 8 else "europe",
        )
        for name, profile in load_profiles.items()
        for hour in range(12 * 24)
    ]
    flatline_rows = [
        make_reading(
            "frozen", timestamp_at(minutes=50 * step), cpu_usage=50.0, memory_usage=75.0
        )
        for step in range(340)
    ]
    for row in flatline_rows[:4] + flatline_rows[100:160] + flatline_rows[-10:]:
        row["disk_io"] = None
    return rows + flatline_rows


def _generate_erratic_readings(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(45):
        event_time = timestamp_at(days=12) - MICROSECOND * rng.choice([1, 36e8])
        labels = {}
        for _ in range(rng.randint(1, 40)):
            if not labels or rng.random() < 0.1:
                name = rng.choice([f"host-{rng.randrange(60)}", f"host-{i}", "", None])
                labels = dict(
                    server_name=name,
                    server_type=rng.choice(SERVER_TYPES),
                    location=rng.choice(LOCATIONS),
                )
            rows.append(
                make_reading(
                    f"erratic-{i}",
                    event_time,
                    **labels,
                    cpu_usage=rng.choice([30.0, 80.0, 95.0, 95.0]),
                )
            )
            event_time -= (
                rng.choice(READING_INTERVALS) + rng.choice([0, 0, 0, 1]) * MICROSECOND
            )
    return rows


def _generate_restart_readings() -> list[dict]:
    """Generate a chain of restarts in which only consecutive server IDs share a server name."""
    return [
        make_reading(
            f"restart-{step * 7 % 24}",
            timestamp_at(hours=step, minutes=offset),
            server_name=f"machine-{step + offset}",
        )
        for step in range(24)
        for offset in (0, 1)
    ]


def _generate_hot_key_readings(rng: random.Random, min_rows: int) -> list[dict]:
    rows = []
    event_time = timestamp_at(days=9, hours=20)
    while len(rows) < min_rows:
        metrics = _generate_metrics(rng, rng.choice([40, 40, 40, 93]), 50)
        for _ in range(rng.choice([1, 1, 1, 2, 4, 5, 30])):
            event_time += timedelta(seconds=rng.choice([0, 0.015, 90, 200]))
            rows.append(make_reading("busy", event_time, **metrics))
    return rows


def messages() -> list[dict]:
    rng = random.Random(11)
    existing = rng.sample(generate_readings(), 150)
    modified = [row | {"cpu_usage": rng.choice([1.0, 53.0, 99.0])} for row in existing]
    records = [
        make_message(i, row)
        for i, row in enumerate(
            [*existing, *modified, *modified[:20], *EDGE_CASE_PAYLOADS]
        )
    ]
    records += [
        make_message(1000, encode_payload(modified[0])),
        make_message(1001, modified[1], attr_server_id=None),
        make_message(1002, b""),
    ]
    records += rng.choices(records, k=120)
    rng.shuffle(records)
    return records


def _generate_fleet_servers() -> list[dict]:
    intervals_ms = [15, 180_000, 720_000, 3_600_000, 0, -5]
    server_ids = [
        "busy",
        "calm",
        "never-seen",
        "only-invalid",
        *[f"erratic-{i}" for i in range(30)],
    ]
    return [
        make_reading(server_id)
        | {
            "producer_id": i // 3,
            "frequency_ms": intervals_ms[i % 6],
            "started_at": timestamp_at(days=i),
        }
        for i, server_id in enumerate(server_ids)
    ]


def _generate_panel_selections() -> list[dict]:
    type_filters = [
        None,
        [],
        [None],
        ["web", "web", None],
        ["Web", "", "cache"],
        ["any", "known"],
    ]
    location_filters = [
        None,
        [],
        ["asia", "europe"],
        ['o"hare', "\U0001f30d", "nowhere"],
    ]
    dates = [None, timestamp_at(days=10).date(), timestamp_at(days=-3).date()]
    filters = [
        (types, locations, day)
        for types in type_filters
        for locations in location_filters
        for day in dates
    ] * 2
    return [
        {
            "selection_id": i,
            "requested_at": START,
            "server_types": types,
            "locations": locations,
            "metric_date": day,
        }
        for i, (types, locations, day) in enumerate(filters)
    ]


def _generate_refresh_attempts() -> list[dict]:
    """Generate attempts that start just as readings arrive, including failures and out-of-order completions."""
    rng, attempts = random.Random(13), []
    for hour in rng.sample(range(24, 11 * 24), 120):
        for task in ("silver", "gold_health", "gold_hourly"):
            state = rng.choice(["success"] * 5 + ["failed"])
            times = {
                "started_at": timestamp_at(hours=hour, seconds=1),
                "ended_at": timestamp_at(hours=hour + rng.choice([0.1, 5])),
            }
            key_fields = {
                "attempt_id": len(attempts),
                "scheduled_at": timestamp_at(hours=hour),
                "task_name": task,
            }
            attempts.append(key_fields | {"try_number": 1, "run_state": state} | times)
    return attempts


def write(data_dir: Path) -> str:
    """Write all input tables for the synthetic fleet to a data directory."""
    return write_tables(
        data_dir,
        raw_readings=generate_readings(),
        metric_messages=messages(),
        **_generate_auxiliary_tables(),
    )


def write_invalid_dataset(data_dir: Path) -> str:
    """Write a dataset in which every reading is invalid and every message is rejected."""
    rows = [dict.fromkeys(BRONZE_COLUMNS), make_reading(cpu_usage=math.nan)]
    return write_tables(
        data_dir,
        raw_readings=rows,
        metric_messages=[make_message(1, b"ping")],
        **_generate_auxiliary_tables(),
    )


def _generate_auxiliary_tables() -> dict[str, list[dict]]:
    return {
        "fleet_servers": _generate_fleet_servers(),
        "panel_selections": _generate_panel_selections(),
        "refresh_attempts": _generate_refresh_attempts(),
    }
