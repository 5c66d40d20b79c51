"""Tests for decoding payloads into readings. All payloads are synthetic, and many are deliberately malformed."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from fleetgauge.operators.decode import (
    decode_readings,
    with_field_types,
    with_server_id,
)
from fleetgauge.schemas import METRICS, READING_FIELDS
from tests.samples import (
    timestamp_at,
    make_dataframe,
    make_message,
    encode_payload,
    make_reading,
    values,
)

ACCEPTED_PAYLOADS = {
    b"{}": {},
    b' \r\n{\n"cpu_usage" : 1\n}\t': {"cpu_usage": 1.0},
    b'{"cpu_usage": "12.5", "disk_io": 1e3, "network_in": "-.5E1"}': dict(
        cpu_usage=12.5, disk_io=1e3, network_in=-5
    ),
    b'{"cpu_usage": Infinity, "disk_io": -Infinity}': {
        "cpu_usage": math.inf,
        "disk_io": -math.inf,
    },
    b'{"cpu_usage": "Infinity", "disk_io": -Infinity, "network_in": "1"}': dict(
        cpu_usage=math.inf, disk_io=-math.inf, network_in=1
    ),
    b'{"cpu_usage": -5, "memory_usage": 500}': {
        "cpu_usage": -5.0,
        "memory_usage": 500.0,
    },
    b'{"cpu_usage": "n/a", "cpu_usage": 2}': {"cpu_usage": 2.0},
    b'{"cpu_usage": 2, "cpu_usage": null}': {},
    b'{"CPU_USAGE": 2, "tags": {"cpu_usage": "x"}, "seal": [], "unparsed": 1, "ingest_timestamp": 3}': {},
    b'{"server_id": "", "location": " Z\xc3\xbcrich\\n"}': {
        "server_id": "",
        "location": " Zürich\n",
    },
    b'{"server_name": "INF +Infinity }"}': {"server_name": "INF +Infinity }"},
    b'{"timestamp": "2025-03-01T00:00:01"}': {"timestamp": timestamp_at(seconds=1)},
    b'{"timestamp": "2025-03-01T00:00:01.000002Z"}': {
        "timestamp": timestamp_at(seconds=1, microseconds=2)
    },
    b'{"timestamp": "2025-03-01T02:00:00.5+02:00"}': {
        "timestamp": timestamp_at(seconds=0.5)
    },
    b'{"timestamp": "2025-03-09T02:30:00"}': {
        "timestamp": timestamp_at(days=8, hours=2.5)
    },
    b'{"timestamp": "20250301T100000Z"}': {"timestamp": timestamp_at(hours=10)},
    b'{"timestamp": "20250301T1000-0130"}': {"timestamp": timestamp_at(hours=11.5)},
    b'{"timestamp": "2025-03-01T10:00:00,5"}': {
        "timestamp": timestamp_at(hours=10, seconds=0.5)
    },
    b'{"timestamp": "2025-03-01T10:00Z"}': {"timestamp": timestamp_at(hours=10)},
    b'{"timestamp": "2025-03-01T10"}': {"timestamp": timestamp_at(hours=10)},
    b'{"server_id":1.50, "location": 1e3 , "cpu_usage": 1.50}': dict(
        server_id="1.50", location="1e3", cpu_usage=1.5
    ),
    rb'{"server_name": "a\":1,", "server_id": NaN, "x": [2]}': dict(
        server_name='a":1,', server_id="NaN"
    ),
    b'{"x": [%s""], "location": -0}' % (b'"k",' * 50_000): {"location": "-0"},
}

REJECTED_PAYLOADS = {
    "bad_encoding": [
        b'{"note": "\xfc"}',
        b"\x1f\x8b\x08\x00",
        b'{"note": "\xed\xa0\x80"}',
    ],
    "bad_json": [
        *[
            b"",
            b" ",
            b"not json",
            b"[]",
            b"[{}]",
            b"null",
            b"7",
            b'"ping"',
            b'""',
            b"{",
            b'{"cpu_usage": 1',
        ],
        *[
            b"{'cpu_usage': 1}",
            b'{"cpu_usage": 1,}',
            b'{"cpu_usage": 01}',
            b'{"x": INF}',
            b'{"x": +Infinity}',
        ],
        *[
            b"{} done",
            b"{}{}",
            b"{},{}",
            b"{}]}",
            b'{}],"items":[{},{}',
            b'{"server_id": "cut\n}',
            b"\xef\xbb\xbf{}",
        ],
    ],
    "bad_timestamp": [
        b'{"timestamp": %s, "cpu_usage": "n/a"}' % timestamp
        for timestamp in (
            b'""',
            b'"unset"',
            b'"2025-03-01"',
            b'"2025-02-30T00:00:00"',
            b'"2025-03-01T25:00:00"',
            b"2025",
        )
    ],
    "bad_metric": [
        b'{"disk_io": %s}' % value
        for value in (
            b'"n/a"',
            b'""',
            b'"5%"',
            b'"1f"',
            b"true",
            b"[1]",
            b"{}",
            rb'"\"NaN\""',
        )
    ],
}


def decode(spark, payloads) -> dict[bytes, dict]:
    messages_df = make_dataframe(
        spark, [make_message(1, payload) for payload in payloads], "metric_messages"
    )
    return {
        row["payload"]: row
        for row in decode_readings(messages_df).toArrow().to_pylist()
    }


@pytest.fixture(scope="module")
def decoded(spark):
    return decode(
        spark,
        [
            *ACCEPTED_PAYLOADS,
            *[
                payload
                for payloads in REJECTED_PAYLOADS.values()
                for payload in payloads
            ],
        ],
    )


@pytest.mark.parametrize("payload", ACCEPTED_PAYLOADS, ids=lambda payload: payload[:80])
def test_accepted_payload_decodes_with_nulls_for_missing_fields(decoded, payload):
    expected = dict.fromkeys(["reason", *READING_FIELDS]) | ACCEPTED_PAYLOADS[payload]
    assert {name: decoded[payload][name] for name in expected} == expected


@pytest.mark.parametrize(
    ("reason", "payload"),
    [
        (reason, payload)
        for reason in REJECTED_PAYLOADS
        for payload in REJECTED_PAYLOADS[reason]
    ],
)
def test_rejected_payload_reports_first_matching_reason(decoded, reason, payload):
    assert decoded[payload]["reason"] == reason


DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d(:\d\d(:\d\d([.,]\d+)?)?|\d\d(\d\d([.,]\d+)?)?)?([+-]\d\d(:?\d\d)?)?"


def reference_reject_reason(payload: bytes) -> str | None:
    try:
        fields = json.loads(payload.decode())
    except UnicodeDecodeError:
        return "bad_encoding"
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    if (timestamp := fields.get("timestamp")) is not None:
        try:
            datetime.fromisoformat(re.fullmatch(DATETIME_PATTERN, timestamp)[0])
        except (TypeError, ValueError):
            return "bad_timestamp"
    for metric in (fields.get(name) for name in METRICS):
        is_numeric_string = isinstance(metric, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", metric
        )
        if not (is_numeric_string or metric is None or type(metric) in (int, float)):
            return "bad_metric"
    return None


def test_reject_reasons_match_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    valid_payload = encode_payload(
        make_reading(
            timestamp=datetime(2025, 3, 1, 1, 2, 3, 1005, UTC),
            disk_io="7.5",
            tags={"a": [1]},
        )
    )
    payloads = set()
    for _ in range(6000):
        offset = rng.randrange(len(valid_payload))
        inserted = bytes(
            rng.choices(b"{}[]\",:\\ \n01.e-+'\xff", k=rng.choice([0, 1, 1, 2]))
        )
        payloads.add(
            valid_payload[:offset]
            + inserted
            + valid_payload[offset + rng.choice([0, 1, 1, 3, 400]) :]
        )

    actual = {
        payload: row["reason"] for payload, row in decode(spark, payloads).items()
    }
    assert set(actual.values()) == {None, *REJECTED_PAYLOADS}
    assert {
        payload: reason
        for payload, reason in actual.items()
        if reason != reference_reject_reason(payload)
    } == {}


def test_field_types_distinguish_numeric_strings_from_numbers(spark):
    payload = rb'{"a": "1", "b": 1, "c": NaN, "d": null, "e": "{", "f": {"g": 1}, "\"": [], "a": true}'
    row = with_field_types(
        make_dataframe(spark, [make_message(1, payload)], "metric_messages")
    ).first()
    assert row.names == ["a", "b", "c", "d", "e", "f", '"', "a"]
    assert row.types == [
        "string",
        "number",
        "number",
        "null",
        "string",
        "object",
        "array",
        "boolean",
    ]


def test_server_id_is_extracted_only_from_string_field_in_valid_json_object(spark):
    payloads = [
        b'{"server_id": "7"}',
        b'{"server_id": 7}',
        b'{"server_id": "7"} x',
        b'{"server_id": null}',
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(*id_and_payload) for id_and_payload in enumerate(payloads)],
        "metric_messages",
    )
    assert values(with_server_id(messages_df), "message_id", "server_id") == [
        (0, "7"),
        (1, None),
        (2, None),
        (3, None),
    ]
