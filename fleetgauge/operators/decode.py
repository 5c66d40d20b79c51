"""Decode JSON payloads into typed readings. Supports both batch and streaming DataFrames."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    expr,
    inline,
    isnull,
    map_keys,
    map_values,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from fleetgauge.functions import json_text
from fleetgauge.schemas import LABEL_COLUMNS, METRICS

# Reasons for rejecting a payload, in order of precedence.
REJECTION_REASONS = ("bad_encoding", "bad_json", "bad_timestamp", "bad_metric")


def decode_readings(
    messages: DataFrame, time_fields: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Parse the binary `payload` column, adding the reading's fields, `unreadable_metrics` and a rejection `reason`.

    A payload is accepted (`reason` is null) if it is valid UTF-8 containing exactly one JSON object whose
    `time_fields` are ISO-8601 strings and whose metrics are numbers or numeric strings. Missing fields
    become null and unknown fields are ignored. Range validation is left to the silver layer.
    """
    # Parsing numbers as strings is much slower, so use that fallback only for payloads that need it.
    text = col("_text")
    typed = col("_plain")
    fallback = col("_loose")
    text_fields = (*LABEL_COLUMNS, *time_fields)
    needs_fallback = _any(
        typed.isNull(),
        *[json_text.may_be_rewritten_number(typed[name]) for name in LABEL_COLUMNS],
    )
    parsed = messages.withColumn("_text", _payload_text())
    parsed = _with_parsed_json(
        parsed, "_plain", text, _build_reading_schema(text_fields, "double")
    )
    parsed = parsed.withColumn(
        "_quoted", when(needs_fallback, json_text.quote_numbers(text))
    )
    parsed = _with_parsed_json(
        parsed, "_loose", col("_quoted"), _build_reading_schema(text_fields, "string")
    )

    raw_fields = {
        name: expr(f"coalesce(_loose.{name}, _plain.{name})") for name in text_fields
    }
    metrics = {
        name: coalesce(typed[name], json_text.number(fallback[name]))
        for name in METRICS
    }
    fields = (
        raw_fields
        | {
            name: json_text.parse_iso_timestamp(raw_fields[name])
            for name in time_fields
        }
        | metrics
    )
    unreadable_count = expr(
        " + ".join(
            f"int({name} IS NULL AND _loose.{name} IS NOT NULL)" for name in METRICS
        )
    )
    reason = (
        when(text.isNull(), "bad_encoding")
        .when(typed.isNull() & fallback.isNull(), "bad_json")
        .when(
            _any(
                *[isnull(name) & raw_fields[name].isNotNull() for name in time_fields]
            ),
            "bad_timestamp",
        )
        .when(unreadable_count > 0, "bad_metric")
    )
    error_cols = unreadable_count.alias("unreadable_metrics"), reason.alias("reason")
    return parsed.withColumns(fields).select(
        *messages.columns, _evaluate_once(*fields, *error_cols)
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that are valid for the bronze layer."""
    return decoded.filter("reason IS NULL")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have a rejection reason."""
    return decoded.filter("reason IS NOT NULL")


def with_arrival_time(rows: DataFrame) -> DataFrame:
    """Add the current time as `ingest_timestamp`, regardless of the event time in the payload."""
    return rows.withColumn("ingest_timestamp", current_timestamp())


def with_field_types(messages: DataFrame) -> DataFrame:
    """Add `names` and `types` arrays for the payload's top-level fields, preserving duplicate keys.

    Both are null unless the payload is exactly one JSON object.
    """
    prefixed = messages.withColumn("_text", json_text.prefix_strings(_payload_text()))
    parsed = _with_parsed_json(
        prefixed, "_fields", col("_text"), json_text.GENERIC_OBJECT_TYPE
    )
    names = transform(map_keys("_fields"), json_text.unmarked).alias("names")
    types = transform(map_values("_fields"), json_text.marked_type).alias("types")
    return parsed.select(*messages.columns, _evaluate_once(names, types))


def with_server_id(messages: DataFrame) -> DataFrame:
    """Add `server_id` from the payload; null unless the payload is exactly one JSON object with a string ID."""
    with_text = messages.withColumn("_text", _payload_text())
    parsed = _with_parsed_json(
        with_text, "_fields", col("_text"), json_text.object_schema("server_id variant")
    )
    server_id = expr(
        "if(schema_of_variant(_fields.server_id) = 'STRING', string(_fields.server_id), NULL)"
    )
    return parsed.select(*messages.columns, server_id.alias("server_id"))


def _payload_text() -> Column:
    return try_validate_utf8(col("payload").cast("string"))


def _any(*conditions: Column) -> Column:
    return functools.reduce(operator.or_, conditions)


def _build_reading_schema(text_fields: Sequence[str], metric_type: str) -> str:
    fields = [f"{name} string" for name in text_fields] + [
        f"{name} {metric_type}" for name in METRICS
    ]
    return json_text.object_schema(", ".join(fields))


def _with_parsed_json(
    rows: DataFrame, name: str, text: Column, schema: str
) -> DataFrame:
    parsed = rows.withColumn(name, json_text.parse_with_sentinels(text, schema))
    return parsed.withColumn(name, json_text.extract_validated_object(col(name), text))


def _evaluate_once(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so that they are evaluated only once.

    Catalyst inlines projections into downstream filters, but does not inline a generator's input.
    """
    return inline(array(struct(*columns)))
