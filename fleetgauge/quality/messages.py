"""Schema drift detection and delivery audits for broker messages. Raw payloads are never grouped or joined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    sha2,
    unhex,
    when,
)

from fleetgauge.concurrency import ensure_parallelism
from fleetgauge.functions import clock
from fleetgauge.operators.decode import with_field_types, with_server_id
from fleetgauge.schemas import LABEL_COLUMNS, METRICS
from fleetgauge.sources.scratch import materialize


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first/last seen times per top-level field and JSON type, and whether bronze expects it.

    Messages are first aggregated by schema (field names and types), so only distinct schemas are exploded.
    """
    json_objects = with_field_types(ensure_parallelism(messages)).filter(
        "names IS NOT NULL"
    )
    schema_stats = json_objects.groupBy("names", "types").agg(
        expr("count(DISTINCT message_id) AS messages"),
        expr("min(publish_time) AS first_seen"),
        expr("max(publish_time) AS last_seen"),
    )

    # Keep the last occurrence of a duplicate key: sort by name and position, then keep entries whose next name differs.
    sorted_entries = "sort_array(transform(names, (name, place) -> struct(name, place, types[place] AS json_type)))"
    deduplicated_entries = "filter(entries, (entry, i) -> entry.name IS DISTINCT FROM get(entries, i + 1).name)"
    fields = schema_stats.withColumn("entries", expr(sorted_entries)).select(
        "*", inline(expr(deduplicated_entries))
    )

    field_name = col("field_name")
    json_type = col("json_type")
    expected_type = when(field_name.isin("timestamp", *LABEL_COLUMNS), "string").when(
        field_name.isin(*METRICS), "number"
    )
    return (
        fields.groupBy(col("name").alias("field_name"), "json_type")
        .agg(
            expr("sum(messages) AS messages"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .withColumn("is_expected", json_type.eqNullSafe(expected_type))
    )


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Count deliveries and distinct, redelivered, republished and misattributed messages per publish hour.

    Payloads are compared by SHA-256 digest. Each distinct payload has exactly one original message, so an hour's
    republished count is its messages minus its originals, which avoids a self-join on duplicates.
    """
    deliveries = with_server_id(ensure_parallelism(messages)).select(
        "message_id",
        clock.hour_start("publish_time").alias("publish_hour"),
        unhex(sha2("payload", 256)).alias("digest"),
        length("payload").alias("payload_bytes"),
        isnull("attr_server_id").alias("is_unattributed"),
        expr("attr_server_id != server_id AS is_mismatched"),
    )
    distinct_messages = materialize(
        deliveries.groupBy(deliveries.columns).agg(count("*").alias("deliveries"))
    )

    originals = distinct_messages.groupBy("digest").agg(
        expr("min_by(publish_hour, message_id) AS publish_hour")
    )
    hourly_stats = distinct_messages.groupBy("publish_hour").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("count(*) AS messages"),
        expr("count_if(deliveries > 1) AS redelivered_messages"),
        expr("count_if(is_unattributed) AS missing_attribute"),
        expr("count_if(is_mismatched) AS mismatched_attribute"),
        expr("sum(payload_bytes) AS payload_bytes"),
    )
    originals_per_hour = originals.groupBy("publish_hour").agg(
        count("*").alias("originals")
    )
    return hourly_stats.join(originals_per_hour, "publish_hour", "left").selectExpr(
        "publish_hour",
        "deliveries",
        "messages",
        "redelivered_messages",
        "messages - coalesce(originals, 0) AS republished_messages",
        "missing_attribute",
        "mismatched_attribute",
        "payload_bytes",
    )
