"""Replay messages into bronze after an outage without inserting duplicate readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fleetgauge.concurrency import ensure_parallelism
from fleetgauge.operators.decode import (
    filter_accepted,
    decode_readings,
    with_arrival_time,
)
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.schemas import READING_FIELDS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import Table


def backfill(messages: DataFrame, bronze: Table) -> DataFrame:
    """Insert the distinct accepted readings missing from bronze, and return each with its first message ID.

    Readings are duplicates when all ten fields match, treating null as equal to null and NaN as equal to NaN.
    """
    fingerprint = xxhash64(*READING_FIELDS).alias("fingerprint")
    grouped_readings = filter_accepted(
        decode_readings(ensure_parallelism(messages))
    ).groupBy(*READING_FIELDS)
    replayed_df = materialize(
        grouped_readings.agg(F.min("message_id").alias("first_message_id"), fingerprint)
    )

    # A direct anti join would shuffle all of bronze and could not split the skew from a heavily duplicated row.
    # For a small replay, the fingerprint semi join filters bronze without a shuffle; duplicates are removed map-side.
    bronze_df = bronze.read(bronze.dates_in(replayed_df)).select(
        fingerprint, *READING_FIELDS
    )
    existing_df = join_null_safe(
        bronze_df, replayed_df.select("fingerprint"), ["fingerprint"], "left_semi"
    ).distinct()
    missing_df = join_null_safe(
        replayed_df, materialize(existing_df), existing_df.columns, "left_anti"
    )

    bronze.append(with_arrival_time(missing_df))
    return missing_df.select("first_message_id", *READING_FIELDS)
