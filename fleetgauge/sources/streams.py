"""Streaming sources with a bounded batch size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft, try_validate_utf8
from pyspark.sql.streaming import DataStreamReader

from fleetgauge import schemas
from fleetgauge.sources import files

DEFAULT_BATCH_BYTES = 64 * 2**30
DEFAULT_BATCH_MESSAGES = 100_000_000

# By default, Spark ignores files over a week older than the latest it has seen, which would drop backfills.
_MAX_FILE_AGE = "36500d"

_OFFSET_BITS = 48


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark's file source requires a directory or glob pattern."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if files.is_file(spark, path) else path


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int
) -> DataFrame:
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def read_message_stream(
    spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream messages from Parquet files. Each batch contains at most `batch_bytes`, or a single larger file."""
    return _read_parquet_stream(spark, path, schemas.MESSAGES_SCHEMA, batch_bytes)


def read_bronze_stream(
    spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream bronze rows from Parquet files."""
    return _read_parquet_stream(spark, path, schemas.BRONZE_SCHEMA, batch_bytes)


def read_archive_stream(
    spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream archived JSON files as one row per line, with a binary `payload` and its `source_file`."""
    lines_df = _create_stream_reader(spark, batch_bytes).text(
        _to_stream_path(spark, path), lineSep="\n"
    )
    return lines_df.selectExpr(
        "binary(value) AS payload", "_metadata.file_path AS source_file"
    )


def read_kafka_message_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    batch_messages: int = DEFAULT_BATCH_MESSAGES,
) -> DataFrame:
    """Stream messages from a Kafka topic, at most `batch_messages` per batch. Requires Spark's Kafka connector."""
    kafka_df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .options(
            subscribe=topic,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=batch_messages,
        )
        .load()
    )
    return messages_from_kafka(kafka_df)


def messages_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, deriving the message ID from the partition and offset."""
    return kafka_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("timestamp").alias("publish_time"),
        try_validate_utf8(col("key").cast("string")).alias("attr_server_id"),
        coalesce("value", lit(b"")).alias("payload"),
    )
