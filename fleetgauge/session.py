"""SparkSession setup with configuration tuned for the fleetgauge jobs."""

from pyspark.sql import SparkSession

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Results never depend on these settings; they only affect performance and file layout.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this encoding carries min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task usually writes only a few date partitions, so concurrent writers avoid a sort.
    # Each open file has its own buffers, so fall back to sorting after about a month of partitions.
    _MAX_WRITERS_KEY: "32",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard if none is set.

    A large fleet's IDs exceed Parquet's dictionary size and fall back to plain encoding, which Snappy compresses poorly.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return the open-file limit at which a partitioned write task falls back to sorting; 0 means it always sorts."""
    return int(spark.conf.get(_MAX_WRITERS_KEY, SETTINGS[_MAX_WRITERS_KEY]))


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already has a limit configured.

    By default, each task of a partitioned write buffers and sorts all its rows first. The setting is never reverted,
    because that would break a write that another thread has already planned without the sort.
    """
    if spark.conf.get(_MAX_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_WRITERS_KEY, SETTINGS[_MAX_WRITERS_KEY])
