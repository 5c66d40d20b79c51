"""Replay stored rows as an ordered stream of bounded batches.

Spark's file source orders files by modification time, which is unrelated to the order of their rows.
The rows are therefore range-partitioned and written once. Each batch gets a small manifest (`ticket-*.json`)
listing its data files, and the stream reads one manifest per trigger.
"""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from fleetgauge.sources import files
from fleetgauge.sources.tables import Transform

DEFAULT_BATCH_ROWS = 100_000_000

_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Backlog:
    """Batches written by `build_ordered_backlog`. Jobs that accept it instead of a stream process them in order."""

    spark: SparkSession
    folder: str
    schema: StructType
    steps: tuple[Transform, ...] = ()

    def transform(self, func: Transform) -> "Backlog":
        """Return a backlog that also applies `func` to each batch, like `DataFrame.transform`."""
        return replace(self, steps=(*self.steps, func))

    def tickets(self) -> DataFrame:
        """Return a stream of batch manifests, one per micro-batch."""
        return self.spark.readStream.option("maxFilesPerTrigger", 1).text(
            f"{self.folder}/ticket-*"
        )

    def batch(self, session: SparkSession, batch_id: int) -> DataFrame:
        """Read one batch and apply the registered transforms."""
        paths = files.read_json(self.spark, f"{self.folder}/ticket-{batch_id}.json")[
            "paths"
        ]
        df = session.read.schema(self.schema).parquet(*paths)
        for step in self.steps:
            df = step(df)
        return df

    def rows(self) -> DataFrame:
        """Read all stored rows without applying the transforms."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/rows", recursiveFileLookup=True
        )


def build_ordered_backlog(
    df: DataFrame,
    sort_col: str,
    output_dir: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    period: Column | None = None,
) -> Backlog:
    """Write `df` under `output_dir` in batches of at most `batch_rows` rows, in ascending order of `sort_col`.

    An existing completed layout is reused so that a restarted stream gets the same batches.
    period: a numeric expression that increases with `sort_col`; a batch never spans multiple periods.
    """
    spark = df.sparkSession
    marker_path = f"{output_dir}/layout.json"
    if not files.exists(spark, marker_path):
        attempt_id = uuid.uuid4().hex
        _write_batches(
            df,
            sort_col,
            f"{output_dir}/{attempt_id}",
            batch_rows,
            lit(0) if period is None else period,
        )
        files.create_json(spark, marker_path, {"attempt": attempt_id})
    return Backlog(
        spark,
        f"{output_dir}/{files.read_json(spark, marker_path)['attempt']}",
        df.schema,
    )


def _write_batches(
    df: DataFrame, sort_col: str, output_dir: str, batch_rows: int, period: Column
) -> None:
    spark = df.sparkSession
    # Salt with a row hash so that a skewed value can be split across range partitions.
    partitioned_df = df.repartitionByRange(sort_col, xxhash64(*df.columns)).withColumn(
        "batch_period", period
    )
    writer = partitioned_df.sortWithinPartitions(
        "batch_period", sort_col
    ).write.partitionBy("batch_period")
    writer.option("maxRecordsPerFile", min(batch_rows, _ROWS_PER_FILE)).parquet(
        f"{output_dir}/rows"
    )

    written_df = spark.read.schema(
        StructType([df.schema[sort_col]]).add("batch_period", "long")
    ).parquet(f"{output_dir}/rows")
    file_stats_df = written_df.groupBy("batch_period", "_metadata.file_name").agg(
        count("*").alias("size"),
        F.min(sort_col).alias("first"),
        F.max(sort_col).alias("last"),
    )
    batches = []
    remaining_capacity = 0
    last_period = None
    for file_stats in (
        file_stats_df.orderBy("first", "last").drop("first", "last").collect()
    ):
        if (
            file_stats.size > remaining_capacity
            or file_stats.batch_period != last_period
        ):
            batches.append([])
            remaining_capacity = batch_rows
            last_period = file_stats.batch_period
        batches[-1].append(
            f"{output_dir}/rows/batch_period={file_stats.batch_period}/{file_stats.file_name}"
        )
        remaining_capacity -= file_stats.size
    for batch_id, paths in enumerate(batches):
        files.create_json(
            spark, f"{output_dir}/ticket-{batch_id}.json", {"paths": paths}
        )
