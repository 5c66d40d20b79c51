"""Compact the small files written by streaming into a few large files per date partition."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    input_file_name,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from fleetgauge.sources import files
from fleetgauge.sources.tables import (
    Table,
    get_partition_dates,
    is_attached,
    filter_folders_by_date,
    find_fragmented_dates,
)

TARGET_FILE_BYTES = 256 * 2**20

_COMPACTION_LABEL = "compacted"


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted and original files differ. The table is left unchanged."""


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the date partitions with new files since their last compaction, merging a `MergeOnReadTable`'s rows.

    Readers see the old files until the new ones are written and their row counts verified. Concurrent
    appends are safe.
    """
    old_folders = _find_fragmented_folders(table.snapshot().folders)
    if not old_folders:
        return
    df = table.content(old_folders)
    rows_per_date = _count_rows_per_date(table, df)
    stored_bytes = sum(
        files.get_size_bytes(table.spark, table.locate(folder))
        for folder in old_folders
    )
    rows_per_file = max(
        1, target_file_bytes * sum(rows_per_date.values()) // max(1, stored_bytes)
    )
    files_per_date = {
        date: math.ceil(count / rows_per_file) for date, count in rows_per_date.items()
    }

    new_folders = (
        table.stage(
            _repartition_by_output_file(table, df, files_per_date), _COMPACTION_LABEL
        )
        if files_per_date
        else []
    )
    if _count_rows_per_date(table, table.scan(new_folders)) != rows_per_date:
        raise CompactionError(table.path)
    table.swap(old_folders, new_folders)


def _find_fragmented_folders(folders: list[str]) -> list[str]:
    managed_folders = [folder for folder in folders if not is_attached(folder)]
    uncompacted_dates = get_partition_dates(
        folder for folder in managed_folders if _COMPACTION_LABEL not in folder
    )
    return [
        *filter(is_attached, folders),
        *filter_folders_by_date(
            managed_folders, find_fragmented_dates(managed_folders) | uncompacted_dates
        ),
    ]


def _count_rows_per_date(table: Table, df: DataFrame) -> dict[int, int]:
    """Collect the row count for each calendar day, keyed by day number."""
    return dict(df.groupBy(table.day_number).count().collect())


def _repartition_by_output_file(
    table: Table, df: DataFrame, files_per_date: dict[int, int]
) -> DataFrame:
    """Distribute each date's rows round-robin across its output files, so they are balanced regardless of skew."""

    def lookup_by_date(values: list[int]) -> Column:
        return map_from_arrays(lit(list(files_per_date)), lit(values))[table.day_number]

    file_counts = list(files_per_date.values())
    *file_offsets, total_files = itertools.accumulate(file_counts, initial=0)
    file_index = pmod(
        monotonically_increasing_id() + spark_partition_id(),
        lookup_by_date(file_counts),
    )
    assigned_df = df.withColumn(
        "_file", (lookup_by_date(file_offsets) + file_index).cast("int")
    )
    return assigned_df.repartitionById(total_files, "_file")


def summarize_bronze_layout(bronze: Table) -> DataFrame:
    """Return row, server and file counts and the first and last ingest timestamps for each reading date in bronze."""
    file_stats_df = (
        bronze.read()
        .withColumns({"metric_date": bronze.date, "file": input_file_name()})
        .groupBy("metric_date", "file", "server_id")
        .agg(
            expr("count(*) AS stored_rows"),
            expr("min(ingest_timestamp) AS first_ingest"),
            expr("max(ingest_timestamp) AS last_ingest"),
        )
    )
    return file_stats_df.groupBy("metric_date").agg(
        expr("sum(stored_rows) AS stored_rows"),
        expr("count(DISTINCT server_id) AS num_servers"),
        expr("min(first_ingest) AS first_ingest"),
        expr("max(last_ingest) AS last_ingest"),
        expr("count(DISTINCT file) AS file_count"),
    )
