"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and retrying an append creates
duplicates. Every write is therefore staged to a new directory with a plain Spark write, then committed through
a snapshot: a small, versioned JSON file listing the table's directories. The snapshot also records each job's
progress, which makes batch writes idempotent. Replaced directories are retained until they are expired.
"""

import contextlib
import itertools
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import DateType, StructType

from fleetgauge.functions import clock
from fleetgauge.session import (
    get_max_concurrent_writers,
    get_table_codec,
    enable_concurrent_writers,
)
from fleetgauge.sources import files

TableProperties = dict[str, int | float | str | None]
Transform = Callable[[DataFrame], DataFrame]
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Spark's partition value for rows with a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NULL_EPOCH_DAY = -(2**31)


class Batch(NamedTuple):
    """Idempotency key for a table write. Batch numbers must increase monotonically for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version: current and newly appended directories, job progress, schema and partitioning."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    marks: TableProperties = field(default_factory=dict)
    schema: dict | None = None
    by_date: str | None = None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.marks.get(batch.writer, -1) >= batch.number


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The failed write commits nothing, so it is safe to retry."""


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at `path`."""
    return files.exists(spark, f"{path}/snapshots")


def list_tables(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the tables in a directory."""
    return [
        path.split("/")[-2]
        for path in files.glob_paths(spark, f"{directory}/*/snapshots")
    ]


def is_attached(folder: str) -> bool:
    """Return whether the directory is external to its table. External directories can contain rows of any date."""
    return not folder.startswith("data/")


def get_partition_date(folder: str) -> str:
    """Return the partition date of a table-managed directory, as YYYY-MM-DD or `NULL_DATE_PARTITION`."""
    return folder.rpartition("=")[2] if folder.count("/") > 1 else NULL_DATE_PARTITION


def get_partition_dates(folders: Iterable[str]) -> set[str]:
    """Return the partition dates of a date-partitioned table's managed directories."""
    return {get_partition_date(folder) for folder in folders if not is_attached(folder)}


def find_fragmented_dates(folders: Iterable[str]) -> set[str]:
    """Return the partition dates that span more than one managed directory."""
    counts = Counter(
        get_partition_date(folder) for folder in folders if not is_attached(folder)
    )
    return {date for date, count in counts.items() if count > 1}


def filter_folders_by_date(folders: Iterable[str], dates: Collection[str]) -> list[str]:
    """Return the managed directories whose partition date is in `dates`."""
    return [
        folder
        for folder in folders
        if not is_attached(folder) and get_partition_date(folder) in dates
    ]


def _build_batch_properties(batch: Batch | None) -> TableProperties:
    """Build the table properties that record a batch as committed."""
    return {batch.writer: batch.number} if batch else {}


class Table:
    """A table at `path` with a declared schema.

    by_date: a date or timestamp column whose UTC date is the partition key.
    rebalance: rebalance rows by date before writing. After an aggregation's shuffle, every task contains
        every date and would otherwise write a small file for each.
    created_paths: a set tracking the paths created by this run, which are the only ones it may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_date: str | None = None,
        rebalance: bool = False,
        created_paths: set[str] | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_date = by_date
        self.rebalance = rebalance
        self._has_date_column = (
            by_date is not None and self.schema[by_date].dataType == DateType()
        )
        self._seen = Snapshot()
        self._made = set() if created_paths is None else created_paths

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the schema from its latest snapshot."""
        latest = cls(spark, path, StructType()).snapshot()
        if not latest.version:
            raise FileNotFoundError(f"There is no table at {path}.")
        return cls(spark, path, StructType.fromJson(latest.schema), latest.by_date)

    @property
    def date(self) -> Column:
        """The partition date expression; null for an unpartitioned table."""
        if not self.by_date:
            return lit(None).cast("date")
        return (
            col(self.by_date) if self._has_date_column else clock.utc_date(self.by_date)
        )

    @property
    def day_number(self) -> Column:
        """The partition date in days since the Unix epoch. Null dates map to a sentinel value."""
        return coalesce(unix_date(self.date), lit(_NULL_EPOCH_DAY))

    def falls_on(self, dates: Collection[str]) -> Column:
        """Build a predicate matching rows on any of `dates`, given in the format of `get_partition_date`."""
        date_array = lit([day for day in dates if day != NULL_DATE_PARTITION]).cast(
            "array<date>"
        )
        return coalesce(
            array_contains(date_array, self.date), lit(NULL_DATE_PARTITION in dates)
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest by default. Version 0 is the table before any commit."""
        if version is not None:
            return (
                Snapshot(**files.read_json(self.spark, self._snapshot_path(version)))
                if version
                else Snapshot()
            )
        # Listing slows down as snapshots accumulate, so later calls only probe for versions after the cached one.
        latest = self._seen
        if not files.exists(self.spark, self._snapshot_path(latest.version)):
            path = files.glob_last(self.spark, f"{self.path}/snapshots/*.json")
            latest = (
                Snapshot(**files.read_json(self.spark, path)) if path else Snapshot()
            )
        while latest.version and files.exists(
            self.spark, self._snapshot_path(latest.version + 1)
        ):
            latest = self.snapshot(latest.version + 1)
        self._seen = latest
        return latest

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `dates`. Later writes don't affect the result."""
        folders = self.snapshot().folders
        if dates is None:
            return self.content(folders)
        return self.content(
            [*filter(is_attached, folders), *filter_folders_by_date(folders, dates)]
        ).filter(self.falls_on(dates))

    def content(self, folders: Collection[str]) -> DataFrame:
        """Return the logical contents of the partitions stored in `folders`."""
        return self.scan(folders)

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given table directories as stored."""
        if not folders:
            columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(0).select(columns).limit(0)
        reader = self.spark.read.schema(self.schema)
        if self._has_date_column:
            reader = reader.option("basePath", f"{self.path}/data")
        else:
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(*map(self.locate, folders)).selectExpr(
            *map("`{}`".format, self.schema.names)
        )

    def dates_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition dates in `df`. Only one short string per day reaches the driver."""
        dates_df = (
            df.select(self.date.alias("day")).distinct().selectExpr("string(day)")
        )
        return {day or NULL_DATE_PARTITION for (day,) in dates_df.collect()}

    def gather_rare_dates(self, df: DataFrame) -> DataFrame:
        """Rebalance low-volume dates so that the write never sorts an input split, however many dates it has.

        A task that hits the concurrent writer limit sorts all its remaining rows, and a few bad timestamps can cause
        that. Only the highest-volume dates of such tasks are written without a shuffle; the rest are rebalanced by
        date into tasks of bounded size. `df` is scanned several times, so it should be backed by stored files.
        """
        if not (max_writers := get_max_concurrent_writers(df.sparkSession)):
            return df
        task_days_df = df.select(
            spark_partition_id().alias("task"), self.day_number.alias("day")
        )
        saturated_tasks_df = (
            task_days_df.groupBy("task")
            .agg(collect_set("day").alias("days"))
            .filter(size("days") >= max_writers)
        )
        if not (
            candidate_days := saturated_tasks_df.select(explode("days").alias("day"))
            .agg(collect_set("day"))
            .first()[0]
        ):
            return df
        row_counts = Counter(
            dict(
                df.filter(self.day_number.isin(candidate_days))
                .groupBy(self.day_number)
                .count()
                .collect()
            )
        )
        is_rare = self.day_number.isin(
            [day for day, _ in row_counts.most_common()[max_writers - 1 :]]
        )
        rebalanced_df = (
            df.filter(is_rare)
            .withColumn("_day", self.day_number)
            .hint("rebalance", "_day")
            .drop("_day")
        )
        return df.filter(~is_rare).union(rebalanced_df)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.add([])

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        marks: TableProperties | None = None,
    ) -> None:
        """Append `df` unless the batch is already committed. Concurrent appends are safe."""
        if not self.snapshot().holds(batch):
            self.add(self.stage(df), batch, marks)

    def append_row(
        self,
        row: dict[str, object],
        batch: Batch | None = None,
        marks: TableProperties | None = None,
    ) -> None:
        """Append a single row of literal values, such as a log entry."""
        literals = [lit(value).alias(name) for name, value in row.items()]
        self.append(self.spark.range(1, numPartitions=1).select(literals), batch, marks)

    def attach(self, paths: Iterable[str]) -> None:
        """Register Parquet files in place, unless the same paths are already attached. The files must not change."""
        folders = [files.qualify_path(self.spark, path) for path in paths]
        self.add(
            folders,
            Batch(f"attached-{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(folders))}", 0),
        )

    def mark(self, marks: TableProperties) -> None:
        """Record job progress in the table properties without changing any data."""
        self.add([], marks=marks)

    def add(
        self,
        folders: list[str],
        batch: Batch | None = None,
        marks: TableProperties | None = None,
    ) -> None:
        """Commit staged directories on top of the latest snapshot, unless the batch is already committed."""
        marks = _build_batch_properties(batch) | (marks or {})
        while True:
            base = self.snapshot()
            if base.holds(batch) or (base.version and not folders and not marks):
                return
            with contextlib.suppress(ConcurrentWriteError):
                return self.publish(base, folders, marks=marks)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        marks: TableProperties | None = None,
        dates: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or only the partitions in `dates`, with `df` unless the batch is already committed."""
        base = self.snapshot()
        if not base.holds(batch):
            replaced_folders = (
                base.folders
                if dates is None
                else filter_folders_by_date(base.folders, dates)
            )
            self.publish(
                base,
                self.stage(df),
                replaced_folders,
                _build_batch_properties(batch) | (marks or {}),
            )

    def merge(
        self, df: DataFrame, merge_fn: Combine, batch: Batch | None = None
    ) -> None:
        """Merge `df` into a date-partitioned table using copy-on-write, unless the batch is already committed.

        Existing partitions that receive new rows are rewritten as `merge_fn(existing_df, new_df)`; other partitions
        are neither read nor written. For frequent, small batches, a `MergeOnReadTable` is cheaper.
        """
        base = self.snapshot()
        if base.holds(batch):
            return
        staged_folders = self.stage(df)
        if existing_folders := filter_folders_by_date(
            base.folders, get_partition_dates(staged_folders)
        ):
            staged_folders = self.stage(
                merge_fn(self.scan(existing_folders), self.scan(staged_folders))
            )
        self.publish(
            base, staged_folders, existing_folders, _build_batch_properties(batch)
        )

    def swap(
        self,
        old_folders: Collection[str],
        new_folders: list[str],
        marks: TableProperties | None = None,
    ) -> None:
        """Replace directories with staged rewrites that add no new rows. Concurrent appends are safe."""
        while set(old_folders).issubset((base := self.snapshot()).folders):
            with contextlib.suppress(ConcurrentWriteError):
                return self.publish(
                    base, new_folders, old_folders, marks, new_rows=False
                )
        raise ConcurrentWriteError(self.path)

    def stage(self, df: DataFrame, label: str = "rows") -> list[str]:
        """Write `df` to new directories named after `label`. They are invisible to readers until committed."""
        folder = f"data/write={label}-{uuid.uuid4().hex}"
        self._made.add(self.locate(folder))
        casts = [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        ]
        df, codec = df.selectExpr(*casts), get_table_codec(df.sparkSession)
        if not self.by_date:
            (df.hint("rebalance") if self.rebalance else df).write.parquet(
                self.locate(folder), compression=codec
            )
            return [folder]
        partition_col = (
            self.by_date if self._has_date_column else f"{self.by_date}_date"
        )
        df = df.withColumn(partition_col, self.date)
        if self.rebalance:
            df = df.hint("rebalance", partition_col)
        enable_concurrent_writers(df.sparkSession)
        df.write.parquet(
            self.locate(folder), partitionBy=partition_col, compression=codec
        )
        partition_paths = files.glob_paths(
            self.spark, f"{self.locate(folder)}/{partition_col}=*"
        )
        self._made.update(partition_paths)
        return [f"{folder}/{path.rpartition('/')[2]}" for path in partition_paths]

    def publish(
        self,
        base: Snapshot,
        add: list[str],
        remove: Iterable[str] = (),
        marks: TableProperties | None = None,
        new_rows: bool = True,
    ) -> None:
        """Commit a snapshot that adds and removes directories. `base` must still be the latest snapshot."""
        removed_folders = set(remove)
        next_snapshot = Snapshot(
            version=base.version + 1,
            folders=[folder for folder in base.folders if folder not in removed_folders]
            + add,
            appended=add if new_rows else [],
            marks=base.marks | (marks or {}),
            schema=self.schema.jsonValue(),
            by_date=self.by_date,
        )
        try:
            files.create_json(
                self.spark,
                self._snapshot_path(next_snapshot.version),
                asdict(next_snapshot),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.path) from error
        self._made.add(self._snapshot_path(next_snapshot.version))
        self._seen = next_snapshot

    def unused_paths(
        self, cutoff: datetime, min_retained_version: int | None = None
    ) -> list[str]:
        """List snapshots and managed directories that predate `cutoff` and have not been referenced since.

        Paths referenced by `min_retained_version` or any later version also count as in use. A fully unreferenced
        write is listed as one directory; otherwise its unreferenced partitions are listed individually.
        """
        old_snapshot_paths = files.glob_older_than(
            self.spark, f"{self.path}/snapshots/*.json", cutoff
        )
        if min_retained_version is not None:
            old_snapshot_paths = [
                path
                for path in old_snapshot_paths
                if path <= self._snapshot_path(min_retained_version)
            ]
        start_version = (
            files.read_json(self.spark, old_snapshot_paths[-1])["version"]
            if old_snapshot_paths
            else 0
        )
        retained_snapshots = map(
            self.snapshot, range(start_version, self.snapshot().version + 1)
        )
        referenced_paths = {
            self.locate(folder)
            for snapshot in retained_snapshots
            for folder in snapshot.folders
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidate_paths = [
            path
            for write_dir in files.glob_older_than(
                self.spark, f"{self.path}/data/*", cutoff
            )
            for path in (
                files.glob_paths(self.spark, f"{write_dir}/*=*")
                if write_dir in referenced_parents
                else [write_dir]
            )
        ]
        return old_snapshot_paths[:-1] + [
            path for path in candidate_paths if path not in referenced_paths
        ]

    def expire(self, cutoff: datetime, min_retained_version: int | None = None) -> None:
        """Delete the `unused_paths` created by this run. Paths created by other runs are never deleted."""
        expired_paths = self.unused_paths(cutoff, min_retained_version)
        snapshot_paths = [path for path in expired_paths if path.endswith(".json")]
        # Delete oldest first and leave no gaps, or an idle writer would treat the snapshot before a gap as the latest.
        for path in itertools.takewhile(self._made.__contains__, snapshot_paths):
            files.remove(self.spark, path)
        for path in self._made.intersection(expired_paths).difference(snapshot_paths):
            files.remove(self.spark, path)
        self._made.difference_update(expired_paths)

    def locate(self, folder: str) -> str:
        """Resolve a table directory to its full path."""
        return folder if is_attached(folder) else f"{self.path}/{folder}"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:012d}.json"


class MergeOnReadTable(Table):
    """A table updated by appending changes, so write cost scales with batch size rather than table size.

    `merge_fn` combines appended rows, such as partial sums or row versions, and each append must already be
    merged. Partitions with multiple appends are merged on read until they are compacted.
    `finalize_fn` optionally transforms the merged rows before they are returned to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_date: str | None,
        merge_fn: Transform,
        finalize_fn: Transform | None = None,
    ):
        super().__init__(spark, path, schema, by_date, rebalance=True)
        self._fold, self._finish = merge_fn, finalize_fn

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        df = super().read(dates)
        return self._finish(df) if self._finish else df

    def content(self, folders: Collection[str]) -> DataFrame:
        if not (
            unmerged_folders := filter_folders_by_date(
                folders, find_fragmented_dates(folders)
            )
        ):
            return self.scan(folders)
        merged_df = self._fold(self.scan(unmerged_folders)).select(self.schema.names)
        return merged_df.union(
            self.scan(sorted(set(folders).difference(unmerged_folders)))
        )
