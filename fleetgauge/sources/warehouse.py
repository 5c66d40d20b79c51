"""The warehouse directory containing a deployment's tables and streaming checkpoints."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import (
    MergeOnReadTable,
    Transform,
    Table,
    is_table,
    list_tables,
)


class Warehouse:
    """Catalog of the tables under `root`. Each table is created on first write and reads as empty until then.

    Layers shared by multiple jobs are defined here. Jobs declare their own tables with `table`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType | str,
        by_date: str | None = None,
        rebalance: bool = False,
    ) -> Table:
        """Return the named table; see `Table` for the options."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, by_date, rebalance, self._made
        )

    def folded_table(
        self,
        name: str,
        schema: str,
        by_date: str | None,
        merge_fn: Transform,
        finalize_fn: Transform | None = None,
    ) -> MergeOnReadTable:
        """Return the merge-on-read table stored as `<name>_changes`; see `MergeOnReadTable` for the options."""
        return MergeOnReadTable(
            self.spark,
            f"{self.root}/{name}_changes",
            schema,
            by_date,
            merge_fn,
            finalize_fn,
        )

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return is_table(self.spark, f"{self.root}/{name}")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with the schema and rows of `df`, then read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def open(self, name: str) -> Table:
        """Open an existing table using its stored schema."""
        return Table.open(self.spark, f"{self.root}/{name}")

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name for use in `spark.sql`."""
        for name in list_tables(self.spark, self.root):
            self.open(name).read().createOrReplaceTempView(name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    @cached_property
    def bronze(self) -> Table:
        """All raw readings, as ingested."""
        return self.table("bronze", schemas.BRONZE_SCHEMA, by_date="timestamp")

    @cached_property
    def archive(self) -> Table:
        """Bronze rows past their retention period."""
        return self.table("bronze_archive", schemas.BRONZE_SCHEMA, by_date="timestamp")

    @cached_property
    def rejected_messages(self) -> Table:
        """Dead-letter table for messages that failed bronze ingestion, with the reason and the original payload."""
        return self.table(
            "rejected_messages",
            schemas.REJECTED_MESSAGES_SCHEMA,
            by_date="ingest_timestamp",
        )

    @cached_property
    def silver(self) -> Table:
        """Validated and enriched readings."""
        return self.table("silver", schemas.SILVER_SCHEMA, by_date="metric_date")

    @cached_property
    def gold(self) -> dict[str, Table]:
        """Aggregate tables for the dashboard, keyed by name."""
        return {
            name: self.table(name, schema, by_date="metric_date", rebalance=True)
            for name, schema in schemas.GOLD_SCHEMAS.items()
        }

    @cached_property
    def refresh_attempts(self) -> Table:
        """The refresh log, with one row per task attempt."""
        return self.table(
            "refresh_attempts", schemas.REFRESH_ATTEMPTS_SCHEMA, by_date="scheduled_at"
        )


def without_bookkeeping(table: Table) -> DataFrame:
    """Read a table, dropping the processing timestamps and the partial sums used for merging."""
    return table.read().drop(*schemas.BOOKKEEPING_COLUMNS)
