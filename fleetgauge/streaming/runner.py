"""Helpers for running streaming queries with exactly-once batch writes.

Readings can arrive days late and must still be counted, so no watermark could evict state and a state store
would grow without bound. The streams keep their state in tables instead. Each batch uses map-side
aggregation, which tolerates skewed servers, and appends only its changes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.sources.backlog import Backlog
from fleetgauge.sources.tables import Batch

StreamSource = DataFrame | Backlog
BatchHandler = Callable[[DataFrame, Batch], None]


def start(
    rows: StreamSource, checkpoint: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and commits it only after `handler` returns.

    After a restart, the last batch may be retried with the same `Batch`, which tables use to skip duplicate
    writes. `every` is the trigger interval, such as "1 minute". Without it, the query processes all
    available data and stops.
    """
    is_backlog = isinstance(rows, Backlog)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream runs in its own session. Allow AQE to coalesce partitions of small cached results there.
        session = batch_df.sparkSession
        session.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        )
        # Like batch IDs, the query ID is scoped to the checkpoint and resets with it.
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(
            rows.batch(session, batch_id) if is_backlog else batch_df,
            Batch(f"stream-{query_id}", batch_id),
        )

    # A backlog uses a separate checkpoint, so the same job can switch to a live stream afterwards.
    stream, checkpoint = (
        (rows.tickets(), f"{checkpoint}-backlog") if is_backlog else (rows, checkpoint)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch. Spark recomputes cached partitions if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
