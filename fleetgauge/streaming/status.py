"""Latest state and reporting sessions per server, computed from bronze rows that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, struct
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions import clock
from fleetgauge.operators.silver import valid_readings
from fleetgauge.sources.tables import Batch, MergeOnReadTable
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming.runner import start

# A session ends when the gap between readings exceeds this duration.
SESSION_GAP = clock.HOUR

# A server's latest reading is the maximum by these columns, compared in order.
_RECENCY_ORDER_COLUMNS = (
    "timestamp",
    "ingest_timestamp",
    "server_name",
    "server_type",
    "location",
    *schemas.METRICS,
)

_LATEST_STATE_SCHEMA = f"{schemas.BRONZE_SCHEMA}, is_high_utilization boolean"
_SESSIONS_SCHEMA = (
    "server_id string, session_start timestamp, session_end timestamp, readings bigint"
)


def latest_state_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of each server's latest reading."""
    return warehouse.folded_table(
        "latest_state", _LATEST_STATE_SCHEMA, None, newest_readings
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return each server's latest reading as a full row. Each task shuffles only its latest row per server."""
    latest = F.max(struct(*_RECENCY_ORDER_COLUMNS, "is_high_utilization")).alias(
        "newest"
    )
    return readings.groupBy("server_id").agg(latest).select("server_id", "newest.*")


def start_latest_state(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch's latest readings into the status table. Late or duplicate rows never replace newer ones."""
    table = latest_state_table(warehouse)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        table.append(newest_readings(readings), batch)

    readings = valid_readings(rows).select(table.schema.names)
    return start(readings, warehouse.checkpoint("latest_state"), process_batch, every)


def sessions_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of sessions, the periods in which each server reported continuously."""
    return warehouse.folded_table(
        "reporting_sessions", _SESSIONS_SCHEMA, None, _merge_session_intervals
    )


def reporting_sessions(readings: DataFrame) -> DataFrame:
    """Group each server's readings into sessions.

    Readings in the same `SESSION_GAP`-sized time bucket always share a session. Aggregating them map-side
    leaves only one interval per bucket to sort, even for the busiest server.
    """
    spans = readings.groupBy(
        "server_id", clock.period_number("timestamp", SESSION_GAP)
    ).agg(
        expr("min(timestamp) AS session_start"),
        expr("max(timestamp) AS session_end"),
        expr("count(*) AS readings"),
    )
    return _merge_session_intervals(spans)


def _merge_session_intervals(spans: DataFrame) -> DataFrame:
    server_window = Window.partitionBy("server_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        server_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn(
        "follows_silence",
        clock.micros_between(max_previous_end, "session_start") > SESSION_GAP,
    )
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("follows_silence").over(server_window)
    )
    sessions = with_session_id.groupBy("server_id", "session").agg(
        expr("min(session_start) AS session_start"),
        expr("max(session_end) AS session_end"),
        expr("sum(readings) AS readings"),
    )
    return sessions.drop("session")


def start_sessions(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the sessions. A late reading may extend an existing session or merge two."""
    table = sessions_table(warehouse)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        table.append(reporting_sessions(readings), batch)

    readings = valid_readings(rows).select("server_id", "timestamp")
    return start(
        readings, warehouse.checkpoint("reporting_sessions"), process_batch, every
    )


def with_liveness(sessions: DataFrame) -> DataFrame:
    """Add `is_live`, which is true if the session ends within `SESSION_GAP` of the latest reading in the fleet.

    The flag is computed at read time, because an inactive server sends no rows that could update a stored flag.
    """
    latest_timestamp = sessions.agg(F.max("session_end")).scalar()
    return sessions.withColumn(
        "is_live", clock.micros_between("session_end", latest_timestamp) <= SESSION_GAP
    )
