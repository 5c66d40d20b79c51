"""Streaming alerts for sustained overload and for CPU outliers relative to each server's baseline."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, rank, struct
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.concurrency import run_concurrently, ensure_parallelism
from fleetgauge.functions import outliers, validation
from fleetgauge.operators.decode import filter_accepted, decode_readings
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.operators.runs import find_runs
from fleetgauge.operators.silver import valid_readings
from fleetgauge.sources.tables import Batch, MergeOnReadTable, Table
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming.ingest import filter_new_messages
from fleetgauge.streaming.runner import StreamSource, cached, start

# Number of consecutive high-utilization samples required to open an overload alert.
MIN_SAMPLES_TO_ALERT = 3

# Minimum number of historical CPU values required to compute a server's baseline.
MIN_BASELINE_VALUES = 30

_SAMPLE_SCHEMA = "server_id string, timestamp timestamp, is_high boolean"
_OVERLOAD_ALERTS_SCHEMA = """
    server_id string, opened_at timestamp, high_since timestamp, cleared_at timestamp, high_instants bigint"""
_BASELINES_SCHEMA = "server_id string, baseline_mean double, deviation double"
_CPU_ALERTS_SCHEMA = """
    message_id bigint, server_id string, timestamp timestamp, cpu_usage double,
    baseline_mean double, z_score double, publish_time timestamp"""


def overload_alerts_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the overload alerts table, with one row per alert. `cleared_at` is null while an alert is open."""
    return warehouse.folded_table(
        "overload_alerts", _OVERLOAD_ALERTS_SCHEMA, "opened_at", _get_latest_alerts
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alert.

    Every update either increases `high_instants` or clears the alert, and reopening always increases it.
    """
    latest = F.max(struct("high_instants", "cleared_at", "high_since")).alias("newest")
    return (
        alerts.groupBy("server_id", "opened_at")
        .agg(latest)
        .select("server_id", "opened_at", "newest.*")
    )


def overload_progress_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the state table: weighted samples summarizing each server's history as of its latest `step`."""
    return warehouse.folded_table(
        "overload_progress",
        f"{_SAMPLE_SCHEMA}, weight bigint, step bigint",
        None,
        _get_latest_state,
    )


def _get_latest_state(carried: DataFrame) -> DataFrame:
    latest_step_window = Window.partitionBy("server_id").orderBy(desc("step"))
    return (
        carried.withColumn("age", rank().over(latest_step_window))
        .filter("age = 1")
        .drop("age")
    )


def out_of_order_table(warehouse: Warehouse) -> Table:
    """Return the table of readings that arrived in a later batch than a newer reading from the same server."""
    return warehouse.table("overload_out_of_order", _SAMPLE_SCHEMA, by_date="timestamp")


def start_overload_alerts(
    rows: StreamSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Open an alert on a server's third consecutive high sample, and clear it on the next non-high sample.

    A sample combines a server's readings at one timestamp and may span batches. Rows within a batch can be
    in any order. State between batches is at most five weighted samples per server, which are unioned with
    the new readings.
    """
    alerts_table = overload_alerts_table(warehouse)
    late_readings_table = out_of_order_table(warehouse)
    state_table = overload_progress_table(warehouse)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        snapshot = state_table.snapshot()
        server_ids = readings.select("server_id").distinct()
        previous_state = _get_latest_state(
            state_table.scan(snapshot.folders).join(
                server_ids, "server_id", "left_semi"
            )
        ).drop("step")
        high_water_marks = previous_state.groupBy("server_id").agg(
            F.max("timestamp").alias("reached")
        )
        joined = join_null_safe(readings, high_water_marks, ["server_id"], "left")
        with cached(
            _find_utilization_runs(
                previous_state, joined.filter("reached IS NULL OR timestamp >= reached")
            )
        ) as runs:
            run_concurrently(
                warehouse.spark,
                partial(alerts_table.append, _build_overload_alerts(runs), batch),
                partial(
                    late_readings_table.append,
                    joined.filter("timestamp < reached"),
                    batch,
                ),
            )
            # Commit the state last, so a retried batch starts from the same state as its first attempt.
            state_table.append(
                _build_next_state(runs).withColumn("step", lit(snapshot.version)), batch
            )

    return start(
        rows.transform(_select_utilization_flags),
        warehouse.checkpoint("overload_alerts"),
        process_batch,
        every,
    )


def _select_utilization_flags(rows: DataFrame) -> DataFrame:
    return valid_readings(rows).selectExpr(
        "server_id", "timestamp", "is_high_utilization AS is_high"
    )


def _find_utilization_runs(previous_state: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each server's high-utilization runs and its last run, given its previous state and new readings."""
    combined = readings.selectExpr(
        "server_id", "timestamp", "is_high", "1L AS weight"
    ).unionByName(previous_state)
    samples = combined.groupBy("server_id", "timestamp").agg(
        expr("any(is_high) AS is_high"), expr("max(weight) AS weight")
    )
    is_high_or_last = expr("is_high OR next_at IS NULL")
    return find_runs(
        samples,
        same=["is_high"],
        keep=is_high_or_last,
        opening=MIN_SAMPLES_TO_ALERT,
        weight=col("weight"),
    )


def _build_overload_alerts(runs: DataFrame) -> DataFrame:
    return runs.filter(f"is_high AND instants >= {MIN_SAMPLES_TO_ALERT}").selectExpr(
        "server_id",
        f"element_at(opening, {MIN_SAMPLES_TO_ALERT}) AS opened_at",
        "started_at AS high_since",
        "next_at AS cleared_at",
        "instants AS high_instants",
    )


def _build_next_state(runs: DataFrame) -> DataFrame:
    """Build the next batch's state from the opening samples and last sample of each open run.

    In a high run, the last sample's weight also counts the omitted samples. A run ended only by the server's
    latest sample is still open, because another reading with that timestamp could make the sample high.
    """
    latest_runs = top_per_group(runs, ["server_id"], [desc("started_at")], 2)
    with_high_water_mark = latest_runs.withColumn(
        "reached", F.max("ended_at").over(Window.partitionBy("server_id"))
    )
    return (
        with_high_water_mark.filter("next_at IS NULL OR next_at = reached")
        .withColumn("kept", expr("array_union(opening, array(ended_at))"))
        .withColumn("timestamp", explode("kept"))
        .withColumn(
            "weight",
            expr("1 + if(is_high AND timestamp = ended_at, instants - size(kept), 0)"),
        )
        .select("server_id", "timestamp", "is_high", "weight")
    )


def cpu_alerts_table(warehouse: Warehouse) -> Table:
    """Return the CPU alerts table, with one row per message whose CPU value is an outlier for its server."""
    return warehouse.table("cpu_alerts", _CPU_ALERTS_SCHEMA, by_date="publish_time")


def cpu_baselines_table(warehouse: Warehouse) -> Table:
    """Return the table of each server's historical CPU mean and sample standard deviation."""
    return warehouse.table("cpu_baselines", _BASELINES_SCHEMA)


def learn_cpu_baselines(history: DataFrame, warehouse: Warehouse) -> None:
    """Recompute and overwrite the baselines from valid readings. A running stream keeps those it started with."""
    baselines = history.groupBy("server_id").agg(
        expr("avg(cpu_usage) AS baseline_mean"),
        expr("stddev_samp(cpu_usage) AS deviation"),
        expr("count(cpu_usage) AS cpu_values"),
    )
    cpu_baselines_table(warehouse).replace(
        baselines.filter(col("cpu_values") >= MIN_BASELINE_VALUES)
    )


def start_cpu_alerts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Score incoming messages against the stored baselines and append one alert per outlier message."""
    alerts_table = cpu_alerts_table(warehouse)
    baselines = cpu_baselines_table(warehouse).read()

    def process_batch(deliveries: DataFrame, batch: Batch) -> None:
        readings = filter_accepted(
            decode_readings(ensure_parallelism(deliveries))
        ).filter(validation.is_valid())
        z_score = outliers.z_score("cpu_usage", "baseline_mean", "deviation")
        scored = join_null_safe(readings, baselines, ["server_id"]).withColumn(
            "z_score", z_score
        )
        with cached(
            scored.filter(outliers.is_outlier("z_score")).select(
                alerts_table.schema.names
            )
        ) as cpu_outliers:
            alerts_table.append(filter_new_messages(cpu_outliers, alerts_table), batch)

    return start(messages, warehouse.checkpoint("cpu_alerts"), process_batch, every)
