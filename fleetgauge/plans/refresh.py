"""Scheduler-agnostic periodic refresh: rebuild silver, then the three gold tables concurrently."""

import logging
import secrets
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fleetgauge import schemas
from fleetgauge.concurrency import run_concurrently
from fleetgauge.operators.joins import union_all
from fleetgauge.plans.rebuild import rebuild_gold_dates, revalidate_bronze
from fleetgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Task = Callable[[Warehouse], object]

# Delay before a failed task is retried.
RETRY_DELAY = timedelta(minutes=5)

# The attempt log's snapshot metadata (`marks`) stores the last run's scheduled time and its states by task name.
_SCHEDULED_AT_KEY = "scheduled_at"


def _run_silver_task(warehouse: Warehouse) -> None:
    revalidate_bronze(warehouse.bronze, warehouse.silver)


def _run_gold_task(name: str, warehouse: Warehouse) -> None:
    rebuild_gold_dates(warehouse, name, warehouse.silver.snapshot())


TASKS: Mapping[str, Task] = {"silver": _run_silver_task} | {
    name: partial(_run_gold_task, name) for name in schemas.GOLD_SCHEMAS
}


class TaskAttempt(NamedTuple):
    """A single task attempt. `try_number` is 0 if the task never started."""

    task_name: str
    try_number: int
    run_state: str
    started_at: datetime | None = None
    ended_at: datetime | None = None


class RefreshError(RuntimeError):
    """Raised when tasks still fail after a retry. Their tables are unchanged; call `resume` to finish the run."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            ", ".join(f"{task}: {state}" for task, state in outcomes.items())
        )
        self.outcomes = outcomes


def refresh(
    warehouse: Warehouse,
    retry_delay: timedelta = RETRY_DELAY,
    tasks: Mapping[str, Task] = TASKS,
    scheduled_at: datetime | None = None,
) -> dict[str, str]:
    """Run the tasks, log each attempt to `refresh_attempts` as it ends, and return each task's final state.

    A failed task is retried once after `retry_delay`. Silver is the only upstream dependency.
    Raises `RefreshError` at the end of the run if any task did not succeed.
    """
    scheduled_at = scheduled_at or datetime.now(UTC)
    warehouse.refresh_attempts.mark(
        {_SCHEDULED_AT_KEY: scheduled_at.isoformat()}
        | dict.fromkeys(tasks, "scheduled")
    )
    record = partial(_record_attempt, warehouse, scheduled_at)
    runners = {
        name: partial(
            _run_with_retry, name, partial(task, warehouse), record, retry_delay
        )
        for name, task in tasks.items()
    }
    final_attempts = [runners.pop("silver")()] if "silver" in runners else []
    if final_attempts and final_attempts[0].run_state != "success":
        final_attempts += [
            record(TaskAttempt(name, 0, "upstream_failed")) for name in runners
        ]
    else:
        final_attempts += run_concurrently(warehouse.spark, *runners.values())

    outcomes = {attempt.task_name: attempt.run_state for attempt in final_attempts}
    if any(state != "success" for state in outcomes.values()):
        raise RefreshError(outcomes)
    return outcomes


def resume(
    warehouse: Warehouse,
    retry_delay: timedelta = RETRY_DELAY,
    tasks: Mapping[str, Task] = TASKS,
) -> dict[str, str]:
    """Run only the tasks that the last refresh left unfinished, whether they failed or were killed."""
    last_run_marks = warehouse.refresh_attempts.snapshot().marks
    unfinished_tasks = {
        name: task
        for name, task in tasks.items()
        if last_run_marks.get(name) != "success"
    }
    scheduled_at = (
        datetime.fromisoformat(last_run_marks[_SCHEDULED_AT_KEY])
        if last_run_marks
        else None
    )
    return refresh(warehouse, retry_delay, unfinished_tasks, scheduled_at)


def _run_with_retry(
    name: str,
    task: Callable[[], object],
    record: Callable[[TaskAttempt], TaskAttempt],
    retry_delay: timedelta,
) -> TaskAttempt:
    """Run a task, retry it once on failure, and return the final attempt."""

    def run_attempt(try_number: int) -> TaskAttempt:
        started_at, state = datetime.now(UTC), "success"
        try:
            task()
        except Exception:
            log.exception("Try %d of task %s failed", try_number, name)
            state = "failed"
        return record(
            TaskAttempt(name, try_number, state, started_at, datetime.now(UTC))
        )

    first_attempt = run_attempt(1)
    if first_attempt.run_state == "success":
        return first_attempt
    time.sleep(retry_delay.total_seconds())
    return run_attempt(2)


def _record_attempt(
    warehouse: Warehouse, scheduled_at: datetime, attempt: TaskAttempt
) -> TaskAttempt:
    """Commit the attempt's log row and task state atomically, so they stay consistent if the process is killed."""
    row = {
        "attempt_id": secrets.randbits(63),
        "scheduled_at": scheduled_at,
        **attempt._asdict(),
    }
    warehouse.refresh_attempts.append_row(
        row, marks={attempt.task_name: attempt.run_state}
    )
    return attempt


# Per-table expressions for a row's high-utilization reading count and inbound traffic.
_CONTROL_TOTAL_EXPRS = {
    "silver": ("bigint(is_high_utilization)", "network_in"),
    "gold_hourly": ("high_utilization_count", "total_network_in"),
    "gold_health": ("high_utilization_minutes", "daily_network_in"),
    "gold_location": ("high_utilization_count", "total_network_in"),
}


def control_totals(warehouse: Warehouse, per_date: bool = True) -> DataFrame:
    """Total the rows, high-utilization readings and inbound traffic in silver and each gold table.

    Totals are per date or overall. After a complete refresh, the last two reconcile across all four tables.
    """
    tables = {"silver": warehouse.silver} | warehouse.gold
    group_keys = ["metric_date"] if per_date else []

    def aggregate_table(
        name: str, high_readings_expr: str, network_in_expr: str
    ) -> DataFrame:
        agg_exprs = [
            expr("count(*) AS table_rows"),
            expr(f"coalesce(sum({high_readings_expr}), 0) AS high_readings"),
            expr(f"sum({network_in_expr}) AS total_network_in"),
        ]
        return (
            tables[name]
            .read()
            .groupBy(group_keys)
            .agg(*agg_exprs)
            .select(lit(name).alias("table_name"), "*")
        )

    return union_all(
        aggregate_table(name, *exprs) for name, exprs in _CONTROL_TOTAL_EXPRS.items()
    )
