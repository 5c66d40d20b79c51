"""Collect a job's task metrics from the Spark event log."""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Total shuffle and output bytes, plus the maximum execution memory and shuffle records read of any task.

    sorted_writes: number of writes whose physical plan sorts the rows first.
    writer_memory: peak memory of any write task. Unlike `task_memory`, it includes sorts that are not in the plan.
    """

    shuffled_bytes: int
    written_bytes: int
    task_memory: int
    task_rows: int
    sorted_writes: int
    writer_memory: int


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> TaskMetrics:
    """Run `action` with a dedicated event log and return its task metrics. `log_dir` must not exist yet."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    return TaskMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        sum(task["Output Metrics"]["Bytes Written"] for task in tasks),
        max(task["Peak Execution Memory"] for task in tasks),
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        sum(bool(re.search(r"WriteFiles \(\d+\)\W+Sort", plan)) for plan in plans),
        max((task["Peak On Heap Execution Memory"] for task in write_tasks), default=0),
    )
