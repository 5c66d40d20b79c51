"""Helpers that improve cluster utilization by running jobs concurrently and repartitioning small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Maximum tasks per input partition. A higher fan-out would only produce more small files.
_MAX_REPARTITION_FANOUT = 4


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all jobs to completion, then return their results or raise the first error in submission order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` ahead of expensive processing if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(parallelism, num_partitions * _MAX_REPARTITION_FANOUT))
        if 0 < num_partitions < parallelism
        else df
    )
