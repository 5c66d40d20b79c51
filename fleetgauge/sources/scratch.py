"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources import files

# Scratch directories, keyed by (application ID, checkpoint directory).
_scratch_folders: dict[tuple[str, str], str] = {}

# Paths written by `materialize` for the steps running in this thread, oldest first.
_materialized_paths: ContextVar[list[str]] = ContextVar("stored_by_steps")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    checkpoint_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _scratch_folders:
        _scratch_folders[key] = files.create_temporary_folder(spark, checkpoint_dir)
    return f"{_scratch_folders[key]}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so joins broadcast the result if it is below the broadcast threshold and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result as input to the next.

    After each result is written, everything the steps materialized earlier is deleted, so scratch usage scales with
    the largest step rather than the sum of all steps. A step must not retain any DataFrame but the one it returns.
    """
    paths: list[str] = []
    token = _materialized_paths.set(paths)
    try:
        for step in steps:
            df = materialize(step(df))
            while len(paths) > 1:
                files.remove(df.sparkSession, paths.pop(0))
    finally:
        _materialized_paths.reset(token)
    _materialized_paths.get([]).extend(paths)
    return df
