"""Detect anomalous server load patterns in multi-hour sliding windows.

A window's shape is its mean-centred hourly CPU and memory usage, so it captures the pattern regardless of
the absolute level. K-means over all shapes in the fleet finds baseline shapes, such as flat overnight load
or a morning ramp-up. A window is scored by its distance to the nearest baseline, normalized by the server's
median distance, because servers that report infrequently have noisy hourly means without being anomalous.
"""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    median,
    pandas_udf,
    struct,
)

from fleetgauge.functions import clock
from fleetgauge.functions.health import HIGH_UTILIZATION, round_for_comparison
from fleetgauge.functions.outliers import MIN_DEVIATION
from fleetgauge.models.clustering import fit_kmeans
from fleetgauge.operators.hours import group_by_server_hour, server_hour_window
from fleetgauge.operators.ranking import with_running_totals
from fleetgauge.sources.scratch import materialize

WINDOW_HOURS = 6
NUM_SHAPE_CLUSTERS = 16

# A cluster centre counts as a baseline shape only if its cluster holds at least this fraction of all windows.
MIN_CLUSTER_FRACTION = 0.02

_RESOURCES = ("cpu", "memory")


def rank_anomalous_windows(readings: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Return each window that is more anomalous than all windows overlapping it, with its rank in `position`.

    Windows with a high-utilization reading are ranked separately, since overloads would otherwise outrank the
    anomalies that fixed thresholds miss. `distance` is a root mean square in percentage points, and
    `anomaly_score` is its ratio to the server's median distance.
    """
    windows = materialize(build_load_windows(readings, hours))
    shape_cols = [
        f"{resource}_{offset}" for resource in _RESOURCES for offset in range(hours)
    ]
    distances = windows.withColumn(
        "distance",
        _distance_to_nearest(fit_baseline_shapes(windows, shape_cols), shape_cols),
    )

    median_distance = greatest(
        median("distance").over(Window.partitionBy("server_id")), lit(MIN_DEVIATION)
    )
    rank_key = struct(col("distance").cast("float"), -col("hour"))
    is_local_max = rank_key == F.max(rank_key).over(
        server_hour_window().rangeBetween(1 - hours, hours - 1)
    )
    scored = distances.withColumns(
        {
            "anomaly_score": col("distance") / median_distance,
            "is_strongest": is_local_max,
        }
    )

    peaks = scored.where("is_strongest").select(
        expr(
            f"greatest(peak_cpu, peak_memory) > {HIGH_UTILIZATION} AS has_high_reading"
        ),
        "server_id",
        clock.start_of_hour(col("hour")).alias("stretch_start"),
        clock.start_of_hour(col("hour") + hours).alias("stretch_end"),
        "anomaly_score",
        "distance",
        "peak_cpu",
        "peak_memory",
    )
    order_by = [
        round_for_comparison("anomaly_score").desc(),
        col("server_id"),
        col("stretch_start"),
    ]
    ranked = with_running_totals(
        materialize(peaks), ["has_high_reading"], order_by, {"position": lit(1)}
    )
    return ranked.select("position", *peaks.columns)


def build_load_windows(readings: DataFrame, hours: int) -> DataFrame:
    """Build per-server sliding windows of `hours` consecutive hours that have both CPU and memory data.

    Each row holds the window's start `hour`, peak usage and shape columns.
    """
    hourly = group_by_server_hour(readings).agg(
        *[avg(f"{resource}_usage").alias(resource) for resource in _RESOURCES],
        *[
            F.max(f"{resource}_usage").alias(f"peak_{resource}")
            for resource in _RESOURCES
        ],
    )
    window_spec = server_hour_window().rowsBetween(0, hours - 1)
    columns = {
        "last_hour": F.max("hour").over(window_spec),
        "hours": count("*").over(window_spec),
    }
    for resource in _RESOURCES:
        mean = avg(resource).over(window_spec)
        columns[f"peak_{resource}"] = F.max(f"peak_{resource}").over(window_spec)
        columns |= {
            f"{resource}_{n}": lead(resource, n).over(server_hour_window()) - mean
            for n in range(hours)
        }
    complete_windows = (
        hourly.dropna()
        .withColumns(columns)
        .where(f"hours = {hours} AND last_hour - hour < {hours}")
    )
    return complete_windows.drop(*_RESOURCES, "last_hour", "hours")


def fit_baseline_shapes(windows: DataFrame, shape_cols: list[str]) -> np.ndarray:
    """Cluster windows on `shape_cols` and return one row per baseline shape, or one flat shape for empty input."""
    num_windows = windows.count()
    if not num_windows:
        return np.zeros((1, len(shape_cols)))
    points = windows.select(
        "server_id", "hour", array_to_vector(array(shape_cols)).alias("features")
    )
    model = fit_kmeans(
        points, num_windows, ["server_id", "hour"], KMeans(k=NUM_SHAPE_CLUSTERS)
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    return np.array(
        [
            centre
            for centre, size in clusters
            if size >= MIN_CLUSTER_FRACTION * num_windows
        ]
    )


def _distance_to_nearest(baselines: np.ndarray, shape_cols: list[str]) -> Column:
    """Return the RMS distance to the nearest baseline shape.

    The worst-fitting hour is excluded so that a single spike doesn't make a window anomalous.
    """
    num_resources = len(_RESOURCES)
    hours = len(shape_cols) // len(_RESOURCES)

    @pandas_udf("double")
    def compute_distance(windows: pd.DataFrame) -> pd.Series:
        squared_errors = np.square(windows.to_numpy()[:, np.newaxis, :] - baselines)
        hourly_sse = squared_errors.reshape(
            len(windows), len(baselines), num_resources, hours
        ).sum(axis=2)
        # The hours / (hours - 1) factor also removes the excluded hour's effect on the others through the mean.
        trimmed_sse = hourly_sse.sum(axis=2) - hourly_sse.max(axis=2) * hours / (
            hours - 1
        )
        return pd.Series(
            np.sqrt(trimmed_sse.min(axis=1).clip(0) / (len(shape_cols) - num_resources))
        )

    return compute_distance(struct(shape_cols))
