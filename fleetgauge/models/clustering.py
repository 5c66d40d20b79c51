"""Deterministic k-means training and clustering of servers by workload."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, stddev_pop

from fleetgauge.concurrency import run_concurrently
from fleetgauge.models.convergence import MAX_STEPS, check_convergence
from fleetgauge.models.features import PROFILE_FEATURES, server_profiles
from fleetgauge.sources.scratch import materialize

NUM_WORKLOAD_CLUSTERS = 5

# A single initialization can converge to a poor local optimum, so run several and keep the best.
NUM_KMEANS_INITS = 5

# Features with a standard deviation below this are constant apart from floating-point noise.
MIN_SPREAD = 1e-9

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4


def fit_kmeans(
    points: DataFrame,
    num_points: int,
    keys: Sequence[str],
    kmeans: KMeans,
    num_inits: int = 1,
) -> KMeansModel:
    """Fit k-means on the `features` column with `num_inits` seeds and return the lowest-cost model.

    Spark samples the initial centres per partition. Partitioning and sort order therefore depend only on
    `keys`, which must uniquely identify a point, and `num_points`. This keeps the result independent of
    file layout and cluster configuration.
    """
    num_partitions = max(_MIN_TASKS, math.ceil(num_points / _POINTS_PER_TASK))
    training = (
        points.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        kmeans.copy().setParams(seed=seed, solver="row", maxIter=MAX_STEPS)
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, training) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    check_convergence("k-means", best_model.summary.numIter)
    return best_model


def cluster_workloads(
    readings: DataFrame, num_clusters: int = NUM_WORKLOAD_CLUSTERS
) -> DataFrame:
    """Return the profile and cluster number of each server that reports all five metrics.

    Clusters are numbered by ascending CPU usage. Features are scaled to unit variance so that percentages
    and log volumes carry equal weight.
    """
    profiles = materialize(server_profiles(readings).dropna())
    num_servers, *stddevs = profiles.agg(
        count("*"), *map(stddev_pop, PROFILE_FEATURES)
    ).first()
    if not num_servers:
        return profiles.withColumn("cluster_number", lit(0).cast("bigint"))

    scaled = [
        col(name) * (1 / stddev if stddev > MIN_SPREAD else 0)
        for name, stddev in zip(PROFILE_FEATURES, stddevs)
    ]
    points = profiles.withColumn("features", array_to_vector(array(scaled)))
    model = fit_kmeans(
        points,
        num_servers,
        ["server_id"],
        KMeans(k=num_clusters, tol=1e-2),
        NUM_KMEANS_INITS,
    )

    centres = [tuple(centre) for centre in model.clusterCenters()]
    cluster_ids = lit([sorted(centres).index(centre) for centre in centres]).cast(
        "array<bigint>"
    )
    return model.transform(points).select(
        *profiles.columns, cluster_ids[col("prediction")].alias("cluster_number")
    )
