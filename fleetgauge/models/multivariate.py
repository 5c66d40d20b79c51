"""Detect multivariate outliers within each server type by Mahalanobis distance over the five metrics.

Server types are free text, so their cardinality is unbounded. Each type's covariance matrix is therefore
stored in one row and inverted with column expressions, and the fitted parameters are joined to the readings.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetgauge.models.features import level
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.schemas import METRICS
from fleetgauge.sources.scratch import materialize

MIN_READINGS = 100

# Added to each variance to keep the covariance matrix invertible when a metric is constant.
RIDGE = 0.001

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
SCORE_LIMIT = 20.515

_METRIC_INDICES = range(len(METRICS))
_UPPER_TRIANGLE_INDICES = tuple(
    itertools.combinations_with_replacement(_METRIC_INDICES, 2)
)


def detect_multivariate_outliers(readings: DataFrame) -> DataFrame:
    """Find readings whose squared Mahalanobis distance from their type's mean exceeds `SCORE_LIMIT`.

    Returns the highest score per server, server type and timestamp.
    """
    keys = ["server_id", "server_type", "timestamp"]
    is_complete = " AND ".join(
        ["server_type IS NOT NULL", *[f"{name} < double('inf')" for name in METRICS]]
    )
    features = [level(metric).alias(f"x{i}") for i, metric in enumerate(METRICS)]
    vectors = readings.filter(is_complete).select(*keys, *features)

    terms = [
        f"{1 if i == j else 2} * {_matrix_column_name(i, j)} * (x{i} - mean{i}) * (x{j} - mean{j})"
        for i, j in _UPPER_TRIANGLE_INDICES
    ]
    with_stats = join_null_safe(
        vectors,
        materialize(_invert_matrices(_compute_mean_and_covariance(vectors))),
        ["server_type"],
    )
    outliers = with_stats.withColumn("score", expr(" + ".join(terms))).filter(
        col("score") > SCORE_LIMIT
    )
    return outliers.groupBy(keys).agg(F.max("score").alias("anomaly_score"))


def _matrix_column_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of a symmetric matrix."""
    return f"cell{min(i, j)}{max(i, j)}"


def _compute_mean_and_covariance(vectors: DataFrame) -> DataFrame:
    """Compute the means and regularized covariance matrix of each type with at least `MIN_READINGS` readings."""
    type_stats = vectors.groupBy("server_type").agg(
        expr("count(*) AS readings"),
        *[expr(f"avg(x{i}) AS mean{i}") for i in _METRIC_INDICES],
        *[
            expr(
                f"covar_samp(x{i}, x{j}) + {RIDGE if i == j else 0} AS {_matrix_column_name(i, j)}"
            )
            for i, j in _UPPER_TRIANGLE_INDICES
        ],
    )
    return type_stats.filter(col("readings") >= MIN_READINGS)


def _invert_matrices(matrices: DataFrame) -> DataFrame:
    """Invert the matrix in each row using the sweep operator.

    Sweeping a positive definite matrix on every pivot gives its negated inverse (Goodnight, 1979).
    """

    def build_sweep_expr(i: int, j: int, pivot: int) -> str:
        if pivot in (i, j):
            return f"{-1 if i == j else _matrix_column_name(i, j)} / {_matrix_column_name(pivot, pivot)}"
        return f"{_matrix_column_name(i, j)} - {_matrix_column_name(i, pivot)} * {_matrix_column_name(pivot, j)} / {_matrix_column_name(pivot, pivot)}"

    for pivot in _METRIC_INDICES:
        matrices = matrices.withColumns(
            {
                _matrix_column_name(i, j): expr(build_sweep_expr(i, j, pivot))
                for i, j in _UPPER_TRIANGLE_INDICES
            }
        )
    return matrices.withColumns(
        {
            _matrix_column_name(i, j): expr(f"-{_matrix_column_name(i, j)}")
            for i, j in _UPPER_TRIANGLE_INDICES
        }
    )
