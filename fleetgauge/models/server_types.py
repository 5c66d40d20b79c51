"""Infer a server's type from its load alone using linear discriminant analysis (LDA).

Training is a single aggregation that computes a Gram matrix of the features and their non-null indicators
for each type. Subtracting a server's own contribution gives the model trained on all other servers, so
every prediction is leave-one-out without retraining. Missing features are omitted rather than imputed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    lit,
    nullifzero,
    pandas_udf,
    struct,
    when,
)

from fleetgauge.models.evaluation import EvaluationMetrics
from fleetgauge.models.features import PROFILE_FEATURES, server_profiles
from fleetgauge.schemas import SERVER_TYPES
from fleetgauge.sources.scratch import materialize

# Added to each feature's sum of squared deviations so that variances don't collapse with few or identical servers.
SMOOTHING = (100.0, 100.0, 0.25, 0.25, 0.25)

_NUM_FEATURES = len(PROFILE_FEATURES)


def infer_server_types(readings: DataFrame) -> DataFrame:
    """Return each server's `known_type`, `predicted_type` and `confidence`.

    `known_type` is null unless the server reports exactly one of the configured types.
    """
    types = lit(list(SERVER_TYPES))
    position = nullifzero(array_position(types, col("server_type"))).cast("int")
    known_type = when(
        F.min(position) == F.max(position), element_at(types, F.min(position))
    ).alias("known_type")
    profiles = materialize(server_profiles(readings, known_type))
    predictions = profiles.withColumn(
        "prediction", _held_out_prediction(_sums_per_type(profiles))
    )
    return predictions.select("server_id", "known_type", "prediction.*")


def held_out_accuracy(predictions: DataFrame) -> EvaluationMetrics:
    """Return the number of servers with a known type and the prediction accuracy on them."""
    metric_exprs = [
        "count(known_type) AS tested_servers",
        "avg(int(predicted_type = known_type)) AS accuracy",
    ]
    return predictions.selectExpr(*metric_exprs).first().asDict()


def _sums_per_type(profiles: DataFrame) -> np.ndarray:
    """Collect one 10x10 Gram matrix per configured type. The result size is independent of the fleet size."""
    terms = [f"zeroifnull({name})" for name in PROFILE_FEATURES] + [
        f"double({name} IS NOT NULL)" for name in PROFILE_FEATURES
    ]
    labelled = profiles.where("known_type IS NOT NULL").selectExpr(
        "known_type", f"array({', '.join(terms)}) AS terms"
    )
    matrix_rows = labelled.selectExpr("*", "posexplode(terms) AS (line, term)").groupBy(
        "known_type", "line"
    )
    product_sums = array([expr(f"sum(term * terms[{i}])") for i in range(len(terms))])

    gram_matrices = np.zeros((len(SERVER_TYPES), len(terms), len(terms)))
    for server_type, row_index, values in matrix_rows.agg(product_sums).collect():
        gram_matrices[SERVER_TYPES.index(server_type), row_index] = values
    return gram_matrices


def _held_out_prediction(gram_matrices: np.ndarray) -> Column:
    """Return the leave-one-out prediction as a struct of `predicted_type` and `confidence`.

    The einsum subscripts denote servers in the batch (s), server types (t) and features (i, j).
    """

    def fit(loo_gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.einsum("stii->sti", loo_gram[..., _NUM_FEATURES:, _NUM_FEATURES:])
        means = np.einsum(
            "stii->sti", loo_gram[..., :_NUM_FEATURES, _NUM_FEATURES:]
        ) / np.maximum(counts, 1)
        centring = np.eye(_NUM_FEATURES, 2 * _NUM_FEATURES) - means[
            ..., np.newaxis
        ] * np.eye(_NUM_FEATURES, 2 * _NUM_FEATURES, _NUM_FEATURES)
        scatter = (centring @ loo_gram @ centring.swapaxes(2, 3)).sum(axis=1) + np.diag(
            SMOOTHING
        )
        class_sizes = counts.max(axis=2)
        return (
            class_sizes,
            means,
            scatter / np.maximum(class_sizes.sum(axis=1), 1)[:, np.newaxis, np.newaxis],
        )

    @pandas_udf("predicted_type string, confidence double")
    def predict(known_type: pd.Series, profiles: pd.DataFrame) -> pd.DataFrame:
        features = profiles.fillna(0).to_numpy()
        present = profiles.notna().to_numpy()
        terms = np.hstack([features, present])
        type_mask = known_type.to_numpy()[:, np.newaxis] == SERVER_TYPES
        class_sizes, means, covariance = fit(
            gram_matrices - np.einsum("st,si,sj->stij", type_mask, terms, terms)
        )

        precision = np.linalg.inv(
            np.where(
                np.einsum("si,sj->sij", present, present),
                covariance,
                np.eye(_NUM_FEATURES),
            )
        )
        deviations = (features[:, np.newaxis] - means) * present[:, np.newaxis]
        distances = np.einsum("sti,sij,stj->st", deviations, precision, deviations)
        scores = np.where(
            class_sizes > 0,
            np.log(np.maximum(class_sizes, 1)) - distances / 2,
            np.finfo(float).min,
        )
        sum_exp = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame(
            {
                "predicted_type": np.take(SERVER_TYPES, scores.argmax(axis=1)),
                "confidence": 1 / sum_exp,
            }
        )

    return predict("known_type", struct(*PROFILE_FEATURES))
