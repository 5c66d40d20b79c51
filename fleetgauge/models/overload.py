"""Warning an hour ahead that a server will be overloaded, by one logistic regression for the whole fleet."""

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, expr

from fleetgauge.concurrency import run_concurrently
from fleetgauge.functions import clock
from fleetgauge.functions.health import HIGH_UTILIZATION, MIDDLE_BAND
from fleetgauge.models.convergence import MAX_STEPS, check_convergence
from fleetgauge.models.evaluation import EvaluationMetrics
from fleetgauge.operators.hours import (
    cumulative_hour_window,
    group_by_server_hour,
    server_hour_window,
)
from fleetgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

# An hour is overloaded when at least this fraction of its readings show high utilization.
OVERLOAD_RATIO_THRESHOLD = 0.5

# Mean usage at which normal noise starts to push readings over the high-utilization threshold.
NEAR_OVERLOAD_THRESHOLD = 75

REGULARIZATION = 1e-3

# Round weights to this many decimals for reproducibility. Further digits depend on summation order.
WEIGHT_DECIMALS = 5

_LABEL_EXPR = "double(next_overloaded) AS label"


def build_hourly_examples(readings: DataFrame) -> DataFrame:
    """Build one example per server-hour, with the `features` available at the end of that hour.

    The label `next_overloaded` is null if the following hour has no readings.
    """
    hourly = group_by_server_hour(readings).agg(
        expr("count(*) AS readings"),
        expr("count_if(is_high_utilization) / count(*) AS high_share"),
        expr(
            f"count_if(cpu_usage > {HIGH_UTILIZATION} AND memory_usage > {HIGH_UTILIZATION}) AS spikes"
        ),
        expr(
            "max(if(is_high_utilization, timestamp, NULL)) <=> max(timestamp) AS ends_high"
        ),
        expr(f"coalesce(avg(cpu_usage), {MIDDLE_BAND}) AS cpu"),
        expr(f"coalesce(avg(memory_usage), {MIDDLE_BAND}) AS memory"),
    )

    def rolling_mean(start_offset: int, end_offset: int, column: str) -> Column:
        return coalesce(
            avg(column).over(
                server_hour_window().rangeBetween(start_offset, end_offset)
            ),
            column,
        )

    features = array(
        # Indicators of an ongoing overload. Unlike an overload, a transient spike affects CPU and memory together.
        "high_share",
        expr("spikes / readings"),
        expr("double(ends_high)"),
        rolling_mean(-2, -1, "high_share"),
        # Proximity to the high-utilization threshold.
        "cpu",
        "memory",
        expr("greatest(cpu, memory)"),
        expr(f"greatest(cpu, memory, {NEAR_OVERLOAD_THRESHOLD})"),
        # Daily seasonality: load around the target hour on the previous day.
        rolling_mean(-24, -22, "high_share"),
        rolling_mean(-24, -22, "cpu"),
        # Historical overload rate, and the fraction of hours so sparse that one high reading would count as overload.
        F.log(
            expr(f"avg(int(high_share >= {OVERLOAD_RATIO_THRESHOLD}))").over(
                cumulative_hour_window()
            )
            + 0.01
        ),
        expr(f"avg(int(readings * {OVERLOAD_RATIO_THRESHOLD} <= 1))").over(
            cumulative_hour_window()
        ),
    )
    next_high_share = F.max("high_share").over(server_hour_window().rangeBetween(1, 1))
    next_overloaded = (next_high_share >= OVERLOAD_RATIO_THRESHOLD).alias(
        "next_overloaded"
    )
    return hourly.select(
        "server_id", "hour", "high_share", next_overloaded, features.alias("features")
    )


def predict_overload_risk(readings: DataFrame, day: clock.Day | None) -> DataFrame:
    """Predict next-hour overload risk for each labelled server-hour of `day`, training on earlier dates.

    Falls back to the current hour's `high_share` if the training data does not contain both classes.
    """
    first_hour = clock.first_hour_of(day)
    examples = materialize(
        build_hourly_examples(readings).filter("next_overloaded IS NOT NULL")
    )
    training = examples.filter(col("hour") < first_hour - 1)
    risk = _fit_risk_model(training)
    return examples.filter(col("hour").between(first_hour, first_hour + 23)).select(
        "server_id",
        clock.start_of_hour(col("hour")).alias("hour_start"),
        "high_share",
        "next_overloaded",
        risk.alias("risk"),
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over `features`."""
    if not _has_both_classes(examples):
        log.warning(
            "The history does not show both outcomes, so the risk is just the hour's share of high readings."
        )
        return col("high_share")
    labelled = examples.select(
        array_to_vector("features").alias("features"), expr(_LABEL_EXPR)
    )
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_STEPS).fit(labelled)
    check_convergence("logistic regression", model.summary.totalIterations)
    intercept, *weights = (
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(
        examples.selectExpr("min(next_overloaded) != max(next_overloaded)").first()[0]
    )


def ranking_quality(risks: DataFrame) -> EvaluationMetrics:
    """Return the ROC AUC of the predicted risk and of the persistence baseline `high_share`."""
    score_cols = {"risk_auc": "risk", "high_share_auc": "high_share"}
    if not _has_both_classes(risks):
        return dict.fromkeys(score_cols)
    labelled = risks.selectExpr(*score_cols.values(), _LABEL_EXPR)
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        for column in score_cols.values()
    ]
    aucs = run_concurrently(
        risks.sparkSession,
        *[partial(evaluator.evaluate, labelled) for evaluator in evaluators],
    )
    return dict(zip(score_cols, aucs))
