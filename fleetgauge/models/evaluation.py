"""Publish model predictions together with their held-out evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EvaluationMetrics = dict[str, float | None]


def publish_with_metrics(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], EvaluationMetrics],
) -> DataFrame:
    """Overwrite table `name` with `predictions` and return the stored rows.

    The metrics returned by `evaluate` are logged and saved as table metadata.
    """
    table = warehouse.table(name, predictions.schema)
    snapshot = table.snapshot()
    staged = table.stage(predictions)
    stored_predictions = table.scan(staged)
    metrics = evaluate(stored_predictions)
    table.publish(snapshot, staged, snapshot.folders, metrics)
    log.info("Held-out quality of %s: %s", name, metrics)
    return stored_predictions
