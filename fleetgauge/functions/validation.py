"""Validation rules that a bronze row must pass to count as a reading."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

from fleetgauge.schemas import PERCENT_METRICS, VOLUME_METRICS

# One predicate per validated column; none evaluates to null. Spark orders NaN above every number,
# so the upper bound rejects it for percentages, while volumes need an explicit NaN check.
RULES = {
    "timestamp": "timestamp IS NOT NULL",
    "server_id": "server_id IS NOT NULL",
    **{
        name: f"{name} IS NULL OR ({name} >= 0 AND {name} <= 100)"
        for name in PERCENT_METRICS
    },
    **{
        name: f"{name} IS NULL OR ({name} >= 0 AND NOT isnan({name}))"
        for name in VOLUME_METRICS
    },
}


def is_valid() -> Column:
    """Check whether the row passes every rule. Null metrics are allowed; one invalid metric fails the whole row."""
    return expr(" AND ".join(f"({rule})" for rule in RULES.values()))


def fails_rule(column: str) -> Column:
    """Check whether the row fails the validation rule for `column`."""
    return expr(f"NOT ({RULES[column]})")


def failed_columns() -> Column:
    """Return the comma-separated names of the columns that fail validation."""
    return concat_ws(",", *[when(fails_rule(column), column) for column in RULES])


def finite_or_null(metric: str) -> Column:
    """Replace NaN and infinite metric values with null."""
    return expr(f"if(abs({metric}) < double('inf'), {metric}, NULL)")
