"""Column profiling and validation failure counts for raw bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from fleetgauge.functions import clock, health, validation
from fleetgauge.operators.joins import union_all
from fleetgauge.schemas import LABEL_COLUMNS, METRICS

# Maps each violation count in the validation report to the column being validated.
_VIOLATION_COLUMNS = {
    "null_timestamp": "timestamp",
    "null_server_id": "server_id",
    "bad_cpu": "cpu_usage",
    "bad_memory": "memory_usage",
    "bad_disk_io": "disk_io",
    "bad_network_in": "network_in",
    "bad_network_out": "network_out",
}


def validation_report(bronze: DataFrame) -> DataFrame:
    """Count the violations of each rule and the total rejected rows per ingest date and location."""
    grouped = bronze.groupBy(
        clock.utc_date("ingest_timestamp").alias("ingest_date"), "location"
    )
    counts = grouped.agg(
        count("*").alias("total_rows"),
        *[
            count_if(validation.fails_rule(column)).alias(name)
            for name, column in _VIOLATION_COLUMNS.items()
        ],
        count_if(~validation.is_valid()).alias("rejected_rows"),
    )
    return counts.withColumn(
        "rejected_percentage", health.percentage("rejected_rows", "total_rows")
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each bronze column with exact null, distinct and non-finite counts and min/max values.

    Each column is scanned once to build value counts, from which all statistics are derived.
    """
    weighted_rows = bronze.withColumn("copies", lit(1))
    finite_value = validation.finite_or_null("value")
    metric_profile = _profile_column_group(
        weighted_rows,
        METRICS,
        expr("sum(if(isnan(value), copies, 0)) AS nan_rows"),
        expr("sum(if(abs(value) = double('inf'), copies, 0)) AS infinite_rows"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
    )
    timestamp_profile = _profile_column_group(
        weighted_rows,
        ("timestamp", "ingest_timestamp"),
        expr("min(value) AS min_time"),
        expr("max(value) AS max_time"),
    )
    label_profile = _profile_column_group(
        bronze.groupBy(*LABEL_COLUMNS).agg(count("*").alias("copies")),
        LABEL_COLUMNS,
        expr("sum(if(value = '', copies, 0)) AS empty_rows"),
        expr("bigint(max(length(value))) AS max_length"),
    )
    return union_all([metric_profile, timestamp_profile, label_profile])


def _profile_column_group(
    df: DataFrame, columns: tuple[str, ...], *agg_exprs: Column
) -> DataFrame:
    """Profile columns of the same data type, weighting each row by `copies`."""
    # A zero-weight placeholder row keeps every column in the report when the table is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("copies")
    )
    unpivoted = union_all([df, placeholder]).unpivot(
        "copies", list(columns), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.sum("copies").alias("copies")
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
        expr("count(value) AS distinct_values"),
        *agg_exprs,
    )
