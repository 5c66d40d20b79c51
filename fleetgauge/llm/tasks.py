"""Helpers for running this package's Arrow kernels in Spark tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetgauge.llm.arrays import iter_batch_slices
from fleetgauge.shipping import ship_package


def sanitize_text(column: Column | str = "text") -> Column:
    """Prepare a text column for the kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array | list],
    result_type: str,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF, passing whole texts in batches of a few megabytes."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(texts[chunk]), arrow_type)
            for chunk in iter_batch_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, result_type)(sanitize_text(column))


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's record batches through `kernel`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `key` and apply `kernel` to each whole group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: kernel(group), schema)
