"""Corpus table readers and the row conventions shared by all operators.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `labels` has `doc_id` and `toxic`;
`embeddings` has `vec_id` and `embedding`. Extra columns are allowed. Every operator processes texts of any
length without truncation and returns an empty result for empty input.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, crc32, row_number

from fleetgauge.concurrency import ensure_parallelism
from fleetgauge.sources.datasets import dataset_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return ensure_parallelism(spark.read.parquet(dataset_path(data_dir, "documents")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents."""
    return spark.read.parquet(dataset_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings, one vector per row."""
    return spark.read.parquet(dataset_path(data_dir, "embeddings"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to `fold` out of `num_folds`. Assignment depends only on `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Deduplicate on `key`, keeping the first row according to `order_by`. Rows with a null key are dropped."""
    row_number_col = temp_column_name()
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(col(key).isNotNull() & (col(row_number_col) == 1)).drop(
        row_number_col
    )
