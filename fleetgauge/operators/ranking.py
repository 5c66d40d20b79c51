"""Ranks, running totals and exact quantiles that avoid processing a whole group in a single task.

A window partitioned by the group keys sorts each group in one task. Here each group is split into ordered
ranges instead, and only the per-range totals are brought together to compute each range's offset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    exists,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetgauge.operators.joins import join_null_safe
from fleetgauge.sources.scratch import materialize

Rank = Callable[[Column], Column]

# Percentiles used in reports: the median and two tail percentiles.
PERCENTILES = (50, 95, 99)

# Largest group that may be collected into one array; a task keeps at most 128 such arrays in memory.
MAX_SMALL_GROUP_ROWS = 20_000


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `max_rows` rows and the rows of larger groups (None if there are none)."""
    large_keys_df = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if large_keys_df.isEmpty():
        return df, None
    return join_null_safe(df, large_keys_df, keys, "left_anti"), join_null_safe(
        df, large_keys_df, keys, "left_semi"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `position`.

    Spark applies limits of up to 1000 in each task before the shuffle, so group size doesn't matter.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("position", position).filter(col("position") <= limit)
    return top_df.withColumn("position", col("position").cast("bigint"))


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the smallest hash of `key`.

    A plain top-k would send that many rows from every task to a single one, so a hash threshold filters
    out nearly all rows first.
    """
    key_hash = xxhash64(key)
    return (
        df.filter(key_hash <= compute_hash_threshold(sample_size, df.count()))
        .orderBy(key_hash, *df.columns)
        .limit(sample_size)
    )


def compute_hash_threshold(sample_size: int, num_keys: int) -> int:
    """Return a 64-bit hash cutoff that almost certainly keeps `sample_size` of `num_keys` distinct keys, and not many more."""
    return min(2**64 * (2 * sample_size + 50) // max(num_keys, 1), 2**64 - 1) - 2**63


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: dict[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total as `<name>` and its group total as `<name>_total`.

    An amount of 1 gives row numbers. `order` must be unique within a group. Groups are split by range
    partitioning, which gives evenly sized partitions regardless of skew. The partition boundaries come
    from a random sample, so the partitioned rows are materialized before being read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_piece", spark_partition_id())
    )
    partition_keys = [*keys, "_piece"]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: coalesce(f"_before_{name}", lit(0)) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    totals_df = join_null_safe(partitioned_df, offsets_df, partition_keys).withColumns(
        running_totals
    )
    return totals_df.drop("_piece", *[f"_before_{name}" for name in amounts])


def percentile_rank(percentile: int) -> Rank:
    """Return a function computing the nearest rank among n values, ceil(percentile * n / 100), in integer arithmetic."""
    return lambda count: call_function("div", count * percentile + 99, lit(100))


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct `value` per group as `copies`. Duplicates are combined by map-side aggregation."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def values_at_ranks(
    value_counts_df: DataFrame,
    keys: Sequence[str],
    ranks: dict[str, Rank],
    count_conditions: dict[str, Column] | None = None,
    resolution: int = 256,
) -> DataFrame:
    """Return each group's exact values at the given ascending ranks, from `count_values` output of finite numbers.

    Each rank is a function of `value_count`, the group's non-null count, which is also returned.
    `count_conditions` are predicates on `value` whose matching rows are counted in the same pass. Values are
    binned into log-scale buckets, `resolution` per factor of e, and only buckets containing a target rank are sorted.
    """
    value = col("value")
    count_conditions = {"value_count": value.isNotNull()} | (count_conditions or {})
    bucket = floor(signum(value) * log1p(F.abs(value)) * resolution)
    histogram_df = value_counts_df.withColumn("_band", bucket)
    bucket_keys = [*keys, "_band"]

    count_exprs = [
        F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    group_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("_band"))
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("value_count").over(
        group_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    buckets_df = histogram_df.groupBy(*bucket_keys).agg(*count_exprs)
    buckets_df = buckets_df.select(
        *bucket_keys,
        (cumulative_count - col("value_count")).alias("_before"),
        cumulative_count.alias("_through"),
        *[F.sum(name).over(unbounded_window).alias(name) for name in count_conditions],
    )

    target_ranks = {name: rank(col("value_count")) for name, rank in ranks.items()}
    first_rank = col("_before") + 1
    last_rank = col("_through")
    contains_rank = exists(
        array(*target_ranks.values()), lambda rank: rank.between(first_rank, last_rank)
    )
    candidates_df = join_null_safe(
        histogram_df,
        buckets_df.filter(contains_rank | (col("value_count") == 0)),
        bucket_keys,
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = candidates_df.withColumn(
        "_rank", col("_before") + F.sum("copies").over(bucket_window)
    )
    return ranked_df.groupBy(*keys, *count_conditions).agg(
        *[
            F.min(when(col("_rank") >= rank, value)).alias(name)
            for name, rank in target_ranks.items()
        ]
    )


def compute_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `value_count` and exact `median` of `value`, averaging the middle two for an even count."""
    middle_ranks = {
        "_lower": percentile_rank(50),
        "_upper": lambda count: percentile_rank(50)(count + 1),
    }
    middle_values_df = values_at_ranks(
        count_values(df, keys), keys, middle_ranks, resolution=2048
    )
    return middle_values_df.select(
        *keys, "value_count", ((col("_lower") + col("_upper")) / 2).alias("median")
    )
