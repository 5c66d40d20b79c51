"""Deterministic sampling of readings, stratified by location, server type and date.

Ordering by a content hash would select either all duplicates of a row or none, and random numbers would
make the sample depend on the file layout, so row positions are sampled instead. Rows in a stratum are
logically ordered by hash bucket and content. Bucket counts identify the buckets that contain a sampled
position, and only those buckets are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.operators.joins import join_null_safe
from fleetgauge.schemas import METRICS
from fleetgauge.sources.scratch import materialize

SAMPLE_SIZE = 100
DEFAULT_SEED = 42

_BUCKET_BITS = 11
_BUCKETS = 2**_BUCKET_BITS
_STRATUM_COLUMNS = ("location", "server_type", "metric_date")
_CONTENT_COLUMNS = ("server_id", "server_name", "timestamp", *METRICS)


def stratified_sample(
    readings: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `sample_size` readings per stratum uniformly without replacement, with sampling weights."""
    bucketed = readings.select(
        *_STRATUM_COLUMNS,
        *_CONTENT_COLUMNS,
        pmod(xxhash64(*_CONTENT_COLUMNS), lit(_BUCKETS)).alias("bucket"),
    )
    bucket_keys = [*_STRATUM_COLUMNS, "bucket"]
    sampled_buckets = materialize(
        _sample_buckets(
            bucketed.groupBy(bucket_keys).agg(count("*").alias("copies")),
            sample_size,
            seed,
        )
    )

    candidates = join_null_safe(bucketed, sampled_buckets, bucket_keys, "left_semi")
    row_counts = candidates.groupBy(bucketed.columns).agg(count("*").alias("copies"))
    cumulative_counts = row_counts.withColumn(
        "through",
        F.sum("copies").over(
            Window.partitionBy(bucket_keys).orderBy(*_CONTENT_COLUMNS)
        ),
    )
    return join_null_safe(cumulative_counts, sampled_buckets, bucket_keys).select(
        *_STRATUM_COLUMNS,
        explode(_hits().sample_number).alias("sample_number"),
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(sample_size))).alias(
            "sample_weight"
        ),
        *_CONTENT_COLUMNS,
    )


def _hits() -> Column:
    """Return the draws whose position is in the range (`through` - `copies`, `through`]."""
    return expr(
        "filter(draws, draw -> draw.place > through - copies AND draw.place <= through)"
    )


def _sample_buckets(bucket_counts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return up to `sample_size` buckets per stratum, each with its `draws` as bucket-relative positions."""
    preceding_window = (
        Window.partitionBy(*_STRATUM_COLUMNS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = bucket_counts.withColumn(
        "before", zeroifnull(F.sum("copies").over(preceding_window))
    )
    strata = bucket_offsets.groupBy(*_STRATUM_COLUMNS).agg(
        expr("sum(copies) AS stratum_rows"),
        expr("sort_array(collect_list(struct(before, bucket))) AS buckets"),
    )
    draws = strata.select(
        "*", posexplode(_sample_positions(sample_size, seed)).alias("draw", "place")
    )

    # Binary search for the last bucket whose offset is below the sampled position.
    search_steps = ", ".join(str(2**bit) for bit in reversed(range(_BUCKET_BITS)))
    bucket_index_sql = f"aggregate(array({search_steps}), 0, (at, step) -> if(get(buckets, at + step).before < place, at + step, at))"
    bucketed_draws = draws.selectExpr(
        *_STRATUM_COLUMNS,
        "stratum_rows",
        "draw",
        "place",
        f"inline(array(buckets[{bucket_index_sql}]))",
    )
    draws_by_bucket = bucketed_draws.groupBy(
        *_STRATUM_COLUMNS, "bucket", "stratum_rows"
    )
    return draws_by_bucket.agg(
        expr(
            "collect_list(struct(draw + 1L AS sample_number, place - before AS place)) AS draws"
        )
    )


def _sample_positions(sample_size: int, seed: int) -> Column:
    """Sample up to `sample_size` distinct positions uniformly from 1 to `stratum_rows` using Floyd's algorithm."""
    row_count = col("stratum_rows")

    def append_position(positions: Column, upper_bound: Column) -> Column:
        position = (
            pmod(xxhash64(lit(seed), *_STRATUM_COLUMNS, upper_bound), upper_bound) + 1
        )
        return array_append(
            positions,
            when(array_contains(positions, position), upper_bound).otherwise(position),
        )

    upper_bounds = sequence(greatest(row_count - sample_size + 1, lit(1)), row_count)
    return aggregate(upper_bounds, array().cast("array<bigint>"), append_position)
