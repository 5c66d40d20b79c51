"""Join and union helpers that treat a null label as an ordinary value."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` with null-safe equality, keeping only the left side's key columns.

    Also use this join when the left side may be skewed. No join hints are set: Spark broadcasts the
    right side if its runtime size allows, and otherwise splits the hot key's partition across tasks.
    Skew join optimization requires both sides to be shuffled for the join itself, which null-safe keys
    guarantee even when one side was just aggregated by the same columns.
    """
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
