"""Connected components of a graph, each labelled with its minimum node id.

Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every component is a star. Each step
uses map-side partial aggregation and a join that Spark splits on skewed keys, so no task needs a whole
component. Between iterations, each task merges its partition's local components, so dense ones converge immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from fleetgauge.llm.tasks import map_batches
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum id, as `root`. Input edges must have `root` less than `node`."""
    while True:
        # Sort so that a retried task merges exactly the same edges.
        sorted_edges = _large_star(_small_star(edges)).sortWithinPartitions(
            "node", "root"
        )
        edges = materialize(
            map_batches(sorted_edges, _merge_partition_edges, EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(edges):
            return edges


def with_component(
    df: DataFrame, key: str, components: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the root of `key` from `find_connected_components`, falling back to `key` itself."""
    joined = join_null_safe(
        df, components.select(col("node").alias(key), "root"), [key], "left"
    )
    return joined.withColumn(name, coalesce("root", key)).drop("root")


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of an in-memory edge list and the minimum id in each node's component."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parents = (
        indices[: len(left)],
        indices[len(left) :],
        np.arange(len(ids)),
    )
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return ids, ids[parents]


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_null_safe(edges, min_roots, ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .selectExpr("node AS root", "smallest")
    )
    return join_null_safe(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, roots = find_local_components(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every `node` has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    return (
        endpoints.groupBy("id")
        .agg(expr("max(is_node) * count(*) AS uses"))
        .filter("uses > 1")
        .isEmpty()
    )
