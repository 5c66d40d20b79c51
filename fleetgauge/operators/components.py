"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

A link is a hyperedge that connects any number of nodes and is never expanded into node pairs. Each
iteration rehashes the nodes and merges every node into the lowest-hash node in its neighbourhood. This
shrinks each component by a constant factor, so even a long chain takes only O(log n) iterations, each on
fewer rows.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from fleetgauge.operators.joins import join_null_safe
from fleetgauge.sources.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Given (`node`, `link`) rows, return the `component` of each node that shares a link with another node.

    Each component is identified by one of its nodes, chosen deterministically.
    """
    mappings = []
    for seed in itertools.count():
        contracted = materialize(
            _contract_graph(memberships.select("node", "link").distinct(), seed)
        )
        mappings.append(contracted.select("node", "component").distinct())
        if contracted.isEmpty():
            break
        memberships = contracted.selectExpr("component AS node", "link")

    components = mappings.pop().limit(0)
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = join_null_safe(mapping, next_mapping, ["component"], "left")
        components = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _contract_graph(memberships: DataFrame, seed: int) -> DataFrame:
    """Run one contraction step: drop single-node links and add the `component` each remaining node merges into."""
    rank_key = struct(xxhash64(lit(seed), "node").alias("rank"), "node")
    link_stats = memberships.groupBy("link").agg(
        F.min(rank_key).alias("first"), count("*").alias("nodes")
    )
    linked_nodes = join_null_safe(memberships, link_stats.filter("nodes > 1"), ["link"])
    representatives = linked_nodes.groupBy("node").agg(
        F.min("first").node.alias("component")
    )
    return join_null_safe(linked_nodes, representatives, ["node"]).select(
        "node", "link", "component"
    )
