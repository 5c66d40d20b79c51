"""Find servers whose CPU deviates from its daily seasonality at the same times, suggesting a shared cause.

This is an approximate nearest-neighbor search over an inverted file (IVF) index. Each server is assigned to the
nearest of a set of sampled centroids and probes the inverted lists of its nearest centroids. The number of probes
required depends on the fleet, so it is first tuned with a brute-force search for a sample of servers.

For the search, the fleet is hash-partitioned into a few shards of bounded size. Each tile pairs a query shard with
an index shard, so a series is shuffled once per shard and role (query or index), regardless of the probe count.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    expr,
    percentile,
    size,
    xxhash64,
)

from fleetgauge.functions.health import round_for_comparison
from fleetgauge.operators.hours import hourly_means
from fleetgauge.operators.ranking import hash_sample, top_per_group
from fleetgauge.shipping import ship_package
from fleetgauge.sources.scratch import materialize

NUM_PEERS = 3

# A server needs three days of hourly values and at least one residual larger than floating-point error.
MIN_HOURS = 72
MIN_RESIDUAL = 1e-6

SERVERS_PER_LIST = 2000
MAX_CENTROIDS = 4096

# Target number of hourly values per shard. Each task holds one shard in memory, at 16 bytes per value.
SHARE_VALUES = 2**24

# A peer counts toward recall if its similarity is within TOLERANCE of the true neighbor's. The probe count is tuned
# to reach TARGET_RECALL on the sampled servers.
TOLERANCE = 0.05
TARGET_RECALL = 0.97
RECALL_SAMPLE_SIZE = 400

_RANKING_BATCH_SIZE = 1000


def find_co_moving_servers(
    readings: DataFrame, peers: int = NUM_PEERS, list_servers: int = SERVERS_PER_LIST
) -> DataFrame:
    """Return each server's top `peers` neighbors, ranked by exact cosine similarity of their hourly CPU residuals.

    Probes 3 * sqrt(n) of the n inverted lists, or more if `tune_probe_count` requires it. With more than nine lists
    the search is approximate, but a returned peer's similarity is rarely over `TOLERANCE` below the true neighbor's.
    """
    ship_package(readings.sparkSession)
    vectors = materialize(build_residual_vectors(readings))
    num_lists = min(MAX_CENTROIDS, math.ceil(vectors.count() / list_servers))
    centroids = (
        hash_sample(vectors, "server_id", num_lists)
        .toArrow()["series"]
        .combine_chunks()
    )
    num_probes = math.ceil(3 * math.sqrt(num_lists))
    if num_probes < num_lists:
        num_probes = max(num_probes, tune_probe_count(vectors, centroids, peers))

    @arrow_udf("array<bigint>")
    def nearest_lists(series: pa.Array) -> pa.Array:
        chunks = (
            series[start : start + _RANKING_BATCH_SIZE]
            for start in range(0, len(series), _RANKING_BATCH_SIZE)
        )
        return pa.array(
            [
                row
                for chunk in chunks
                for row in _top_k_by_sort(
                    _cosine_similarities(chunk, centroids), num_probes
                )
            ],
            pa.list_(pa.int64()),
        )

    tiles = _build_tiles(
        vectors.withColumn("lists", nearest_lists("series")),
        _choose_shard_count(vectors),
    )
    search = partial(_search_tile, peers=peers, block_servers=list_servers)
    candidates = tiles.mapInArrow(
        search, "server_id string, peer_id string, similarity double"
    )
    order = [round_for_comparison("similarity").desc(), col("peer_id")]
    top_peers = top_per_group(
        candidates.filter("peer_id != server_id"), ["server_id"], order, peers
    )
    return top_peers.select("server_id", "position", "peer_id", "similarity")


def tune_probe_count(vectors: DataFrame, centroids: pa.ListArray, peers: int) -> int:
    """Return the minimum probe count that reaches `TARGET_RECALL` on a sample, measured against exact neighbors."""
    sample = hash_sample(
        vectors.withColumn("draw", xxhash64("server_id")), "draw", RECALL_SAMPLE_SIZE
    ).toArrow()
    sample_ids = sample["server_id"].to_numpy()
    sample_series = sample["series"].combine_chunks()
    list_ranks = 1 + np.argsort(
        _top_k_by_sort(_cosine_similarities(sample_series, centroids), len(centroids)),
        axis=1,
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + SERVERS_PER_LIST]
            for batch in batches
            for i in range(0, len(batch), SERVERS_PER_LIST)
        ):
            is_not_self = sample_ids[:, None] != chunk["server_id"].to_numpy(
                zero_copy_only=False
            )
            similarities = np.where(
                is_not_self,
                _cosine_similarities(sample_series, chunk["series"]),
                -np.inf,
            )
            # The k-th highest similarity in this chunk is a lower bound for the global top k.
            lower_bound = (
                np.sort(similarities, axis=1)[:, -peers, None]
                if len(chunk) >= peers
                else -np.inf
            )
            query_idx, candidate_idx = np.nonzero(
                is_not_self & (similarities >= lower_bound - TOLERANCE)
            )
            probes = list_ranks[
                query_idx,
                _top_k_by_sort(_cosine_similarities(chunk["series"], centroids), 1)[
                    candidate_idx, 0
                ],
            ]
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "similarity": similarities[query_idx, candidate_idx],
                    "probes": probes,
                }
            )

    candidates = materialize(
        vectors.mapInArrow(
            find_candidates, "trial bigint, similarity double, probes bigint"
        )
    )
    ground_truth = top_per_group(candidates, ["trial"], [desc("similarity")], peers)
    thresholds = ground_truth.selectExpr(
        "trial", "position AS place", f"similarity - {TOLERANCE} AS bar"
    )
    # Rank k counts as recalled once the probed lists contain k servers that meet its similarity threshold.
    matches = candidates.join(thresholds, "trial").filter("similarity >= bar")
    required_probes = top_per_group(
        matches, ["trial", "place"], [col("probes")], peers
    ).filter("position = place")
    return math.ceil(
        required_probes.agg(percentile("probes", TARGET_RECALL)).first()[0]
    )


def build_residual_vectors(readings: DataFrame) -> DataFrame:
    """Build each eligible server's `series` of residuals: hourly CPU minus its own mean for that hour of day."""
    hourly = hourly_means(readings, cpu="cpu_usage").repartition("server_id")
    seasonal_mean = avg("cpu").over(
        Window.partitionBy("server_id", expr("pmod(hour, 24)"))
    )
    servers = (
        hourly.withColumn("residual", col("cpu") - seasonal_mean)
        .groupBy("server_id")
        .agg(
            expr("sort_array(collect_list(struct(hour, residual))) AS series"),
            expr(
                f"count(*) >= {MIN_HOURS} AND max(abs(residual)) > {MIN_RESIDUAL} AS qualifies"
            ),
        )
    )
    return servers.filter("qualifies").drop("qualifies")


def _choose_shard_count(vectors: DataFrame) -> int:
    """Return the smallest shard count that gives each core a tile and limits shards to about `SHARE_VALUES` values."""
    total_values = vectors.agg(F.sum(size("series"))).first()[0] or 0
    return math.ceil(
        max(
            math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism),
            total_values / SHARE_VALUES,
        )
    )


def _build_tiles(vectors: DataFrame, num_shards: int) -> DataFrame:
    """Build one partition per pair of shards, with index rows sorted by inverted list, followed by query rows."""
    replicated = vectors.selectExpr(
        "server_id",
        "series.hour AS hours",
        "series.residual AS residuals",
        "lists",
        f"pmod(hash(server_id), {num_shards}) AS own",
        f"explode(sequence(0, {2 * num_shards - 1})) AS seat",
    ).withColumn("is_filed", col("seat") < num_shards)
    tile_id = expr(
        f"if(is_filed, own * {num_shards} + seat, (seat - {num_shards}) * {num_shards} + own)"
    )
    tiles = replicated.repartitionById(num_shards * num_shards, tile_id)
    return tiles.sortWithinPartitions(
        desc("is_filed"), col("lists")[0], "server_id"
    ).drop("own", "seat")


class _VectorBlock:
    """A block of L2-normalized server vectors, stored sparsely so that missing hours use no memory."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["server_id"].to_numpy(zero_copy_only=False)
        hours = batch["hours"].flatten().dictionary_encode()
        residuals = batch["residuals"].flatten().to_numpy()
        rows = np.repeat(np.arange(len(batch)), batch["hours"].value_lengths())
        self.hours = hours.dictionary.to_numpy()
        self._cells = rows * len(self.hours) + hours.indices.to_numpy()
        self._values = residuals / np.sqrt(np.bincount(rows, residuals**2))[rows]

    def matrix(self) -> np.ndarray:
        """Return a dense matrix with one row per entry in `ids` and one column per entry in `hours`."""
        dense = np.zeros(len(self.ids) * len(self.hours))
        dense[self._cells] = self._values
        return dense.reshape(len(self.ids), len(self.hours))


def _search_tile(
    batches: Iterable[pa.RecordBatch], peers: int, block_servers: int
) -> Iterator[pa.RecordBatch]:
    """Load a tile's index rows into memory, then stream its query rows against them."""
    index_blocks: list[tuple[int, _VectorBlock]] = []
    for batch in batches:
        is_index_row = batch["is_filed"].to_numpy(zero_copy_only=False)
        probe_lists = batch["lists"].flatten().to_numpy().reshape(len(batch), -1)
        for list_id in np.unique(probe_lists[is_index_row, 0]):
            members = batch.filter(is_index_row & (probe_lists[:, 0] == list_id))
            starts = range(0, len(members), block_servers)
            index_blocks += [
                (list_id, _VectorBlock(members[start : start + block_servers]))
                for start in starts
            ]
        for start in range(is_index_row.sum(), len(batch), SERVERS_PER_LIST):
            query_slice = slice(start, start + SERVERS_PER_LIST)
            # Fetch one extra neighbor, since a server may match itself.
            yield _search_inverted_lists(
                _VectorBlock(batch[query_slice]),
                probe_lists[query_slice],
                index_blocks,
                peers + 1,
            )


def _search_inverted_lists(
    queries: _VectorBlock,
    probe_lists: np.ndarray,
    index_blocks: list[tuple[int, _VectorBlock]],
    count: int,
) -> pa.RecordBatch:
    """Return each query's `count` nearest neighbors within its `probe_lists`. Ties are broken by the smaller id."""
    query_matrix = queries.matrix()
    top_similarities = np.full((len(queries.ids), count), -np.inf)
    peer_ids = np.full(top_similarities.shape, "", object)
    for list_id, block in index_blocks:
        rows = np.flatnonzero((probe_lists == list_id).any(axis=1))
        if not len(rows):
            continue
        _, query_cols, block_cols = np.intersect1d(
            queries.hours, block.hours, assume_unique=True, return_indices=True
        )
        similarities = (
            query_matrix[rows].take(query_cols, axis=1)
            @ block.matrix().take(block_cols, axis=1).T
        )
        can_improve = similarities.max(axis=1).round(9) >= top_similarities[
            rows, -1
        ].round(9)
        rows = rows[can_improve]
        similarities = similarities[can_improve]
        block_top_k = _top_k_by_selection(similarities, count)
        merged_similarities = np.hstack(
            [
                top_similarities[rows],
                np.take_along_axis(similarities, block_top_k, axis=1),
            ]
        )
        merged_ids = np.hstack([peer_ids[rows], block.ids[block_top_k]])
        merged_top_k = np.lexsort((merged_ids, -merged_similarities.round(9)))[
            :, :count
        ]
        top_similarities[rows] = np.take_along_axis(
            merged_similarities, merged_top_k, axis=1
        )
        peer_ids[rows] = np.take_along_axis(merged_ids, merged_top_k, axis=1)
    rows, ranks = np.nonzero(np.isfinite(top_similarities))
    return pa.record_batch(
        {
            "server_id": pa.array(queries.ids[rows], pa.string()),
            "peer_id": pa.array(peer_ids[rows, ranks], pa.string()),
            "similarity": np.clip(top_similarities[rows, ranks], -1, 1),
        }
    )


def _cosine_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise cosine similarities between the `left` and `right` series. Missing hours count as 0."""
    hours = np.union1d(left.flatten().field("hour"), right.flatten().field("hour"))

    def to_unit_vectors(series: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(series), len(hours)))
        points = series.flatten()
        rows = np.repeat(np.arange(len(series)), series.value_lengths())
        matrix[rows, np.searchsorted(hours, points.field("hour"))] = points.field(
            "residual"
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    return np.clip(to_unit_vectors(left) @ to_unit_vectors(right).T, -1, 1)


def _top_k_by_sort(similarities: np.ndarray, count: int) -> np.ndarray:
    """Return each row's top `count` column indices. Rounding keeps tie-breaking independent of summation order."""
    return np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :count].copy()


def _top_k_by_selection(similarities: np.ndarray, count: int) -> np.ndarray:
    """Return the same indices as `_top_k_by_sort`, using repeated argmax instead of a full sort."""
    remaining = similarities.round(9)
    top_k = np.empty((len(remaining), min(count, remaining.shape[1])), np.intp)
    for rank in range(top_k.shape[1]):
        top_k[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(remaining)), top_k[:, rank]] = -np.inf
    return top_k
