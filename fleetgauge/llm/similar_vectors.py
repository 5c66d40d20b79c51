"""Near-duplicate embedding detection using an exact range join on angular distance.

Vectors are partitioned into cells by nearest pivot. Each vector also probes the cells where the triangle inequality
cannot rule out a match, and each cell is joined independently. Cells are grouped into buckets called *districts*
(Lu et al., VLDB 2012), so a vector is shuffled once per bucket, however many of its cells it probes. Buckets are split
into tiles of bounded size. Each pair is matched at most once, and tiles emit counts and spanning edges, not all pairs.

Vectors within half the threshold angle of a pivot form a separate *core* cell. They all match each other, so they
are counted rather than compared, which keeps the cost linear for large near-duplicate clusters. Further pruning
depends on the data: uniformly distributed high-dimensional vectors probe nearly every cell.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.components import (
    find_local_components,
    find_connected_components,
    with_component,
)
from fleetgauge.llm.corpus import deduplicate_by_id
from fleetgauge.llm.tasks import map_batches, map_groups
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import hash_sample
from fleetgauge.sources.scratch import materialize

# Tolerances for angles and single-precision cosines. They widen the bounds so rounding errors cannot drop a match.
_ANGLE_MARGIN = 1e-6
_COSINE_MARGIN = 1e-3

_ROW_BATCH_SIZE = 256
_HOST_BATCH_SIZE = 4096
_PIVOT_SAMPLE_FACTOR = 4
# Per-bucket limits: the maximum number of cells and the approximate number of vector elements.
_DISTRICT_CELLS = 16
_MAX_VALUES_PER_BUCKET = 1 << 22
_CELL_KEYS = ["dimensions", "cell"]
_BUCKET_KEYS = ["dimensions", "district"]


def similar_vector_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    block_vectors: int = 4096,
    max_pivots: int = 2048,
) -> DataFrame:
    """Group similar vectors, returning `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept`.

    Two vectors match if and only if they have the same dimension and their double-precision cosine similarity is at
    least `min_cosine`. Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Rows with a null id are dropped, and duplicate ids are resolved by embedding hash. Other columns are ignored.
    Pivots come from a sample of four times `max_pivots`; neither the pivots nor `block_vectors` affect the result.
    Empty input returns no rows.
    """
    input_df = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    if input_df.dtypes[1][1] != "array<float>":
        input_df = input_df.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    radius = math.acos(min_cosine)
    pivots = _choose_pivots(
        input_df, min(max_pivots, 1 + input_df.count() // block_vectors), radius
    )
    cells_per_bucket = _cells_per_district(
        pivots, block_vectors, input_df.sparkSession.sparkContext.defaultParallelism
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 8 * _ROW_BATCH_SIZE
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _assign_cells(
                    batch[start : start + chunk_size], pivots, radius, cells_per_bucket
                )

    deduplicated_df = deduplicate_by_id(input_df, "vec_id", xxhash64("embedding"))
    schema = f"{deduplicated_df.schema.toDDL()}, dimensions bigint, cell bigint, visits array<struct<district: int, cells: int>>"
    assigned_df = materialize(map_batches(deduplicated_df, assign_batches, schema))
    valid_df = assigned_df.filter("cell IS NOT NULL")
    cell_stats_df = valid_df.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("hosts"), F.min("vec_id").alias("first_host")
    )
    core_members_df = join_null_safe(
        valid_df, cell_stats_df.filter("cell % 2 = 0"), _CELL_KEYS
    )
    tile_matches_df = map_groups(
        _build_tiles(valid_df, cells_per_bucket, cells_per_bucket * block_vectors),
        "tile",
        lambda tile: _join_tile(tile, min_cosine, cells_per_bucket),
        "vec_id bigint, links bigint, root bigint",
    )
    matches_df = materialize(
        tile_matches_df.union(
            core_members_df.select("vec_id", col("hosts") - 1, "first_host")
        )
    )

    roots_df = find_connected_components(
        matches_df.filter("root < vec_id").selectExpr("vec_id AS node", "root")
    )
    match_counts_df = matches_df.groupBy("vec_id").agg(F.sum("links").alias("links"))
    grouped_df = with_component(
        assigned_df.select("vec_id").join(match_counts_df, "vec_id", "left"),
        "vec_id",
        roots_df,
        "component_id",
    )
    return grouped_df.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "component_id",
        "vec_id = component_id AS kept",
    )


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert vectors to zero-padded matrix rows. Invalid vectors become all-zero rows.

    Each row is scaled by a power of two, which adds no rounding error, so squaring does not overflow or underflow.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _choose_pivots(df: DataFrame, count: int, radius: float) -> np.ndarray:
    """Return up to `count` centroids of sampled neighborhoods of the given `radius`, most near-duplicates first."""
    sample = hash_sample(
        df, "vec_id", max(_ROW_BATCH_SIZE, _PIVOT_SAMPLE_FACTOR * count)
    ).toArrow()
    matrix = _to_scaled_matrix(sample["embedding"].combine_chunks())
    candidates = _normalize_rows(matrix[matrix.any(axis=1)])
    if not len(candidates):
        return np.ones((1, 1))

    chunks = _split_into_chunks(candidates, _ROW_BATCH_SIZE)
    neighbor_counts = np.concatenate(
        [(chunk @ candidates.T >= math.cos(radius / 2)).sum(axis=1) for chunk in chunks]
    )
    candidates, pivots = candidates[np.argsort(-neighbor_counts, kind="stable")], []
    while len(candidates) and len(pivots) < count:
        is_near = candidates @ candidates[0] > max(math.cos(radius) - _COSINE_MARGIN, 0)
        pivots.append(candidates[is_near].sum(axis=0))
        candidates = candidates[~is_near]
    return _normalize_rows(np.array(pivots))


def _cells_per_district(
    pivots: np.ndarray, block_vectors: int, parallelism: int
) -> int:
    """Return the number of cells per bucket that fits in a task, capped so bucket pairs keep all CPU cores busy."""
    num_pivots, dimensions = pivots.shape
    max_cells_per_task = _MAX_VALUES_PER_BUCKET // (block_vectors * dimensions)
    return max(
        1,
        min(
            _DISTRICT_CELLS,
            max_cells_per_task,
            num_pivots // math.ceil(math.sqrt(2 * parallelism)),
        ),
    )


def _assign_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, radius: float, cells_per_bucket: int
) -> pa.RecordBatch:
    """Add each valid vector's `cell` and `visits`: the buckets it probes, each with a bitmask of probed cells.

    Pivot p has core cell 2p and outer cell 2p + 1. Likewise, even buckets hold core cells and odd buckets outer cells.
    """
    unit_vectors = _normalize_rows(
        _to_scaled_matrix(batch["embedding"], pivots.shape[1])
    )
    is_valid = unit_vectors.any(axis=1)
    cosines = unit_vectors[:, : pivots.shape[1]] @ pivots.T
    angles = np.arccos(np.clip(cosines, -1, 1))
    nearest_pivot = cosines.argmax(axis=1, keepdims=True)
    pivot_ids = np.arange(len(pivots))
    nearest_angle = np.take_along_axis(angles, nearest_pivot, axis=1)
    in_core = nearest_angle <= radius / 2 - _ANGLE_MARGIN

    # A match in another pivot's cells is at least as close to that pivot as to this vector's nearest pivot. This bounds
    # both the angle difference (by the triangle inequality) and the distance to the hyperplane between the pivots.
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[nearest_pivot[:, 0]] @ pivots.T, 0)
    )
    max_plane_distance = math.sin(min(radius, math.pi / 2))
    is_candidate = (angles - nearest_angle <= 2 * radius + _ANGLE_MARGIN) & is_valid[
        :, None
    ]
    is_candidate &= (
        np.take_along_axis(cosines, nearest_pivot, axis=1) - cosines
        <= max_plane_distance * pivot_distances + _ANGLE_MARGIN
    )
    # Outer cells probe core cells. Two buckets of the same type, or two cells in a bucket, probe in one direction only.
    source_bucket = nearest_pivot // cells_per_bucket
    target_buckets = pivot_ids // cells_per_bucket
    is_probe_side = np.where(
        source_bucket == target_buckets,
        _should_probe(nearest_pivot, pivot_ids),
        _should_probe(source_bucket, target_buckets),
    )
    probes_core = (
        is_candidate
        & (angles <= 1.5 * radius + _ANGLE_MARGIN)
        & (~in_core | is_probe_side)
    )
    probes_outer = (
        is_candidate & ~in_core & (is_probe_side | (nearest_pivot == pivot_ids))
    )

    bits = (
        np.stack([probes_core, probes_outer], axis=2)
        << (pivot_ids % cells_per_bucket).astype(np.int32)[:, None]
    )
    masks = np.bitwise_or.reduceat(bits, pivot_ids[::cells_per_bucket], axis=1).reshape(
        len(batch), -1
    )
    bucket_ids = np.nonzero(masks)[1].astype(np.int32)
    probes = pa.StructArray.from_arrays(
        [bucket_ids, masks[masks > 0]], ["district", "cells"]
    )
    columns = {
        "dimensions": batch["embedding"].value_lengths().cast(pa.int64()),
        "cell": pa.array((2 * nearest_pivot + ~in_core)[:, 0], mask=~is_valid),
        "visits": pa.ListArray.from_arrays(
            lengths_to_offsets((masks > 0).sum(axis=1)).astype(np.int32), probes
        ),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _should_probe(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return True for exactly one ordering of two distinct ids, alternating by parity to balance the load."""
    return ((source + target) % 2 == 1) ^ (source > target)


def _build_tiles(
    assigned_df: DataFrame, cells_per_bucket: int, rows_per_side: int
) -> DataFrame:
    """Split buckets into tiles of about `rows_per_side` build rows (`hosts`) and as many probe rows (`guests`)."""
    vector_cols = ["vec_id", "embedding", "dimensions", "cell"]
    build_df = assigned_df.selectExpr(
        *vector_cols,
        f"int(cell div {2 * cells_per_bucket} * 2 + cell % 2) AS district",
        "0 AS cells",
    )
    combined_df = build_df.union(
        assigned_df.selectExpr(*vector_cols, "inline(visits)")
    ).withColumn("is_host", col("cells") == 0)
    bucket_sizes_df = combined_df.groupBy(*_BUCKET_KEYS).agg(
        expr("count_if(is_host) AS hosts"), expr("count_if(!is_host) AS guests")
    )
    block_counts_df = bucket_sizes_df.filter("hosts > 0 AND guests > 0").selectExpr(
        *_BUCKET_KEYS,
        *[
            f"greatest(1L, bigint(round({role}s / {rows_per_side}))) AS {role}_blocks"
            for role in ("host", "guest")
        ],
    )
    replicated_df = join_null_safe(
        combined_df, materialize(block_counts_df), _BUCKET_KEYS
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), if(is_host, host_blocks, guest_blocks)) AS own",
        "explode(sequence(0L, if(is_host, guest_blocks, host_blocks) - 1)) AS other",
    )
    tile_key = expr(
        "struct(dimensions, district, if(is_host, own, other) AS hosts, if(is_host, other, own) AS guests)"
    )
    return replicated_df.select(
        tile_key.alias("tile"), "vec_id", "embedding", "cell", "cells"
    )


def _split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _iter_candidate_blocks(
    tile: pa.RecordBatch, min_cosine: float, cells_per_bucket: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each cell, yield blocks of probe and build row indices that pass a single-precision cosine prefilter."""
    cell_ids = tile["cell"].to_numpy()
    probe_masks = tile["cells"].to_numpy()
    matrices = (
        _to_scaled_matrix(tile["embedding"].take(row_idx))
        for row_idx in _split_into_chunks(np.arange(len(tile)), _HOST_BATCH_SIZE)
    )
    vectors_f32 = np.concatenate(
        [_normalize_rows(matrix).astype(np.float32) for matrix in matrices]
    )
    for cell in np.unique(cell_ids[probe_masks == 0]):
        all_probe_idx = np.flatnonzero(
            probe_masks >> (cell // 2 % cells_per_bucket) & 1
        )
        for build_idx in _split_into_chunks(
            np.flatnonzero((probe_masks == 0) & (cell_ids == cell)), _HOST_BATCH_SIZE
        ):
            build_vectors_f32 = vectors_f32[build_idx].T
            for probe_idx in _split_into_chunks(all_probe_idx, _ROW_BATCH_SIZE):
                is_candidate = (
                    vectors_f32[probe_idx] @ build_vectors_f32
                    >= min_cosine - _COSINE_MARGIN
                )
                if (has_candidate := is_candidate.any(axis=1)).any():
                    yield probe_idx[has_candidate], build_idx[
                        is_candidate[has_candidate].any(axis=0)
                    ]


def _join_tile(table: pa.Table, min_cosine: float, cells_per_bucket: int) -> pa.Table:
    """Join a tile's probe and build rows, returning each matched vector's match count and smallest connected id."""
    (tile,) = table.sort_by("vec_id").combine_chunks().to_batches()
    ids = tile["vec_id"].to_numpy()
    cell_ids = tile["cell"].to_numpy()
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for probe_idx, build_idx in _iter_candidate_blocks(
        tile, min_cosine, cells_per_bucket
    ):
        probe_vectors = _to_scaled_matrix(tile["embedding"].take(probe_idx))
        build_vectors = _to_scaled_matrix(tile["embedding"].take(build_idx))
        is_match = (
            probe_vectors
            @ build_vectors.T
            / np.sqrt(
                np.outer((probe_vectors**2).sum(axis=1), (build_vectors**2).sum(axis=1))
            )
            >= min_cosine
        )
        # A vector is on both sides of the join in its own cell, so exclude self-matches and mirrored pairs.
        is_match &= (cell_ids[probe_idx, None] != cell_ids[build_idx[0]]) | (
            ids[probe_idx, None] < ids[build_idx]
        )
        match_counts[probe_idx] += is_match.sum(axis=1)
        match_counts[build_idx] += is_match.sum(axis=0)
        probe_pos, build_pos = np.nonzero(
            is_match & (roots[probe_idx, None] != roots[build_idx])
        )
        merged_roots, new_roots = find_local_components(
            roots[probe_idx[probe_pos]], roots[build_idx[build_pos]]
        )
        roots[merged_roots] = new_roots
        roots = roots[roots]
    return pa.table({"vec_id": ids, "links": match_counts, "root": ids[roots]}).filter(
        match_counts > 0
    )
