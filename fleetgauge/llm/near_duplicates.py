"""Near-duplicate detection using bottom-k MinHash sketches.

1. A sketch keeps the smallest values of one hash function. Documents with identical shingle sets are deduplicated.
2. An inverted index of sketch values finds overlapping documents. Near-duplicates share many values, so a document is
   indexed only under its rarest ones (prefix filtering). Posting lists that remain oversized, as with boilerplate
   pages, are refined by applying the same filter to the full shingle sets. This is more selective and loses no pairs.
3. Candidates are grouped into *tiles* of bounded size, where pairs are filtered by the union-sketch estimate and
   verified by exact Jaccard similarity. Tiles emit spanning edges, never all pairs.

Tiling runs in two passes. The first takes linear time and connects dense clusters, regardless of how many duplicates
they contain. The second checks all remaining candidate pairs, skipping those already in the same component.
"""

import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from fleetgauge.llm import shingles
from fleetgauge.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    with_component,
)
from fleetgauge.llm.corpus import deduplicate_by_id, temp_column_name
from fleetgauge.llm.shingles import SimilarityConfig
from fleetgauge.llm.tasks import map_groups, map_texts, sanitize_text
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.sources.scratch import materialize

BLOCK_DOCUMENTS = 400

# When sizing blocks, a long document counts as one document per this many shingles.
_SHINGLES_PER_DOCUMENT = 1000


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the smallest id in its group) and `kept` flag.

    Texts are compared in full. Null, empty and blank texts never match. Rows with a null id are dropped, and rows
    sharing an id are deduplicated using the text hash as the tiebreaker. Other columns are ignored. Each task holds
    two blocks of about `block_documents` documents at a time; this setting does not affect the result.
    Empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), _content_version().alias("version"), "text"
    )
    sketches = materialize(_compute_sketches(texts, config, config.sketch_size))
    members = materialize(
        _with_canonical_ids(
            deduplicate_by_id(sketches.drop("sketch"), "doc_id", "version")
        )
    )
    canonical_docs = members.filter("doc_id = original").drop("original")

    canonical_sketches = _select_documents(sketches.drop("n_shingles"), canonical_docs)
    postings = materialize(
        _build_prefix_postings(
            canonical_sketches, config.percent, config.needed_matches
        )
    )
    candidates = materialize(
        _select_documents(
            texts, _assign_neighbourhoods(postings, canonical_docs, block_documents)
        )
    )
    if not (oversized_list_docs := candidates.filter("is_crowded")).isEmpty():
        postings = materialize(
            _refine_oversized_lists(
                postings, oversized_list_docs, config, block_documents
            )
        )
        remaining = _assign_neighbourhoods(postings, canonical_docs, block_documents)
        candidates = materialize(
            _select_documents(candidates.select(texts.columns), remaining)
        )

    initial_components = find_connected_components(
        _compare_within_tiles(_build_initial_tiles(candidates), config)
    )
    assignments = with_component(
        candidates.drop("text"), "doc_id", initial_components, "component"
    )
    blocks = materialize(_blocks(assignments, block_documents))
    remaining_edges = _compare_within_tiles(
        _build_remaining_tiles(blocks, postings, candidates), config
    )
    components = (
        initial_components
        if remaining_edges.isEmpty()
        else find_connected_components(initial_components.union(remaining_edges))
    )

    grouped = with_component(members, "original", components, "component_id")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document that `find_near_duplicate_groups` marks as `kept`."""
    id_col = temp_column_name()
    retained_ids = (
        find_near_duplicate_groups(documents, config)
        .filter("kept")
        .select(col("doc_id").alias(id_col))
    )
    return deduplicate_by_id(
        documents.join(retained_ids, col("doc_id") == col(id_col), "left_semi"),
        "doc_id",
        _content_version(),
    )


def _content_version() -> Column:
    """Return a content hash that distinguishes texts with the same id."""
    return xxhash64("text")


def _select_documents(df: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return df.join(selected_docs, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, size: int
) -> DataFrame:
    """Replace each text with its `n_shingles`, the `digest` of its shingle set and its bottom-k `sketch`."""
    sketch = map_texts(
        "text",
        lambda batch: shingles.compute_minhash_sketches(
            batch, config.shingle_words, size
        ),
        "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>",
    )
    return texts.withColumn("set", sketch).select("doc_id", "version", "set.*")


def _with_canonical_ids(digests: DataFrame) -> DataFrame:
    """Add `original`, the smallest `doc_id` with the same non-empty shingle set."""
    canonical_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    joined = join_null_safe(digests, canonical_ids, ["digest"], "left")
    return joined.selectExpr(
        "doc_id", "version", "n_shingles", "coalesce(original, doc_id) AS original"
    )


def _build_prefix_postings(
    sketches: DataFrame, percent: int, min_matches: int
) -> DataFrame:
    """Build a prefix-filtered inverted index as (`value`, `doc_id`) rows.

    If two sketches share n values, the rarest of these is not among the n - 1 most frequent values of either.
    """
    min_overlap = expr(f"least((n_shingles * {percent} + 99) div 100, {min_matches})")
    postings = sketches.select(
        "doc_id", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    frequencies = postings.groupBy("value").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "value")
    shared_postings = join_null_safe(postings, frequencies, ["value"])
    ranked = shared_postings.withColumn("place", row_number().over(frequency_window))
    return ranked.filter("place >= needed").select("value", "doc_id")


def _find_shared_postings(postings: DataFrame, block_documents: int) -> DataFrame:
    """Return postings from multi-entry lists, with each list's minimum id hash and whether it exceeds a block."""
    list_stats = postings.groupBy("value").agg(
        F.min(xxhash64("doc_id")).alias("leader"), count("*").alias("entries")
    )
    list_stats = list_stats.filter("entries > 1").withColumn(
        "is_crowded", col("entries") > block_documents
    )
    return join_null_safe(postings, list_stats, ["value"])


def _refine_oversized_lists(
    postings: DataFrame,
    oversized_list_docs: DataFrame,
    config: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Replace oversized posting lists with prefix postings built from their documents' full shingle sets."""
    shingle_sets = materialize(
        _compute_sketches(oversized_list_docs, config, sys.maxsize)
    )
    short_lists = (
        _find_shared_postings(postings, block_documents)
        .filter("NOT is_crowded")
        .select(postings.columns)
    )
    return short_lists.union(
        _build_prefix_postings(shingle_sets, config.percent, sys.maxsize)
    )


def _assign_neighbourhoods(
    postings: DataFrame, canonical_docs: DataFrame, block_documents: int
) -> DataFrame:
    """Return documents that share a posting list, with their weight (`room`), `neighbourhood` and its `tiles` count.

    The neighbourhood key is the minimum id hash across a document's posting lists. Near-duplicates usually share it.
    """
    postings_by_doc = _find_shared_postings(postings, block_documents).groupBy("doc_id")
    assignments = postings_by_doc.agg(
        F.min("leader").alias("neighbourhood"), F.max("is_crowded").alias("is_crowded")
    )
    assignments = assignments.join(canonical_docs, "doc_id").withColumn(
        "room", ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    )
    tile_counts = assignments.groupBy("neighbourhood").agg(
        ceil(F.sum("room") / block_documents).alias("tiles")
    )
    return join_null_safe(assignments, tile_counts, ["neighbourhood"])


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per small neighbourhood. In large ones, hash each document to up to two tiles so they overlap."""
    tile_hashes = [
        xxhash64("neighbourhood", pmod(xxhash64("doc_id", lit(salt)), col("tiles")))
        for salt in (1, 2)
    ]
    tile = explode(array_distinct(array(*tile_hashes)))
    return candidates.select(
        tile.alias("tile"), col("doc_id").alias("component"), "text"
    )


def _blocks(assignments: DataFrame, block_documents: int) -> DataFrame:
    """Partition documents into comparison groups (`party`), then split each group into blocks of bounded size.

    A small neighbourhood, or a component that fills a block, forms a `settled` group that needs no further internal
    comparison. The rest of a large neighbourhood forms a group that must still be compared with itself.
    """
    keys = ["neighbourhood", "component"]
    size_flags = assignments.groupBy(*keys).agg(
        (F.sum("room") >= block_documents).alias("is_large")
    )
    groups = join_null_safe(assignments, size_flags, keys).withColumns(
        {
            "party": xxhash64("neighbourhood", when(col("is_large"), col("component"))),
            "settled": expr("tiles = 1 OR is_large"),
        }
    )
    block_counts = groups.groupBy("party").agg(
        ceil(F.sum("room") / block_documents).alias("blocks")
    )
    block = xxhash64("party", pmod(xxhash64("doc_id"), col("blocks"))).alias("block")
    return join_null_safe(groups, block_counts, ["party"]).select(
        "doc_id", "component", "party", "settled", block
    )


def _build_remaining_tiles(
    blocks: DataFrame, postings: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build a tile for each pair of blocks that share a posting list, unless both are in the same `settled` group."""
    block_postings = materialize(
        postings.join(blocks, "doc_id")
        .select("value", "party", "settled", "block")
        .distinct()
    )
    other_postings = block_postings.selectExpr(
        "value", "party AS other_party", "block AS other_block"
    )
    # Join groups before blocks to avoid enumerating the block pairs within a `settled` group.
    group_matches = join_null_safe(
        block_postings, other_postings.drop("other_block").distinct(), ["value"]
    )
    group_matches = group_matches.filter(
        "party < other_party OR party = other_party AND NOT settled"
    )
    block_pairs = join_null_safe(
        group_matches, other_postings, ["value", "other_party"]
    )
    block_pairs = block_pairs.filter("party < other_party OR block <= other_block")
    tiles = block_pairs.selectExpr(
        "array_distinct(array(block, other_block)) AS both"
    ).distinct()
    members = blocks.join(candidates.select("doc_id", "text"), "doc_id")
    tile_blocks = tiles.select(
        xxhash64("both").alias("tile"), explode("both").alias("block")
    )
    return join_null_safe(members, tile_blocks, ["block"]).select(
        "tile", "component", "text"
    )


def _compare_within_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between components that have near-duplicates in the same tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        roots = shingles.merge_near_copies(
            tile["text"].combine_chunks(), components, config
        )
        return pa.table(
            {
                "node": components[components != roots],
                "root": roots[components != roots],
            }
        )

    return materialize(
        map_groups(
            tiles.withColumn("text", sanitize_text()), "tile", find_edges, EDGE_SCHEMA
        )
    )
