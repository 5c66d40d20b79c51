"""Word shingle sets, bottom-k MinHash sketches, and near-duplicate detection within a bounded batch of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    splitmix64,
    iter_batch_slices,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    `miss_rate` is the false negative rate of the sketch filter for a pair right at the threshold. It falls
    steeply for more similar pairs, and is zero when the union of both sets fits in one sketch.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    @cached_property
    def needed_matches(self) -> int:
        """Minimum number of hashes in the union sketch that two sets must share to be a candidate pair."""
        threshold = self.percent / 100
        size = self.sketch_size
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A non-blank text with fewer
    than `shingle_words` words produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
    )
    word_counts = row_sums(
        is_word, lengths_to_offsets(tokens.value_lengths().to_numpy())
    )

    # Zero-pad each text so that short texts still fill a shingle.
    offsets = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = np.fromiter(
        word_hashes, np.uint64
    )[words.indices.to_numpy()]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    hashes = splitmix64(hashes)

    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def compute_minhash_sketches(
    texts: pa.Array, shingle_words: int, sketch_size: int
) -> pa.StructArray:
    """Return each text's distinct shingle count, a digest of its shingle set, and its `sketch_size` smallest hashes."""
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sketches = [shingles[:sketch_size].view(np.int64) for shingles in shingle_sets]
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            pa.array(sketches, pa.list_(pa.int64())),
        ],
        ["n_shingles", "digest", "sketch"],
    )


def merge_near_copies(
    texts: pa.Array, components: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the components of near-duplicates, keeping the smallest id, and return each text's component.

    Every text must contain at least one word. Pairs already in the same component are skipped. Other pairs
    are compared exactly if they pass the sketch filter.
    """
    shingle_sets = [
        shingles
        for chunk in iter_batch_slices(texts)
        for shingles in compute_shingle_sets(texts[chunk], config.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    # Shingle ids are assigned in hash order; one extra sentinel id pads the sketches of small sets.
    unique_hashes, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    sketch_mask = np.arange(config.sketch_size) < sizes[:, None]
    sketches = np.full(sketch_mask.shape, len(unique_hashes))
    sketches[sketch_mask] = shingle_ids[
        concat_ranges(offsets[:-1], sketch_mask.sum(axis=1))
    ]

    components = components.copy()
    query_ranks = np.zeros(len(unique_hashes) + 1, np.int32)
    for i, size in enumerate(sizes[:-1]):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        if not len(candidates):
            continue
        query_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
        query_ranks[query_shingles] = np.arange(1, size + 1)
        candidates = candidates[
            _may_be_similar(
                query_ranks[sketches[candidates]], size + sizes[candidates], config
            )
        ]
        overlap = row_sums(
            query_ranks[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            > 0,
            lengths_to_offsets(sizes[candidates]),
        )
        query_ranks[query_shingles] = 0
        duplicates = candidates[
            100 * overlap >= config.percent * (size + sizes[candidates] - overlap)
        ]
        components_to_merge = components[np.append(duplicates, i)]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    return components


def _may_be_similar(
    ranks: np.ndarray, summed_sizes: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the candidates that may match the query set, using the union-sketch Jaccard estimate.

    `ranks` holds the 1-based rank in the query set of each candidate sketch value, or 0 if it is absent.
    """
    size = config.sketch_size
    in_both = (ranks > 0) & (ranks <= size)
    overlap = np.cumsum(in_both, axis=1, dtype=np.int32)
    rank_in_union = ranks + np.arange(1, size + 1, dtype=np.int32) - overlap
    matches = (in_both & (rank_in_union <= size)).sum(axis=1)
    union_sizes = summed_sizes - overlap[:, -1]
    return np.where(
        union_sizes <= size,
        100 * matches >= config.percent * union_sizes,
        matches >= config.needed_matches,
    )
