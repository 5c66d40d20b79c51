"""Exact substring deduplication across documents, using byte-level suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *key* is its minimizer: the smallest hash of its
byte n-grams. Identical windows have the same key, and adjacent windows usually do too, so each text splits into
*fragments*, runs of windows that share a key. Suffixes are partitioned into shards by key. Each shard inserts its
fragments in batches, in document order, into a tiered index with a logarithmic number of suffix arrays.

Documents are hash-partitioned into blocks of a few megabytes, which exchange messages with the shards in two rounds:

1. Blocks send their keys to find which occur elsewhere. Unique keys cannot match, so their text is never sent.
2. Blocks send the remaining fragments, deduplicated, to find which windows occur in an earlier document.

Hashes are used only for partitioning and pruning; matches always compare bytes. Windows with a hot key are
partitioned individually by their own hash, to avoid skew from, say, a passage shared by a third of the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from fleetgauge.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    splitmix64,
    sliding_view,
)
from fleetgauge.llm.suffix_levels import TieredSuffixIndex
from fleetgauge.llm.tasks import map_groups

# Key statuses returned by a shard: found in one block, found in multiple blocks, or hot (too many windows).
_UNIQUE, _SHARED, _HOT = 0, 1, 2

_HASH_BATCH_SIZE = 1 << 15
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TaskSizes:
    """Partitioning and batching settings. They do not affect the result."""

    block_bytes: int = 4 << 20
    batch_windows: int = 1 << 17
    hot_windows: int = 1 << 19


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 50, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes (at least 8) that also occurs in a document with a smaller id.

    Returns one row per input row, with `doc_id`, `n_bytes`, `kept` (the remaining bytes; removal may split a
    multi-byte character) and `removed` (the maximal removed spans as `start` and `end` byte offsets).

    Matches are evaluated on the original input and never cross document boundaries. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Other columns are
    ignored. Empty input produces no rows.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes.")
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    total_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[
        0
    ]
    shards = math.ceil((total_bytes or 1) / sizes.block_bytes)
    # All three passes over the blocks reuse the same shuffle output.
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(shards)))

    def map_blocks(
        replies: DataFrame,
        func: Callable[[_DocumentBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            return func(
                _DocumentBlock(rows, min_bytes, shards), messages.sort_by("shard")
            )

        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(replies.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, schema)

    routing_ddl = "shard bigint, block bigint"
    keys = map_groups(
        blocks,
        "block",
        lambda rows: _DocumentBlock(rows, min_bytes, shards).keys(),
        f"{routing_ddl}, keys binary, loads binary",
    )
    statuses = map_groups(
        keys,
        "shard",
        lambda rows: _classify_keys(rows, sizes),
        f"{routing_ddl}, verdicts binary",
    )
    fragments = map_blocks(
        statuses,
        _DocumentBlock.fragments,
        f"{routing_ddl}, text binary, lengths binary, doc_ids binary",
    )
    repeats = map_groups(
        fragments,
        "shard",
        lambda rows: _find_repeats(rows, min_bytes, sizes),
        f"{routing_ddl}, repeats binary",
    )
    return map_blocks(
        statuses.unionByName(repeats, allowMissingColumns=True),
        _DocumentBlock.without_repeats,
        "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>",
    )


def _hash_strings(read_words: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash strings of `length` bytes. `read_words(offset)` returns each string's 8-byte word at that offset."""
    hashes = np.uint64(0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ (hashes >> 29) ^ read_words(offset)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return hashes


def _minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimizer of every full sliding window in `data`."""
    ngram_size = max(8, window_size * 2 // 5)
    words = sliding_view(data, "<u8")
    ngram_count = len(data) - ngram_size + 1
    min_hashes = _hash_strings(
        lambda offset: words[offset : offset + ngram_count], ngram_size
    )
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


class _DocumentBlock:
    """A block of documents, concatenated in id order and split into fragments.

    The block is rebuilt deterministically in every pass, so replies can be matched to requests by position.
    """

    def __init__(self, rows: pa.Table, window_size: int, shards: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._window, self._shards = window_size, shards
        self._data, self._offsets = flatten(self._rows["text"])
        keys = np.zeros(len(self._data) + 1, np.uint64)
        for start in range(0, len(self._data) - window_size + 1, _HASH_BATCH_SIZE):
            batch_keys = _minimizers(
                self._data[start : start + _HASH_BATCH_SIZE + window_size - 1],
                window_size,
            )
            keys[start : start + len(batch_keys)] = batch_keys

        window_start_limits = np.maximum(
            self._offsets[:-1], self._offsets[1:] - window_size + 1
        )
        is_boundary = run_start_mask(keys)
        is_boundary[self._offsets] = is_boundary[window_start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        is_valid = bounds[:-1] < window_start_limits[self._row_at(bounds[:-1])]
        self._starts = bounds[:-1][is_valid]
        self._window_counts = np.diff(bounds)[is_valid]
        self._keys, self._key_of_fragment = np.unique(
            self._routed(keys[self._starts]), return_inverse=True
        )

    def keys(self) -> pa.Table:
        """Build the round 1 messages: each distinct key with the log2 of its window count, rounded up."""
        window_counts = np.bincount(self._key_of_fragment, self._window_counts)
        loads = np.ceil(np.log2(np.maximum(window_counts, 32))).astype(np.uint8)
        bounds = run_offsets(self._keys >> 32)
        payload = {
            "keys": to_binary_array(self._keys.astype(np.uint32), bounds),
            "loads": to_binary_array(loads, bounds),
        }
        return self._messages(self._keys[bounds[:-1]] >> 32, payload)

    def fragments(self, replies: pa.Table) -> pa.Table:
        """Build the round 2 messages: the first occurrence of each fragment that may contain a duplicate."""
        starts, window_counts, shard_ids, first_indices = self._suspects(replies)
        is_first = first_indices == np.arange(len(starts))
        starts, lengths, shard_ids = (
            starts[is_first],
            window_counts[is_first] + self._window - 1,
            shard_ids[is_first],
        )
        data = self._data.tobytes()
        bounds = run_offsets(shard_ids)
        text = b"".join(
            [
                data[start:end]
                for start, end in zip(memoryview(starts), memoryview(starts + lengths))
            ]
        )
        payload = {
            "text": to_binary_array(
                np.frombuffer(text, np.uint8), lengths_to_offsets(lengths)[bounds]
            ),
            "lengths": to_binary_array(lengths.astype(np.uint32), bounds),
            "doc_ids": to_binary_array(self._id_at(starts), bounds),
        }
        return self._messages(shard_ids[bounds[:-1]], payload)

    def without_repeats(self, replies: pa.Table) -> pa.Table:
        """Return the deduplicated text and removed spans for each document in the block."""
        starts, window_counts, _, first_indices = self._suspects(replies)
        reply_offsets = lengths_to_offsets(
            window_counts * (first_indices == np.arange(len(starts)))
        )
        is_repeat = flatten(replies["repeats"], bool)[0][
            concat_ranges(reply_offsets[first_indices], window_counts)
        ]
        doc_ids = self._id_at(starts)
        is_repeat |= np.repeat(doc_ids[first_indices] < doc_ids, window_counts)
        is_repeat_start = np.zeros(len(self._data) + 1, bool)
        is_repeat_start[concat_ranges(starts, window_counts)] = is_repeat

        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
        )
        span_ends = span_ends + self._window - 1
        rows = self._row_at(span_starts)
        is_new_span = run_start_mask(rows) | (span_starts > np.roll(span_ends, 1))
        span_starts = span_starts[is_new_span]
        span_ends = span_ends[np.roll(is_new_span, -1)]
        rows = rows[is_new_span]

        bounds = np.concatenate(
            [[0], np.stack([span_starts, span_ends], axis=1).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(rows, np.arange(len(self._offsets)))
        spans = pa.StructArray.from_arrays(
            [span_starts - self._offsets[rows], span_ends - self._offsets[rows]],
            ["start", "end"],
        )
        output_offsets = self._offsets - lengths_to_offsets(
            row_sums(span_ends - span_starts, span_offsets)
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_bytes": np.diff(self._offsets),
                "kept": to_binary_array(self._data[keep_mask], output_offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )

    def _suspects(
        self, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate duplicates: fragments whose key occurs more than once, sorted by shard.

        Returns each candidate's start offset, window count, shard id and the index of the first identical candidate.
        """
        statuses = flatten(replies["verdicts"])[0][self._key_of_fragment]
        repeats_in_block = np.bincount(self._key_of_fragment)[self._key_of_fragment] > 1
        is_hot = statuses == _HOT
        is_unsplit = (repeats_in_block | (statuses == _SHARED)) & ~is_hot
        hot_starts = concat_ranges(self._starts[is_hot], self._window_counts[is_hot])
        words = sliding_view(self._data, "<u8")
        hot_window_keys = self._routed(
            _hash_strings(lambda offset: words[hot_starts + offset], self._window)
        )

        shard_ids = (
            np.concatenate(
                [self._keys[self._key_of_fragment[is_unsplit]], hot_window_keys]
            )
            >> 32
        )
        order = np.argsort(shard_ids, kind="stable")
        starts = np.concatenate([self._starts[is_unsplit], hot_starts])[order]
        window_counts = np.concatenate(
            [self._window_counts[is_unsplit], np.ones_like(hot_starts)]
        )[order]

        data, seen = self._data.tobytes(), {}
        spans = enumerate(
            zip(
                memoryview(starts),
                memoryview(starts + window_counts + self._window - 1),
            )
        )
        first_indices = np.fromiter(
            (seen.setdefault(data[start:end], i) for i, (start, end) in spans), np.int64
        )
        return starts, window_counts, shard_ids[order], first_indices

    def _routed(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys with the shard id in the upper 32 bits."""
        mixed = splitmix64(hashes)
        return ((mixed >> 32) % self._shards << 32 | mixed & 0xFFFFFFFF).astype(
            np.int64
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _id_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._rows["doc_id"].fill_null(_MAX_ID).to_numpy()[self._row_at(positions)]
        )

    def _messages(self, shards: np.ndarray, payload: dict[str, pa.Array]) -> pa.Table:
        return pa.table(
            {
                "shard": shards,
                "block": pa.repeat(self._rows["block"][0], len(shards)),
                **payload,
            }
        )


def _classify_keys(messages: pa.Table, sizes: TaskSizes) -> pa.Table:
    """Build a shard's round 1 replies, classifying each key as unique, shared or hot."""
    keys, bounds = flatten(messages["keys"], np.uint32)
    _, key_indices, block_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    window_counts = np.bincount(
        key_indices, np.exp2(flatten(messages["loads"])[0], dtype=float)
    )
    statuses = np.select(
        [window_counts > sizes.hot_windows, block_counts > 1], [_HOT, _SHARED], _UNIQUE
    ).astype(np.uint8)
    return messages.select(["shard", "block"]).append_column(
        "verdicts", to_binary_array(statuses[key_indices], bounds)
    )


def _find_repeats(messages: pa.Table, window_size: int, sizes: TaskSizes) -> pa.Table:
    """Build a shard's round 2 replies, flagging each window that occurs in an earlier document."""
    lengths, bounds = flatten(messages["lengths"], np.uint32)
    doc_ids = flatten(messages["doc_ids"], np.int64)[0]
    window_counts = lengths.astype(np.int64) - window_size + 1
    # Insert suffixes in document order so that the earliest match has the smallest document id.
    starts = lengths_to_offsets(lengths)[:-1]
    doc_order = np.argsort(doc_ids)
    suffixes = concat_ranges(starts[doc_order], window_counts[doc_order])
    index = TieredSuffixIndex(flatten(messages["text"])[0], window_size)
    doc_ranks = np.repeat(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32), lengths
    )
    is_repeat_start = np.zeros(len(doc_ranks), bool)
    for batch in np.split(
        suffixes, range(sizes.batch_windows, len(suffixes), sizes.batch_windows)
    ):
        is_repeat_start[batch] = doc_ranks[index.add(batch)] < doc_ranks[batch]

    is_repeat = is_repeat_start[concat_ranges(starts, window_counts)]
    repeats = to_binary_array(is_repeat, lengths_to_offsets(window_counts)[bounds])
    return messages.select(["shard", "block"]).append_column("repeats", repeats)
