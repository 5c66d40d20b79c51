"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards regardless of source, and
each shard streams its pieces, longest first, through a fixed number of open sequences. Copies of an upsampled
document go to different shards, so the text a model is predicting never leaks into its own context.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from fleetgauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from fleetgauge.llm.tasks import map_batches, sanitize_text
from fleetgauge.llm.tokenization import ENCODE_BATCH_BYTES, Vocabulary

SEQUENCE_LENGTH = 2048
MAX_OPEN_SEQUENCES = 4096

# Each shard ends with a few partially filled sequences. At this shard size, the waste is negligible.
_DOCUMENTS_PER_SHARD = 10_000
# Caps the task count. Past this limit shards grow, which needs no extra memory because they are streamed.
_MAX_SHARDS = 200_000
# A small corpus uses up to this many shards solely to keep copies in separate sequences.
_SHARDS_FOR_COPIES = 16


class BestFitPacker:
    """Best-fit bin packer with at most `limit` open bins. At the limit, opening a bin permanently closes the fullest.

    Bit f of the bitset is set while some open bin has a remaining capacity of exactly f, so the best fit for
    an item is the lowest set bit at or above the item's length.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._vacancies = capacity, limit
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = {}
        self._numbers = itertools.count()

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {self._capacity}."
            )
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._bitset))
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space.setdefault(free_space, []).append(bin_id)
        self._bitset |= 1 << free_space
        self._vacancies -= 1


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the rows of `cut_into_pieces` with a `copy` index, plus `sequence_id` and `offset` from `place_pieces`.

    Rows with the same id and text are copies, numbered from 0. They are tokenized once and packed once per
    occurrence. Up to 16 copies (more in a large corpus) never share a sequence. Empty input returns no rows.
    """
    distinct_texts = (
        _select_texts(documents)
        .groupBy("doc_id", "text")
        .agg(count("*").alias("copies"))
    )
    row_count, max_copies = (
        documents.groupBy("doc_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    pieces = _cut_texts(distinct_texts, vocabulary, sequence_length)
    pieces = pieces.withColumn("copy", expr("explode(sequence(0L, copies - 1))")).drop(
        "copies"
    )
    return place_pieces(
        pieces,
        max(choose_shard_count(row_count), min(max_copies, _SHARDS_FOR_COPIES)),
        sequence_length,
    )


def choose_shard_count(num_documents: int) -> int:
    """Return the number of shards to use for packing `num_documents` documents."""
    return min(max(1, math.ceil(num_documents / _DOCUMENTS_PER_SHARD)), _MAX_SHARDS)


def cut_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `sequence_length` tokens.

    Returns `doc_id`, `piece` (0-based), `start` within the document, `length` and `ids` (32-bit little-endian).
    Every piece after a document's first fills a sequence. A null or empty text yields only the end token. Rows with
    null or duplicate ids, as in an upsampled corpus, are kept. Other columns are ignored. Empty input returns no rows.
    """
    return _cut_texts(_select_texts(documents), vocabulary, sequence_length)


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def _cut_texts(
    texts: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    """Tokenize and split each text into pieces, appending any input columns other than `doc_id` and `text`."""
    passthrough_schema = texts.drop("doc_id", "text").schema

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            token_ids, document_offsets = vocabulary.encode(rows["text"])
            token_counts = np.diff(document_offsets)
            piece_counts = -(-token_counts // sequence_length)
            row_indices, piece_indices = np.repeat(
                np.arange(len(token_counts)), piece_counts
            ), concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.where(
                piece_indices == 0,
                (token_counts[row_indices] - 1) % sequence_length + 1,
                sequence_length,
            )
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": offsets[:-1] - document_offsets[row_indices],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, offsets),
                    **{
                        name: rows[name].take(row_indices)
                        for name in passthrough_schema.names
                    },
                }
            )

    piece_schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        texts,
        tokenize_and_split,
        ", ".join(filter(None, [piece_schema, passthrough_schema.toDDL()])),
    )


def place_pieces(
    pieces: DataFrame,
    shards: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns on rows with `doc_id`, `piece` and `length`.

    Pieces in a sequence are contiguous from offset 0. Ties in length are broken by hash, so the result does not
    depend on input partitioning. If a `copy` column is present, the copies of a piece are assigned to shards
    round-robin.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, open_sequences)
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            placements = list(map(packer.place, batch["length"].to_pylist()))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(base_ids + bin_ids)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    # Include the content in the hash to avoid skew from different texts with duplicate or null ids.
    unassigned = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(
        *[col(f"`{name}`") for name in unassigned.columns if name != "copy"]
    )
    copy_index = col("copy") if "copy" in pieces.columns else lit(0).cast("bigint")
    # Until a piece is packed, `sequence_id` holds the base id of its shard.
    sharded = unassigned.withColumn(
        "sequence_id",
        shiftleft((pmod(row_hash, lit(shards)) + copy_index) % shards, 32),
    )
    partitioned = sharded.repartitionById(
        shards, shiftright("sequence_id", 32).cast("int")
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        desc("length"), xxhash64(row_hash, copy_index)
    )
    return map_batches(
        sorted_pieces, pack_partition, f"{sharded.schema.toDDL()}, `offset` bigint"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's token `ids`, plus its pieces' `doc_ids` and `offsets` for building attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
