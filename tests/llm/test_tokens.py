"""Tests for tokenization, sequence packing and token files against the tokenizer's own full-text encoding."""

import functools
import io
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import tokenization
from fleetgauge.llm.corpus import read_documents
from fleetgauge.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from fleetgauge.llm.plane_files import Layout, PlaneReader, PlaneWriter
from fleetgauge.llm.queries import packed_pieces, stored_token_ids
from fleetgauge.llm.token_files import read_token_files, write_token_files
from fleetgauge.llm.tokenization import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_dataframe,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (21, " a" * 63),
    (22, " a" * 64),
]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\u0085",
    "\x1c",
    "a",
    "Σ",
    "é",
    "́",
    "'s",
    "7",
    "<|endoftext|>",
]


@functools.cache
def tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_bytes(text: str | None, file_name: str, eos_id: int) -> bytes:
    return np.array(
        [
            *tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ],
        "<u4",
    ).tobytes()


@pytest.mark.parametrize("file_name", [BYTES, WORDS])
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(file_name, texts):
    ids, offsets = Vocabulary(file_name, 2).encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tobytes() for start, end in itertools.pairwise(offsets)]
    assert encoded == [reference_token_bytes(text, file_name, 2) for text in texts]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 2000)
    for text in (generate_text(300, seed, "abc") for seed in range(5)):
        assert Vocabulary(BYTES, 0).encode(pa.array([text]))[
            0
        ].tobytes() == reference_token_bytes(text, BYTES, 0)


def test_special_tokens_can_be_encoded_as_plain_text():
    assert (
        50256
        not in Vocabulary(BYTES, 0, special_tokens_as_text=True).encode(
            pa.array(["a <|endoftext|>"])
        )[0]
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_best_fit_packer_matches_list_based_reference(limit):
    packer, free_capacities = BestFitPacker(100, limit), []
    for length in random.Random(limit).choices(range(1, 101), k=2000):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=100
        )
        if best_fit < 100:
            free_capacities.remove(best_fit)
        if best_fit > length:
            free_capacities = [
                *sorted(free_capacities, reverse=True)[: limit - 1],
                best_fit - length,
            ]
        assert packer.place(length)[1] == 100 - best_fit


def assert_contiguous_packing(pieces, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_edge_case_rows_preserves_all_tokens(spark):
    packed_df = pack_documents(
        make_dataframe(spark, EDGE_CASE_ROWS), Vocabulary(BYTES, 0), sequence_length=64
    )
    pieces, expected = packed_df.collect(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference_token_bytes(text, BYTES, 0)
        spans = itertools.pairwise([0, *reversed(range(len(ids) // 4, 0, -64))])
        expected.update(
            (doc_id, i, start, end - start, ids[4 * start : 4 * end])
            for i, (start, end) in enumerate(spans)
        )
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    assert_contiguous_packing(pieces, 64)
    sequences = index_by_id(assemble_sequences(packed_df))
    assert all(
        sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )


def test_document_copies_are_numbered_and_packed_into_separate_sequences(spark):
    rows = [
        (doc_id, generate_text(3 + doc_id % 9, doc_id))
        for doc_id in range(200)
        for _ in range(1 + doc_id % 3)
    ]
    pieces = pack_documents(
        make_dataframe(spark, rows), Vocabulary(BYTES, 0), sequence_length=256
    ).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id in range(200)
        for copy_index in range(1 + doc_id % 3)
    ]
    assert sorted((piece.doc_id, piece["copy"]) for piece in pieces) == expected
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) == len(rows)
    assert (
        assert_contiguous_packing(pieces, 256)
        <= sum(piece.length for piece in pieces) / 256 + 4
    )


def test_null_doc_ids_do_not_skew_shards(spark):
    pieces_df = spark.range(2000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "9 AS length", "id AS ids_crc32"
    )
    shard_sizes = Counter(
        piece.sequence_id >> 32
        for piece in place_pieces(pieces_df, shards=10).collect()
    )
    assert max(shard_sizes.values()) < 300


def test_shard_sequences_are_disjoint_and_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 * 9 + 1 AS length"
    )
    placements = index_by_id(
        place_pieces(pieces_df, shards=20, sequence_length=64, open_sequences=4)
    )
    assert_contiguous_packing(placements.values(), 64)
    assert placements == index_by_id(
        place_pieces(
            pieces_df.repartition(3), shards=20, sequence_length=64, open_sequences=4
        )
    )


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert (
        assert_contiguous_packing(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )


@pytest.mark.parametrize("count", [0, 1, 100, 1234])
@pytest.mark.parametrize(
    ("id_bits", "plane_bits"), [(16, 8), (17, 8), (17, 1), (32, 1)]
)
def test_plane_file_range_reads_return_written_ids(count, id_bits, plane_bits):
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, count, np.uint32)
    stream = io.BytesIO()
    writer = PlaneWriter(stream, id_bits, Layout(block_ids=100, plane_bits=plane_bits))
    for chunk in np.array_split(ids, 7):
        writer.write(chunk)
    writer.finish()
    reader = PlaneReader(stream)
    for start, end in itertools.combinations_with_replacement(
        [0, count // 3, count], 2
    ):
        assert np.array_equal(reader.read(start, end - start), ids[start:end])


def test_corrupt_plane_raises_on_read():
    stream = io.BytesIO()
    writer = PlaneWriter(stream, 16)
    writer.write(np.random.default_rng(0).integers(0, 1 << 16, 1000, np.uint32))
    writer.finish()
    # Flip one bit to deliberately corrupt the file.
    stream.getbuffer()[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(stream).read(0, 1)


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_dataframe(spark, EDGE_CASE_ROWS[::-1]),
        output_dir,
        Vocabulary(WORDS, 2),
        Layout(block_ids=50, plane_bits=1),
    )
    encoded = [reference_token_bytes(text, WORDS, 2) for _, text in EDGE_CASE_ROWS]
    offsets = itertools.accumulate((len(ids) // 4 for ids in encoded), initial=0)
    expected = [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(EDGE_CASE_ROWS, offsets, encoded)
    ]
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    assert read_token_files(
        spark, output_dir, make_dataframe(spark, [(21, "")])
    ).collect() == [expected[-2]]


def test_sample_round_trips_through_token_files(spark, sample_dir):
    expected, start = {}, 0
    for document in read_documents(spark, sample_dir).orderBy("doc_id").collect():
        ids = reference_token_bytes(document.text, WORDS, 2)
        expected[document.doc_id] = (
            document.doc_id,
            start,
            len(ids) // 4,
            zlib.crc32(ids),
        )
        start += len(ids) // 4
    assert index_by_id(stored_token_ids(spark, sample_dir)) == expected


def test_empty_corpus(spark, no_documents, tmp_path):
    assert pack_documents(no_documents, Vocabulary(BYTES, 0)).isEmpty()
    write_token_files(no_documents, str(tmp_path), Vocabulary(WORDS, 2))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
