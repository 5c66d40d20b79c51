"""Read and write a corpus as a single stream of token ids, sharded in the `plane_files` binary format.

    <base_dir>/ids/*.planes   shard files, range-partitioned and sorted by document id
    <base_dir>/documents      Parquet document index: `shard`, `offset` within the shard and `n_tokens`
    <base_dir>/shards         Parquet shard index: `file` and `first_token` offset in the stream; written last

Each task attempt writes its own file, and only the attempt that Spark commits is recorded in the indexes.
A lost executor therefore leaves at most an orphaned file. Executors access the directory through pyarrow.
"""

import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    iter_batch_slices,
)
from fleetgauge.llm.plane_files import Layout, PlaneReader, PlaneWriter
from fleetgauge.llm.tasks import map_batches, sanitize_text
from fleetgauge.llm.tokenization import ENCODE_BATCH_BYTES, Vocabulary
from fleetgauge.sources import files

_DOCUMENT_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, `offset` bigint, n_tokens bigint"
)
_SHARD_INDEX_SCHEMA = "shard int, file string, first_token bigint"

# Approximate number of token ids per output batch.
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame,
    base_dir: str,
    vocabulary: Vocabulary,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each text without truncation and write the token ids to a new directory, sorted by `doc_id`.

    A null or empty text produces only the end-of-document token. Every row is written: null ids sort first, and
    duplicate ids are ordered by text. Other columns are ignored. There is one shard per shuffle partition.
    Empty input produces a directory that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    base_dir = files.qualify_path(spark, base_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in iter_batch_slices(batch["text"], ENCODE_BATCH_BYTES)
        )
        if (first_batch := next(sub_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.planes"
        file_system, path = _resolve_filesystem(base_dir)
        file_system.create_dir(f"{path}/ids")
        with file_system.open_output_stream(f"{path}/ids/{file_name}") as stream:
            writer = PlaneWriter(stream, vocabulary.id_bits(), layout)
            for rows in itertools.chain([first_batch], sub_batches):
                token_ids, offsets = vocabulary.encode(rows["text"])
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(rows), shard_id, np.int32),
                        "file": pa.repeat(file_name, len(rows)),
                        "offset": writer.id_count + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                writer.write(token_ids)
            writer.finish()

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(
        sorted_df.withColumn("text", sanitize_text()),
        write_shard,
        _DOCUMENT_INDEX_SCHEMA,
    ).write.parquet(f"{base_dir}/documents")

    # The unpartitioned window is safe because there is only one row per file.
    shard_sizes = (
        _read_document_index(spark, base_dir)
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.withColumn("first_token", first_token).write.parquet(
        f"{base_dir}/shards"
    )


def read_token_files(
    spark: SparkSession, base_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return each stored document's `doc_id`, `start` offset in the stream, and token `ids` as 32-bit little-endian.

    If `doc_ids_df` is given, only documents with a matching `doc_id` are read, and only their blocks are decoded.
    """
    base_dir = files.qualify_path(spark, base_dir)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(base_dir)
        for shard_rows in (
            rows
            for batch in batches
            for rows in _split_by_key(batch, batch["shard"].to_numpy())
        ):
            with file_system.open_input_file(
                f"{path}/ids/{shard_rows['file'][0]}"
            ) as stream:
                reader = PlaneReader(stream)
                for rows in _split_by_key(
                    shard_rows, shard_rows["offset"].to_numpy() // _TOKENS_PER_BATCH
                ):
                    offsets, counts = (
                        rows["offset"].to_numpy(),
                        rows["n_tokens"].to_numpy(),
                    )
                    token_ids = np.concatenate(
                        list(map(reader.read, offsets.tolist(), counts.tolist()))
                    )
                    starts = rows["first_token"].to_numpy() + offsets
                    columns = {
                        "doc_id": rows["doc_id"],
                        "start": starts,
                        "ids": to_binary_array(token_ids, lengths_to_offsets(counts)),
                    }
                    yield pa.record_batch(columns)

    document_index = _read_document_index(spark, base_dir).drop("file")
    if doc_ids_df is not None:
        document_index = document_index.join(
            doc_ids_df.select("doc_id"), "doc_id", "left_semi"
        )
    shard_index = spark.read.schema(_SHARD_INDEX_SCHEMA).parquet(f"{base_dir}/shards")
    # Partition by shard explicitly: the index is tiny compared to the token data, so Spark must not size tasks by it.
    locations_df = document_index.join(shard_index, "shard").repartitionById(
        max(1, shard_index.count()), "shard"
    )
    sorted_df = locations_df.sortWithinPartitions("shard", "offset")
    return map_batches(
        sorted_df, read_documents, "doc_id bigint, start bigint, ids binary"
    )


def _read_document_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{base_dir}/documents")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for start, end in itertools.pairwise(run_offsets(keys).tolist())
    )
