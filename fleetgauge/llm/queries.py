"""Report queries that run the corpus operators on a data directory: metrics and checksums per document or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from fleetgauge.llm import language, mixing, packing, pii, toxicity
from fleetgauge.llm.corpus import in_fold, read_documents, read_embeddings, read_labels
from fleetgauge.llm.near_duplicates import find_near_duplicate_groups
from fleetgauge.llm.pii_patterns import PATTERN_KINDS
from fleetgauge.llm.repeated_passages import remove_repeated_passages
from fleetgauge.llm.shingles import SimilarityConfig
from fleetgauge.llm.similar_vectors import similar_vector_groups
from fleetgauge.llm.token_files import read_token_files, write_token_files
from fleetgauge.llm.tokenization import TOKEN_ID_DTYPE, Vocabulary
from fleetgauge.sources.scratch import new_scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the `held_out` third are excluded from training for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    lexicon = toxicity.learn_lexicon(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.with_toxicity(documents, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    documents = read_documents(spark, data_dir)
    pieces = packing.cut_into_pieces(
        documents, Vocabulary("byte_bpe_50k.json", end_id=0)
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.place_pieces(
        checksummed_pieces, packing.choose_shard_count(documents.count())
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the regex matches, plus all spans serialized as a string."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    documents = read_documents(spark, data_dir)
    return pii.with_personal_data(
        documents, pii.fit_detector_on_synthetic_data(documents)
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` quarter is excluded from training for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.with_language(
        documents, language.train_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to temporary token files and report each document's stored offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        Vocabulary("word_bpe_49k.json", end_id=2),
    )
    n_tokens = expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}")
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents; report removal counts and a hash of the remainder."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, using a cosine similarity threshold of 0.9."""
    return similar_vector_groups(read_embeddings(spark, data_dir), min_cosine=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cyclic_weights(5, 2, 1)
    ).documents
