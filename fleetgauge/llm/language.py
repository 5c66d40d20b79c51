"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

The models are byte-level context trees for prediction by partial matching (PPM), with escape method C and exclusion
(Moffat, 1990). N-gram counts are aggregated in Spark and then frozen, so a text's code length depends only on that
text. Prediction requires no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, map_from_arrays, xxhash64

from fleetgauge.llm.arrays import (
    SLICE_BYTES,
    find_sorted,
    flatten,
    row_sums,
    run_offsets,
    sliding_view,
)
from fleetgauge.llm.corpus import temp_column_name
from fleetgauge.llm.tasks import map_batches, map_texts, sanitize_text
from fleetgauge.operators.ranking import compute_hash_threshold, top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Left-pads the context at the start of a text. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield byte n-grams, packing each byte and the `order` bytes before it into one big-endian integer.

    Chunks are bounded in size regardless of text length. Each comes with the offsets of every text's n-grams in it.
    """
    padding = bytes([_PADDING_BYTE]) * 7
    padded, _ = flatten(
        pc.binary_join_element_wise(padding, texts.cast(pa.binary()), b"")
    )
    _, offsets = flatten(texts)
    for start in range(0, len(padded), SLICE_BYTES):
        chunk = padded[start : start + SLICE_BYTES + len(padding)]
        ngrams = sliding_view(chunk, ">i8")[chunk[len(padding) :] != _PADDING_BYTE]
        yield ngrams & _ngram_mask(order), offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


@dataclass(frozen=True)
class _TreeLevel:
    """Context tree nodes and edges for one context length, both sorted in ascending order."""

    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's bytes in the next shorter context, where they are excluded after an escape.
    excluded: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from counts of the n-grams from `iter_byte_ngrams`."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._depths: list[_TreeLevel] = []
        for length in range(order + 1):
            edges, edge_indices = np.unique(
                ngrams & _ngram_mask(length), return_inverse=True
            )
            edge_counts = np.bincount(edge_indices, counts)
            node_offsets = run_offsets(edges >> 8)
            parent_counts = np.ones(len(edges))
            if length:
                parent = self._depths[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, edges & _ngram_mask(length - 1))
                ]
            totals = row_sums(edge_counts, node_offsets, float)
            excluded = row_sums(parent_counts, node_offsets, float)
            self._depths.append(
                _TreeLevel(
                    edges[node_offsets[:-1]] >> 8,
                    totals,
                    np.diff(node_offsets),
                    excluded,
                    edges,
                    edge_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._depths))):
            suffixes = ngrams[pending] & _ngram_mask(length)
            node, has_context = find_sorted(level.contexts, suffixes >> 8)
            node = node[has_context]
            matched = np.flatnonzero(has_context)
            edge, has_byte = find_sorted(level.grams, suffixes[matched])
            denominators = (
                level.totals[node] + level.escapes[node] - excluded[pending[matched]]
            )
            bits[pending[matched]] += np.log2(
                denominators
                / np.where(has_byte, level.counts[edge], level.escapes[node])
            )
            excluded[pending[matched]] = level.excluded[node]
            pending = np.delete(pending, matched[has_byte])
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, all of the same order."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            inverse_indices = ranks[encoded.indices.to_numpy()]
            for language_index, tree in enumerate(self.trees.values()):
                bits[:, language_index] += row_sums(
                    tree.code_lengths(unique_ngrams)[inverse_indices], offsets, float
                )
        return bits

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        if not self.trees:
            return [(UNDETERMINED, 0.0)] * len(texts)
        languages = list(self.trees)
        bits = self.code_lengths(texts)
        probabilities = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (languages[best], probability) if has_letter else (UNDETERMINED, 0.0)
            for best, probability, has_letter in zip(
                bits.argmin(axis=1), probabilities, has_letters
            )
        ]


def train_language_models(
    documents: DataFrame,
    order: int = 4,
    examples_per_language: int = 1000,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Train one model per `lang` value (at most `MAX_LANGUAGES`), with contexts of up to `order` bytes.

    Each model is trained on the full text of up to `examples_per_language` hash-sampled documents. Each keeps
    its most frequent n-grams, up to `max_ngrams` across all models. Rows with a missing language, text or id
    are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("Contexts can have up to 6 bytes.")
    labelled = documents.select("doc_id", "lang", "text").dropna().filter("text != ''")
    language_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
    if not language_counts:
        return LanguageModels({}, order)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk, _ in iter_byte_ngrams(texts, order):
                    ngrams, counts = pa.array(chunk).value_counts().flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "uses": counts,
                        }
                    )

    doc_hash = xxhash64("doc_id")
    thresholds = [
        compute_hash_threshold(examples_per_language, count)
        for count in language_counts.values()
    ]
    candidates = labelled.drop("text").filter(
        doc_hash
        <= map_from_arrays(lit(list(language_counts)), lit(thresholds))[col("lang")]
    )
    sample = top_per_group(candidates, ["lang"], [doc_hash], examples_per_language)
    examples = labelled.join(broadcast(sample), ["doc_id", "lang"], "left_semi")
    examples = examples.select("lang", sanitize_text().alias("text"))
    ngram_counts = map_batches(
        examples, count_ngrams, "lang string, gram bigint, uses bigint"
    )
    ngram_counts = ngram_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = top_per_group(
        ngram_counts,
        ["lang"],
        [desc("uses"), col("gram")],
        max_ngrams // len(language_counts),
    )
    statistics = top_ngrams.drop("position").toArrow()

    def build_tree(language: str) -> ContextTree:
        language_stats = statistics.filter(pc.equal(statistics["lang"], language))
        return ContextTree(
            language_stats["gram"].to_numpy(), language_stats["uses"].to_numpy(), order
        )

    return LanguageModels(
        {language: build_tree(language) for language in language_counts}, order
    )


def with_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns, keeping all rows including duplicates.

    Prediction uses the full text and no other column. Null texts and texts without letters get `und` with score 0, as
    do all texts if no language was trained. Ties go to the first language by code point. Empty input returns no rows.
    """
    temp_col = temp_column_name()
    predictions = documents.withColumn(
        temp_col,
        map_texts("text", models.predict, "struct<lang: string, score: double>"),
    )
    return predictions.withColumns(
        {"lang_pred": col(temp_col)["lang"], "score": col(temp_col)["score"]}
    ).drop(temp_col)
