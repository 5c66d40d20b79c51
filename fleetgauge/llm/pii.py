"""Detect and mask personally identifiable information (PII).

Strict patterns match fixed-format PII. A semi-Markov CRF then segments the remaining tokens around every digit,
cue word and given name to find what the patterns miss: names, addresses, birth dates, secrets, and numbers that are
locale-specific or concatenated with others. Texts are scanned in full within their partition, with no shuffle.
"""

import itertools
import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from fleetgauge.llm.pii_examples import planted_example
from fleetgauge.llm.pii_features import (
    MAX_ENTITY_TOKENS,
    TRIGGER_PATTERN,
    TokenWindow,
    Token,
    extract_span_features,
    iter_token_windows,
)
from fleetgauge.llm.pii_patterns import Span, find_pattern_spans
from fleetgauge.llm.semi_crf import Entity, SemiMarkovCrf
from fleetgauge.llm.tasks import map_texts, sanitize_text
from fleetgauge.operators.ranking import hash_sample

_TRAIN_BATCH_SIZE = 32
_DECODE_BATCH_SIZE = 64
_PROSE_CHARACTERS = 300


@dataclass(frozen=True)
class Detector:
    """PII detector holding a trained CRF and the entity types its labels map to."""

    kinds: Sequence[str]
    crf: SemiMarkovCrf

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans: pattern matches, then CRF predictions, each sorted by kind and start."""
        has_trigger = pc.match_substring_regex(texts, TRIGGER_PATTERN)
        candidates = dict(
            zip(
                pc.indices_nonzero(has_trigger).to_pylist(),
                texts.filter(has_trigger).to_pylist(),
            )
        )
        spans_by_row = [
            find_pattern_spans(candidates[row]) if row in candidates else []
            for row in range(len(texts))
        ]
        windows = [
            (row, window)
            for row, text in candidates.items()
            for window in iter_token_windows(text, spans_by_row[row])
        ]
        for row, label, start, end in sorted(self._decode(windows)):
            spans_by_row[row].append(Span(self.kinds[label - 1], start, end))
        return spans_by_row

    def mask(self, texts: pa.Array) -> pa.Array:
        """Replace each detected span with a placeholder such as [EMAIL]."""
        spans_by_row = self.find(texts)
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(masked, texts.type),
        )

    def _decode(
        self, windows: list[tuple[int, TokenWindow]]
    ) -> Iterator[tuple[int, int, int, int]]:
        sorted_windows = sorted(windows, key=lambda item: len(item[1].tokens))
        for batch in _batched(sorted_windows, _DECODE_BATCH_SIZE):
            decoded = self.crf.decode(
                extract_span_features([window for _, window in batch])
            )
            for (row, window), entities in zip(batch, decoded):
                tokens = Token(*window.tokens.T)
                for first_token, length, label in entities:
                    if first_token in window.core:
                        yield row, label, int(tokens.start[first_token]), int(
                            tokens.end[first_token + length - 1]
                        )


def _batched(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def fit_detector(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 2
) -> Detector:
    """Train on fully annotated texts. Spans that are not a few whole tokens on one line are treated as non-entities."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    labelled = [
        (window, _spans_to_entities(window, spans, kinds))
        for text, spans in examples
        for window in iter_token_windows(text)
    ]
    labelled.sort(key=lambda item: len(item[0].tokens))
    batches = [tuple(zip(*batch)) for batch in _batched(labelled, _TRAIN_BATCH_SIZE)]
    random.Random(0).shuffle(batches)
    crf = SemiMarkovCrf(len(kinds) + 1)
    # Features use far more memory than tokens, so recompute them each epoch.
    crf.fit(
        (extract_span_features(batch), entities) for batch, entities in batches * epochs
    )
    return Detector(kinds, crf)


def _spans_to_entities(
    window: TokenWindow, spans: Sequence[Span], kinds: list[str]
) -> list[Entity]:
    tokens, entities = Token(*window.tokens.T), []
    for span in spans:
        token_indices = np.flatnonzero(
            (tokens.start >= span.start) & (tokens.end <= span.end)
        )
        if (
            0 < len(token_indices) <= MAX_ENTITY_TOKENS
            and tokens.is_free[token_indices].all()
        ):
            entities.append(
                (int(token_indices[0]), len(token_indices), kinds.index(span.kind) + 1)
            )
    return entities


def fit_detector_on_synthetic_data(
    documents: DataFrame, examples: int = 6000
) -> Detector:
    """Train on synthetic entities injected into passages from up to `examples` hash-sampled, unlabelled documents."""
    start = (
        pmod(
            xxhash64("doc_id"), greatest(F.length("text") - _PROSE_CHARACTERS, lit(1))
        ).cast("int")
        + 1
    )
    passages = documents.select(
        "doc_id",
        sanitize_text(substring("text", start, _PROSE_CHARACTERS)).alias("text"),
    )
    sampled_texts = [
        row.text for row in hash_sample(passages, "doc_id", examples).collect()
    ] or [""]
    return fit_detector(
        list(map(planted_example, itertools.cycle(sampled_texts), range(examples)))
    )


def with_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace the `spans` column using `Detector.find`, keeping all rows including duplicates.

    Spans have `kind`, `start` and `end` (in code points). Null or empty texts have none. Empty input returns no rows.
    """
    spans = map_texts(
        "text", detector.find, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return documents.withColumn("spans", spans)


def mask_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII spans in `text` with placeholders, merging overlapping spans and keeping all rows and columns.

    Null texts stay null, and texts without spans are unchanged. The `n_chars` column is recomputed if present.
    """
    masked = documents.withColumn(
        "text",
        when(col("text").isNotNull(), map_texts("text", detector.mask, "string")),
    )
    if "n_chars" not in documents.columns:
        return masked
    return masked.withColumn("n_chars", coalesce(F.length("text"), "n_chars"))
