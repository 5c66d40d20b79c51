"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit affects only nearby boundaries. Each
chunk contributes one signature character. A fingerprint, `block_size:signature:signature`, holds signatures for chunks
of about `block_size` bytes and twice that, so texts of moderately different lengths still share a block size.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetgauge.llm.arrays import splitmix64, sliding_view
from fleetgauge.llm.tasks import map_texts
from fleetgauge.shipping import ship_package

_MIN_BLOCK_SIZE = 2
# The block size is chosen to target a chunk count between half this value and this value.
_TARGET_CHUNKS = 64
# Cap on occurrences of an identical chunk, so that a frequently repeated line does not dominate the signature.
_MAX_COUNTED_REPEATS = 8
# Chunks beyond this limit are combined into the signature's last character.
_MAX_SIGNATURE_LENGTH = 2 * _TARGET_CHUNKS
# Without a common substring of this length, any similarity between signatures is treated as coincidental.
_MIN_COMMON_SUBSTRING = 6
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint_of(data: bytes) -> str:
    """Compute the fuzzy fingerprint of the entire byte string."""
    hashes = splitmix64(sliding_view(b"\xff" * 7 + data, "<u8") | 0xFF)
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_CHUNKS < len(data):
        block_size *= 2
    while (
        len(boundaries := _find_chunk_boundaries(hashes, block_size))
        < _TARGET_CHUNKS // 2
        and block_size > _MIN_BLOCK_SIZE
    ):
        block_size //= 2
    return f"{block_size}:{_compute_signature(hashes, boundaries)}:{_compute_signature(hashes, _find_chunk_boundaries(hashes, 2 * block_size))}"


def _find_chunk_boundaries(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    return np.flatnonzero(rolling_hashes[:-1] < (1 << 64) // block_size) + 1


def _compute_signature(rolling_hashes: np.ndarray, boundaries: np.ndarray) -> str:
    if not len(rolling_hashes):
        return ""
    chunk_hashes, counts = [], {}
    for chunk_hash in np.add.reduceat(
        rolling_hashes, np.concatenate([[0], boundaries])
    ).tolist():
        counts[chunk_hash] = counts.get(chunk_hash, 0) + 1
        if counts[chunk_hash] <= _MAX_COUNTED_REPEATS:
            chunk_hashes.append(chunk_hash)
    if len(chunk_hashes) > _MAX_SIGNATURE_LENGTH:
        chunk_hashes[_MAX_SIGNATURE_LENGTH - 1 :] = [
            sum(chunk_hashes[_MAX_SIGNATURE_LENGTH - 1 :])
        ]
    return "".join([_ALPHABET[chunk_hash % 64] for chunk_hash in chunk_hashes])


def likeness_of(first: str | None, second: str | None) -> float | None:
    """Score fingerprint similarity from 0 (no common block size or substring) to 1 (equal). None if either is None."""
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    sigs_a = _parse_signatures(first)
    sigs_b = _parse_signatures(second)
    block_size = min(sigs_a.keys() & sigs_b.keys(), default=None)
    if block_size is None or not _has_common_substring(
        sigs_a[block_size], sigs_b[block_size]
    ):
        return 0.0
    return 1 - edit_distance(sigs_a[block_size], sigs_b[block_size]) / (
        len(sigs_a[block_size]) + len(sigs_b[block_size])
    )


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(first: str, second: str) -> bool:
    min_length = max(1, min(_MIN_COMMON_SUBSTRING, max(len(first), len(second)) // 3))
    return any(
        first[start : start + min_length] in second
        for start in range(len(first) - min_length + 1)
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the indel distance (insertions and deletions only) using a bit-parallel LCS algorithm."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(first)) - 1
    for char in second:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return 2 * (unmatched & full_mask).bit_count() + len(second) - len(first)


def fingerprint(text: Column | str) -> Column:
    """Hash the full text's UTF-8 bytes to a fingerprint of up to about 270 characters. Null is treated as empty."""
    return map_texts(
        text,
        lambda texts: list(map(fingerprint_of, texts.cast(pa.binary()).to_pylist())),
        "string",
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Apply `likeness_of` to two fingerprint columns to estimate the fraction of content the texts share."""
    ship_package(SparkSession.active())

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness_of, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return arrow_udf(compare, "double")(first, second)


def with_fingerprints(
    documents: DataFrame, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, keeping all rows, including duplicates.

    `version_cols` lists columns with other versions of the text, such as a later crawl. Each adds `<name>_fingerprint`
    and `near_<name>`, its similarity to `text`. Existing columns with these names are replaced. No shuffle is needed.
    Null text is treated as empty, and empty input gives an empty result.
    """
    source_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in version_cols
    }
    fingerprinted = documents.withColumns(
        {name: fingerprint(source) for name, source in source_cols.items()}
    )
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in version_cols
        }
    )
