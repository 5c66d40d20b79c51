"""Candidate region detection and span-level feature extraction for the PII model."""

import functools
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fleetgauge.llm.pii_patterns import Span, is_octet, luhn_checksum
from fleetgauge.llm.semi_crf import FEATURE_BITS, SpanFeatures

MAX_ENTITY_TOKENS = 16

# Word lists for the word-class features. `CUES` holds context keywords that indicate nearby PII.
CUES = {
    "title": "dr miss mr mrs ms prof",
    "naming": "name named signed sincerely",
    "birth": "birth birthday born dob",
    "calling": "fax mobile phone tel telephone",
    "identity": "passport ssn",
    "banking": "iban",
    "secrecy": "apikey bearer key passwd password pwd secret token",
}
VOCABULARY = {
    "given": (
        "ahmed alice anna carlos daniel david elena emma fatima george hannah ivan james jennifer john julia laura "
        "linda maria mary michael olivia patrick peter priya robert sarah sophie thomas william"
    ),
    "month": "january february march april may june july august september october november december",
    "street": "ave avenue boulevard court drive lane rd road square street way",
    "domain": "com edu gov net org",
    "at": "at",
    "dot": "dot",
    "is": "is",
}
_WORD_CLASSES = {
    word: name for name, words in (CUES | VOCABULARY).items() for word in words.split()
}

# Every entity has a trigger within `_CONTEXT_CHARACTERS` characters of both its ends.
# The pattern behaves the same in Python and RE2.
_TRIGGER_WORDS = " ".join(
    [*CUES.values(), VOCABULARY["given"], VOCABULARY["dot"]]
).replace(" ", "|")
TRIGGER_PATTERN = rf"(?i)[0-9@]+|\b(?:{_TRIGGER_WORDS})\b"
_TRIGGER_REGEX = re.compile(TRIGGER_PATTERN, re.ASCII)
_CONTEXT_CHARACTERS = 48

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_REST_OF_WORD = re.compile(r"[^\W_]*")
_CORE_TOKENS = 256
_CUE_TOKENS = 4
_MARGIN_TOKENS = MAX_ENTITY_TOKENS + _CUE_TOKENS


class TokenWindow(NamedTuple):
    """Consecutive tokens stored as rows of `Token` fields. Windows may overlap, but their `core` tokens do not."""

    tokens: np.ndarray
    core: range


class Token(NamedTuple):
    """Token attributes used for feature extraction. Word, class, shape and cue are hashes; padding is all zeros."""

    start: int
    end: int
    is_free: int
    word: int
    word_class: int
    shape: int
    cue: int
    digits: int
    is_word: int
    is_above_octet: int
    luhn_if_last: int
    luhn_if_shifted: int


def iter_token_windows(
    text: str, excluded_spans: Sequence[Span] = ()
) -> Iterator[TokenWindow]:
    """Yield bounded-length token windows around PII triggers. Tokens in `excluded_spans` have `is_free` set to 0."""
    is_excluded = bytearray(len(text))
    for span in excluded_spans:
        is_excluded[span.start : span.end] = b"\1" * (span.end - span.start)
    for start, end in _find_candidate_regions(text):
        rows = (
            (
                *match.span(),
                match[0] != "\n" and not is_excluded[match.start()],
                *_extract_token_features(match[0]),
            )
            for match in _TOKEN.finditer(text, start, end)
        )
        tokens = np.fromiter(rows, np.dtype((np.uint32, len(Token._fields))))
        for core_start in range(0, len(tokens), _CORE_TOKENS):
            left_margin = min(core_start, _MARGIN_TOKENS)
            window_tokens = tokens[
                core_start - left_margin : core_start + _CORE_TOKENS + _MARGIN_TOKENS
            ]
            yield TokenWindow(
                window_tokens, range(left_margin, left_margin + _CORE_TOKENS)
            )


def _find_candidate_regions(text: str) -> list[list[int]]:
    """Return the character ranges around trigger matches, expanded to word boundaries and merged."""
    reversed_text, regions = text[::-1], []
    for trigger in _TRIGGER_REGEX.finditer(text):
        start = max(0, trigger.start() - _CONTEXT_CHARACTERS)
        end = min(len(text), trigger.end() + _CONTEXT_CHARACTERS)
        if not regions or start > regions[-1][1]:
            regions.append(
                [
                    len(text)
                    - _REST_OF_WORD.match(reversed_text, len(text) - start).end(),
                    0,
                ]
            )
        if end > regions[-1][1]:
            regions[-1][1] = _REST_OF_WORD.match(text, end).end()
    return regions


@functools.lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> tuple[int, ...]:
    """Compute the `Token` fields from `word` onward."""
    word = token.lower()
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        shape, detail = "digits", min(len(token), 20)
    elif token.isalpha():
        shape = (
            "capital"
            if token.istitle()
            else "upper" if token.isupper() else "lower" if token == word else "mixed"
        )
        detail = _WORD_CLASSES.get(word, len(token) == 1)
    elif token.isalnum():
        shape, detail = "code", (min(len(token) // 5, 4), token.isupper())
    else:
        shape, detail = token, ""
    cue = detail if detail in CUES else ""
    hashes = [
        zlib.crc32(feature.encode())
        for feature in (word, f"{shape} {detail}", shape, cue)
    ]
    return (
        *hashes,
        len(digits),
        token.isalnum(),
        not is_octet(digits),
        luhn_checksum(digits),
        luhn_checksum(digits + "0"),
    )


def extract_span_features(batch: Sequence[TokenWindow]) -> SpanFeatures:
    """Compute hashed features for every span of up to `MAX_ENTITY_TOKENS` tokens in a batch of windows."""
    width = max(len(window.tokens) for window in batch) + 1
    padded = np.zeros(
        (len(Token._fields), len(batch), _CUE_TOKENS + width + MAX_ENTITY_TOKENS),
        np.uint32,
    )
    for row, window in enumerate(batch):
        padded[:, row, _CUE_TOKENS : _CUE_TOKENS + len(window.tokens)] = window.tokens.T

    def token_at(offset: int) -> Token:
        return Token(*padded[:, :, _CUE_TOKENS + offset : _CUE_TOKENS + offset + width])

    first, preceding = token_at(0), token_at(-1)
    cue = classes = shapes = digit_count = above_octet = luhn = luhn_shifted = (
        np.zeros_like(first.word)
    )
    for offset in range(-_CUE_TOKENS, 0):
        cue = np.where(token_at(offset).cue, token_at(offset).cue, cue)
    allowed = np.ones(cue.shape, bool)
    features_by_length = []
    for length in range(1, MAX_ENTITY_TOKENS + 1):
        last = token_at(length - 1)
        following = token_at(length)
        is_adjacent = (token_at(length - 2).end == last.start) & (length > 1)
        classes = _combine_hashes(classes, last.word_class, is_adjacent)
        shapes = _combine_hashes(shapes, last.shape, is_adjacent)
        digit_count = digit_count + last.digits
        above_octet = above_octet | last.is_above_octet
        parity = last.digits % 2
        luhn, luhn_shifted = (
            last.luhn_if_last + np.where(parity, luhn_shifted, luhn),
            last.luhn_if_shifted + np.where(parity, luhn, luhn_shifted),
        )
        allowed = allowed & (last.is_free > 0)
        templates = [
            (np.full_like(cue, min(length, 2)),),
            (classes,),
            (shapes, above_octet),
            (shapes, cue),
            (shapes, preceding.word_class, token_at(-2).word_class),
            (np.minimum(digit_count, 30), (luhn % 10 == 0) & (digit_count > 12)),
            (np.minimum(digit_count, 30), first.shape, last.shape, cue),
            (first.word_class, last.word_class, np.uint32(length)),
            (preceding.word_class, first.word_class, preceding.end == first.start),
            (last.word_class, following.word_class, last.end == following.start),
            (first.word_class, cue),
            (preceding.word, first.shape),
        ]
        hashed = [
            _combine_hashes(*parts, np.uint32(i)) >> (32 - FEATURE_BITS)
            for i, parts in enumerate(templates)
        ]
        features_by_length.append([*hashed, allowed & (last.is_word > 0)])
    *features, allowed = (
        np.stack(arrays, axis=2) for arrays in zip(*features_by_length)
    )
    return SpanFeatures(features, allowed)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.uint32(1)
    for part in parts:
        combined = (combined ^ (combined >> 15) ^ part) * np.uint32(0x9E3779B1)
    return combined
