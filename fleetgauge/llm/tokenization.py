"""Encode texts as token ids using a `tokenizers` vocabulary file.

Most words in a corpus are repeats, and tokenization dominates the cost of the jobs that need token ids. Texts are
therefore split into words, and only words missing from the worker's cache are sent to the tokenizer.
"""

import functools
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    iter_batch_slices,
)

# Storage type of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text to encode per call. Every call scans the whole word cache, so avoid small batches.
ENCODE_BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 48 << 20
_TOKENIZE_CHUNK_BYTES = 32 << 10
_PROBE_TEXT = "It's a  probe:\n\n 12,345 Wörter \t(ΣΟΦΟΣ) of the 語 ... end "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. The file must exist in `folder` on every executor.

    Special token strings in a text are encoded as those tokens, unless `special_tokens_as_text` is set.
    """

    file_name: str
    end_id: int
    folder: str = field(default_factory=lambda: os.environ["TOKENIZER_DIR"])
    special_tokens_as_text: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the offsets of the texts."""
        token_ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def id_bits(self) -> int:
        """Return the bit width of the largest token id."""
        return max(_get_encoder(self).largest_id, self.end_id).bit_length()


class _CachingWordEncoder:
    """Caches token ids per word while producing the same output as tokenizing whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_file(
            os.path.join(vocabulary.folder, vocabulary.file_name)
        )
        self._tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words = self._ids = pa.array([], pa.binary())

        # Fall back to whole texts if the tokenizer uses context across spaces or marks the start of its input.
        probe_text = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._cuts_words = True
        per_word_ids = self.encode(pa.array([probe_text]))[0].tolist()
        self._cuts_words = (
            per_word_ids
            == self._tokenizer.encode(probe_text, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            # A word starts at a space preceded by either visible ASCII or a character from U+00C0 to U+07FF.
            follows_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (
                data[:-2] >= 0xC3
            ) & (data[:-2] <= 0xDF)
            is_boundary[2:-1] |= (data[2:] == 0x20) & follows_visible
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        token_ids, word_offsets = flatten(
            self._look_up(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching any misses. `words` must be distinct."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._tokenize(new_words[chunk])
            for chunk in iter_batch_slices(new_words, _TOKENIZE_CHUNK_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        # Arrow's allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        )


_get_encoder = functools.lru_cache(maxsize=1)(_CachingWordEncoder)
