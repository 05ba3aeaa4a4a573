"""Encode texts to the same token ids as a ``tokenizers`` tokenizer, using a word cache for speed.

Many tokenizers encode each word independently, and most words in a corpus are repeats, so each distinct word is encoded
once and cached. A probe text checks whether this is safe for a given tokenizer; if not, whole texts are encoded.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmill.llm.arrays import to_binary_array, flatten_to_bytes, slice_texts_by_bytes
from tripmill.llm.words import SPACE, TokenizedTexts

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

_ENCODE_BYTES = 1 << 16
_CACHE_FILL_BYTES = 1 << 12
REMEMBERED_BYTES = 1 << 25

# Delimits uncached words that are encoded together in one call.
_SEPARATOR = "^"

# Synthetic text that detects whether a tokenizer is sensitive to whitespace or neighbouring words.
_PROBE_TEXT = " It's  one\tof the\n\nNew York, e.g. 12 3.5, . (naïve) ΟΔΟΣ ́x 東京\r\n\x0b\x0cend. "


class TokenEncoder:
    """Callable that encodes an array of texts to token ids. ``by_word`` is true if the word cache is enabled."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._divider = self._at_once(pa.array([_SEPARATOR])).values.to_numpy()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_tokens_safe = all(
            tok.split() == [tok] and not tok.isalpha() and tok[-1] not in ".,"
            for tok in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = (
            added_tokens_safe
            and len(self._divider) == 1
            and self._word_by_word(probe) == self._at_once(probe)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._word_by_word(texts) if self.by_word else self._at_once(texts)

    def _at_once(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[chunk].to_pylist()
            for chunk in slice_texts_by_bytes(texts, _ENCODE_BYTES)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [np.int32(encoding.ids) for encoding in chain.from_iterable(encoded)],
            _TOKEN_IDS_TYPE,
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        words = TokenizedTexts(_split_punctuation(texts))
        encoded = words.encoded()
        dictionary_idx = pc.index_in(self._words, encoded.dictionary)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_idx.is_valid()
        )

        misses = np.flatnonzero(cache_idx < 0)
        new_words = pc.binary_slice(encoded.dictionary.take(misses), 0, -1).cast(
            pa.string()
        )
        is_lower_alpha = np.asarray(
            pc.and_(pc.ascii_is_alpha(new_words), pc.ascii_is_lower(new_words))
        )
        misses = np.concatenate([misses[is_lower_alpha], misses[~is_lower_alpha]])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_ids = [
            *self._plain_ids(new_words.filter(is_lower_alpha)),
            *self._other_ids(new_words.filter(~is_lower_alpha)),
        ]
        self._words = pa.concat_arrays([self._words, encoded.dictionary.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        ids = self._ids.take(cache_idx).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _plain_ids(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode a-z words with the model directly, skipping normalization and pre-tokenization, the main costs."""
        tokenize = self._tokenizer.model.tokenize
        for chunk in slice_texts_by_bytes(words, _CACHE_FILL_BYTES):
            yield pa.array(
                [
                    [token.id for token in tokenize(word)]
                    for word in np.asarray(words[chunk])
                ],
                _TOKEN_IDS_TYPE,
            )

    def _other_ids(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for chunk in slice_texts_by_bytes(words, _CACHE_FILL_BYTES):
            joined = f" {_SEPARATOR} ".join(["", *np.asarray(words[chunk]), ""])
            ids = self._at_once(pa.array([joined])).values.to_numpy()
            separator_idx = np.flatnonzero(ids == self._divider)
            if len(separator_idx) == len(words[chunk]) + 1:
                offsets = (separator_idx - np.arange(len(separator_idx))).astype(
                    np.int32
                )
                yield pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))
            else:
                yield self._at_once(words[chunk])


def _split_punctuation(texts: pa.Array) -> pa.Array:
    """Split off each period or comma between a letter a-z and a space or newline, to reduce distinct words."""
    data, offsets = flatten_to_bytes(texts)
    punct_idx = np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1
    punct_idx = punct_idx[
        (data[punct_idx - 1] - np.uint8(ord("a")) < 26)
        & np.isin(data[punct_idx + 1], list(b" \n"))
    ]
    return to_binary_array(
        np.insert(data, punct_idx, SPACE), offsets + np.searchsorted(punct_idx, offsets)
    )
