"""Whitespace tokenization for batches of texts. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash

from tripmill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    prefix_byte_mask,
    flatten_to_bytes,
    pack_uint64_prefixes,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_MASKS = np.array([prefix_byte_mask(count) for count in range(9)])

# Longer words are rare, so they are hashed individually rather than vectorized.
_SHORT_WORD_BYTES = 32


class TokenizedTexts:
    """A batch of texts split into words. ``data`` holds all words, each followed by one space.

    Word ``i`` starts at byte ``bounds[i]``, and text ``t`` starts at word ``offsets[t]``. Both arrays include a final
    end offset.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, offsets = flatten_to_bytes(texts)
        data = np.insert(data, offsets[1:], SPACE)
        data[data - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(prev_in_word & ~in_word)
        self.data = data[in_word | prev_in_word]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.offsets = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def byte_offsets(self) -> np.ndarray:
        """The byte offset of each text in ``data``."""
        return self.bounds[self.offsets]

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Dictionary values include the trailing space."""
        return to_binary_array(self.data, self.bounds).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds) - 1
        prefixes = pack_uint64_prefixes(self.data)
        hashes = mix64(
            (prefixes[starts] & _MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                + (
                    prefixes[starts[pending] + offset]
                    & _MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.bounds[word_idx] : self.bounds[word_idx + 1]]
            )
        return hashes
