"""CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016), with LSH keys."""

import numpy as np

from tripmill.llm.arrays import GOLDEN_RATIO_64, mix64, slice_by_size

# Sentinel that a walk reads past the end of its string. This byte never occurs in valid UTF-8.
_PADDING = 0xFF

_STEPS_PER_BYTE = 2
_EMBEDDED_BYTES = 1 << 22

SAMPLES_PER_KEY = 8
KEYS_PER_WALK = 8


class CGKEmbedding:
    """Embeds strings with ``count`` random walks and samples the embeddings at random positions.

    At each step a walk emits the current byte, and a random bit determined by the step and that byte decides whether it
    advances. Walks over two strings become misaligned at an edit but tend to realign, so the embeddings of similar
    strings match in many positions. A walk takes two steps per byte on average.
    """

    def __init__(self, count: int, max_length: int, seed: int):
        rng = np.random.default_rng(seed)
        self.count = count
        self._coins = rng.integers(
            0, 1 << 64, (_STEPS_PER_BYTE * max_length, count), np.uint64
        ) | np.uint64(1)
        self._byte_codes = rng.integers(0, 1 << 64, 256, np.uint64)
        self._places = rng.random((SAMPLES_PER_KEY, KEYS_PER_WALK, count))

    def embed(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Embed the given windows of ``data``, returning an array of shape ``(steps, windows, walks)``."""
        byte_offsets = np.arange(sizes.max() + 1)
        strings = data.take(starts[:, None] + byte_offsets, mode="clip")
        strings = np.where(byte_offsets < sizes[:, None], strings, _PADDING).ravel()
        codes = np.where(strings == _PADDING, 0, self._byte_codes[strings])
        positions = np.repeat(
            np.arange(len(starts)) * len(byte_offsets), self.count
        ).reshape(-1, self.count)
        embeddings = np.empty(
            (_STEPS_PER_BYTE * sizes.max(), *positions.shape), np.uint8
        )
        for step_output, multipliers in zip(embeddings, self._coins):
            strings.take(positions, out=step_output, mode="clip")
            positions += (codes.take(positions, mode="clip") * multipliers >> 63).view(
                np.int64
            )
        return embeddings

    def keys(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return one row of LSH keys per window. Each key hashes the window size and a few sampled embedding bytes."""
        keys = np.empty((len(starts), KEYS_PER_WALK * self.count), np.uint64)
        salts = mix64(np.arange(1, keys.shape[1] + 1, dtype=np.uint64))
        size_order = np.argsort(sizes)
        for chunk in slice_by_size(
            sizes[size_order] * _STEPS_PER_BYTE * self.count, _EMBEDDED_BYTES
        ):
            windows = size_order[chunk]
            embeddings = self.embed(data, starts[windows], sizes[windows])
            size = sizes[windows, None, None]
            sampled = np.zeros((len(windows), KEYS_PER_WALK, self.count), np.uint64)
            walk_idx = np.arange(embeddings[0].size).reshape(
                len(windows), 1, self.count
            )
            for relative_positions in self._places:
                step = (relative_positions * _STEPS_PER_BYTE * size).astype(np.int64)
                sampled = sampled << 8 | embeddings.take(
                    step * embeddings[0].size + walk_idx
                )
            keys[windows] = (
                mix64(mix64(sampled) + size.view(np.uint64) * GOLDEN_RATIO_64).reshape(
                    len(windows), -1
                )
                ^ salts
            )
        return keys


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the exact edit distance from ``pattern`` to the closest substring of ``text``.

    Uses Myers' bit-vector algorithm with the conventional notation: ``vp``/``vn`` and ``hp``/``hn`` are the positive
    and negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for index, byte in enumerate(pattern):
        match_masks[byte] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for byte in text:
        eq = match_masks[byte]
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp) & full_mask, vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance
