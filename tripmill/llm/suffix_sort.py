"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tripmill.llm.arrays import pack_uint64_prefixes, run_starts

# Two bucket pointers and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_PREFIX_BYTES = 5


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix compared so far. Its pointer is the 1-based index
    of its first slot. Suffixes of at least ``depth`` bytes share a final bucket if and only if those bytes are equal.

    Suffixes are first bucketed by their leading q-gram. Each bucket with multiple suffixes is then sorted by the
    pointers of the suffixes at a fixed offset, and split where those differ. The updated pointers distinguish longer
    prefixes, so each pass can double the offset (prefix doubling).
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"At most {MAX_BYTES} bytes can be sorted at once")
    suffixes = np.empty(len(data), np.int64)
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine(
        slots: np.ndarray, positions: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> None:
        packed = np.sort(keys << _POSITION_BITS | positions)
        positions = packed & MAX_BYTES
        starts = run_starts(packed >> _POSITION_BITS)
        sizes = np.diff(starts, append=len(packed))
        buckets = np.repeat(slots[starts] + 1, sizes)
        suffixes[slots], pointers[positions] = positions, buckets
        if sorted_depth < depth and len(starts) < len(packed):
            tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
            positions = positions[tied]
            offset = min(sorted_depth, depth - sorted_depth)
            refine(
                slots[tied],
                positions,
                buckets[tied] << _POSITION_BITS | pointers[positions + offset],
                sorted_depth + offset,
            )

    prefix_len = min(_INITIAL_PREFIX_BYTES, depth)
    all_positions = np.arange(len(data))
    refine(
        all_positions,
        all_positions,
        (pack_uint64_prefixes(data).byteswap() >> 8 * (8 - prefix_len)).view(np.int64),
        prefix_len,
    )
    return suffixes, pointers[: len(data)]
