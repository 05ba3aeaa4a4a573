"""NumPy and Arrow helpers for processing a batch of texts as one flat array within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times. Return the indices and their zero-based ranks within each group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - np.repeat(
        sizes_to_offsets(counts)[:-1], counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


class KeyIndex:
    """Sorted index of non-unique 64-bit keys. A bitmap filter rejects most missing keys before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys)
        self._keys = keys[self._entries]
        self._bits = min(len(keys).bit_length() + 7, 25)
        self._present = np.zeros(1 << self._bits, bool)
        self._present[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)

    def find(self, probe_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in ``probe_keys`` and positions in the indexed keys."""
        candidates = np.flatnonzero(self._present.take(self._slots(probe_keys)))
        candidates = candidates[np.argsort(probe_keys[candidates])]
        starts = np.searchsorted(self._keys, probe_keys[candidates])
        candidate_idx, rank = expand_counts(
            np.searchsorted(self._keys, probe_keys[candidates], side="right") - starts
        )
        return candidates[candidate_idx], self._entries[starts[candidate_idx] + rank]


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets in that buffer. The texts must not be null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. The inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_lists(
    num_rows: int, row_idx: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per row. The entries must be sorted by ``row_idx``."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32), entries
    )


def pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def prefix_byte_mask(num_bytes: int) -> np.uint64:
    """Return a bitmask that keeps the first ``num_bytes`` bytes of a ``pack_uint64_prefixes`` value."""
    return np.uint64((1 << 8 * min(num_bytes, 8)) - 1)


def rolling_hashes(
    values: np.ndarray, window_size: int, covered: int = 1
) -> np.ndarray:
    """Hash each sliding window of ``window_size`` positions. Each input value already spans ``covered`` positions."""
    num_windows = max(len(values) - window_size + 1, 0)
    while covered < window_size:
        step = min(covered, window_size - covered)
        combined = values[:-step] >> 29
        combined ^= values[:-step]
        combined *= GOLDEN_RATIO_64
        combined += values[step:]
        values, covered = combined, covered + step
    return mix64(values[:num_windows])


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` positions."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def merge_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them sorted."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (
        np.diff(find_segment_indices(offsets, starts)) > 0
    )
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of ``(start, end)`` structs per text, with positions relative to that text."""
    text_idx = find_segment_indices(offsets, starts)
    return to_struct_lists(
        len(offsets) - 1,
        text_idx,
        start=starts - offsets[text_idx],
        end=ends - offsets[text_idx],
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. The spans must be sorted and disjoint."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last entry, is below ``target_size``."""
    boundaries = run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def slice_texts_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Split texts into slices of about ``target_bytes`` to limit task memory regardless of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts_by_bytes(batch["text"], target_bytes)
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Like ``split_batches``, but keep rows with the same key together. The input must be sorted by ``key_col``."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        group_starts = run_starts(table[key_col].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(table["text"]).to_numpy(), group_starts, dtype=np.int64
        )
        *complete_chunks, last_chunk = slice_by_size(group_sizes, target_bytes)
        yield from (
            table[group_starts[chunk.start] : group_starts[chunk.stop]]
            for chunk in complete_chunks
        )
        pending = table[group_starts[last_chunk.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
