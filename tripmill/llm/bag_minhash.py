"""BagMinHash (Ertl, 2018): signatures whose components collide with probability equal to the weighted Jaccard index.

An element of weight w covers levels 1 to w. Each level is a rate-1 Poisson process whose points are assigned to random
signature components, and each component keeps its earliest point. Two bags share exactly the levels of their
intersection, and the earliest point of their union is equally likely to come from any level, so the estimator is
unbiased.

Levels are not simulated individually. A range of levels is modeled as one process with a rate equal to its width, and
is only bisected if its first point is early enough to affect the signature. One half then inherits that point, and the
other restarts from that time. The root ranges are (0, 1], (1, 2], (2, 4], (4, 8] and so on, so the common case of
weight 1 needs no split.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    mix64,
    slice_by_size,
    run_starts,
)
from tripmill.llm.words import TokenizedTexts

# Target number of points per step. When few single-level processes remain, each draws several points at once.
_POINTS_PER_STEP = 1 << 14
_MAX_LOOKAHEAD_POINTS = 256

# The sort key packs the shingle hash into the low bits and the text's index within the batch into the high bits.
_SHINGLE_BITS = 52
MAX_TEXTS = 1 << 64 - _SHINGLE_BITS

_BATCH_BYTES = 1 << 19
_BATCH_TEXTS = 1024


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch with their occurrence counts, sorted by text index."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, ngram_size: int) -> "ShingleBags":
        """Build bags of lowercased word n-grams. A text with fewer than ``ngram_size`` words, or none, yields one."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"At most {MAX_TEXTS} texts fit one batch")
        words = TokenizedTexts(pc.utf8_lower(texts))
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], ngram_size), 0)
        hashes = padded[: len(padded) - ngram_size + 1]
        for shift in range(1, ngram_size):
            hashes = hashes * GOLDEN_RATIO_64 + padded[shift:][: len(hashes)]
        text_idx, position = expand_counts(np.maximum(words.counts - ngram_size + 1, 1))
        shingles = (
            mix64(hashes[words.offsets[text_idx] + text_idx * ngram_size + position])
            >> 64 - _SHINGLE_BITS
        )
        keys = np.sort(text_idx.view(np.uint64) << _SHINGLE_BITS | shingles)
        starts = run_starts(keys)
        return cls(
            text_idx[starts],
            keys[starts] & (1 << _SHINGLE_BITS) - 1,
            np.diff(starts, append=len(keys)),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return np.add.reduceat(self.weight, run_starts(self.text))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Convert the bags to sets with a distinct token per shingle occurrence. Return text indices and tokens."""
        entry_idx, occurrence = expand_counts(self.weight)
        return (
            self.text[entry_idx],
            self.shingle[entry_idx] + occurrence.view(np.uint64) * GOLDEN_RATIO_64,
        )


def iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], ngram_size: int
) -> Iterator[tuple[pa.RecordBatch, ShingleBags]]:
    """Split the input into small batches and yield each with the shingle bags of its ``text`` column."""
    for batch in batches:
        row_costs = (
            pc.binary_length(batch["text"]).to_numpy() + _BATCH_BYTES // _BATCH_TEXTS
        )
        for sub_batch in (
            batch[chunk] for chunk in slice_by_size(row_costs, _BATCH_BYTES)
        ):
            yield sub_batch, ShingleBags.of(sub_batch["text"], ngram_size)


class _Processes(NamedTuple):
    """Poisson processes, each over a range of ``width`` levels of which the first ``owned`` belong to the element.

    ``time`` is the arrival time of the next point, and ``state`` is the RNG state that determines all later draws.
    """

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    width: np.ndarray
    owned: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column.take(indices) for column in self))

    def halves(self) -> list["_Processes"]:
        width = self.width // 2
        inheriting_side = mix64(self.state) & 1
        halves = []
        for side in (0, 1):
            state = mix64(self.state ^ np.uint64(side + 1))
            time = self.time + np.where(
                inheriting_side == side, 0, _to_exponential(mix64(~state)) / width
            )
            halves.append(
                _Processes(self.bag, state, time, width, self.owned - side * width)
            )
        return [half.where(half.owned > 0) for half in halves]


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to exponentially distributed waiting times with rate 1."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)


def compute_signatures(bags: ShingleBags, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Return one signature per bag, with ``num_hashes`` components that each hold the hash of their earliest point."""
    num_bags = int(bags.text[-1]) + 1
    min_times = np.full(num_bags * num_hashes, np.inf)
    signatures = np.zeros(num_bags * num_hashes, np.uint64)

    def advance(processes: _Processes) -> _Processes:
        """Draw the next points of single-level processes and update each component's minimum."""
        lookahead = min(
            _POINTS_PER_STEP // max(len(processes.bag), 1) + 1, _MAX_LOOKAHEAD_POINTS
        )
        states = (
            processes.state
            + (np.arange(1, lookahead + 1, dtype=np.uint64) * GOLDEN_RATIO_64)[:, None]
        )
        points = mix64(states)
        times = np.cumsum(np.vstack([processes.time, _to_exponential(points)]), axis=0)
        slots = (
            processes.bag * num_hashes
            + ((points & 0xFFFFFF).view(np.int64) * num_hashes >> 24)
        ).ravel()
        np.minimum.at(min_times, slots, times[:-1].ravel())
        min_idx = np.flatnonzero(min_times[slots] == times[:-1].ravel())
        signatures[slots[min_idx]] = points.ravel()[min_idx]
        return processes._replace(state=states[-1], time=times[-1])

    element, root_idx = expand_counts(np.frexp(bags.weight - 1)[1] + 1)
    lower = 1 << root_idx >> 1
    state = mix64(
        mix64(bags.shingle[element] ^ mix64(np.array([seed], np.uint64)))
        + root_idx.view(np.uint64)
    )
    width = np.maximum(lower, 1)
    active = _Processes(
        bags.text[element],
        state,
        _to_exponential(state) / width,
        width,
        bags.weight[element] - lower,
    )
    while len(active.bag):
        is_single_level = active.width == 1
        if is_single_level.all():
            active = advance(active)
        else:
            parts = [
                advance(active.where(is_single_level)),
                *active.where(~is_single_level).halves(),
            ]
            active = _Processes(*map(np.concatenate, zip(*parts)))
        active = active.where(
            active.time
            < min_times.reshape(num_bags, num_hashes).max(axis=1)[active.bag]
        )
    return signatures.reshape(num_bags, num_hashes)
