"""Find documents that contain a benchmark item, either verbatim or within a small edit distance.

Document windows with the same length as some item are embedded with CGK random walks, which map edit distance to
Hamming distance. Bytes sampled from the embeddings form LSH keys, and an item is a candidate for a window if they share
a key. Walks are added until the target recall is reached, and every candidate is verified by exact edit distance.

Embedding is expensive, so a lossless prefilter skips windows that provably cannot match any item of their length.

The benchmark is broadcast to the documents, so an item that occurs in many documents causes no skew. It is split into
slices of bounded size, with one pass over the documents per slice, so no process holds more than one index at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.cgk import CGKEmbedding, substring_edit_distance
from tripmill.llm.frames import (
    content_hash,
    valid_utf8_text,
    ensure_parallelism,
    store,
    with_prefix_sums,
    unique_column_name,
)
from tripmill.llm.words import TokenizedTexts
from tripmill.operators.joins import broadcast_if_small

MAX_WINDOW_BYTES = 512

_BATCH_BYTES = 1 << 22
_WORK_BUFFER_BYTES = 1 << 17
_WINDOWS_PER_BATCH = 256

_WALK_COUNTS = (8, 16, 32, 64, 128, 256, 512)
_RECALL_TRIALS = 400


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and index limits for contamination detection.

    Texts are compared as UTF-8 bytes after lowercasing and collapsing whitespace. An item may differ from a substring
    of the document by up to ``max_edit_rate`` edits per byte. Verbatim copies are always found; ``target_recall`` is the
    required recall at the maximum edit count, measured on randomly edited copies of the items. Items shorter than
    ``min_item_bytes`` are skipped because they would match by chance. Each index holds at most ``slice_items`` items
    and, excluding its last item, ``slice_bytes`` bytes; larger benchmarks are split across several indexes.
    """

    max_edit_rate: float = 0.1
    target_recall: float = 0.99
    min_item_bytes: int = 8
    slice_items: int = 10_000
    slice_bytes: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate <= 0.25
            and 0 < self.target_recall <= 1
            and self.min_item_bytes > 0
        ):
            raise ValueError(
                "Need an edit rate from 0 to 0.25, a recall above 0 and up to 1, and items with bytes"
            )
        if min(self.slice_items, self.slice_bytes) < 1:
            raise ValueError("A slice needs room for at least one item")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum number of ``edits`` for each item found in each row of ``docs``.

    Null or empty documents and items never match. Null ids are preserved. Duplicate documents are each reported and
    duplicate items are reported once, while items with the same text but different ids are all reported. Long texts are
    searched in chunks, without truncation. Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(
        docs, "doc_id", _split_benchmark(benchmark, matching), matching
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` reports no match.

    The last slice is applied as a filter. Earlier slices only record the keys of contaminated rows, for an anti join.
    """
    *earlier_slices, last_slice = _split_benchmark(benchmark, matching)
    if earlier_slices:
        key = unique_column_name(docs, "document")
        keyed_docs = docs.withColumn(
            key, F.struct("doc_id", content_hash(valid_utf8_text()))
        )
        contaminated_keys = (
            _find_matches(keyed_docs, key, earlier_slices, matching)
            .select(key)
            .distinct()
        )
        docs = keyed_docs.join(broadcast_if_small(contaminated_keys), key, "anti").drop(
            key
        )
    return ensure_parallelism(docs).where(
        F.size(_matched_items_column(_shipped_index(last_slice, matching))) == 0
    )


def _split_benchmark(benchmark: DataFrame, matching: MatchConfig) -> list[DataFrame]:
    """Split the distinct items into one or more slices. A minimum weight per item enforces ``slice_items``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    size = F.octet_length("text")
    weight = F.greatest(size, F.lit(-(-matching.slice_bytes // matching.slice_items)))
    cumulative_df = with_prefix_sums(
        items, [], [size, F.xxhash64("text"), "item_id"], before=weight
    )
    sliced_df = store(
        cumulative_df.withColumn(
            "slice", F.floor(F.col("before") / matching.slice_bytes)
        )
    )
    slice_ids = sorted(
        row.slice for row in sliced_df.select("slice").distinct().collect()
    )
    return [
        sliced_df.where(F.col("slice") == slice_id) for slice_id in slice_ids or [0]
    ]


def _find_matches(
    docs: DataFrame, key: str, slices: list[DataFrame], matching: MatchConfig
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``edits`` per match, materializing each slice before destroying its broadcast."""
    texts = ensure_parallelism(docs.select(key, "text"))
    match_dfs = []
    for items in slices:
        broadcast_index = _shipped_index(items, matching)
        match_dfs.append(
            store(texts.select(key, F.inline(_matched_items_column(broadcast_index))))
        )
        broadcast_index.destroy()
    return reduce(DataFrame.union, match_dfs)


def _shipped_index(items: DataFrame, matching: MatchConfig) -> Broadcast:
    index = BenchmarkIndex(items.toArrow().sort_by("before"), matching)
    return items.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))


def _matched_items_column(broadcast_index: Broadcast) -> Column:
    """Return an array column with the ``item_id`` and ``edits`` of each indexed item found in the row's text."""

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            yield from (
                index.search(texts[chunk])
                for chunk in arrays.slice_texts_by_bytes(texts, _BATCH_BYTES)
            )

    # Mark the UDF nondeterministic, or Spark may duplicate it into a filter and search each text twice.
    return F.arrow_udf(
        search_batches, "array<struct<item_id: long, edits: long>>"
    ).asNondeterministic()(valid_utf8_text())


class WindowPrefilter:
    """Pigeonhole filter that discards windows that cannot be within the allowed edits of any item of their length.

    Each item is split into more q-grams than it is allowed edits, so a match keeps some q-grams intact and near their
    original offsets. A window passes if it has enough q-grams from items of its length at such offsets. Identifying the
    specific items is left to the LSH keys.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        max_edit_rate: float,
    ):
        self._rate = max_edit_rate
        self._longest = int(sizes.max(initial=0))
        self._tables = []
        gram_sizes = self._piece_size(sizes)
        for gram_size in np.unique(gram_sizes).tolist():
            item_idx, gram_idx = arrays.expand_counts(
                np.where(gram_sizes == gram_size, sizes // gram_size, 0)
            )
            grams = arrays.pack_uint64_prefixes(data)[
                starts[item_idx] + gram_idx * gram_size
            ] & arrays.prefix_byte_mask(gram_size)
            grams, *entries = np.unique(
                np.stack([grams.view(np.int64), sizes[item_idx], gram_idx * gram_size]),
                axis=1,
            )
            self._tables.append(
                (gram_size, arrays.KeyIndex(grams.view(np.uint64)), *entries)
            )

    def allowed_edits(self, sizes: np.ndarray) -> np.ndarray:
        return (sizes * self._rate + 1e-9).astype(np.int64)

    def _piece_size(self, sizes: np.ndarray) -> np.ndarray:
        edits = self.allowed_edits(sizes)
        return np.clip(sizes // (edits + 1 + np.minimum(edits // 2, 4)), 1, 8)

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Return the starts and sizes of the passing windows as two rows. A start may slightly precede the text."""
        results = [np.empty((2, 0), np.int64)]
        overlap = 2 * self._longest
        for chunk_start in range(
            0, len(data) if self._tables else 0, _WORK_BUFFER_BYTES
        ):
            starts, sizes = self._windows(
                data[chunk_start : chunk_start + _WORK_BUFFER_BYTES + overlap]
            )
            results.append(np.stack([starts + chunk_start, sizes]))
        return np.concatenate(results, axis=1)

    def _windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter one chunk. Each q-gram hit votes for a size and start; an edit shifts the start by at most one byte."""
        prefixes = arrays.pack_uint64_prefixes(data)
        votes = []
        for gram_size, gram_lookup, item_sizes, gram_offsets in self._tables:
            positions, entry_idx = gram_lookup.find(
                prefixes & arrays.prefix_byte_mask(gram_size)
            )
            votes.append(
                item_sizes[entry_idx] << 32
                | positions - gram_offsets[entry_idx] + self._longest
            )
        votes = np.sort(np.concatenate(votes))
        sizes = votes >> 32
        edits = self.allowed_edits(sizes)
        last_idx = np.arange(len(votes)) + sizes // self._piece_size(sizes) - edits - 1
        has_enough_votes = (last_idx < len(votes)) & (
            votes.take(last_idx, mode="clip") - votes <= edits
        )
        accepted = np.unique(
            votes[
                np.maximum.accumulate(np.where(has_enough_votes, last_idx, -1))
                >= np.arange(len(votes))
            ]
        )
        return (accepted & 0xFFFFFFFF) - self._longest, accepted >> 32


class WindowLSHIndex:
    """LSH index for finding windows similar to ``patterns``. ``recall`` is the recall measured with its ``walks``."""

    def __init__(self, patterns: list[bytes], matching: MatchConfig):
        data, offsets = arrays.flatten_to_bytes(pa.array(patterns, pa.binary()))
        starts, sizes = offsets[:-1], np.diff(offsets)
        self.screen = WindowPrefilter(data, starts, sizes, matching.max_edit_rate)

        rng = np.random.default_rng([matching.seed, 1])
        sampled_idx = (
            rng.integers(len(patterns), size=_RECALL_TRIALS)
            if patterns
            else np.empty(0, int)
        )
        trials = [
            _apply_random_edits(patterns[i], self.screen.allowed_edits(sizes[i]), rng)
            for i in sampled_idx
        ]
        for num_walks in _WALK_COUNTS:
            self.walks = CGKEmbedding(
                num_walks, int(sizes.max(initial=0)), matching.seed
            )
            self._keys = arrays.KeyIndex(self.walks.keys(data, starts, sizes).ravel())
            trial_idx, pattern_idx, _ = self.candidates(
                *arrays.flatten_to_bytes(pa.array(trials, pa.binary()))
            )
            self.recall = (
                len(np.unique(trial_idx[sampled_idx[trial_idx] == pattern_idx]))
                / _RECALL_TRIALS
                if patterns
                else 1.0
            )
            if self.recall >= matching.target_recall:
                return
        raise ValueError(
            f"{num_walks} walks reach a recall of {self.recall:.3f} only; allow fewer edits or ask for less"
        )

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, pattern index and start of each window that shares an LSH key with a pattern."""
        starts, sizes = self.screen.windows(data)
        spans = zip(starts.tolist(), sizes.tolist())
        hashes = [
            xxhash.xxh3_64_intdigest(data[max(start, 0) : start + size], size)
            for start, size in spans
        ]
        window_hashes = np.array(hashes, np.uint64)
        unique_idx = np.unique(window_hashes, return_index=True)[1]
        pairs = [np.empty(0, np.int64)]
        unique_idx = unique_idx[np.argsort(sizes[unique_idx])]
        for batch_start in range(0, len(unique_idx), _WINDOWS_PER_BATCH):
            batch_idx = unique_idx[batch_start : batch_start + _WINDOWS_PER_BATCH]
            keys = self.walks.keys(data, starts[batch_idx], sizes[batch_idx])
            key_idx, entry_idx = self._keys.find(keys.ravel())
            pairs.append(
                np.unique(
                    batch_idx[key_idx // keys.shape[1]] << 32
                    | entry_idx // keys.shape[1]
                )
            )
        embedded_idx, pattern_idx = np.divmod(np.concatenate(pairs), 1 << 32)
        pair_idx, window_idx = arrays.KeyIndex(window_hashes).find(
            window_hashes[embedded_idx]
        )
        midpoints = np.clip(
            starts[window_idx] + sizes[window_idx] // 2, 0, len(data) - 1
        )
        return (
            arrays.find_segment_indices(offsets, midpoints),
            pattern_idx[pair_idx],
            starts[window_idx],
        )


class BenchmarkIndex:
    """Search index over one slice of a benchmark.

    CGK walks fail to resynchronize after too many edits, so items longer than ``MAX_WINDOW_BYTES`` are hashed in equal
    parts. At least one part has no more than its proportional share of the edits. The full item is then verified.
    """

    def __init__(self, items: pa.Table, matching: MatchConfig):
        words = TokenizedTexts(pc.utf8_lower(items["text"]))
        texts = [
            text[:-1]
            for text in arrays.to_binary_array(
                words.data, words.byte_offsets
            ).to_pylist()
        ]
        is_usable = np.array(
            [len(text) >= matching.min_item_bytes for text in texts], bool
        )
        self._ids = items["item_id"].combine_chunks().filter(is_usable)
        self._texts = list(compress(texts, is_usable))
        self._sizes = np.array(list(map(len, self._texts)), np.int64)

        part_counts = -(-self._sizes // MAX_WINDOW_BYTES)
        self._items, part_idx = arrays.expand_counts(part_counts)
        self._places, ends = (
            self._sizes[self._items] * i // part_counts[self._items]
            for i in (part_idx, part_idx + 1)
        )
        parts = [
            self._texts[item_idx][start:end]
            for item_idx, start, end in zip(self._items, self._places, ends)
        ]
        patterns = pa.array(parts, pa.binary()).dictionary_encode()
        self._parts = arrays.KeyIndex(patterns.indices.to_numpy().astype(np.uint64))
        self.windows = WindowLSHIndex(patterns.dictionary.to_pylist(), matching)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, a list with the ``item_id`` and ``edits`` of every item it contains."""
        words = TokenizedTexts(pc.utf8_lower(texts))
        min_edits = {}
        for text_idx, item_idx, start, end, max_edits in self._suspect_regions(
            words.data, words.byte_offsets
        ).tolist():
            best = min_edits.get((text_idx, item_idx), max_edits + 1)
            if (
                best
                and (
                    edits := substring_edit_distance(
                        self._texts[item_idx], words.data[start:end].tobytes()
                    )
                )
                < best
            ):
                min_edits[text_idx, item_idx] = edits
        text_idx, item_idx, edits = (
            np.array([(*pair, min_edits[pair]) for pair in sorted(min_edits)], np.int64)
            .reshape(-1, 3)
            .T
        )
        return arrays.to_struct_lists(
            len(texts), text_idx, item_id=self._ids.take(item_idx), edits=edits
        )

    def _suspect_regions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per candidate region: text index, item index, start byte, end byte and allowed edits."""
        text_idx, pattern_idx, start = self.windows.candidates(data, offsets)
        text_idx, pattern_idx, first, last = _merge_candidate_ranges(
            text_idx, pattern_idx, start, start, MAX_WINDOW_BYTES
        )
        range_idx, part_idx = self._parts.find(pattern_idx.view(np.uint64))
        item_idx = self._items[part_idx]
        first = first[range_idx] - self._places[part_idx]
        last = last[range_idx] - self._places[part_idx]
        text_idx, item_idx, first, last = _merge_candidate_ranges(
            text_idx[range_idx], item_idx, first, last, self._sizes[item_idx]
        )
        size = self._sizes[item_idx]
        max_edits = self.windows.screen.allowed_edits(self._sizes[item_idx])
        begin = np.maximum(first - max_edits, offsets[text_idx])
        end = np.minimum(last + size + max_edits, offsets[text_idx + 1] - 1)
        return np.column_stack([text_idx, item_idx, begin, end, max_edits])[
            end - begin >= size - max_edits
        ]


def _merge_candidate_ranges(
    text: np.ndarray,
    target: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    bucket_size: np.ndarray | int,
) -> tuple[np.ndarray, ...]:
    """Merge ranges of start offsets that share a text and target and begin in the same ``bucket_size``-byte bucket."""
    order = np.lexsort((first, target, text))
    runs = arrays.run_starts(text[order], target[order], (first // bucket_size)[order])
    return (
        text[order[runs]],
        target[order[runs]],
        first[order[runs]],
        np.maximum.reduceat(last[order], runs),
    )


def _apply_random_edits(text: bytes, edits: int, rng: np.random.Generator) -> bytes:
    """Return a copy of ``text`` with ``edits`` random deletions, insertions or substitutions."""
    edited = bytearray(text)
    for position, source, edit_type in rng.integers(1 << 30, size=(edits, 3)).tolist():
        position, (num_removed, num_added) = (
            position % len(edited),
            ((1, 0), (0, 1), (1, 1))[edit_type % 3],
        )
        edited[position : position + num_removed] = [
            edited[source % len(edited)]
        ] * num_added
    return bytes(edited)
