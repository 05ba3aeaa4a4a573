"""Exact substring deduplication: use suffix arrays to remove long byte sequences that repeat within a corpus.

A single suffix array would be many times the size of the corpus. However, suffixes only need to be sorted by their
first ``min_length`` bytes (their *window*), and only against suffixes that could match:

1. Bucket each suffix by its window's *anchor*, the q-gram with the smallest hash (the minimizer). Equal windows have
   equal anchors. Adjacent suffixes usually share an anchor and are grouped into one *segment*.
2. Skip segments that are alone in their bucket, since they need no sorting. Only the remaining segments are shuffled
   with their bytes, and identical segments are pre-aggregated into counts.
3. Sort the suffixes of each task's buckets by bucket-pointer refinement. Buckets too large for one task are first
   repartitioned using longer q-grams.

Each stage emits the unique windows, since each of those maps back to exactly one location. All other windows are
duplicates, so even a passage shared by a third of the corpus is never joined back to its occurrences.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.frames import (
    ROW_KEY,
    cluster_by_key,
    select_keyed_texts,
    ensure_parallelism,
    store,
)
from tripmill.llm.suffix_sort import MAX_BYTES, sort_suffixes
from tripmill.operators.joins import null_safe_join

_WORK_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_POSITION_MASK = np.uint64((1 << 24) - 1)

# A run of consecutive windows. `first` is the byte offset of the first window within its document.
_RUN_SCHEMA = "doc_id long, text_hash long, first long, windows long"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, anchor long, copies long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, bucket_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs at another position.

    Returns one row per input row with ``doc_id``, ``n_bytes`` (the UTF-8 length of the text), the maximal removed
    ``spans`` (end-exclusive) and the ``kept`` bytes, which may end mid-character. All occurrences are removed,
    including overlapping ones within a document. Matches never cross document boundaries. ``bucket_bytes`` limits how
    much is sorted at once and does not affect the result.

    Null text is treated as empty. Rows with null or duplicate ids are ordinary documents, so a duplicate row counts as
    another occurrence. Long texts are processed in chunks, other columns are ignored, and empty input returns no rows.
    """
    if (
        not 0 < min_length <= _WORK_BUFFER_BYTES
        or not 0 < bucket_bytes <= MAX_BYTES // 2
    ):
        raise ValueError(
            f"min_length must be 1 to {_WORK_BUFFER_BYTES}, and bucket_bytes 1 to {MAX_BYTES // 2}"
        )
    texts = select_keyed_texts(docs)
    segment_defaults = {"first": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")}
    gram, *longer_grams = _anchor_sizes(min_length)

    anchors = (
        ensure_parallelism(texts)
        .withColumns(segment_defaults)
        .mapInArrow(partial(_anchors, min_length, gram), _SEGMENT_SCHEMA)
    )
    singletons = store(
        _count_copies_by_key(anchors, "anchor")
        .where(F.col("copies") == 1)
        .drop("anchor", "copies")
    )
    unique_run_dfs = [singletons]
    pending = _with_unique_runs(texts, singletons).withColumns(segment_defaults)
    for gram in (gram, *longer_grams):
        raw_segments = pending.mapInArrow(
            partial(_emit_segments, min_length, gram), f"{_SEGMENT_SCHEMA}, text binary"
        )
        segments = store(_count_copies_by_key(raw_segments, "anchor", "text"))
        bucket_sizes = segments.groupBy("anchor").agg(
            F.sum(F.col("windows") + min_length - 1).alias("bytes")
        )
        oversized_buckets = store(
            bucket_sizes.where(
                (F.col("bytes") > bucket_bytes) & F.lit(gram < min_length)
            )
        )
        buckets = cluster_by_key(
            segments.join(oversized_buckets, "anchor", "anti"), "anchor"
        )
        unique_run_dfs.append(
            store(
                buckets.mapInArrow(
                    partial(_find_unique_windows, min_length), _RUN_SCHEMA
                )
            )
        )
        if oversized_buckets.isEmpty():
            break
        pending = segments.join(oversized_buckets, "anchor", "semi")

    texts_with_runs = _with_unique_runs(
        texts, reduce(DataFrame.unionByName, unique_run_dfs)
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_repeated_spans, min_length), _RESULT_SCHEMA
    )


def _anchor_sizes(length: int) -> list[int]:
    """Return anchor sizes from a third of a window to the full window, at which buckets hold only equal windows."""
    slacks = [2 * length // 3]
    while slacks[-1]:
        slacks.append(slacks[-1] // 8)
    return [length - slack for slack in slacks]


def _count_copies_by_key(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The location columns are only meaningful when ``copies`` is 1."""
    location_aggs = (
        F.min(column).alias(column) for column in (*ROW_KEY, "first", "windows")
    )
    return segments.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _with_unique_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    runs_by_text = runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("first", "windows")).alias("unique")
    )
    return null_safe_join(texts, runs_by_text, ROW_KEY, "left")


def _find_candidate_windows(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of windows not known to be unique."""
    starts = offsets[:-1]
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    if "unique" in batch.schema.names:
        runs = batch["unique"].flatten()
        unique_starts = (
            offsets[batch["unique"].value_parent_indices().to_numpy()]
            + runs.field("first").to_numpy()
        )
        starts = np.sort(
            np.concatenate([starts, unique_starts + runs.field("windows").to_numpy()])
        )
        ends = np.sort(np.concatenate([ends, unique_starts]))
    return starts[starts < ends], ends[starts < ends]


def _split_runs_by_anchor(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int, gram: int
) -> np.ndarray:
    """Split runs where the anchor changes. Return stacked starts, window counts, anchors and anchor counts."""
    sizes = counts + length - 1
    run_bytes = np.concatenate(
        [data[start : start + size] for start, size in zip(starts, sizes)]
    )
    offsets = arrays.sizes_to_offsets(sizes)
    hashes = arrays.rolling_hashes(
        arrays.pack_uint64_prefixes(run_bytes) & arrays.prefix_byte_mask(gram),
        gram,
        min(gram, 8),
    )
    ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.rolling_min(ranks, length - gram + 1)

    first = np.union1d(arrays.run_starts(minimizers), offsets[:-1])
    run_idx = arrays.find_segment_indices(offsets, first)
    windows = np.minimum(
        np.diff(first, append=len(minimizers)),
        offsets[run_idx] + counts[run_idx] - first,
    )
    first = first[windows > 0]
    run_idx = run_idx[windows > 0]
    windows = windows[windows > 0]
    anchor = hashes[minimizers[first] & _POSITION_MASK].view(np.int64)

    # Periodic text repeats the same anchor at successive positions. Merge those runs, up to a bounded length.
    merged_idx = arrays.run_starts(
        run_idx, anchor, (first - offsets[run_idx]) // length
    )
    start = first - offsets[run_idx] + starts[run_idx]
    anchor_counts = np.diff(merged_idx, append=len(first))
    return np.stack(
        [
            start[merged_idx],
            np.add.reduceat(windows, merged_idx),
            anchor[merged_idx],
            anchor_counts,
        ]
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[tuple[dict, np.ndarray, Iterator]]:
    """Yield the columns, anchor occurrence counts and bytes of each batch of segments."""
    for batch in arrays.split_batches(
        batches, _BATCH_BYTES * (length - gram + 1) // length
    ):
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        starts, ends = _find_candidate_windows(batch, offsets, length)
        run_idx, chunk_idx = arrays.expand_counts(
            -((starts - ends) // _WORK_BUFFER_BYTES)
        )
        starts = starts[run_idx] + chunk_idx * _WORK_BUFFER_BYTES
        counts = np.minimum(ends[run_idx] - starts, _WORK_BUFFER_BYTES)
        parts = arrays.slice_by_size(counts + length, _WORK_BUFFER_BYTES)
        if segments := [
            _split_runs_by_anchor(data, starts[part], counts[part], length, gram)
            for part in parts
        ]:
            start, windows, anchor, anchor_counts = np.concatenate(segments, axis=1)
            row = arrays.find_segment_indices(offsets, start)
            columns = {name: batch[name].take(row) for name in ROW_KEY}
            columns["first"] = batch["first"].to_numpy()[row] + start - offsets[row]
            columns |= {
                "windows": windows,
                "anchor": anchor,
                "copies": batch["copies"].take(row),
            }
            spans = zip(start.tolist(), (start + windows + length - 1).tolist())
            yield columns, anchor_counts, (
                data[begin:end].tobytes() for begin, end in spans
            )


def _anchors(
    length: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments without their bytes. Each anchor occurrence counts as a copy, as a segment may repeat itself."""
    for columns, anchor_counts, _ in _split_into_segments(batches, length, gram):
        yield pa.record_batch(columns | {"copies": anchor_counts})


def _emit_segments(
    length: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, _, texts in _split_into_segments(batches, length, gram):
        yield pa.record_batch(columns | {"text": pa.array(texts, pa.binary())})


def _find_unique_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the runs of windows that occur exactly once."""
    for segments in arrays.split_batches_by_key(batches, "anchor", _WORK_BUFFER_BYTES):
        anchor = segments["anchor"].to_numpy()
        segments = segments.filter(
            np.isin(anchor, anchor[segments["copies"].to_numpy() == 1])
        )
        data, offsets = arrays.flatten_to_bytes(segments["text"])
        _, pointers = sort_suffixes(data, length)
        row, window_idx = arrays.expand_counts(segments["windows"].to_numpy())
        bucket = pointers[offsets[row] + window_idx]
        is_unique = np.bincount(bucket, segments["copies"].to_numpy()[row])[bucket] == 1
        row, window_idx = row[is_unique], window_idx[is_unique]
        runs = arrays.run_starts(row, window_idx - np.arange(len(window_idx)))
        columns = {name: segments[name].take(row[runs]) for name in ROW_KEY}
        columns["first"] = segments["first"].to_numpy()[row[runs]] + window_idx[runs]
        yield from pa.table(
            columns | {"windows": np.diff(runs, append=len(row))}
        ).to_batches()


def _remove_repeated_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        starts, ends = _find_candidate_windows(batch, offsets, length)
        spans = arrays.merge_spans(offsets, starts, ends + length - 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_span_lists(offsets, *spans),
                "kept": arrays.remove_spans(data, offsets, *spans),
            }
        )
