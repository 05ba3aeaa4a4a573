"""Remove passages that already occur in an earlier document, using an index of fixed-size word blocks.

1. Each document is split into blocks of half a window, so every window contains a full block. The block hashes are the
   keys (*anchors*) of an index that is hash-partitioned into *lanes*.
2. The rolling hash of every block-length word sequence probes the index. Documents are hash-partitioned into *chunks*,
   and each chunk sends each lane its deduplicated probes as one array, so a passage counts once per chunk no matter
   how many documents contain it.
3. Each hit is extracted with its surrounding context. All hits of an anchor are extended together, word by word in
   both directions, to find what each shares with an earlier hit without enumerating pairs. This step compares the
   actual words, not hashes.
4. Each document's extended hits are merged into maximal duplicate spans.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.frames import (
    ROW_KEY,
    content_hash,
    cluster_by_key,
    select_keyed_texts,
    store,
    with_group_aggregates,
)
from tripmill.llm.words import TokenizedTexts
from tripmill.operators.joins import null_safe_join

_CHUNK_BYTES = 1 << 21
_INDEX_PARTITION_BYTES = 1 << 23
_BATCH_BYTES = 1 << 21
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)
_NO_HIT = np.iinfo(np.uint64).max

_PROBE_SCHEMA = "lane long, chunk long, probes array<int>, blocks array<int>"
_HIT_SCHEMA = "doc_id long, text_hash long, anchor long, lead long, words long, text binary, places array<long>"
_EXTENSION_SCHEMA = "context binary, earliest long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_hits: int = 4096
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, the maximal removed word ``spans`` (end exclusive), and the ``kept``
    words joined by single spaces. Words are compared without normalization, always against the original input. A skewed
    anchor with more than ``anchor_hits`` distinct contexts is split across tasks, which never changes the result.

    Null text has zero words. Rows with the same id are not deduplicated against each other. Rows with a null id are
    excluded from matching and keep all their words. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_keyed_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    chunk_id = F.pmod(
        F.xxhash64(*ROW_KEY),
        F.lit(max(parallelism, math.ceil(total_bytes / _CHUNK_BYTES))),
    )
    chunks = (
        texts.where(F.col("doc_id").isNotNull())
        .withColumn("chunk", chunk_id)
        .groupBy("chunk")
    )
    matcher = _BlockMatcher(
        window, lanes=max(parallelism, math.ceil(total_bytes / _INDEX_PARTITION_BYTES))
    )

    # Probing and hit extraction run in one job so that they reuse the same shuffle of the texts.
    index_partitions = chunks.applyInArrow(
        lambda rows: matcher.probes(rows), _PROBE_SCHEMA
    ).groupBy("lane")
    matched_anchors = index_partitions.applyInArrow(
        _probe_block_index, "chunk long, anchor long"
    ).groupBy("chunk")
    hits = chunks.cogroup(matched_anchors).applyInArrow(
        lambda rows, anchors: matcher.hits(rows, anchors), _HIT_SCHEMA
    )
    hits = store(hits.withColumn("context", content_hash("text")))

    is_later_doc = F.col("doc_id") > F.col("earliest")
    start = F.when(is_later_doc, 0).otherwise(F.col("start"))
    end = F.when(is_later_doc, F.col("words")).otherwise(F.col("end"))
    span = F.struct(
        (F.col("place") + start).alias("start"), (F.col("place") + end).alias("end")
    )
    duplicate_spans = (
        hits.join(_extend_hits(hits, matcher, anchor_hits), "context")
        .where(start < end)
        .withColumn("place", F.explode("places"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(span).alias("repeats"))
    )
    deduplicated = null_safe_join(
        texts, store(duplicate_spans), ROW_KEY, "left"
    ).mapInArrow(_remove_repeated_spans, _RESULT_SCHEMA)
    return deduplicated.withColumn("kept", F.rtrim(F.col("kept").cast("string")))


@dataclass(frozen=True)
class _BlockMatcher:
    """Executor-side matching steps, parameterized by the window size and the number of index partitions."""

    window: int
    lanes: int

    @property
    def size(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words that a window can extend beyond a block it contains."""
        return self.window - self.size

    def _anchors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the anchor of the block starting at each word: its lane in the high 32 bits, its hash in the low 32."""
        hashes = arrays.rolling_hashes(words.hashes(), self.size)
        return (hashes >> 32) * np.uint64(
            self.lanes
        ) & ~_LOW_32_BITS_MASK | hashes & _LOW_32_BITS_MASK

    def probes(self, chunk: pa.Table) -> pa.Table:
        """Return a chunk's fixed blocks and rolling probes for each lane. Each probe is emitted at most twice."""
        words = TokenizedTexts(chunk["text"])
        text_idx, positions = arrays.expand_counts(
            np.where(words.counts >= self.window, words.counts - self.size + 1, 0)
        )
        anchors = self._anchors(words)[words.offsets[text_idx] + positions]
        probes = np.sort(anchors)
        probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])
        lanes = probes[arrays.run_starts(probes >> 32)] >> 32

        def group_by_lane(sorted_anchors: np.ndarray) -> pa.Array:
            offsets = np.append(
                np.searchsorted(sorted_anchors, lanes << 32), len(sorted_anchors)
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), sorted_anchors.astype(np.int32)
            )

        key_columns = {
            "lane": lanes.view(np.int64),
            "chunk": np.full(len(lanes), chunk["chunk"][0].as_py()),
        }
        fixed_blocks = np.unique(anchors[positions % self.size == 0])
        return pa.table(
            key_columns
            | {"probes": group_by_lane(probes), "blocks": group_by_lane(fixed_blocks)}
        )

    def hits(self, chunk: pa.Table, matched_anchors: pa.Table) -> pa.Table:
        """Extract each hit with its surrounding windows: ``words`` words in total, ``lead`` of them before the block.

        A window with multiple hits is assigned only to its minimum anchor. This depends only on the window's words, so
        identical windows get the same anchor. Identical hits within a document are collapsed into one row, with their
        positions in ``places``.
        """
        words = TokenizedTexts(chunk["text"])
        anchors = self._anchors(words)
        hit_idx = np.flatnonzero(
            pc.is_in(anchors.view(np.int64), matched_anchors["anchor"])
        )
        ranks = np.full(len(anchors), _NO_HIT, np.uint64)
        ranks[hit_idx] = anchors[hit_idx] << 32 | hit_idx.view(np.uint64)
        min_ranks = arrays.rolling_min(ranks, self.reach + 1)
        starts = np.flatnonzero(min_ranks != _NO_HIT)
        starts = starts[
            starts + self.window
            <= words.offsets[arrays.find_segment_indices(words.offsets, starts) + 1]
        ]
        run_starts = arrays.run_starts(min_ranks[starts])
        starts, sizes = (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + self.window - 1,
        )
        block_starts = (min_ranks[starts] & _LOW_32_BITS_MASK).view(np.int64)
        row_idx = arrays.find_segment_indices(words.offsets, starts)

        data, hits_by_context = words.data.tobytes(), {}
        spans = zip(
            row_idx.tolist(),
            words.bounds[starts].tolist(),
            words.bounds[starts + sizes].tolist(),
        )
        for i, (row, start, end) in enumerate(spans):
            hits_by_context.setdefault((row, data[start:end]), []).append(i)
        hit_groups = pa.array(list(hits_by_context.values()), pa.list_(pa.int64()))
        first_hits = pc.list_element(hit_groups, 0).to_numpy()
        positions = (starts - words.offsets[row_idx])[hit_groups.values.to_numpy()]
        return pa.table(
            {name: chunk[name].take(row_idx[first_hits]) for name in ROW_KEY}
            | {
                "anchor": anchors[block_starts[first_hits]].view(np.int64),
                "lead": (block_starts - starts)[first_hits],
                "words": sizes[first_hits],
                "text": pa.array([text for _, text in hits_by_context], pa.binary()),
                "places": pa.ListArray.from_arrays(hit_groups.offsets, positions),
            }
        )

    def extend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each hit's word span, ``start`` to ``end``, covered by windows that occur in an earlier document."""
        for hits in arrays.split_batches_by_key(batches, "anchor", _BATCH_BYTES):
            words = TokenizedTexts(hits["text"])
            word_ids, lead, doc_ids = (
                words.encoded().indices.to_numpy(),
                hits["lead"].to_numpy(),
                hits["earliest"].to_numpy(),
            )

            def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
                """Split the equivalence classes of hits by the word at ``offset`` from the start of the block."""
                in_bounds = (lead + offset >= 0) & (lead + offset < words.counts)
                word_at_offset = np.where(
                    in_bounds,
                    word_ids.take(words.offsets[:-1] + lead + offset, mode="clip") + 1,
                    0,
                )
                return _factorize_pairs(classes, word_at_offset)

            block_classes = reduce(
                refine_classes, range(self.size), np.zeros(len(hits), np.int64)
            )
            left_classes = accumulate(
                range(-1, -self.reach - 1, -1), refine_classes, initial=block_classes
            )
            right_classes = list(
                accumulate(
                    range(self.size, self.window), refine_classes, initial=block_classes
                )
            )
            start = words.counts
            end = np.zeros(len(hits), np.int64)
            for left_shift, (left, right) in enumerate(
                zip(left_classes, reversed(right_classes))
            ):
                classes, window_start = _factorize_pairs(left, right), lead - left_shift
                min_doc_ids = np.full(len(hits), np.iinfo(np.int64).max)
                np.minimum.at(min_doc_ids, classes, doc_ids)
                is_duplicate = (
                    (min_doc_ids[classes] < doc_ids)
                    & (window_start >= 0)
                    & (window_start + self.window <= words.counts)
                )
                np.minimum(start, window_start, out=start, where=is_duplicate)
                np.maximum(end, window_start + self.window, out=end, where=is_duplicate)
            yield from pa.table(
                {
                    "context": hits["context"],
                    "earliest": doc_ids,
                    "start": start,
                    "end": end,
                }
            ).to_batches()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as a dense, zero-based integer id."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _probe_block_index(lane: pa.Table) -> pa.Table:
    """Return the indexed blocks found in each chunk. Every block matches its own probe, so a hit needs two probes."""
    probes = pc.list_flatten(lane["probes"]).to_numpy()
    sorted_probes = np.sort(probes)
    duplicate_blocks = np.intersect1d(
        sorted_probes[1:][sorted_probes[1:] == sorted_probes[:-1]],
        pc.list_flatten(lane["blocks"]).to_numpy(),
    )
    hit_idx = np.flatnonzero(pc.is_in(probes, pa.array(duplicate_blocks)))
    row_idx = arrays.find_segment_indices(
        arrays.sizes_to_offsets(pc.list_value_length(lane["probes"]).to_numpy()),
        hit_idx,
    )
    anchors = lane["lane"].to_numpy()[row_idx] << 32 | probes[hit_idx].view(np.uint32)
    return pa.table({"chunk": lane["chunk"].take(row_idx), "anchor": anchors})


def _extend_hits(
    hits: DataFrame, matcher: _BlockMatcher, anchor_hits: int
) -> DataFrame:
    """Return each distinct hit's ``earliest`` document and the span that is a duplicate even in that document."""
    distinct_hits = store(
        hits.groupBy("context", "anchor", "lead", "words", "text").agg(
            F.min("doc_id").alias("earliest")
        )
    )
    skewed_anchors = store(
        distinct_hits.groupBy("anchor").count().where(F.col("count") > anchor_hits)
    )
    by_anchor = cluster_by_key(
        distinct_hits.join(skewed_anchors, "anchor", "anti"), "anchor"
    )
    extended = by_anchor.mapInArrow(
        lambda batches: matcher.extend(batches), _EXTENSION_SCHEMA
    )
    if skewed_anchors.isEmpty():
        return extended
    return extended.unionByName(
        _extend_by_grouping(
            distinct_hits.join(skewed_anchors, "anchor", "semi"), matcher.window
        )
    )


def _extend_by_grouping(hits: DataFrame, window: int) -> DataFrame:
    """Fallback for ``_BlockMatcher.extend`` when hits don't fit one task: explode into windows and group by hash."""
    words = F.slice(
        F.split(F.col("text").cast("string"), " "), F.col("first") + 1, window
    )
    windows = hits.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("words") - window))
    )
    windows = store(
        windows.select(
            "context",
            "earliest",
            "first",
            content_hash(F.array_join(words, " ")).alias("window"),
        )
    )
    duplicate_start = F.when(F.col("origin") < F.col("earliest"), F.col("first"))
    by_hit = with_group_aggregates(
        windows, "window", F.min("earliest").alias("origin")
    ).groupBy("context", "earliest")
    return by_hit.agg(
        F.min(duplicate_start).alias("start"),
        (F.max(duplicate_start) + window).alias("end"),
    )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        words, duplicate_spans = (
            TokenizedTexts(batch["text"]),
            batch["repeats"].flatten(),
        )
        doc_offsets = words.offsets[batch["repeats"].value_parent_indices().to_numpy()]
        start, end = (
            doc_offsets + duplicate_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        start, end = arrays.merge_spans(words.offsets, start, end)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "spans": arrays.to_span_lists(words.offsets, start, end),
                "kept": arrays.remove_spans(
                    words.data,
                    words.byte_offsets,
                    words.bounds[start],
                    words.bounds[end],
                ),
            }
        )
