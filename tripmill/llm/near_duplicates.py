"""Cluster near-duplicate documents by their word shingle multisets, using BagMinHash, LSH and exact verification.

Exact duplicates are collapsed into one text. Texts whose signatures match in a band share a bucket. Candidate pairs
are never enumerated per bucket, but no pair that could merge two classes is skipped:

1. Each text is verified against the *pivot*, the most central text, of each of its buckets. This connects almost all
   of a cluster of near duplicates, regardless of its size.
2. If a bucket still contains several classes, texts outside the pivot's class are verified against all its members.
   Texts with too many unique shingles to reach the threshold are pruned first, so boilerplate shared by many unrelated
   documents stays cheap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.bag_minhash import iter_shingle_batches, compute_signatures
from tripmill.llm.components import connected_components
from tripmill.llm.frames import (
    content_hash,
    join_aggregated,
    valid_utf8_text,
    ensure_parallelism,
    store,
    unique_column_name,
)
from tripmill.llm.overlap import find_verified_edges, prune_unmatchable_members

_SIGNATURE_SCHEMA = "doc_id long, digest binary, size long, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the weighted Jaccard similarity of their lowercased shingles is at least ``threshold``.

    The false negative rate for a pair with similarity s is (1 - s ** rows) ** bands. With the defaults this is 3 in a
    million at the threshold, and it drops quickly above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles, bands and rows can't be empty, and the threshold must be above 0 and up to 1"
            )


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of matching texts.

    A text shorter than one shingle matches only texts with the same words, so null and empty texts form one class.
    Repeated rows are exact duplicates. Texts with the same minimum id belong to one class. Rows with a null id are
    excluded from matching and get a null class. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_classes(docs, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each class from ``find_duplicate_classes``, unchanged, and all rows with a null id."""
    key_col = unique_column_name(docs, "document")
    representatives = (
        _assign_classes(docs, similarity)
        .where(F.col("doc_id") == F.col("class_id"))
        .groupBy("doc_id")
    )
    keys_to_keep = store(
        representatives.agg(
            F.struct("doc_id", F.min("digest").alias("digest")).alias(key_col)
        ).select(key_col)
    )
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        content_hash(valid_utf8_text()).alias("digest"),
    )
    deduplicated = (
        docs.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``class_id``. Each distinct text is a ``node`` keyed by its min id."""
    rows = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    signatures = store(
        ensure_parallelism(rows)
        .withColumn("digest", content_hash("text"))
        .mapInArrow(partial(_compute_band_hashes, similarity), _SIGNATURE_SCHEMA)
    )
    signatures_with_id = signatures.where(F.col("doc_id").isNotNull())
    nodes = store(
        signatures_with_id.groupBy("digest", "size", "bands").agg(
            F.min("doc_id").alias("node")
        )
    )
    buckets = _find_candidate_buckets(nodes)

    candidates = nodes.join(buckets, "node", "semi").select(
        F.col("node").alias("doc_id"), "digest", "size"
    )
    texts = rows.withColumn("digest", content_hash("text")).join(
        candidates, ["doc_id", "digest"]
    )
    texts = store(
        texts.select(F.col("doc_id").alias("node"), "size", "text").distinct()
    )
    match_params = similarity.shingle_words, similarity.threshold

    is_pivot = F.col("node") == F.col("pivot")
    pivot_groups = buckets.select(
        F.col("pivot").alias("group"),
        "node",
        is_pivot.alias("asks"),
        (~is_pivot).alias("answers"),
    )
    roots = connected_components(
        find_verified_edges(pivot_groups.distinct(), texts, *match_params)
    )
    unresolved = store(_find_unresolved_groups(buckets, roots))
    if not unresolved.isEmpty():
        extra_edges = find_verified_edges(
            prune_unmatchable_members(unresolved, texts, *match_params),
            texts,
            *match_params
        )
        roots = connected_components(roots.unionByName(extra_edges))

    class_by_digest = nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("class_id")
    )
    class_id = F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id")
    return signatures.join(class_by_digest, "digest", "left").select(
        "doc_id", "digest", class_id
    )


def _compute_band_hashes(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's shingle count and band hashes. Each point maps to one signature component, so a sum suffices."""
    for batch, bags in iter_shingle_batches(batches, similarity.shingle_words):
        signatures = compute_signatures(
            bags, similarity.bands * similarity.rows, similarity.seed
        )
        hashes = signatures.reshape(-1, similarity.rows).sum(axis=1).view(np.int64)
        bands = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * similarity.bands, hashes
        )
        yield batch.select(["doc_id", "digest"]).append_column(
            "size", bags.sizes()
        ).append_column("bands", bands)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes of each ``bucket`` with multiple ``members``. Its ``pivot`` has the largest total bucket size."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    buckets = store(join_aggregated(node_buckets, bucket_sizes, "bucket"))
    centrality = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    pivot = F.min(F.struct(-F.col("company"), "node")).getField("node").alias("pivot")
    pivots = buckets.join(centrality, "node").groupBy("bucket").agg(pivot)
    return store(join_aggregated(buckets, pivots, "bucket"))


def _find_unresolved_groups(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets with an unverified cross-class pair, grouped for ``find_verified_edges``.

    Buckets whose pivots share a class are merged into one group, to avoid verifying the same pair once per band.
    """
    labeled_members = store(
        buckets.where(F.col("members") > 2)
        .join(roots, "node", "left")
        .join(roots.toDF("pivot", "group"), "pivot", "left")
        .withColumn("group", F.coalesce("group", "pivot"))
        .select(
            "bucket",
            "group",
            "node",
            (F.coalesce("root", "node") != F.col("group")).alias("asks"),
        )
    )
    unresolved = join_aggregated(
        labeled_members,
        labeled_members.where("asks").select("bucket").distinct(),
        "bucket",
    )
    return unresolved.select(
        "group", "node", "asks", F.lit(True).alias("answers")
    ).distinct()
