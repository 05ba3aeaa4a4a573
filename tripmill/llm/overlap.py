"""Compute exact weighted Jaccard similarity within groups of candidate texts, without enumerating pairs.

``members`` has one row per ``group`` and ``node``. Each query member (flagged ``asks``) is compared with each target
member (flagged ``answers``). ``texts`` has each node's ``text`` and its ``size`` in shingles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.bag_minhash import ShingleBags, iter_shingle_batches
from tripmill.llm.components import local_connected_components
from tripmill.llm.frames import store, with_group_aggregates

# Approximate limits on the number of texts and shingles per side of a tile, whichever is reached first.
TILE_TEXTS = 1024
_TILE_SHINGLES = 1 << 19

_MAX_DENSE_CELLS = 1 << 22
_TOKEN_SCHEMA = "token long, holders long, node long"


def find_verified_edges(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``root`` that connect all compared texts meeting the threshold.

    Each group's query-by-target matrix is split into tiles of bounded size, so a large group is spread across many
    tasks. Each tile emits fewer edges than it has texts.
    """
    members = store(members.join(texts.select("node", "size"), "node"))
    tile_fraction = F.greatest(F.col("size") / _TILE_SHINGLES, F.lit(1 / TILE_TEXTS))
    height, width = (
        F.ceil(F.sum(F.when(F.col(role), tile_fraction)))
        for role in ("asks", "answers")
    )
    with_grid_size = with_group_aggregates(
        members, "group", height.alias("height"), width.alias("width")
    ).dropna()
    tile_row = F.when(F.col("asks"), F.pmod(F.xxhash64("node"), "height"))
    tile_column = F.when(F.col("answers"), F.pmod(F.xxhash64("node"), "width"))

    def build_index_range(role: str, count_col: str) -> Column:
        return F.when(
            F.col(role), F.sequence(F.lit(0), F.col(count_col) - 1)
        ).otherwise(F.array())

    row_tiles = F.transform(
        build_index_range("asks", "width"), lambda i: tile_row * F.col("width") + i
    )
    column_tiles = F.transform(
        build_index_range("answers", "height"),
        lambda i: i * F.col("width") + tile_column,
    )
    tiles = with_grid_size.withColumn(
        "tile", F.explode(F.array_union(row_tiles, column_tiles))
    )
    is_query = tile_row.eqNullSafe(F.floor(F.col("tile") / F.col("width"))).alias(
        "asks"
    )
    is_target = tile_column.eqNullSafe(F.col("tile") % F.col("width")).alias("answers")
    tile_texts = tiles.select("group", "tile", "node", is_query, is_target).join(
        texts.select("node", "text"), "node"
    )
    return tile_texts.groupBy("group", "tile").applyInArrow(
        lambda tile: _verify_tile(tile.sort_by("node"), shingle_words, threshold),
        "node long, root long",
    )


def prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Filter out members that can't reach the threshold with any other member of their group.

    Shingles unique to one text (``private``) count toward every union with it but no intersection. This gives an upper
    bound on its similarity: (size - unique count) / (size + minimum unique count in the group).
    """
    batch_counts = texts.join(members, "node", "semi").mapInArrow(
        partial(_count_token_frequencies, shingle_words), _TOKEN_SCHEMA
    )
    token_counts = batch_counts.groupBy("token").agg(
        F.sum("holders").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        token_counts.where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    sizes = texts.groupBy("node").agg(
        F.max("size").alias("size"), F.count("*").alias("texts")
    )
    # If several texts share an id, unique shingles can't be attributed to an individual text.
    unique_count = F.when(
        F.col("texts") == 1, F.coalesce("private", F.lit(0))
    ).otherwise(0)
    member_stats = store(
        members.join(sizes, "node")
        .join(unique_counts, "node", "left")
        .withColumn("private", unique_count)
    )
    member_stats = with_group_aggregates(
        member_stats, "group", F.min("private").alias("fewest")
    )
    max_similarity = (F.col("size") - F.col("private")) / (
        F.col("size") + F.col("fewest")
    )
    return member_stats.where(max_similarity >= threshold).select(*members.columns)


def _count_token_frequencies(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct tokens with their document frequency (``holders``) and one node containing each."""
    for batch, bags in iter_shingle_batches(batches, shingle_words):
        text_idx, tokens = bags.tokens()
        distinct_tokens, first_idx, doc_freq = np.unique(
            tokens.view(np.int64), return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "token": distinct_tokens,
                "holders": doc_freq,
                "node": batch["node"].take(text_idx[first_idx]),
            }
        )


def _verify_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    bags = ShingleBags.of(tile["text"], shingle_words)
    query_idx, target_idx = (np.flatnonzero(tile[role]) for role in ("asks", "answers"))
    overlap = _compute_overlap_matrix(bags, query_idx, target_idx)
    sizes = bags.sizes()
    match_rows, match_cols = np.nonzero(
        overlap / (sizes[query_idx, None] + sizes[target_idx] - overlap) >= threshold
    )
    nodes = tile["node"].to_numpy()
    roots = nodes[
        local_connected_components(
            len(tile), query_idx[match_rows], target_idx[match_cols]
        )
    ]
    return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})


def _compute_overlap_matrix(
    bags: ShingleBags, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the tokens each text in ``rows`` shares with each other text in ``columns``, by matrix multiplication."""
    text_idx, tokens = bags.tokens()
    token_ids = pa.array(tokens).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_ids) > 1
    text_idx = text_idx[is_shared[token_ids]]
    token_ids = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    num_texts = int(bags.text[-1]) + 1
    overlap = np.zeros((len(rows), len(columns)))
    block_size = max(min(_MAX_DENSE_CELLS // num_texts, int(is_shared.sum())), 1)
    for start in range(0, is_shared.sum(), block_size):
        in_block = (token_ids >= start) & (token_ids < start + block_size)
        incidence = np.zeros((num_texts, block_size), np.float32)
        incidence[text_idx[in_block], token_ids[in_block] - start] = 1
        overlap += incidence[rows] @ incidence[columns].T
    return overlap
