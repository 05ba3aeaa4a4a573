"""Exact top-k maximum inner product search using cover trees over both the queries and the data.

Vectors are partitioned into *cells* around well-separated pivots, and each cell into *blocks* of bounded size, so that
dense regions and heavily duplicated vectors don't cause task skew. Each block is indexed as a cover tree. Every query
block first searches one data block in its own cell to get a lower bound on each query's kth score. Spark then prunes
the block pairs whose roots can't reach those bounds, and runs a dual-tree search on the remaining pairs.

Consecutive blocks are grouped into a *shelf*, and each task searches one data shelf for one query shelf. A tree is
therefore shuffled once per shelf that needs it rather than once per block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmill.llm.arrays import expand_counts
from tripmill.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    farthest_first_traversal,
    search_forest,
)
from tripmill.llm.frames import store
from tripmill.operators.joins import broadcast_if_small
from tripmill.session import materialize

# Pivots are chosen from a sample. They only affect pruning efficiency, never the result.
_PIVOT_SAMPLE_SIZE = 4096
_MAX_CELLS = 1024

_TREE_SCHEMA = "cell int, block long, shelf long, centre array<double>, length double, radius double, tree binary"


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_rows: int = 4096,
    leaf_size: int = 256,
    shelf_bytes: int = 1 << 25,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Matches with the query's own id are excluded, ties go to the
    smaller id, and all candidates are returned if there are fewer than ``k``. If both inputs hold integers, scores are
    exact longs that saturate on overflow; otherwise they are doubles. Block, leaf and shelf sizes do not affect the
    result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded
    and identical rows are deduplicated. Different vectors with the same id are separate candidates, but share one
    ranking as queries. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, block_rows, leaf_size, shelf_bytes) < 1:
        raise ValueError("k, block_rows, leaf_size and shelf_bytes must be positive")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "long" if is_integral else "double"
    queries, data = store(_select_valid_vectors(queries, element_type)), store(
        _select_valid_vectors(data, element_type)
    )
    sample = (
        data.orderBy(F.xxhash64("vec_id"))
        .limit(_PIVOT_SAMPLE_SIZE)
        .toArrow()["embedding"]
    )
    dim = queries.unionByName(data).agg(F.max(F.size("embedding"))).first()[0] or 1
    num_vectors = data.count()
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    pivots = _select_pivots(
        _to_matrix(sample, dim), min(_MAX_CELLS, math.ceil(num_vectors / block_rows))
    )
    shelf_rows = max(1, min(shelf_bytes // (8 * dim), num_vectors // parallelism))
    query_trees, data_trees = (
        _build_trees(df, pivots, block_rows, leaf_size, shelf_rows)
        for df in (queries, data)
    )

    seed_blocks = data_trees.join(
        data_trees.groupBy("cell").agg(F.min("block").alias("block")),
        ["cell", "block"],
        "semi",
    )
    paired = query_trees.join(
        seed_blocks.select("cell", F.col("tree").alias("data")).hint("merge"),
        "cell",
        "left",
    )
    lower_bounds_udf = F.arrow_udf(
        lambda trees, seed_trees: _compute_score_lower_bounds(k, trees, seed_trees),
        "array<double>",
    )
    query_trees = materialize(
        paired.withColumn("floors", lower_bounds_udf("tree", "data")).drop("data")
    )

    pairs = store(_find_candidate_block_pairs(query_trees, data_trees))
    query_groups = _group_by_tile(
        query_trees.select("block", "tree", "floors"), pairs, "query_block"
    )
    data_groups = _group_by_tile(data_trees.select("block", "tree"), pairs, "block")
    schema = f"query_id long, vec_id long, score {element_type}"
    matches = query_groups.cogroup(data_groups).applyInArrow(
        lambda left, right: _search_tile(k, left, right), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if all components of the vector are finite."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) for exact scoring. Non-finite vectors become null."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & is_finite_vector("embedding")
    ).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = components
    return matrix


def _select_pivots(sample: np.ndarray, num_cells: int) -> np.ndarray:
    sample = sample.astype(float) if len(sample) else np.zeros((1, sample.shape[1]))
    return sample[farthest_first_traversal(sample, 0, max(num_cells, 1))[0]]


def _build_trees(
    vectors: DataFrame,
    pivots: np.ndarray,
    block_rows: int,
    leaf_size: int,
    shelf_rows: int,
) -> DataFrame:
    """Return one row per block with its shelf, serialized cover tree and root bounds. Block ids start at 0."""
    dim = pivots.shape[1]

    @F.arrow_udf("int")
    def nearest_pivot(embeddings: pa.Array) -> pa.Array:
        similarity = 2 * _to_matrix(embeddings, dim) @ pivots.T - (pivots**2).sum(
            axis=1
        )
        return pa.array(similarity.argmax(axis=1), pa.int32())

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        tree = CoverTree.build(
            block["vec_id"].to_numpy(), _to_matrix(block["embedding"], dim), leaf_size
        )
        root = {
            "centre": [tree.centres(0)],
            "length": [np.linalg.norm(tree.centres(0))],
            "radius": tree.radius[:1],
        }
        partition_keys = {name: block[name][:1] for name in ("cell", "block", "shelf")}
        return pa.table({**partition_keys, **root, "tree": [tree.to_bytes()]})

    assigned = store(vectors.withColumn("cell", nearest_pivot("embedding")))
    cumulative_window = Window.orderBy("cell")
    cells = assigned.groupBy("cell").agg(
        F.count("*").alias("rows"), F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    cells = cells.withColumns(
        {
            f"{name}_before": F.sum(name).over(cumulative_window) - F.col(name)
            for name in ("rows", "blocks")
        }
    )
    block_in_cell = F.pmod(F.xxhash64("vec_id", "embedding"), "blocks")
    block = (F.col("blocks_before") + block_in_cell).alias("block")
    shelf = F.floor(
        (F.col("rows_before") + F.col("rows") / F.col("blocks") * block_in_cell)
        / shelf_rows
    ).alias("shelf")
    blocks = assigned.join(F.broadcast(cells), "cell").select(
        "cell", block, shelf, "vec_id", "embedding"
    )
    return materialize(blocks.groupBy("block").applyInArrow(build_tree, _TREE_SCHEMA))


def _find_candidate_block_pairs(
    query_trees: DataFrame, data_trees: DataFrame
) -> DataFrame:
    """Return the (``query_block``, ``block``) pairs whose score upper bound reaches the queries' minimum lower bound.

    ``tile`` identifies the pair's query shelf and data shelf.
    """
    root = F.struct("shelf", "centre", "length", "radius")
    all_block_ids = F.explode(
        F.sequence(F.lit(0), F.lit(data_trees.agg(F.max("block")).first()[0] or 0))
    )
    lower_bound = F.array_min("floors").alias("floor")
    query_roots = query_trees.select(
        F.col("block").alias("query_block"), root.alias("q"), lower_bound
    )
    pairs = query_roots.withColumn("block", all_block_ids).join(
        data_trees.select("block", root.alias("d")), "block"
    )
    q, d = F.col("q"), F.col("d")
    dot_product = F.aggregate(
        F.zip_with(q.centre, d.centre, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    upper_bound = (
        dot_product
        + (1 + 1e-6) * (q.length + q.radius) * (d.length + d.radius)
        - q.length * d.length
    )
    tile = (F.shiftleft(q.shelf, 32) + d.shelf).alias("tile")
    return pairs.where(upper_bound >= F.col("floor")).select(
        tile, "query_block", "block"
    )


def _group_by_tile(trees: DataFrame, pairs: DataFrame, block_col: str) -> GroupedData:
    """Replicate the trees referenced by ``block_col`` to each tile that needs them, and group by tile."""
    tile_blocks = pairs.select("tile", block_col).distinct().toDF("tile", "block")
    return trees.join(broadcast_if_small(tile_blocks), "block").groupBy("tile")


def _compute_score_lower_bounds(
    k: int, query_trees: pa.Array, data_trees: pa.Array
) -> pa.Array:
    """Return each query's kth score within one data block, in query tree order, or -inf if there is none."""
    rows = []
    for serialized_queries, serialized_data in zip(query_trees, data_trees):
        queries = CoverTree.from_bytes(serialized_queries.as_py())
        rows.append(lower_bounds := np.full(len(queries.ids), -np.inf))
        if serialized_data.is_valid:
            for query_idx, _, scores in DualTreeSearch(
                queries, CoverTree.from_bytes(serialized_data.as_py()), k, lower_bounds
            ).results():
                is_kth = (
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    == k - 1
                )
                lower_bounds[query_idx[is_kth]] = scores[is_kth]
    return pa.array(rows, pa.list_(pa.float64()))


def _search_tile(k: int, query_trees: pa.Table, data_trees: pa.Table) -> pa.Table:
    """Return each query's top matches within one tile."""
    forest = [
        CoverTree.from_bytes(serialized.as_py()) for serialized in data_trees["tree"]
    ]
    results = []
    for serialized, lower_bounds in zip(query_trees["tree"], query_trees["floors"]):
        queries = CoverTree.from_bytes(serialized.as_py())
        query_idx, ids, scores = search_forest(
            queries, forest, k, lower_bounds.values.to_numpy()
        )
        results.append(
            pa.table(
                {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
            )
        )
    return pa.concat_tables(results)
