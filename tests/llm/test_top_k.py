import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import bag, create_documents_df
from tripmill.llm.cover_tree import CoverTree, DualTreeSearch, search_forest
from tripmill.llm.queries import TOP_K_INNER_PRODUCTS_SQL, cover_tree_top_k
from tripmill.llm.top_k import quantize, top_k


def create_vectors_df(spark, rows, element_type="long"):
    return create_documents_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, point)), vec_id)
            for vec_id, point in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(-1000, 1000, (40, 12))[
        rng.integers(40, size=count)
    ] + rng.integers(-20, 20, (count, 12))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(2000), generate_clustered_vectors(2000), leaf_size=8
    )
    assert sorted(tree.ids) == list(range(2000))
    for node in range(len(tree.first)):
        members = tree.members(np.array([node]))
        children = tree.below(np.array([node]))
        distances = np.linalg.norm(tree.points[members] - tree.centres(node), axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        if len(children):
            centres = tree.centres(children)
            scale = tree.radius[node] / 1.3
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                list(tree.members(children)) == list(members)
                and (centres[0] == tree.centres(node)).all()
            )
            assert tree.radius[children].max() <= scale < pairwise_distances.min()


def test_dual_tree_search_is_exact_and_prunes_most_clustered_data():
    points = generate_clustered_vectors(20_000)
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[::100], points[::100], leaf_size=4)
    search = DualTreeSearch(
        query_tree, CoverTree.build(ids, points, leaf_size=32), 5, np.full(200, -np.inf)
    )
    query_indices, neighbor_ids, _ = map(np.concatenate, zip(*search.results()))
    scores = np.where(
        query_tree.ids[:, None] == ids, -(10**12), query_tree.points @ points.T
    )
    assert (
        neighbor_ids[np.argsort(query_indices, kind="stable")].reshape(200, 5)
        == np.argsort(-scores, kind="stable")[:, :5]
    ).all()
    assert search.scored < 0.25 * scores.size


def test_lower_bound_from_earlier_tree_does_not_prune_ties_with_smaller_ids():
    ids = np.arange(300)
    points = np.random.default_rng(2).integers(-1, 2, (300, 3))
    query_tree = CoverTree.build(ids[::10], points[::10], leaf_size=4)
    forest = [
        CoverTree.build(block_ids, points[block_ids], leaf_size=4)
        for block_ids in np.split(ids[::-1], 6)
    ]
    query_indices, neighbor_ids, scores = search_forest(
        query_tree, forest, 4, np.full(30, -np.inf)
    )
    data = list(enumerate(points.tolist()))
    assert bag(
        zip(query_tree.ids[query_indices], [1, 2, 3, 4] * 30, neighbor_ids, scores)
    ) == bag(brute_force_top_k(data[::10], data, 4))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shelf_bytes", [1, 1 << 25])
def test_multiple_blocks_with_ties_and_duplicates_match_brute_force(spark, shelf_bytes):
    points = np.random.default_rng(1).integers(-2, 3, (600, 4))
    points[::3] = [2, 2, 1, 0]
    data = list(enumerate(points.tolist()))
    size_options = {"block_rows": 50, "leaf_size": 4, "shelf_bytes": shelf_bytes}
    result_df = top_k(
        create_vectors_df(spark, data[::7]),
        create_vectors_df(spark, data),
        k=10,
        **size_options,
    )
    assert bag(result_df) == bag(brute_force_top_k(data[::7], data, 10))


def test_floating_point_vectors_with_block_pruning_match_brute_force(spark):
    data = list(enumerate((generate_clustered_vectors(1500) / 4).tolist()))
    result_df = top_k(
        create_vectors_df(spark, data[::20], "double"),
        create_vectors_df(spark, data, "float"),
        k=3,
        block_rows=60,
        leaf_size=8,
    )
    assert bag(result_df) == bag(brute_force_top_k(data[::20], data, 3))


def test_invalid_vectors_are_excluded_and_valid_vectors_match_brute_force(spark):
    large_value = 2.0**20 + 2**-10
    valid_rows = [
        (0, [1.0, -0.5]),
        (1, [0.25]),
        (2, []),
        (3, [large_value, 3.0, 1.0]),
        (-4, [large_value, -(2**-20)]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0]], "double"
    )
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", 1024))
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert bag(top_k(vectors_df, vectors_df)) == bag(
        brute_force_top_k(quantized_rows, quantized_rows, 10)
    )


@pytest.mark.parametrize(
    "queries, data", [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_queries_or_data_return_no_rows(spark, queries, data):
    assert top_k(
        create_vectors_df(spark, queries), create_vectors_df(spark, data)
    ).isEmpty()


def test_sample_vectors_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert bag(cover_tree_top_k(spark, sample_dir)) == bag(
            connection.sql(TOP_K_INNER_PRODUCTS_SQL).fetchall()
        )
