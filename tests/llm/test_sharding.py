import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import bag, create_documents_df, edge_case_rows, random_text
from tripmill.llm.best_fit import best_fit_decreasing, find_balanced_capacity
from tripmill.llm.queries import best_fit_shards
from tripmill.llm.sharding import pack_shards


def reference_best_fit(sizes, capacity):
    """Run best-fit decreasing and return each item's bin index (largest item first) and each bin's load."""
    loads, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            (-load, bin_id)
            for bin_id, load in enumerate(loads)
            if load + size <= capacity
        ]
        if not candidate_bins:
            loads.append(0)
        assignments.append(min(candidate_bins)[1] if candidate_bins else len(loads) - 1)
        loads[assignments[-1]] += size
    return assignments, loads


def size_histogram(sizes):
    return [
        column[::-1]
        for column in np.unique(np.array(sizes, np.int64), return_counts=True)
    ]


def validate_and_get_shard_sizes(rows):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard_id])
        for shard_id in range(len(rows_by_shard))
    ]


@given(st.lists(st.integers(1, 30), max_size=120), st.integers(1, 60))
def test_histogram_packing_matches_per_item_best_fit(sizes, capacity):
    assignments = [
        bin_id
        for bin_id, count in best_fit_decreasing(*size_histogram(sizes), capacity)
        for _ in range(count)
    ]
    assert assignments == reference_best_fit(sizes, capacity)[0]


@given(st.lists(st.integers(1, 10**6), max_size=60), st.integers(1, 20))
def test_balanced_capacity_respects_bin_limit(sizes, max_bins):
    assert (
        len(
            reference_best_fit(
                sizes, find_balanced_capacity(*size_histogram(sizes), max_bins)
            )[1]
        )
        <= max_bins
    )


def test_groups_are_assigned_to_best_fit_shard_without_splitting(spark):
    rng = random.Random(5)
    rows = [(n, "x" * rng.randrange(200)) for n in range(1500)]
    packed_rows = pack_shards(
        create_documents_df(spark, rows), capacity=1000, group=F.col("doc_id") % 700
    ).collect()
    group_sizes = Counter()
    for doc_id, text in rows:
        group_sizes[doc_id % 700] += len(text) + 1
    assert (
        validate_and_get_shard_sizes(packed_rows)
        == reference_best_fit(group_sizes.values(), 1000)[1]
    )
    assert len({(row.doc_id % 700, row.shard) for row in packed_rows}) == 700


@pytest.mark.usefixtures("as_if_large")
def test_large_duplicate_group_fills_one_shard_and_others_stay_balanced(spark):
    rng = random.Random(6)
    duplicate_text = random_text(rng, 30)
    rows = [
        (n, random_text(rng, rng.randrange(1, 60)) if n % 3 else duplicate_text)
        for n in range(900)
    ]
    packed_rows = pack_shards(create_documents_df(spark, rows), shards=8).collect()
    _, *other_shard_sizes = validate_and_get_shard_sizes(packed_rows)
    assert {row.doc_id for row in packed_rows if row.shard == 0} == set(
        range(0, 900, 3)
    )
    assert len(other_shard_sizes) == 7 and max(other_shard_sizes) < 1.01 * min(
        other_shard_sizes
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    packed_rows = pack_shards(create_documents_df(spark, rows), shards=16).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert bag(row[:3] for row in packed_rows) == bag(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    distinct_texts = {text for _, text in encoded_rows}
    assert (
        len(validate_and_get_shard_sizes(packed_rows))
        == len({(row.text_crc32, row.shard) for row in packed_rows})
        == len(distinct_texts)
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 5}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        pack_shards(create_documents_df(spark, []), **limits)


def test_sample_documents_are_balanced_across_sixteen_shards(spark, sample_dir):
    shard_sizes = validate_and_get_shard_sizes(
        best_fit_shards(spark, sample_dir).collect()
    )
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.005 * min(shard_sizes)
