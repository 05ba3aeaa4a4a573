import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    bag,
    create_documents_df,
    edge_case_rows,
    random_text,
    random_words,
)
from tripmill.llm import overlap
from tripmill.llm.bag_minhash import ShingleBags, compute_signatures
from tripmill.llm.components import connected_components
from tripmill.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from tripmill.llm.queries import bag_minhash_classes
from tripmill.llm.words import WORD_PATTERN


def brute_force_duplicate_classes(rows):
    """Compute duplicate classes using the exact weighted Jaccard similarity of every pair that shares a shingle."""
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, (text or "").lower())
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in bags}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        intersection_size = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if classes[a] is not classes[b] and 5 * intersection_size >= 4 * (
            bags[a].total() + bags[b].total() - intersection_size
        ):
            merged = classes[a] | classes[b]
            classes |= dict.fromkeys(merged, merged)
    return [(doc_id, min(members)) for doc_id, members in classes.items()]


def apply_word_edits(rng, words, num_edits):
    words = list(words)
    for position, replacement in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = replacement
    return words


@pytest.mark.parametrize(
    "first, second",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [4]),
        ([5, 1], [7, 2]),
        ([999, 3, 40], [700, 90, 33]),
        ([2**20 + 9], [2**19]),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second])
    text_indices, shingle_ids = np.nonzero(weights)
    bags = ShingleBags(
        text_indices, shingle_ids.astype(np.uint64), weights[text_indices, shingle_ids]
    )
    collision_rate = np.mean(
        [np.equal(*compute_signatures(bags, 1024, seed)) for seed in range(16)]
    )
    assert collision_rate == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    texts = [text or "" for _, text in edge_case_rows()]
    batch_signatures = compute_signatures(ShingleBags.of(pa.array(texts), 5), 160)
    assert batch_signatures.all()
    assert (
        batch_signatures
        == [
            compute_signatures(ShingleBags.of(pa.array([text]), 5), 160)[0]
            for text in texts
        ]
    ).all()


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(13).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, n) for n in range(200, 300)
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 500)
    ]
    assert bag(
        connected_components(spark.createDataFrame(edges, "node long, root long"))
    ) == bag(expected)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    rng = random.Random(14)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    repeated_phrase = random_text(rng, 10) + " "
    texts = [
        " ".join(at_threshold),
        " ".join(at_threshold[:84]).upper(),
        " ".join(below_threshold),
        " ".join(below_threshold[:83]),
    ]
    rows = enumerate(
        [*texts, repeated_phrase * 20, repeated_phrase * 10, repeated_phrase * 18]
    )
    assert dict(find_duplicate_classes(create_documents_df(spark, rows)).collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 4,
    }


@pytest.mark.usefixtures("as_if_large")
def test_large_buckets_spanning_many_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_TEXTS", 16)
    rng = random.Random(15)
    base = random_words(rng, 200)
    boilerplate = random_words(rng, 100)
    edit_chain = [random_words(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_word_edits(rng, edit_chain[-1], 3))
    unrelated = [
        boilerplate + random_words(rng, rng.randrange(8, 40)) for _ in range(80)
    ]
    texts = (
        [apply_word_edits(rng, base, rng.randrange(2, 7)) for _ in range(120)]
        + edit_chain
        + unrelated
    )
    texts += [apply_word_edits(rng, text, 1) for text in rng.sample(texts, 30)] + [
        texts[0]
    ] * 100
    rows = list(zip(rng.sample(range(9999), len(texts)), map(" ".join, texts)))
    assert bag(find_duplicate_classes(create_documents_df(spark, rows))) == bag(
        brute_force_duplicate_classes(rows)
    )


def test_prunes_unmatchable_candidates_that_share_a_passage(spark):
    rng = random.Random(22)
    shared_passage = random_words(rng, 104)
    suffix_lengths = [10, 15, *[16] * 200]
    suffixes = [
        [f"{node}-{n}" for n in range(length)]
        for node, length in enumerate(suffix_lengths)
    ]
    rows = [
        (node, 100 + len(suffix), " ".join(shared_passage + suffix))
        for node, suffix in enumerate(suffixes)
    ]
    texts_df = spark.createDataFrame(rows, "node long, size long, text string")
    assert bag(
        overlap.prune_unmatchable_members(
            texts_df.selectExpr("0 AS group", "node"), texts_df, 5, 0.8
        )
    ) == bag([(0, 0), (0, 1)])


def test_classifies_and_deduplicates_edge_case_rows(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    min_id = -(2**63)
    expected_classes = {min_id: min_id, 2: 1, 3: 1, 2**63 - 1: min_id}
    assert bag(find_duplicate_classes(docs_df)) == bag(
        (doc_id, expected_classes.get(doc_id, doc_id)) for doc_id, _ in edge_case_rows()
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [min_id, 1, 4, 5, 6, 7, 8, 9, 10, None, None, None]
    )
    assert set(bag(deduplicated_rows)) <= set(bag(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_document_classes_match_brute_force(spark, sample_dir):
    rows = pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist()
    assert bag(bag_minhash_classes(spark, sample_dir)) == bag(
        brute_force_duplicate_classes((row["doc_id"], row["text"]) for row in rows)
    )
