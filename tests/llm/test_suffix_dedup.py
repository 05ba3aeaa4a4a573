import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    bag,
    create_documents_df,
    edge_case_rows,
    random_text,
    find_true_runs,
)
from tripmill.llm.queries import suffix_array_dedup
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.suffix_sort import sort_suffixes


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = [False] * len(text)
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                removed[start : start + length] = [True] * length
        yield doc_id, len(text), find_true_runs(removed), bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )


@given(st.text("ab", max_size=200), st.integers(1, 60))
def test_suffixes_are_sorted_and_bucketed_by_prefix(text, depth):
    data = text.encode()
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert list(pointers[suffixes]) == [
        prefixes.index(prefix) + 1 for prefix in prefixes
    ]


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    rows = [
        (1, "..abcd--"),
        (2, "abcd"),
        (3, "wx"),
        (4, "yz"),
        (5, "wxyz"),
        (6, "<eeeee>"),
        (7, "ffff"),
    ]
    deduplicated = {
        row.doc_id: bytes(row.kept)
        for row in remove_repeated_bytes(create_documents_df(spark, rows), 4).collect()
    }
    assert deduplicated == {
        1: b"..--",
        2: b"",
        3: b"wx",
        4: b"yz",
        5: b"wxyz",
        6: b"<>",
        7: b"ffff",
    }


@pytest.mark.parametrize(
    "length, bucket_bytes", [(1, 1 << 19), (13, 1 << 19), (14, 40)]
)
def test_repetitive_random_texts_match_brute_force(spark, length, bucket_bytes):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(80)
    ] + [(80, "c")]
    assert bag(
        remove_repeated_bytes(create_documents_df(spark, rows), length, bucket_bytes)
    ) == bag(brute_force_dedup(rows, length))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_passage_split_across_buckets_matches_brute_force(spark):
    rng = random.Random(1)
    passage = random_text(rng, 100)
    excerpts = [passage[rng.randrange(300) :] * (n % 3 == 0) for n in range(150)]
    rows = [
        (n, f"{random_text(rng, 60)} {excerpt} {random_text(rng, 60)}")
        for n, excerpt in enumerate(excerpts)
    ]
    assert bag(
        remove_repeated_bytes(create_documents_df(spark, rows), bucket_bytes=2000)
    ) == bag(brute_force_dedup(rows, 400))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_inputs_match_brute_force(spark, rows):
    assert bag(remove_repeated_bytes(create_documents_df(spark, rows))) == bag(
        brute_force_dedup(rows, 400)
    )


def test_sample_documents_audit_matches_brute_force(spark, sample_dir):
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            [(row["doc_id"], row["text"]) for row in table.to_pylist()], 400
        )
    ]
    assert bag(suffix_array_dedup(spark, sample_dir)) == bag(expected)
