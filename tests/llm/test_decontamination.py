import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import bag, create_documents_df, edge_case_rows, random_text
from tripmill.llm import decontamination
from tripmill.llm.arrays import flatten_to_bytes
from tripmill.llm.cgk import CGKEmbedding, substring_edit_distance
from tripmill.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tripmill.llm.queries import cgk_decontamination


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def build_item_index(items, **config_kwargs):
    return BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}),
        MatchConfig(**config_kwargs),
    )


def random_ascii_text(rng, count):
    return random_text(rng, count).replace("é", "y").replace("ü", "w")


def apply_random_edits(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice("cjqx") * num_inserted
            + text[position + num_deleted :]
        )
    return text


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=30))
def test_substring_edit_distance_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert substring_edit_distance(pattern.encode(), text.encode()) == min(row)


def test_cgk_embedding_realigns_shifted_strings():
    rng = random.Random(9)
    text = random_ascii_text(rng, 100)[:400]
    data, offsets = flatten_to_bytes(
        pa.array([text, text, "x" + text[:-1], random_ascii_text(rng, 100)[:400]])
    )
    embeddings = CGKEmbedding(64, 400, seed=0).embed(
        data, offsets[:-1], np.diff(offsets)
    )
    identical_distance, shifted_distance, unrelated_distance = (
        (embeddings[:, 0] != embeddings[:, i]).mean() for i in (1, 2, 3)
    )
    assert (
        identical_distance == 0 and shifted_distance < 0.2 and unrelated_distance > 0.85
    )


def test_prefilter_has_no_false_negatives_and_hashing_meets_target_recall():
    rng = random.Random(10)
    items = [random_ascii_text(rng, rng.randrange(8, 60)) for _ in range(300)]
    texts = [
        f"{random_text(rng, 40)} {apply_random_edits(rng, item, len(item) // 10)} {random_text(rng, 40)}"
        for item in items
    ]
    distances = [
        substring_edit_distance(item.encode(), " ".join(text.split()).encode())
        for item, text in zip(items, texts)
    ]
    expected_ids = [
        i for i, item in enumerate(items) if distances[i] <= len(item) // 10
    ]
    index = build_item_index(items, target_recall=0.99)
    prefilter = index.windows.screen
    results = index.search(pa.array(texts)).to_pylist()

    normalized_texts = (
        np.frombuffer(" ".join(texts[i].split()).encode(), np.uint8)
        for i in expected_ids
    )
    assert all(
        len(items[i]) in prefilter.windows(data)[1]
        for i, data in zip(expected_ids, normalized_texts)
    )
    assert all(
        matches in ([], [{"item_id": i, "edits": distances[i]}])
        for i, matches in enumerate(results)
    )
    assert len(expected_ids) > 250 and index.windows.recall >= 0.99
    assert sum(bool(results[i]) for i in expected_ids) >= 0.98 * len(expected_ids)


def test_higher_target_recall_uses_more_random_walks():
    rng = random.Random(11)
    items = [random_ascii_text(rng, 40) for _ in range(20)]
    low_recall_walks, high_recall_walks = (
        build_item_index(items, target_recall=recall).windows.walks.count
        for recall in (0.3, 0.99)
    )
    assert low_recall_walks < high_recall_walks


def test_long_item_requires_full_length_match():
    rng = random.Random(23)
    item = random_ascii_text(rng, 2000)
    edited_item = " ".join(apply_random_edits(rng, item, len(item) // 12).split())
    results = build_item_index([item]).search(
        pa.array(
            [
                f"{random_text(rng, 99)} {edited_item}",
                item[:6000] + random_text(rng, 2000),
                item,
            ]
        )
    )
    distance = substring_edit_distance(item.encode(), edited_item.encode())
    assert results.to_pylist() == [
        [{"item_id": 0, "edits": distance}],
        [],
        [{"item_id": 0, "edits": 0}],
    ]


def test_edge_case_items_match_themselves_unless_too_short():
    texts = [text or "" for _, text in edge_case_rows()]
    results = build_item_index(texts).search(pa.array(texts)).to_pylist()
    assert [
        {"item_id": i, "edits": 0} in matches for i, matches in enumerate(results)
    ] == [len(text) >= 8 for text in texts]


def test_matching_tolerates_case_whitespace_and_small_edits_across_slices(spark):
    rng = random.Random(12)
    first, second, third = (random_ascii_text(rng, 60)[:199] + "." for _ in range(3))
    invalid_items = [(4, None), (5, " "), (6, "la")]
    benchmark_df = create_benchmark_df(
        spark,
        [(0, first), (1, second), (2, third), (3, first), (3, first), *invalid_items],
    )
    rows = [
        (20, first),
        (
            21,
            f"{random_text(rng, 50)}{second.upper().replace(' ', ' \n ')}{random_text(rng, 50)} {third[:80]}###{third[83:]}",
        ),
        (22, f"{random_text(rng, 250_000)} {third}"),
        (23, second[:90] + "#" * 21 + second[111:]),
        (24, third[:100]),
        (25, third[100:]),
        (None, second),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    config = MatchConfig(slice_items=3)
    expected = [
        (20, 0, 0),
        (20, 3, 0),
        (21, 1, 0),
        (21, 2, 3),
        (22, 2, 0),
        (None, 1, 0),
    ]
    assert bag(find_contamination(docs_df, benchmark_df, config)) == bag(expected)
    assert bag(drop_contaminated(docs_df, benchmark_df, config)) == bag(
        create_documents_df(spark, [*rows[3:6], *edge_case_rows()])
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(slice_items=3), MatchConfig(slice_bytes=300)],
    ids=["items", "bytes"],
)
def test_large_benchmark_is_searched_one_bounded_index_at_a_time(
    spark, capsys, matching
):
    rng = random.Random(13)
    rows = [(n, random_ascii_text(rng, 40)[:99] + ".") for n in range(12)]
    with mock.patch.object(
        decontamination, "_shipped_index", wraps=decontamination._shipped_index
    ) as index_spy:
        clean_df = drop_contaminated(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, rows[:8]),
            matching,
        )
    clean_df.explain()
    assert capsys.readouterr().out.count("look_up") == 1
    assert [call.args[0].count() for call in index_spy.call_args_list] == [3, 3, 2]
    assert bag(clean_df) == bag(create_documents_df(spark, rows[8:]))


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, "an item of some length")]),
    ).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, edge_case_rows()), create_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())


def test_flags_exact_benchmark_matches_in_sample_documents(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    exact_matches = [
        (doc["doc_id"], item["item_id"], 0)
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    ]
    assert exact_matches and bag(
        cgk_decontamination(spark, sample_dir).where("edits = 0")
    ) == bag(exact_matches)
