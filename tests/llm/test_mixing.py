import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import bag, create_documents_df, edge_case_rows
from tripmill.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tripmill.llm.queries import systematic_source_mix

SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(sizes, weights, max_epochs=3):
    """Iteratively cap sources at ``max_epochs`` and redistribute the remaining budget until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        capped |= newly_capped


def assert_follows_cyclic_weights(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for source, rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source] if sizes[source] else 0
        [(size, target)] = {(row.source_size, row.target) for row in rows}
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1.001
        assert abs(sum(row.size * row.copies for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_redistributed_budget_can_cap_additional_sources(spark):
    sources = [
        ("tiny", 10, 1.0),
        ("small", 130, 1.0),
        ("large", 760, 1.0),
        ("unwanted", 100, 0.0),
    ]
    targets_df = compute_source_targets(
        spark.createDataFrame(
            sources, "source string, source_size long, weight double"
        ),
        1,
        3,
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "tiny": 30,
        "small": 390,
        "large": 580,
        "unwanted": 0,
    }


@pytest.mark.usefixtures("as_if_large")
def test_plan_meets_targets_and_is_independent_of_row_order(spark):
    rng = random.Random(4)
    sources = ["hot"] * 20 + ["Z", "a", "a", "é", "￿", "🙂", "", None, None]
    rows = [(n, "w " * rng.randrange(60), rng.choice(sources)) for n in range(900)] + [
        (900, None, "mute")
    ]
    plan = plan_mix(
        create_documents_df(spark, rows, SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()
    assert len(plan) == len(rows)
    assert_follows_cyclic_weights(plan)
    assert bag(
        plan_mix(
            create_documents_df(spark, rows[::-1], SCHEMA).repartition(3),
            cyclic_weights([1, 2, 3]),
        )
    ) == bag(plan)


def test_mix_replicates_full_rows_according_to_plan(spark):
    rows = [
        (doc_id, text, None if n % 2 else "web")
        for n, (doc_id, text) in enumerate(edge_case_rows())
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[5], (11, "left out", "spam")], SCHEMA
    )
    mix_kwargs = {
        "weighting": fixed_weights({"web": 1, None: 1}),
        "budget": 2.0,
        "seed": 5,
    }
    mixed_df = mix_sources(docs_df, **mix_kwargs)
    planned_copies = Counter()
    for row in plan_mix(docs_df, **mix_kwargs).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and set(bag(mixed_rows)) <= set(
        bag(docs_df)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == planned_copies
    assert (
        planned_copies[5, None],
        planned_copies[None, None],
        planned_copies[11, "spam"],
    ) == (6, 6, 0)


def test_plan_meets_targets_with_heavily_duplicated_row(spark):
    rows = [(n, "w " * (n % 9), "ab"[n % 2]) for n in range(200)] + [
        (200, "w " * 8, "a")
    ] * 100
    plan = plan_mix(
        create_documents_df(spark, rows, SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()
    assert len(plan) == len(rows)
    assert_follows_cyclic_weights(plan)


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_differing_in_extra_column_are_sampled_evenly_and_deterministically(
    spark,
):
    rows = [(None, "one text", None, crawl_id) for crawl_id in range(40)]
    input_dfs = (
        create_documents_df(spark, ordered_rows, f"{SCHEMA}, row int")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_mix, reversed_mix = (
        mix_sources(docs_df, fixed_weights({None: 1}), budget=1.25).collect()
        for docs_df in input_dfs
    )
    assert (
        sorted(Counter(record.row for record in forward_mix).values())
        == [1] * 30 + [2] * 10
    )
    assert bag(forward_mix) == bag(reversed_mix)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "web")]], ids=["empty", "wordless"]
)
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(
        create_documents_df(spark, rows, SCHEMA), cyclic_weights([1])
    ).isEmpty()


def test_sample_document_mix_meets_source_targets(spark, sample_dir):
    plan = systematic_source_mix(spark, sample_dir).collect()
    assert_follows_cyclic_weights(plan)
    assert all(row.taken == row.size * row.copies for row in plan)
