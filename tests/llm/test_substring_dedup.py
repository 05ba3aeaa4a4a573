import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    bag,
    create_documents_df,
    edge_case_rows,
    random_text,
    find_true_runs,
    random_words,
)
from tripmill.llm.queries import REPEATED_PASSAGES_SQL, block_anchor_dedup
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.words import WORD_PATTERN, TokenizedTexts


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text or ""))) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_docs:
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[words[start : start + window]] < doc_id
            ):
                removed[start : start + window] = [True] * window
        yield doc_id, len(words), find_true_runs(removed), " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "\x00", "\xa0", "b" * 15, " ", "\n", "\x0b"])
        ).map("".join)
    )
)
def test_tokenizer_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert list(tokenized.counts) == list(map(len, expected))
    assert tokenized.data.tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )


def test_first_document_keeps_all_occurrences_of_passage(spark):
    rows = [
        (9, "x a  b\nc d y"),
        (2, "a b c d a b c d"),
        (5, "A b c, b c d"),
        (7, "a b"),
        (8, "c d"),
    ]
    deduplicated = {
        row.doc_id: row.kept
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert deduplicated == {
        2: "a b c d a b c d",
        5: "A b c,",
        7: "a b",
        8: "c d",
        9: "x y",
    }


def test_detects_50_word_but_not_49_word_duplicates_at_any_offset(spark):
    rng, rows = random.Random(2), []
    for shift in range(52):
        passage = random_text(rng, 49 + shift % 2)
        rows += [
            (shift, f"{random_text(rng, shift // 2)} {passage}"),
            (100 + shift, f"before {passage} after"),
        ]
    result_df = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .where("size(spans) > 0")
        .select("doc_id", "spans")
    )
    assert bag(result_df) == bag((100 + shift, [(1, 51)]) for shift in range(1, 52, 2))


@pytest.mark.parametrize("window, anchor_hits", [(1, 4096), (10, 4096), (11, 20)])
def test_repetitive_random_texts_match_brute_force(spark, window, anchor_hits):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(70))))
        for doc_id in rng.sample(range(999), 60)
    ]
    assert bag(
        remove_repeated_passages(create_documents_df(spark, rows), window, anchor_hits)
    ) == bag(brute_force_dedup(rows, window))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_passage_split_across_tasks_matches_brute_force(spark):
    rng = random.Random(3)
    passage = random_words(rng, 90)
    excerpts = [
        passage[rng.randrange(30) : rng.randrange(60, 91)] * (n % 3 == 0)
        for n in range(240)
    ]
    rows = [
        (n, " ".join([*random_words(rng, n % 40), *excerpt, *random_words(rng, 30)]))
        for n, excerpt in enumerate(excerpts)
    ]
    assert bag(
        remove_repeated_passages(create_documents_df(spark, rows), anchor_hits=5)
    ) == bag(brute_force_dedup(rows, 50))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_inputs_match_brute_force(spark, rows):
    assert bag(remove_repeated_passages(create_documents_df(spark, rows))) == bag(
        brute_force_dedup(rows, 50)
    )


def test_sample_documents_audit_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert bag(block_anchor_dedup(spark, sample_dir)) == bag(
            connection.sql(REPEATED_PASSAGES_SQL).fetchall()
        )
