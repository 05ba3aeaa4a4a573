import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    bag,
    create_documents_df,
    edge_case_rows,
    random_text,
    random_words,
)
from tripmill.llm.queries import subword_toxicity
from tripmill.llm.subword_model import Vocabulary
from tripmill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tripmill.sources.datasets import read_table

# Placeholder insults for these tests, plus misspellings that never appear in the training data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
MISSPELLED_INSULTS = ["blokhead", "NINCOMPOOOP!", "sc0undrel"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def random_text_with(rng, extra_words):
    words = random_words(rng, rng.randrange(20, 200)) + extra_words
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(18)
    rows = [
        (
            n,
            random_text_with(
                rng, rng.choices(INSULTS, k=rng.randint(1, 3)) * (n % 5 == 0)
            ),
        )
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, 0),
        (2, None),
        (5, 0),
        (5, 0),
        (None, 1),
        (9999, 1),
        (4, 7),
    ]
    return create_documents_df(spark, rows + edge_case_rows()), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_subwords_include_whole_word_and_boundary_marked_ngrams():
    texts = pa.array(["", "a", "abcd", "Abcd, a", "x" * 100_000])
    assert list(Vocabulary(np.empty(0, int)).bags(texts).totals) == [
        0,
        2,
        11,
        13,
        1 + 4 * 100_000 - 6,
    ]


def test_model_generalizes_to_unseen_texts_and_misspellings(spark, model):
    rng = random.Random(19)
    insults_per_doc = [
        [],
        [],
        [INSULTS[0]],
        [INSULTS[1]],
        *([word] * 2 for word in MISSPELLED_INSULTS),
    ] * 20
    scores_df = score_toxicity(
        create_documents_df(
            spark,
            [
                (n, random_text_with(rng, insults))
                for n, insults in enumerate(insults_per_doc)
            ],
        ),
        model,
    )
    assert (
        np.mean(
            [
                row.predicted == bool(insults_per_doc[row.doc_id])
                for row in scores_df.collect()
            ]
        )
        >= 0.98
    )


def test_filter_preserves_clean_edge_case_rows_and_scores_full_text(spark, model):
    toxic_suffix_row = (
        11,
        f"{random_text(random.Random(20), 40_000)} {' '.join(INSULTS * 200)}",
    )
    assert bag(
        drop_toxic(
            create_documents_df(spark, [*edge_case_rows(), toxic_suffix_row]), model
        )
    ) == bag(create_documents_df(spark, edge_case_rows()))
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_model_is_independent_of_partitioning(examples, model):
    retrained_model = train_toxicity(
        examples[0].repartition(3), examples[1].repartition(2)
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, retrained_model)
    )


@pytest.mark.parametrize(
    "marks, max_rows",
    [([], 10), ([(n, 0) for n in range(100, 700)], 10)],
    ids=["none", "clean"],
)
def test_scores_are_near_zero_without_toxic_training_examples(
    spark, examples, marks, max_rows
):
    model = train_toxicity(
        examples[0], create_labels_df(spark, marks), TrainingConfig(max_rows=max_rows)
    )
    assert (
        score_toxicity(examples[0], model)
        .where("NOT score BETWEEN 0 AND 0.01")
        .isEmpty()
    )


def test_held_out_precision_and_recall_are_at_least_95_percent(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = (
        subword_toxicity(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = bag(scored_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
