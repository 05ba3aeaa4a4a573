import random

import pytest

import corpus_pipeline
from tests.llm.corpus import bag, create_documents_df, edge_case_rows, random_text
from tripmill.llm.frames import store
from tripmill.llm.token_store import read_tokens
from tripmill.sources.datasets import read_table


def data_folder(spark, data_dir, docs, labels, benchmark_items):
    create_documents_df(
        spark, docs, "doc_id long, text string, source string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(21)
    benchmark_item = random_text(rng, 30)
    toxic_ids = set(range(100, 400, 5))
    # The insult is synthetic test data.
    texts = {
        n: random_text(rng, 150) + " you nincompoop" * (n in toxic_ids)
        for n in range(100, 400)
    }
    texts |= {
        400: texts[101],
        401: texts[102] + " postscript",
        402: f"{random_text(rng, 99)} {benchmark_item}",
    }
    rows = [
        (n, text, ["web", "web", "books", None][n % 4]) for n, text in texts.items()
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in edge_case_rows()]
    data_dir = data_folder(
        spark,
        tmp_path,
        rows,
        [(n, int(n in toxic_ids)) for n in range(100, 350)],
        [(1, benchmark_item)],
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        output_ids,
    ) = (bag(df.select("doc_id")) for df in stage_dfs)

    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    assert input_ids - non_toxic_ids == bag((n,) for n in toxic_ids)
    assert non_toxic_ids - deduplicated_ids == bag(
        (n,) for n in (2, 3, 5, 6, 400, 401, 2**63 - 1)
    )
    assert deduplicated_ids - decontaminated_ids == bag([(402,)])
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and 1 < max(mixed_ids.values())
        and output_ids == mixed_ids
    )
    tokens_df = read_tokens(spark, stage_dfs[-1].first().file.rpartition("/")[0])
    assert bag(tokens_df.select("doc_id", "start")) == bag(
        stage_dfs[-1].select("doc_id", "start")
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "the only document", None)]], ids=["empty", "single"]
)
def test_pipeline_handles_empty_input_tables(spark, tmp_path, docs):
    result_df = corpus_pipeline.run(spark, data_folder(spark, tmp_path, docs, [], []))
    assert [(row.doc_id, row.start) for row in result_df.collect()] == [
        (doc_id, 0) for doc_id, *_ in docs
    ]
