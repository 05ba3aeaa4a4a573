"""Turn raw documents into training tokens: drop toxic texts, near duplicates and benchmark leaks, mix, and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the auxiliary tables.
Handling of nulls, duplicate rows and other edge cases is documented on the operator that each stage calls.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.frames import store
from tripmill.llm.mixing import mix_sources
from tripmill.llm.near_duplicates import drop_near_duplicates
from tripmill.llm.queries import (
    SOURCE_WEIGHTS,
    write_and_audit_tokens,
    train_toxicity_model,
)
from tripmill.llm.toxicity import drop_toxic
from tripmill.session import start_session
from tripmill.sources.datasets import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, preserving the total word count.

    A document may appear up to three times with the same ID.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def as_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_path: str | None = None
) -> DataFrame:
    """Write token IDs as ORC, then read back and return each row's ``file``, ``start``, ``n_tokens`` and checksum."""
    return write_and_audit_tokens(docs, token_path)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("token_output", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Tokens are written to the new directory ``token_path``, or to the session's shared directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"token_path": token_path} if stage is as_tokens else {}
        docs = store(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("token_folder", help="a new folder for the ORC files")
    args = parser.parse_args()
    audit_df = run(
        start_session("corpus_pipeline"), args.data_folder, args.token_folder
    )
    audit_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
