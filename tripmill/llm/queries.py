"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The results are audit summaries: they report sizes and checksums in place of the operators' texts, spans or files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.extraction import extract_main_text
from tripmill.llm.frames import new_scratch_path
from tripmill.llm.mixing import cyclic_weights, plan_mix
from tripmill.llm.near_duplicates import find_duplicate_classes
from tripmill.llm.sharding import pack_shards
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.subword_model import SubwordModel
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.token_store import ids_checksum, read_tokens, write_tokens
from tripmill.llm.top_k import quantize, top_k
from tripmill.llm.toxicity import score_toxicity, train_toxicity
from tripmill.sources.datasets import read_table

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def cover_tree_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vector, with components quantized to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def systematic_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights of 1, 2 and 3 and at most three epochs."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def cgk_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item within one edit per ten bytes, with the item and its edit distance."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    assignments = pack_shards(read_table(spark, data_dir, "documents"), shards=16)
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 400-byte substring that occurs more than once."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def block_anchor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 50-word window that occurs in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def style_tree_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def orc_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read the files back to report each document's offset and checksum."""
    return write_and_audit_tokens(read_table(spark, data_dir, "documents"))


def subword_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def bag_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def write_and_audit_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``file`` for auditing.

    ``path`` defaults to a location in the session's shared scratch directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    stored_tokens = read_tokens(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32"), "file"
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN sha256(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ) END AS passage FROM words
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
