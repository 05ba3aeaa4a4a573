"""Train a toxicity classifier on labelled documents and use it to score or filter a corpus.

Spark computes per-class document frequencies for each subword, selects the most discriminative subwords, and encodes
the documents as sparse bags of those features. Only the bags are collected for training. Scoring reads each full text
once and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.frames import valid_utf8_text, ensure_parallelism, store
from tripmill.llm.subword_model import (
    BUCKET_BITS,
    SubwordBags,
    SubwordModel,
    Vocabulary,
    hash_subwords,
)

THRESHOLD = 0.3

_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled documents are sampled by a hash of their ids.

    At most ``max_subwords`` subwords get an embedding of dimension ``width``. They are ranked by their absolute log
    odds ratio between the classes, minus ``evidence`` standard errors.
    """

    max_rows: int = 30_000
    max_subwords: int = 4096
    evidence: float = 2.0
    width: int = 16
    epochs: int = 300
    seed: int = 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Text is the only model input. Labels with a null id or any other value are ignored, ids with conflicting labels
    count as toxic, and null text is treated as empty. With no toxic examples (e.g. empty input), all scores are near 0.
    """
    sample_order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = (
        sampled_labels.join(docs, "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(config.max_rows)
    )
    labelled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = ensure_parallelism(
        store(labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))
    )

    features = _select_subword_features(examples, config).toArrow().sort_by("bucket")
    buckets = features["bucket"].to_numpy()
    schema = "doc_id long, toxic int, total long, bag array<struct<subword: int, count: int>>"
    encoded = (
        examples.mapInArrow(partial(_encode_subword_bags, buckets), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    text_idx = pc.list_parent_indices(encoded["bag"]).to_numpy()
    entries = pc.list_flatten(encoded["bag"]).flatten()
    bags = SubwordBags(
        text_idx, *(field.to_numpy() for field in entries), encoded["total"].to_numpy()
    )
    hyperparams = config.width, config.epochs, config.seed
    return SubwordModel.fit(
        buckets,
        features["trust"].to_numpy(),
        bags,
        encoded["toxic"].to_numpy(),
        *hyperparams,
    )


def toxicity_probability(text: Column, model: SubwordModel) -> Column:
    """Return the probability that ``text`` is toxic. The text must not be null."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.buckets)
        for texts in batches:
            for part in arrays.slice_texts_by_bytes(texts, _BATCH_BYTES):
                yield pa.array(model.probabilities(vocabulary.bags(texts[part]))[:, 1])

    # Mark the UDF as nondeterministic so that Spark doesn't re-evaluate it for each reference to the score.
    return F.arrow_udf(score, "double").asNondeterministic()(text)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) for each row.

    Null or empty text scores the same as text with no in-vocabulary subwords. Null and duplicate ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    scored = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", toxicity_probability(valid_utf8_text(), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_toxicity`` predicts 0, leaving them unchanged."""
    return ensure_parallelism(docs).where(
        toxicity_probability(valid_utf8_text(), model) < threshold
    )


def _select_subword_features(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return each selected ``bucket`` and its ``trust``, the lower confidence bound of its absolute log odds ratio."""
    num_toxic, num_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    counts = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean long, toxic long"
    ).groupBy("bucket")
    contingency = [
        count + 0.5
        for count in (
            F.sum("toxic"),
            num_clean - F.sum("clean"),
            F.sum("clean"),
            num_toxic - F.sum("toxic"),
        )
    ]
    log_odds_ratio = F.log(
        contingency[0] * contingency[1] / contingency[2] / contingency[3]
    )
    feature_score = F.abs(log_odds_ratio) - config.evidence * F.sqrt(
        sum(1 / cell for cell in contingency)
    )
    features = counts.agg(feature_score.alias("trust")).where(F.col("trust") > 0)
    return features.orderBy(F.desc("trust"), "bucket").limit(config.max_subwords)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each bucket within one partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        row_keys = np.arange(len(batch)) << BUCKET_BITS
        chunks = [
            np.repeat(row_keys, np.diff(offsets)) | buckets
            for buckets, offsets in hash_subwords(batch["text"])
        ]
        pairs = np.sort(np.concatenate(chunks))
        row, bucket = np.divmod(pairs[arrays.run_starts(pairs)], 1 << BUCKET_BITS)
        np.add.at(
            counts.ravel(),
            batch["toxic"].to_numpy()[row] << BUCKET_BITS | bucket,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *counts[:, seen_buckets].astype(np.int64, order="C")],
        ["bucket", "clean", "toxic"],
    )


def _encode_subword_bags(
    buckets: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(buckets)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        text_idx, subword_idx, counts, totals = vocabulary.bags(batch["text"])
        bag = arrays.to_struct_lists(
            len(batch),
            text_idx,
            subword=subword_idx.astype(np.int32),
            count=counts.astype(np.int32),
        )
        doc_id = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_id, "toxic": batch["toxic"], "total": totals, "bag": bag}
        )
