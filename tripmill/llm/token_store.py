"""Store a tokenized corpus in ORC files that support full scans and lookups by document.

Each row holds one document, and data is sorted by ``doc_id`` within and across files. ORC run-length encodes the
integer streams and splits each file into stripes that can be read in parallel. The row index and a Bloom filter on
``doc_id`` let readers skip files, stripes and row groups that don't contain the requested documents.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import sizes_to_offsets, split_batches
from tripmill.llm.encoder import TokenEncoder
from tripmill.llm.frames import valid_utf8_text
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.datasets import literal_path

_TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_BATCH_BYTES = 1 << 22


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 1 << 24,
    index_stride: int = 1000,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the token ids to a new directory at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. No other special tokens are
    added. Writes one file per shuffle partition, with an index entry every ``index_stride`` rows (ORC requires at
    least 1,000).

    Null or empty text produces only ``end_id``. Every row is written: null ids sort first, and rows with the same id
    are adjacent. Other columns are ignored, and empty input produces an empty store.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.rows.between.memory.checks": min(index_stride, 5000),
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_encode_partition, shared, end_id), _TOKEN_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**options)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``file``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and the token ids are not shuffled.
    """
    df = spark.read.schema(f"{_TOKEN_SCHEMA}, part int").orc(literal_path(path))
    partition_totals = df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    base_offsets = partition_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"),
    )
    joined = df.withColumn("file", F.col("_metadata.file_path")).join(
        broadcast_if_small(base_offsets), "part"
    )
    return joined.select(
        "doc_id",
        (F.col("base") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
        "file",
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return checksums(ids)


def _encode_partition(
    shared: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize the rows of one output file. ``offset`` is each document's token offset within that file."""
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TokenEncoder(shared.value["definition"])
    tokens_written = 0
    for batch in split_batches(batches, _BATCH_BYTES):
        ids = shared.value["encoder"](batch["text"])
        counts = ids.value_lengths().to_numpy().astype(np.int64)
        ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(counts), end_id)
        offsets = sizes_to_offsets(counts + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": counts + 1,
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids_with_eos),
            }
        )
        tokens_written += offsets[-1]
        pa.default_memory_pool().release_unused()
