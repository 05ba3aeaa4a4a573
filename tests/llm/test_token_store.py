import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpus import bag, create_documents_df, edge_case_rows, random_text
from tripmill.llm.encoder import TokenEncoder
from tripmill.llm.queries import TOKENIZER_FILE, orc_token_store
from tripmill.llm.token_store import read_tokens, write_tokens


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(texts, tokenizer):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


TEXT_FRAGMENTS = st.text(max_size=3) | st.sampled_from(
    [*" \n\x0b\x1c\x85.,^aΣ\u0301", "'s", "<|endoftext|>"]
)


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_word_cache_preserves_token_ids(tokenizer, encoder, texts):
    assert encoder.by_word
    assert encoder(pa.array(texts)).to_pylist() == reference_encode(texts, tokenizer)


def test_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tripmill.llm.encoder.REMEMBERED_BYTES", 1000)
    texts = [random_text(random.Random(seed % 3), 300) for seed in range(9)]
    assert [
        encoder(pa.array([text])).to_pylist()[0] for text in texts
    ] == reference_encode(texts, tokenizer)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(spark, tmp_path, name):
    rows = edge_case_rows()
    path = str(tmp_path / "tokens [1]")
    write_tokens(create_documents_df(spark, rows), path, tokenizer_path(name), end_id=2)
    stored_rows = read_tokens(spark, path).orderBy("start").collect()
    expected_ids = reference_encode(
        [text for _, text in rows], Tokenizer.from_file(tokenizer_path(name))
    )
    assert bag((row.doc_id, row.ids) for row in stored_rows) == bag(
        (row[0], [*ids, 2]) for row, ids in zip(rows, expected_ids)
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is not None, n)
    )
    assert [row.start for row in stored_rows] == [
        sum(len(row.ids) for row in stored_rows[:n]) for n in range(len(rows))
    ]


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(create_documents_df(spark, []), path, tokenizer_path(), end_id=2)
    assert read_tokens(spark, path).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            create_documents_df(spark, [(1, "new")]), path, tokenizer_path(), end_id=2
        )


def count_scanned_rows(df):
    """Run the query and return the number of rows scanned after ORC index-based skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_independently_readable_and_indexes_enable_data_skipping(
    spark, tmp_path
):
    rng = random.Random(8)
    path = str(tmp_path / "tokens")
    docs_df = create_documents_df(
        spark, [(2 * n, random_text(rng, 8)) for n in rng.sample(range(40_000), 40_000)]
    )
    write_tokens(docs_df, path, tokenizer_path(), end_id=2, stripe_bytes=20_000)

    files = [orc.ORCFile(file) for file in sorted(Path(path).glob("*.orc"))]
    stripes = [
        file.read_stripe(n, ["doc_id"]) for file in files for n in range(file.nstripes)
    ]
    assert len(stripes) > 2 * len(files) and {
        file.row_index_stride for file in files
    } == {1000}
    assert [
        doc_id for stripe in stripes for doc_id in stripe["doc_id"].to_pylist()
    ] == list(range(0, 80_000, 2))
    assert 1 <= count_scanned_rows(spark.read.orc(path).where("doc_id = 4242")) <= 1000
    missing_id_scan_counts = [
        count_scanned_rows(spark.read.orc(path).where(f"doc_id = {n}"))
        for n in range(1001, 8000, 1500)
    ]
    assert missing_id_scan_counts.count(0) >= 4
    assert [
        row.doc_id for row in read_tokens(spark, path).where("doc_id = 4242").collect()
    ] == [4242]


def test_sample_documents_audit_matches_reference_encoding(
    spark, sample_dir, tokenizer
):
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet")).sort_by(
        "doc_id"
    )
    expected, offset = [], 0
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(),
        reference_encode(table["text"].to_pylist(), tokenizer),
    ):
        expected.append(
            (
                doc_id,
                offset,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
            )
        )
        offset += len(ids) + 1
    assert bag(orc_token_store(spark, sample_dir).drop("file")) == bag(expected)
