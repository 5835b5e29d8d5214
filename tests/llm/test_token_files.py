"""Tests for Elias-Fano encoding, the caching encoder and token file round trips."""

import io
import math
import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from arearisk.llm import queries
from arearisk.llm.elias_fano import EliasFano
from arearisk.llm.encoding import CachingEncoder
from arearisk.llm.token_files import TokenShard, read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *"aZ1.,' \n\r\t\x00\x1cé\u00a0\u0085\u2003\u3000語😀",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_encode(tokenizer_file, texts, eos_id=0):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_round_trips_sorted_values(values, repeats):
    values = np.array(sorted(values * repeats), np.uint64)
    restored = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    assert restored[np.arange(len(values))[::-1]].tolist() == values[::-1].tolist()


def test_elias_fano_uses_about_log2_mean_gap_plus_two_bits_per_offset():
    offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )
    assert (encoded[np.arange(len(offsets))] == offsets).all()
    with pytest.raises(IndexError):
        encoded[[len(offsets)]]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json, memory_bytes=500), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sample_corpus_matches_reference(spark, tables, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(read_table_rows(tables, "documents", "doc_id", "text")), strict=True
    )
    ids = reference_encode(tokenizer_file, texts)
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids))
    assert sort_rows(queries.token_offsets(spark, tables)) == sort_rows(expected)


def test_shards_store_ids_contiguously_and_orphan_files_are_ignored(
    spark, tokenizer_file, tmp_path
):
    texts = [generate_text(i, i % 40) for i in range(300)]
    docs = make_documents_df(spark, texts).repartition(3)
    output_dir = Path(
        write_tokens(docs, f"{tmp_path}/a b", tokenizer_file, 7, shard_tokens=4000)
    )
    files = sorted(output_dir.glob("*.bin"))
    ids = reference_encode(tokenizer_file, texts, 7)
    assert len(files) > 3
    assert (
        np.concatenate([np.fromfile(f, "<u2") for f in files]) == np.concatenate(ids)
    ).all()
    shard = TokenShard(files[0].with_suffix("").as_uri())
    assert (shard.doc_ids(5, 6).to_pylist(), shard.tokens(5, 6).tolist()) == (
        [5],
        ids[5].tolist(),
    )
    (output_dir / "part-0000000-lost-000000.bin").write_bytes(b"left by a lost attempt")
    actual = read_tokens(spark, f"{tmp_path}/a b").orderBy("start").collect()
    assert [row.ids for row in actual] == [token_ids.tobytes() for token_ids in ids]
    assert [row.start for row in actual] == [*accumulate(map(len, ids), initial=0)][:-1]


def test_edge_case_rows_and_token_ids_above_16_bits(
    spark, odd, empty, tokenizer_file, tmp_path
):
    def sort_key(row):
        text_hash = np.uint64(xxh64_intdigest((row[1] or "").encode(), 42)).astype(
            np.int64
        )
        return row[0] is not None, row[0], text_hash

    rows = sorted(EDGE_CASE_ROWS, key=sort_key)
    ids = reference_encode(tokenizer_file, [row[1] for row in rows], 70_000)
    write_tokens(odd, str(tmp_path), tokenizer_file, 70_000)
    actual = (
        read_tokens(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert actual == [
        (row[0], token_ids.tobytes()) for row, token_ids in zip(rows, ids, strict=True)
    ]
    write_tokens(empty, str(tmp_path), tokenizer_file, 0)
    assert read_tokens(spark, str(tmp_path)).collect() == []
