"""Tests that byte-level BPE matches tiktoken and that decoding inverts encoding."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.llm import bpe
from nextpick.llm.kernels import merges
from nextpick.llm.queries import load_default_vocabulary, token_round_trip
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_df, collect_sorted_rows, run_sql

BYTE_RANKS = {bytes([value]): value for value in range(256)}
requires_tokenizer_dir = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)


def make_tiktoken_encoder(vocabulary):
    options = {"mergeable_ranks": vocabulary.ranks, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, **options
    ).encode_ordinary


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    pieces=st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=10),
)
def test_vectorized_and_heap_merges_match_tiktoken(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = list(map(make_tiktoken_encoder(bpe.Vocabulary(ranks)), pieces))
    table = merges.MergeTable(*merges.build_table(ranks))
    assert (
        merges.encode_pieces(table, pa.array(pieces, pa.large_binary())).to_pylist()
        == expected
    )
    merged = [merges.merge_long_piece(ranks, piece.encode()) for piece in pieces]
    assert all(
        ids == expected_ids
        for ids, expected_ids in zip(merged, expected)
        if len(expected_ids) > 1
    )


@requires_tokenizer_dir
def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [*" \t\n\r\x0b\x1c\x85  　'sStd.,-_0²Ⅷ٣éß日́🙂", "'ll", "  ", "the"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "<|endoftext|>",
        "a" * 5001,
        " " * 3000 + "x",
        "é日" * 400,
        "=" * 511,
        "ab" * 256,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    vocabulary = load_default_vocabulary()
    encode = make_tiktoken_encoder(vocabulary)
    result = bpe.round_trip(documents(spark, rows), vocabulary).drop("ids_sha256")
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert list(map(tuple, result.collect())) == expected


@requires_tokenizer_dir
def test_sample_checksums_match_tiktoken(spark, sample):
    encode = make_tiktoken_encoder(load_default_vocabulary())
    expected = []
    for row in run_sql(sample, "FROM documents ORDER BY doc_id").to_pylist():
        ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, sample)) == expected


def test_decode_returns_null_for_invalid_token_ids(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"ab": 300})
    encoded = bpe.encode(documents(spark, [(0, "abc")]), vocabulary).drop("ids_sha256")
    edge_cases = [
        (1, []),
        (2, None),
        (3, [97, None]),
        (4, [299]),
        (5, [-1]),
        (6, [301]),
        (7, [0xC3]),
    ]
    encoded = encoded.union(
        make_df(spark, "doc_id long, token_ids array<int>", edge_cases)
    )
    decoded = [text for _, text in collect_sorted_rows(bpe.decode(encoded, vocabulary))]
    assert decoded == [b"abc", b"", None, None, None, None, None, b"\xc3"]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.round_trip(docs, bpe.Vocabulary(BYTE_RANKS)).first().decoded.decode()
        == "a\ufffdb"
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert bpe.round_trip(documents(spark, []), bpe.Vocabulary(BYTE_RANKS)).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
