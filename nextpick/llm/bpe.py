"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

A regex splits each text into pre-tokens. The pre-tokens of each batch slice are bucketed by length
into padded matrices, where every row repeatedly merges its leftmost lowest-rank pair until no
merge applies. No shuffle is needed, and the vocabulary is broadcast once.

Each input row produces one output row; null and duplicate ``doc_id`` values pass through. Null
text is treated as empty and has no tokens. Special-token strings are encoded as ordinary text, and
invalid UTF-8 bytes as U+FFFD. The letter and number character classes follow the Unicode version
of the ``regex`` package.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from os import PathLike
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.llm.documents import select_texts
from nextpick.llm.kernels import merges
from nextpick.runtime import BROADCAST_BYTES

# Match contractions, then words, numbers and symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, ids_sha256 string"


@dataclass(frozen=True)
class Vocabulary:
    """Token merge ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not capture groups")

    @classmethod
    def read(cls, path: str | PathLike, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``token_ids`` and ``ids_sha256``.

    ``ids_sha256`` is the checksum of the token IDs as little-endian 32-bit integers.
    """
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, vocabulary)
    kernel = partial(merges.encode_batches, broadcast_vocab, vocabulary.pattern)
    return select_texts(docs).mapInArrow(kernel, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes.

    ``decoded`` is null if any token ID is null or unknown. It is binary because a token sequence
    may end in the middle of a character.
    """
    tokens = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    kernel = partial(
        merges.decode_batches, _broadcast_vocabulary(encoded.sparkSession, vocabulary)
    )
    decoded = tokens.mapInArrow(
        kernel, "doc_id long, token_ids array<int>, decoded binary"
    )
    return decoded.drop("token_ids")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one Python worker, returning the ``encode`` columns plus ``decoded``."""
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, vocabulary)
    kernel = partial(merges.round_trip_batches, broadcast_vocab, vocabulary.pattern)
    return select_texts(docs).mapInArrow(kernel, f"{_ENCODED_SCHEMA}, decoded binary")


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    table_arrays = merges.build_table(vocabulary.ranks)
    if sum(array.nbytes for array in table_arrays) > BROADCAST_BYTES.of(spark):
        raise ValueError(f"the vocabulary is larger than {BROADCAST_BYTES.setting}")
    return spark.sparkContext.broadcast(table_arrays)
