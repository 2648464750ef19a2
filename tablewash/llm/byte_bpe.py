"""Encode text columns to byte-level BPE token ids and decode them, without a shuffle."""

import base64
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.arrays import (
    to_byte_strings,
    from_blobs,
    sizes_to_offsets,
    to_strings,
    to_blobs,
    to_lists,
    to_structs,
)
from tablewash.llm.byte_pairs import PairTable, merge_pieces
from tablewash.llm.tasks import map_texts, ship_package
from tablewash.sources.files import read_text

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1 << 20


class Vocabulary:
    """Token ranks and the pre-tokenization pattern that splits text into independently merged pieces."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(by_rank) < len(ranks)
            or not 0 <= min(by_rank) <= max(by_rank) < MAX_TOKENS
        ):
            raise ValueError(
                f"Ranks must be distinct, not negative and below {MAX_TOKENS}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._pairs = PairTable(ranks)
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each distinct piece in the batch is merged only once."""
        pieces = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in to_strings(texts)
        ]
        dict_encoded = (
            pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
        )
        ids_by_piece = to_blobs(
            *merge_pieces(
                to_byte_strings(dict_encoded.dictionary), self._ranks, self._pairs
            )
        )
        ids, offsets = from_blobs(ids_by_piece.take(dict_encoded.indices), np.int32)
        return to_lists(
            ids,
            offsets[sizes_to_offsets(np.array([len(row) for row in pieces], np.int64))],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, offsets = from_blobs(tokens, np.uint8)
        return to_blobs(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )


class ByteBpe:
    """Byte-level BPE tokenizer exposed as column functions. It produces the same token ids as tiktoken.

    Special tokens are encoded as ordinary text. Rows are processed independently, so other columns,
    duplicate rows and empty tables need no special handling. Null is treated as empty and yields no
    ids. Texts and words are never truncated. The vocabulary, limited to ``MAX_TOKENS``
    tokens, is broadcast, so executors do not need access to its file.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        ship_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a file with one token per line: its Base64-encoded bytes, a space and its rank."""
        lines = (line.split() for line in read_text(spark, path).splitlines() if line)
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column to token ids, as ``array<int>``."""
        return map_texts(
            lambda texts: self._vocabulary.value.encode(texts),
            "array<int>",
            text.cast("string"),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to ``binary``, since a token boundary may split a character. Unknown ids raise an error."""

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._vocabulary.value.decode(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single Python UDF call, returning a struct of ``ids`` and ``decoded`` bytes."""

        def round_trip_batch(texts: pa.Array) -> pa.StructArray:
            ids = self._vocabulary.value.encode(texts)
            return to_structs(ids=ids, decoded=self._vocabulary.value.decode(ids))

        return map_texts(
            round_trip_batch, "ids array<int>, decoded binary", text.cast("string")
        )
