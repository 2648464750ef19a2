"""A character 4-gram language model trained on a whole corpus."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import code_points, to_strings
from tablewash.llm.tasks import ship_package, text_slices

# The vocabulary is the word boundary, a to z, and five buckets for all other letters.
BOUNDARY = 0
SYMBOLS = 32
NGRAM_ORDER = 4
CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)


def encode_symbols(codes: np.ndarray) -> np.ndarray:
    """Map each lowercase code point to its symbol id."""
    return _symbol_table().take(codes, mode="clip")


@cache
def _symbol_table() -> np.ndarray:
    codes = np.arange(1 << 16)
    table = np.where(
        [chr(code).isalpha() for code in codes], 27 + codes % 5, BOUNDARY
    ).astype(np.uint8)
    table[code_points(string.ascii_lowercase)] = np.arange(1, 27)
    return table


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model stored as negative log probabilities.

    ``costs[context * SYMBOLS + symbol]`` is the cost, in nats, of a symbol given the previous three.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text") -> Self:
        """Fit the model on the 4-gram counts of all texts.

        Counts are pre-aggregated per task, and at most 32**4 totals are collected to the driver.
        """
        ship_package(docs.sparkSession)
        partial_counts = docs.select(column(text_column).cast("string")).mapInArrow(
            _count_batch_ngrams, "gram bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(SYMBOLS**NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a model from n-gram counts using Witten-Bell smoothing.

        The more distinct symbols follow a context, the more weight the lower-order model gets.
        """
        probabilities = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for context_length in range(NGRAM_ORDER):
            ngram_counts = counts.reshape(-1, SYMBOLS**context_length, SYMBOLS).sum(
                axis=0
            )
            num_successors = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            lower_order = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            probabilities = (ngram_counts + num_successors * lower_order) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_successors
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())


def count_ngrams(texts: list[str]) -> np.ndarray:
    """Count each 4-gram in the texts. Consecutive non-letters collapse into one word boundary."""
    symbols = encode_symbols(code_points(" ".join(["", *texts, ""]).lower()))
    symbols = symbols[
        np.concatenate([[True], (symbols[1:] | symbols[:-1]) != BOUNDARY])
    ]
    symbols = np.concatenate([np.zeros(NGRAM_ORDER - 2, np.uint8), symbols])
    ngram_ids = np.zeros(len(symbols) - NGRAM_ORDER + 1, np.int32)
    for offset in range(NGRAM_ORDER - 1):
        context = symbols[offset : offset + len(ngram_ids)]
        ngram_ids = (ngram_ids + context) * SYMBOLS * (context != BOUNDARY)
    return np.bincount(
        ngram_ids + symbols[NGRAM_ORDER - 1 :], minlength=SYMBOLS**NGRAM_ORDER
    )


def next_context(context: int, symbol: int) -> int:
    """Advance the context by one symbol, resetting it at a word boundary."""
    return 0 if symbol == BOUNDARY else (context * SYMBOLS + symbol) % CONTEXTS


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        for start, end in text_slices(batch[0]):
            counts += count_ngrams(to_strings(batch[0][start:end]))
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})
