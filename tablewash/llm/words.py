"""Word tokenization and n-gram hashing. A word is a maximal run of characters other than ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.llm.arrays import (
    mix64,
    sizes_to_offsets,
    find_runs,
    expand_groups,
    to_strings,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split the text into an array of words. Null becomes an empty array."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains at least one word, or false for null."""
    return F.coalesce(text.rlike(WORD_CHARACTER), F.lit(False))


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace all but letters and combining marks with spaces. Null is treated as empty."""
    lowercased = pa.array([text.lower() for text in to_strings(texts)], pa.string())
    return pc.replace_substring_regex(lowercased, r" ?[^\pL\pM ][^\pL\pM]*", " ")


class Words:
    """The words in a batch of texts, indexed across the batch without creating a Python object per word.

    Attributes:
        owners: The index of the text that each word belongs to.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self._data = b" ".join(texts)
        data = np.frombuffer(self._data, np.uint8)
        self._starts, self._ends = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        text_starts = sizes_to_offsets(
            np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
        )
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def passage(self, start: int, end: int) -> bytes:
        """Return the text from the beginning of word ``start`` to the end of word ``end - 1``."""
        return self._data[self._starts[start] : self._ends[end - 1]]

    def line_break_between(self, left_index: int, right_index: int) -> bool:
        """Return whether there is a newline between the two words."""
        return (
            self._data.find(b"\n", self._ends[left_index], self._starts[right_index])
            >= 0
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def fingerprints(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` words at each start index. Different seeds give independent hashes."""
        multipliers = mix64(np.arange(length) + (seed << 32)) | 1
        total = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(multipliers):
            total += self._hashes[offset:][starts] * multiplier
        return mix64(total)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_ranges(self._data, self._starts, self._ends)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range.

    Each 8-byte chunk is mixed with its distance from the end of the range, and the results are summed.
    """
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    range_ids, chunk_indices = expand_groups(chunk_counts)
    bytes_left = lengths[range_ids] - 8 * chunk_indices
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunks = uint64_view[ends[range_ids] - bytes_left] << (
        8 * np.maximum(8 - bytes_left, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(chunks) + bytes_left.view(np.uint64)),
        sizes_to_offsets(chunk_counts)[:-1],
    )
