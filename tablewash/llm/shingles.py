"""Compute word shingles for a batch of texts, along with set sizes, rarest-first prefixes and overlaps."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import (
    to_byte_strings,
    group_sums,
    mix64,
    sizes_to_offsets,
    parity_sketches,
    expand_groups,
    to_lists,
)
from tablewash.llm.tally import Block
from tablewash.llm.words import Words

PROFILE_SCHEMA = (
    "id bigint, rank bigint, variant bigint, size bigint, digest bigint, digest_2 bigint, "
    "n_unique bigint, prefix array<bigint>, sketch array<bigint>, text string"
)
SKETCH_WORDS = 16


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit fingerprints of each text's distinct shingles, in row order.

    ASCII letters are lowercased. A text with fewer than ``length`` words yields one shingle, or none if it is blank.
    """
    words = Words([text.lower() for text in to_byte_strings(texts)])
    starts_by_size = {
        n_words: words.offsets[:-1][np.diff(words.offsets) == n_words]
        for n_words in range(1, length)
    }
    starts_by_size[length] = words.window_starts(length)
    shingles = np.zeros(len(words.owners), np.uint64)
    for size, starts in starts_by_size.items():
        shingles[starts] = words.fingerprints(starts, size)

    positions = np.concatenate(list(starts_by_size.values()))
    dedup_keys = _row_scoped_fingerprints(words.owners[positions], shingles[positions])
    order = np.argsort(dedup_keys)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(dedup_keys[order]) != 0
    positions = np.sort(positions[order[is_first]])
    return words.owners[positions], shingles[positions]


def overlaps(left: pa.Array, right: pa.Array, length: int) -> pa.Array:
    """Count the shingles shared by each pair of texts."""
    row_ids, shingles = shingle_sets(left, length)
    left_keys = _row_scoped_fingerprints(row_ids, shingles)
    right_keys = np.sort(_row_scoped_fingerprints(*shingle_sets(right, length)))
    is_match = (
        right_keys[
            np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
        ]
        == left_keys
    )
    return pa.array(np.bincount(row_ids[is_match], minlength=len(left)))


def _row_scoped_fingerprints(row_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return fingerprints that match only for the same shingle in the same row."""
    return shingles + row_ids.view(np.uint64)


class ShingleProfiler(Block):
    """Profiles each document's shingle set for prefix filtering, using corpus-wide document frequencies.

    With shingles sorted by ascending frequency, two sets that meet the threshold have their first
    ``shared`` common shingles within the first ``size - ceil(threshold * size) + shared`` of each set.
    These form the prefix. Shingles unique to the document sort first and are stored only as a count,
    ``n_unique``. A set with too many unique shingles cannot match any other, so its prefix,
    parity ``sketch`` and text are omitted.
    """

    def __init__(
        self, documents: pa.Table, length: int, threshold: Fraction, shared: int
    ) -> None:
        self._documents = documents
        self._threshold = threshold
        self._shared = shared
        self._owners, self.keys = shingle_sets(documents["text"], length)
        self.values = np.ones(len(self.keys), np.uint32)

    def conclude(self, totals: np.ndarray) -> pa.Table:
        n_docs = self._documents.num_rows
        sizes = np.bincount(self._owners, minlength=n_docs)
        n_unique = np.bincount(self._owners[totals == 1], minlength=n_docs)
        max_unmatched = (
            sizes
            * (self._threshold.denominator - self._threshold.numerator)
            // self._threshold.denominator
        )
        can_match = (sizes > 0) & (n_unique <= max_unmatched)

        common = np.flatnonzero(can_match[self._owners] & (totals > 1))
        common = common[np.argsort(self.keys[common])]
        common = common[
            np.argsort(self._owners[common] << 32 | totals[common], kind="stable")
        ]
        row_ids, positions = expand_groups(np.where(can_match, sizes - n_unique, 0))
        in_prefix = positions < (max_unmatched + self._shared - n_unique)[row_ids]
        prefix_offsets = sizes_to_offsets(
            np.bincount(row_ids[in_prefix], minlength=n_docs)
        )

        sketch_ids, _ = expand_groups(sizes[can_match])
        bit_positions = (self.keys[can_match[self._owners]] % (64 * SKETCH_WORDS)).view(
            np.int64
        )
        sketches = parity_sketches(
            sketch_ids, bit_positions, can_match.sum(), 64 * SKETCH_WORDS
        )

        return pa.table(
            {
                **{name: self._documents[name] for name in ("id", "rank", "variant")},
                "size": sizes,
                "digest": group_sums(self.keys, sizes_to_offsets(sizes)).view(np.int64),
                "digest_2": group_sums(mix64(self.keys), sizes_to_offsets(sizes)).view(
                    np.int64
                ),
                "n_unique": n_unique,
                "prefix": to_lists(
                    self.keys[common[in_prefix]].view(np.int64), prefix_offsets
                ),
                "sketch": to_lists(
                    sketches.view(np.int64).ravel(),
                    sizes_to_offsets(can_match * SKETCH_WORDS),
                ),
                "text": pc.if_else(can_match, self._documents["text"], None),
            }
        )
