"""Vectorized byte-pair merging for batches of short pieces.

Pieces are bucketed by length into padded matrices of token ids, one piece per row. A second matrix holds the
rank of each adjacent pair, looked up in a hash table. In each iteration, every row merges its leftmost
lowest-rank pair; the matrices then shrink by one column, and finished rows are dropped.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from tablewash.llm.arrays import from_blobs, sizes_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1
_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_CELLS_PER_MATRIX = 1 << 16


class PairTable:
    """Open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = left << 32 | right
        slots = self._home(keys)
        while len(keys):
            is_free = self._ranks[slots] == _NO_MERGE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE``. Pairs that contain padding never merge."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_MERGE) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = probe_slots = self._next(slots[collisions])
            ranks[collisions] = probe_ranks = self._ranks[probe_slots]
            collisions = collisions[
                (probe_ranks != _NO_MERGE)
                & (self._keys[probe_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self._bits) - 1


def merge_pieces(
    pieces: list[bytes], ranks: Mapping[bytes, int], pairs: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the concatenated token ids and each piece's offset.

    A piece already in the vocabulary maps directly to its token. Pieces longer than the widest matrix
    use an equivalent heap-based merge, because matrix merging is quadratic in piece length.
    """
    data, offsets = from_blobs(pa.array(pieces, pa.large_binary()), np.uint8)
    lengths = np.diff(offsets)
    byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)[data]
    # A piece never has more tokens than bytes, so its tokens can be written at its byte offset without overlap.
    tokens = np.full(len(data), _PADDING, np.int32)
    tokens[offsets[:-1]] = [ranks.get(piece, _PADDING) for piece in pieces]

    out_of_vocab = np.flatnonzero(tokens[offsets[:-1]] == _PADDING)
    buckets = np.searchsorted(_WIDTHS, lengths[out_of_vocab])
    for bucket, width in enumerate(_WIDTHS):
        piece_indices = out_of_vocab[buckets == bucket]
        columns = np.arange(width)
        for batch_start in range(0, len(piece_indices), _CELLS_PER_MATRIX // width):
            batch = piece_indices[
                batch_start : batch_start + _CELLS_PER_MATRIX // width
            ]
            matrix = byte_ids.take(offsets[batch, None] + columns, mode="clip")
            for finished, ids in _merge_rows(
                np.where(columns < lengths[batch, None], matrix, _PADDING), pairs
            ):
                row, col = np.nonzero(ids != _PADDING)
                tokens[offsets[batch[finished]][row] + col] = ids[row, col]
    for piece_index in out_of_vocab[buckets == len(_WIDTHS)].tolist():
        ids = _merge_with_heap(pieces[piece_index], ranks)
        tokens[offsets[piece_index] : offsets[piece_index] + len(ids)] = ids

    is_token = tokens != _PADDING
    return tokens[is_token], sizes_to_offsets(is_token)[offsets]


def _merge_rows(
    ids: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge until no mergeable pairs remain, yielding the original indices and token ids of rows as they finish."""
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_PADDING)
    indices, ranks = np.arange(len(ids)), pairs.lookup(ids[:, :-1], ids[:, 1:])
    while len(indices):
        cols = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(indices)), cols]
        if (finished := merged == _NO_MERGE).any():
            yield indices[finished], ids[finished, 1:-1]
            indices, ids, ranks, cols, merged = (
                array[~finished] for array in (indices, ids, ranks, cols, merged)
            )

        rows = np.arange(len(indices))
        left_of_merge = np.arange(ranks.shape[1]) < cols[:, None]
        ids = np.where(left_of_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(left_of_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, cols] = merged
        ranks[rows, cols - 1] = pairs.lookup(ids[rows, cols - 1], merged)
        ranks[rows, cols] = pairs.lookup(merged, ids[rows, cols + 1])


def _merge_with_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one long piece with a min-heap. Tokens are indexed by start offset; ``ends`` is 0 at other offsets."""
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int]] = []

    def push_merge_candidate(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(len(piece)):
        push_merge_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if 0 < (right_start := ends[start]) < len(piece) and ends[right_start] == end:
            ends[start], ends[right_start], prev_starts[end] = end, 0, start
            push_merge_candidate(prev_starts[start])
            push_merge_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
