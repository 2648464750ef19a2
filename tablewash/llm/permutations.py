"""Per-shard permutation index (Amato and Savino, "Approximate similarity search using inverted files", 2008).

Similar vectors rank a fixed set of pivots in nearly the same order. Each vector is therefore represented
by a permutation of its nearest pivots, nearest first, and added to the posting list of each of them.
"""

from collections.abc import Iterator

import numpy as np

from tablewash.llm.arrays import sizes_to_offsets

_MAX_CELLS_PER_BATCH = 1 << 21
_DENSITY_FACTOR = 4


def select_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select up to ``pivot_count`` pivots from the normalized sample by farthest-first traversal.

    Selecting in input order could yield many near-duplicate pivots, which would fill nearby vectors' permutations.
    """
    unit_vectors = np.unique(l2_normalize(sample), axis=0)
    max_similarity = np.full(len(unit_vectors), -np.inf)
    selected = []
    for _ in range(min(pivot_count, len(unit_vectors))):
        selected.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
        max_similarity[selected[-1]] = np.inf
    return unit_vectors[selected]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's top ``depth`` pivots by inner product, in descending order."""
    perms = np.empty((len(vectors), depth), np.uint16)
    for batch in row_slices(len(vectors), len(pivots)):
        distances = -(l2_normalize(vectors[batch]) @ pivots.T)
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        perms[batch] = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )
    return perms


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class InvertedIndex:
    """Posting lists that map each pivot to the rows whose permutation contains it, and its position in each."""

    def __init__(self, perms: np.ndarray, pivot_count: int) -> None:
        self.rows, self.depth = perms.shape
        rows, positions = np.divmod(
            np.argsort(perms.ravel(), kind="stable"), self.depth
        )
        offsets = sizes_to_offsets(np.bincount(perms.ravel(), minlength=pivot_count))[
            1:-1
        ]
        self.postings = list(
            zip(np.split(rows, offsets), np.split(positions.astype(np.int32), offsets))
        )

    def footrule(self, query_perms: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule (the sum of absolute pivot rank differences) from each query to each row.

        A pivot missing from a permutation is ranked just past its end. Permutations with no pivot in common
        are therefore at the maximum distance, and only the posting lists of a query's own pivots can reduce it.
        """
        distances = np.full(
            (len(query_perms), self.rows), self.depth * (self.depth + 1), np.int32
        )
        query_index = InvertedIndex(query_perms, len(self.postings))
        for (query_rows, query_positions), (rows, positions) in zip(
            query_index.postings, self.postings
        ):
            reductions = 2 * (self.depth - np.maximum.outer(query_positions, positions))
            np.subtract.at(
                distances.ravel(),
                np.add.outer(query_rows * self.rows, rows).ravel(),
                reductions.ravel(),
            )
        return distances


def is_in_dense_cluster(perms: np.ndarray, pivot_count: int) -> np.ndarray:
    """Return a mask of rows whose nearest pivot is shared by several times the average number of rows per pivot.

    Permutations are nearly identical within such a cluster and do not encode norms, so they cannot rank its rows.
    """
    return np.bincount(perms[:, 0])[perms[:, 0]] > _DENSITY_FACTOR * max(
        len(perms) / pivot_count, 1
    )


def shortlist_mask(index: InvertedIndex, query_perms: np.ndarray, k: int) -> np.ndarray:
    """Return a per-query mask of the ``k`` nearest rows by footrule distance, plus all within a margin of the cutoff.

    The margin is a quarter of the gap between the cutoff and the maximum distance, so it is narrow when rows at the
    cutoff are far from the query and wide when they are close. Rows tied at the cutoff are all included.
    """
    distances = index.footrule(query_perms)
    if index.rows <= k:
        return np.ones(distances.shape, bool)
    cutoffs = np.partition(distances, k - 1, axis=1)[:, k - 1, None]
    return distances <= cutoffs + (index.depth * (index.depth + 1) - cutoffs) // 4


def top_k_candidate_mask(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return a per-query mask of rows that could hold the best score of a top-``k`` id. ``ids`` must be sorted.

    One matrix product scores all rows. Its rounding error varies by row position, so rows within that error are kept.
    """
    group_starts = np.unique(ids, return_index=True)[1]
    if len(group_starts) <= k:
        return np.ones((len(queries), len(vectors)), bool)
    scores = queries @ vectors.T
    cutoffs = np.partition(
        np.maximum.reduceat(scores, group_starts, axis=1), -k, axis=1
    )[:, -k]
    tolerances = (
        4
        * vectors.shape[1]
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    return ~(scores < (cutoffs - tolerances)[:, None])


def inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner product of each (query, vector) pair. Equal vectors score equally at any row position."""
    scores = np.empty(len(vector_idx))
    for batch in row_slices(len(vector_idx), 64 * vectors.shape[1]):
        products = vectors.take(vector_idx[batch], axis=0)
        products *= queries.take(query_idx[batch], axis=0)
        scores[batch] = products.sum(axis=1)
    return scores


def row_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split ``n_rows`` rows into consecutive slices, each with a bounded number of cells."""
    batch_size = max(_MAX_CELLS_PER_BATCH // cells_per_row, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
