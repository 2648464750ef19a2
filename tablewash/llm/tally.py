"""Corpus-wide aggregation by window, shingle or segment, shuffling only a few bytes per key.

A corpus has about as many such keys as words, so one Spark row per key would be several times the
size of the text. Instead, documents are hash-partitioned into blocks of a few megabytes, and keys
are shuffled as packed arrays:

1. Each block pre-aggregates its keys and sends each distinct key to its hash bucket.
2. Each bucket merges the partial aggregates and returns the totals in request order.
3. Each block recomputes its keys, aligns them with the totals, and computes its result.

No positions or document ids are shuffled with the keys, and the text is shuffled once for both passes.
Block and bucket assignments depend only on content, so task retries are deterministic.

There are as many buckets as blocks. With millions of them, a block would have less than one key per
bucket and packing would have no benefit, so each task's fan-out is capped at ``FAN_OUT``. Above that,
keys go through relay nodes, each of which aggregates one key range for one group of blocks and forwards
their requests. This also bounds skew: no task receives even a hot key more than ``FAN_OUT`` times.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import from_blobs, to_blobs
from tablewash.llm.documents import DOC_KEY_COLUMNS
from tablewash.llm.tasks import ship_package

BLOCK_BYTES = 4 << 20
FAN_OUT = 1 << 14

_MIN_BLOCK_BYTES = 256 << 10
_REQUEST_SCHEMA = "asker bigint, node bigint, keys binary, checks binary, values binary"
_RESPONSE_SCHEMA = "asker bigint, node bigint, totals binary"


class Block(ABC):
    """The keys and values of one block of documents. Keys must not depend on row order.

    Attributes:
        keys: One well-mixed 64-bit fingerprint per occurrence.
        values: Each occurrence's contribution to its key's total.
    """

    keys: np.ndarray
    values: np.ndarray

    def checks(self, indices: np.ndarray) -> np.ndarray:
        """Return the hashes that distinguish the keys at ``indices`` within a bucket.

        The default is 32 bits, so about one key in 5,000 collides and shares its total with another.
        This is acceptable for a filter, where an overestimate only produces an extra candidate.
        """
        return self.keys[indices].astype(np.uint32)

    @abstractmethod
    def conclude(self, totals: np.ndarray) -> pa.Table:
        """Compute the block's result from the corpus-wide total of each occurrence's key."""


@dataclass(frozen=True)
class Aggregator:
    """A per-key reduce function, ``combine(values, group_starts)``, and the dtypes used for serialization."""

    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    value_type: DTypeLike
    check_type: DTypeLike = np.uint32


def saturating_sum(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Sum each group, clamping to the maximum of the input dtype instead of overflowing."""
    sums = np.add.reduceat(values, group_starts, dtype=np.int64)
    return np.minimum(sums, np.iinfo(values.dtype).max).astype(values.dtype)


def block_count(df: DataFrame, n_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks for ``n_bytes`` of text: enough to bound block size and use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_bytes / block_bytes), min(2 * cores, n_bytes // _MIN_BLOCK_BYTES), 1
    )


def tally(
    df: DataFrame,
    n_blocks: int,
    block_factory: Callable[[pa.Table], Block],
    total: Aggregator,
    schema: str,
) -> DataFrame:
    """Aggregate by key across blocks and return their results. Rows with the same document key share a block."""
    n_hops = next(depth for depth in count(1) if FAN_OUT**depth >= n_blocks)
    fan_out = next(width for width in count(1) if width**n_hops >= n_blocks)

    def exchange(
        nodes: DataFrame,
        node_factory: Callable[[pa.Table], Block],
        schema: str,
        hop: int,
    ) -> DataFrame:
        """Request totals from the next level, whose nodes cover narrower key ranges and larger groups of blocks."""
        n_key_ranges = fan_out**hop
        n_groups = fan_out ** (n_hops - hop)

        def build_requests(node_rows: pa.Table) -> pa.Table:
            block = node_factory(node_rows)
            node = node_rows["node"][0].as_py()
            order, starts = _sorted_groups(block.keys)
            distinct = order[starts]
            range_ids, offsets = np.unique(
                (block.keys[distinct] >> 32) * n_key_ranges >> 32, return_index=True
            )
            offsets = np.append(offsets, len(distinct))
            return pa.table(
                {
                    "asker": np.full(len(range_ids), node),
                    "node": range_ids.view(np.int64) * n_groups
                    + node // fan_out % n_groups,
                    "keys": (
                        to_blobs(block.keys[distinct], offsets)
                        if hop < n_hops
                        else pa.nulls(len(range_ids), "binary")
                    ),
                    "checks": to_blobs(block.checks(distinct), offsets),
                    "values": to_blobs(
                        total.combine(block.values[order], starts), offsets
                    ),
                }
            )

        def aggregate_requests(requests: pa.Table) -> pa.Table:
            bucket = _RelayBlock(requests, total)
            order, starts = _sorted_groups(bucket.checks(slice(None)))
            return bucket.conclude(
                _scatter_totals(
                    total.combine(bucket.values[order], starts), order, starts
                )
            )

        def finalize_block(node_rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = node_factory(node_rows)
            totals, _ = from_blobs(
                responses.sort_by("node")["totals"], total.value_type
            )
            return block.conclude(_scatter_totals(totals, *_sorted_groups(block.keys)))

        grouped = nodes.groupBy("node")
        requests = grouped.applyInArrow(build_requests, _REQUEST_SCHEMA)
        if hop < n_hops:
            responses = exchange(
                requests, partial(_RelayBlock, total=total), _RESPONSE_SCHEMA, hop + 1
            )
        else:
            responses = requests.groupBy("node").applyInArrow(
                aggregate_requests, _RESPONSE_SCHEMA
            )
        return grouped.cogroup(responses.groupBy("asker")).applyInArrow(
            finalize_block, schema
        )

    ship_package(df.sparkSession)
    return exchange(
        df.withColumn("node", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(n_blocks))),
        block_factory,
        schema,
        hop=1,
    )


class _RelayBlock(Block):
    """Wraps the requests received by one node as a block whose result is the corresponding responses."""

    def __init__(self, requests: pa.Table, total: Aggregator) -> None:
        self._addresses = requests.select(["asker", "node"])
        self.keys, _ = from_blobs(requests["keys"].fill_null(b""), np.uint64)
        self._checks, _ = from_blobs(requests["checks"], total.check_type)
        self.values, self._offsets = from_blobs(requests["values"], total.value_type)

    def checks(self, indices: np.ndarray | slice) -> np.ndarray:
        return self._checks[indices]

    def conclude(self, totals: np.ndarray) -> pa.Table:
        return self._addresses.append_column("totals", to_blobs(totals, self._offsets))


def _sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the start offset of each distinct key in sorted order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return order, np.flatnonzero(is_first)


def _scatter_totals(
    totals: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Scatter each group's total back to the original positions of its members."""
    scattered = np.empty((len(order), *totals.shape[1:]), totals.dtype)
    scattered[order] = np.repeat(totals, np.diff(starts, append=len(order)), axis=0)
    return scattered
