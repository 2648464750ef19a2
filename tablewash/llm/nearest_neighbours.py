"""Approximate maximum inner product search (MIPS) over a table of vectors, using a sharded permutation index."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import from_blobs, to_blobs, whole
from tablewash.llm.permutations import (
    InvertedIndex,
    top_k_candidate_mask,
    inner_products,
    is_in_dense_cluster,
    nearest_pivots,
    row_slices,
    shortlist_mask,
    select_pivots,
)
from tablewash.llm.tasks import ship_package
from tablewash.sources.memory import create_small_df
from tablewash.sources.scratch import materialize, materialize_counted

_NORM_CLASS_RATIO = 1.2
_MAX_PIVOTS = 1 << 16
_SAMPLE_PER_PIVOT = 4
_SHARDS_PER_MERGE = 1_024


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized vectors and their pivot permutations, partitioned into shards that fit in a task's memory.

    Both indexing and search skip rows whose id is null or whose vector is null, is all zeros, has a null
    or non-finite component, or does not have the indexed table's most common dimension. Other columns
    are ignored. Rows with the same id are deduplicated, keeping the highest score.
    """

    entries: DataFrame
    pivots: np.ndarray
    depth: int
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        pivots: int = 1_024,
        depth: int = 64,
        shard_rows: int = 8_192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Self:
        """Build an index over all valid rows.

        Args:
            pivots: Number of pivots to select from a sample four times as large, drawn by id hash.
            depth: Number of nearest pivots that represent a vector.
            shard_rows: Target rows per shard. A permutation encodes only direction, so each shard holds
                vectors of similar norm, for which direction determines the inner product.
        """
        if not 0 < depth <= pivots <= _MAX_PIVOTS:
            raise ValueError(
                f"The depth must be from 1 to the number of pivots, and that at most {_MAX_PIVOTS}"
            )
        valid_df = _select_valid_vectors(df, id_column, vector_column)
        modal_dim = (
            valid_df.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if modal_dim is None:
            return cls(valid_df, np.empty((0, 0)), 0, 0)
        valid_df = valid_df.filter(F.size("vector") == modal_dim["size"])
        sample = (
            valid_df.orderBy(F.xxhash64("id"))
            .limit(_SAMPLE_PER_PIVOT * pivots)
            .toArrow()
        )
        pivot_vectors = select_pivots(_to_matrix(sample["vector"]), pivots)
        depth = min(depth, len(pivot_vectors))

        class_sizes = sorted(valid_df.groupBy(_norm_class()).count().collect())
        shard_counts = [math.ceil(size / shard_rows) for _, size in class_sizes]
        class_pos = F.array_position(
            F.lit([class_id for class_id, _ in class_sizes]), _norm_class()
        ).cast("int")
        first_shard, n_shards = (
            F.element_at(F.lit(x), class_pos)
            for x in ([0, *accumulate(shard_counts)], shard_counts)
        )
        entries = valid_df.withColumns(
            {
                "shard": first_shard + F.pmod(F.xxhash64("id"), n_shards),
                "order": _pivot_permutations(valid_df, pivot_vectors, depth),
            }
        )
        return cls(
            materialize(entries, "vector-index"),
            pivot_vectors,
            depth,
            sum(shard_counts),
        )

    def search(
        self,
        queries: DataFrame,
        neighbours: int,
        *,
        candidates: int = 640,
        block_queries: int = 2_048,
        exclude_own: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the top ``neighbours`` rows by inner product for each query, or all rows if there are fewer.

        Each query block is searched against every shard. Rows in dense clusters are all scored exactly, in double
        precision. Of the other rows, only the ``candidates`` with the smallest footrule distance, and those within
        a margin of them, are scored. Per-shard results are combined in a two-stage top-k merge.

        Returns:
            ``query_id``, ``rank`` (1-based), the neighbour's id and its ``score``. Ties go to the smaller id.
            With ``exclude_own``, rows with the query's own id are excluded. An empty index or query
            table returns an empty DataFrame.
        """
        if not self.shards:
            empty_df = create_small_df(
                queries.sparkSession,
                [],
                "query_id bigint, rank int, id bigint, score double",
            )
            return empty_df.withColumnRenamed("id", id_column)
        query_df = _select_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == self.pivots.shape[1]
        )
        query_df = query_df.withColumn(
            "order", _pivot_permutations(query_df, self.pivots, self.depth)
        )
        query_df, n_queries = materialize_counted(query_df, "queries")
        n_blocks = max(math.ceil(n_queries / block_queries), 1)
        query_df = query_df.select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"),
            _explode_range("shard", self.shards),
        )
        search_fn = partial(
            _search_shard,
            pivot_count=len(self.pivots),
            neighbours=neighbours,
            candidates=max(candidates, neighbours + 1),
            exclude_own=exclude_own,
        )
        hits_df = (
            query_df.groupBy("shard", "block")
            .cogroup(
                self.entries.select("*", _explode_range("block", n_blocks)).groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(
                lambda block, shard: search_fn(block, shard),
                "query_id bigint, id bigint, score double",
            )
        )
        n_parts = math.ceil(self.shards / _SHARDS_PER_MERGE)
        hits_df = hits_df.withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(n_parts))
        ).repartition("query_id", "part")
        deduped_df = hits_df.groupBy("query_id", "part", "id").agg(
            F.max("score").alias("score")
        )
        top_k_df = _top_k(
            _top_k(deduped_df, ["query_id", "part"], neighbours),
            ["query_id"],
            neighbours,
        )
        return top_k_df.select(
            "query_id", "rank", F.col("id").alias(id_column), "score"
        )


def _top_k(scored_df: DataFrame, partition_columns: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(F.desc("score"), "id")
    )
    return scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors_df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _norm_class() -> Column:
    """Bucket the vector's L2 norm on a log scale. The range of a double yields fewer than 8,000 classes."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.round(
        F.log(_NORM_CLASS_RATIO, F.least(norm, F.lit(np.finfo(float).max)))
    ).cast("int")


def _explode_range(name: str, count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1))).alias(name)


def _pivot_permutations(df: DataFrame, pivots: np.ndarray, depth: int) -> Column:
    @F.arrow_udf("binary")
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        return to_blobs(
            nearest_pivots(_to_matrix(vectors), pivots, depth),
            np.arange(len(vectors) + 1),
        )

    ship_package(df.sparkSession)
    return rank_pivots("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return whole(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def _limit_duplicate_vectors(shard: pa.Table, max_ids: int) -> pa.Table:
    """Keep the first ``max_ids`` ids per distinct vector. The rest lose every tie and would inflate the shortlists."""
    ids_by_vector, keep_idx = defaultdict(set), []
    for row_idx, (vector, vector_id) in enumerate(
        zip(_to_matrix(shard["vector"]), shard["id"].to_pylist())
    ):
        seen_ids = ids_by_vector[vector.tobytes()]
        if len(seen_ids) < max_ids and vector_id not in seen_ids:
            seen_ids.add(vector_id)
            keep_idx.append(row_idx)
    return shard.take(keep_idx)


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    pivot_count: int,
    neighbours: int,
    candidates: int,
    exclude_own: bool,
) -> pa.Table:
    if not (queries and shard):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    shard = _limit_duplicate_vectors(shard.sort_by("id"), neighbours + 1)
    perms, query_perms = (
        from_blobs(table["order"], np.uint16)[0].reshape(len(table), -1)
        for table in (shard, queries)
    )
    vectors = _to_matrix(shard["vector"])
    query_vectors = _to_matrix(queries["vector"])
    ids = shard["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    is_dense = is_in_dense_cluster(perms, pivot_count)
    index = InvertedIndex(perms[~is_dense], pivot_count)
    cluster_vectors = vectors[is_dense]

    results = []
    for batch in row_slices(len(queries), len(shard)):
        mask = np.empty((len(query_ids[batch]), len(shard)), bool)
        mask[:, ~is_dense] = shortlist_mask(index, query_perms[batch], candidates)
        mask[:, is_dense] = top_k_candidate_mask(
            query_vectors[batch], cluster_vectors, ids[is_dense], neighbours + 1
        )
        if exclude_own:
            mask &= ids != query_ids[batch, None]
        query_idx, vector_idx = np.nonzero(mask)
        scores = inner_products(query_vectors[batch], vectors, query_idx, vector_idx)
        results.append(
            _top_k_pairs(
                query_ids[batch], query_idx, ids[vector_idx], scores, neighbours
            )
        )
    return pa.concat_tables(results)


def _top_k_pairs(
    query_ids: np.ndarray,
    query_rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` ids per query. Pairs must be sorted by query and id so that duplicate ids are adjacent."""
    group_starts = np.flatnonzero(
        np.diff(query_rows, prepend=-1) | np.diff(ids, prepend=0)
    )
    query_rows = query_rows[group_starts]
    ids = ids[group_starts]
    scores = np.maximum.reduceat(scores, group_starts)
    top_k = np.lexsort((-scores, query_rows))[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_rows[top_k]],
            "id": ids[top_k],
            "score": scores[top_k],
        }
    )
