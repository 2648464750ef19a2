"""Find near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. A single aggregation counts every shingle in the corpus. Most documents have too many unique
   shingles to match any other and are pruned; the rest keep a prefix of their rarest shingles.
2. Documents with identical sets are collapsed into one node, so exact duplicates are never paired.
3. The size-aware search in :mod:`tablewash.llm.set_candidates` generates candidate pairs.
4. Each candidate pair is verified against the full texts.

No step introduces false negatives. Shingles are compared by 64-bit fingerprints.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    sum_text_bytes,
    unique_column_name,
    join_doc_results,
)
from tablewash.llm.set_candidates import (
    choose_size_boundary,
    hub_pairs,
    cross_group_pairs,
    build_postings,
    shared_posting_lists,
)
from tablewash.llm.shingles import PROFILE_SCHEMA, ShingleProfiler, overlaps
from tablewash.llm.tally import (
    BLOCK_BYTES,
    Aggregator,
    block_count,
    saturating_sum,
    tally,
)
from tablewash.llm.tasks import map_texts
from tablewash.operators.linking import connected_components
from tablewash.operators.skew import HotKeys, find_hot_keys, lookup_join
from tablewash.sources.scratch import Scratch, materialize, scratch_scope

_SET_KEY_COLUMNS = ["size", "digest", "digest_2"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets satisfy ``|intersection| / |union| >= threshold``.

    ASCII letters are lowercased. A text shorter than the shingle length forms a single shingle, and
    texts are never truncated. Null and wordless texts have an empty set and match nothing. Every
    row counts as a document, so repeated rows are duplicates of each other. A component's id is null
    only if all its ids are null. Extra columns are ignored, and empty input gives empty results.

    Attributes:
        subset_size: Number of prefix shingles a candidate pair must share, which is also the subset size.
        boundary: Minimum size of a large set. By default it is chosen by estimated cost.
            Neither this nor ``subset_size`` affects the result.
        block_bytes: Bytes of text a task holds at a time. Memory use is about thirty times this value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    subset_size: int = 2
    boundary: int | None = None
    id_column: str = "doc_id"
    text_column: str = "text"
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1 or min(self.shingle_words, self.subset_size) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and sizes must be at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        output_columns = F.col("id").alias(self.id_column), F.col("size").alias(
            "n_shingles"
        )
        return self._grouped(docs).select(
            *output_columns, F.col("first.id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one unchanged row per connected component: the one with the smallest id."""
        representatives = (
            self._grouped(docs)
            .filter("rank = first.rank AND variant = first.variant")
            .select(*DOC_KEY_COLUMNS)
            .distinct()
        )
        key_column = unique_column_name(docs, "key")
        joined = join_doc_results(
            docs,
            representatives,
            self.id_column,
            self.text_column,
            lambda result: {key_column: result},
        )
        return (
            joined.filter(F.isnotnull(key_column))
            .dropDuplicates([key_column])
            .drop(key_column)
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find all links between distinct sets. The count can be quadratic in the size of a near-duplicate cluster.

        Returns:
            The links and the members. Links have ``left_id <= right_id`` and their ``similarity``. Members
            map each row's id to the ``representative_id`` used in the links, the smallest id with the same set.
        """
        result_scratch = Scratch(docs.sparkSession, "links")
        with scratch_scope():
            profiles = self._profiles(docs)
            sets = self._distinct_sets(profiles)
            posting_lists = self._lists(sets).withColumn("group", F.col("node"))
            links = self._verified(
                cross_group_pairs(posting_lists, sets, self._ratio, self.subset_size),
                sets,
            )
            endpoints = F.least("id", "other_id").alias("left_id"), F.greatest(
                "id", "other_id"
            ).alias("right_id")
            members = _join_sets(
                profiles, sets.select(*_SET_KEY_COLUMNS, F.col("id").alias("set_id"))
            )
            representative = F.coalesce("set_id", "id").alias("representative_id")
            return (
                result_scratch.store(links.select(*endpoints, "similarity")),
                result_scratch.store(
                    members.select(F.col("id").alias(self.id_column), representative)
                ),
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``id`` and ``size``, with the key and id of its component's first row as ``first``."""
        result_scratch = Scratch(docs.sparkSession, "groups")
        with scratch_scope():
            profiles = self._profiles(docs)
            sets = self._distinct_sets(profiles)
            row_key = F.struct(*DOC_KEY_COLUMNS, "id")
            nodes = materialize(
                self._groups(sets).select(
                    "group", "id", *DOC_KEY_COLUMNS, *_SET_KEY_COLUMNS
                ),
                "nodes",
            )
            representatives = nodes.groupBy("group").agg(F.min(row_key).alias("first"))
            members = _join_sets(
                profiles,
                lookup_join(nodes, representatives, ["group"]).select(
                    *_SET_KEY_COLUMNS, "first"
                ),
            )
            return result_scratch.store(
                members.select(
                    *DOC_KEY_COLUMNS,
                    "id",
                    "size",
                    F.coalesce("first", row_key).alias("first"),
                )
            )

    def _groups(self, sets: DataFrame) -> DataFrame:
        """Label each set with its connected component as ``group``, without verifying all pairs in a component.

        The first pass compares each set with one hub, which connects most near-duplicates with a single
        comparison each. The second verifies all candidates that could still merge two of those groups.
        """
        posting_lists = self._lists(sets)
        hub_components = connected_components(
            self._verified(hub_pairs(posting_lists), sets).select("node", "other")
        )
        posting_lists = materialize(
            _assign_groups(posting_lists, hub_components, "node", hot={}),
            "grouped-lists",
        )
        grouped_sets = _assign_groups(sets, hub_components, "node", hot={})
        cross_group_links = self._verified(
            cross_group_pairs(posting_lists, sets, self._ratio, self.subset_size),
            grouped_sets,
        )
        merged_components = connected_components(
            cross_group_links.select("group", "other_group")
        )
        return _assign_groups(grouped_sets, merged_components, "group")

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Materialize each row's shingle profile with a unique ``node`` id."""
        texts = docs.select(
            column(self.id_column).cast("bigint").alias("id"),
            *document_key(self.id_column, self.text_column),
            column(self.text_column).cast("string").alias("text"),
        )
        num_blocks = block_count(
            texts, texts.select(sum_text_bytes()).first()[0], self.block_bytes
        )
        profiler_factory = partial(
            ShingleProfiler,
            length=self.shingle_words,
            threshold=self._ratio,
            shared=self.subset_size,
        )
        profiles = tally(
            texts,
            num_blocks,
            profiler_factory,
            Aggregator(saturating_sum, np.uint32),
            PROFILE_SCHEMA,
        )
        return materialize(
            profiles.withColumn("node", F.monotonically_increasing_id()), "profiles"
        )

    def _distinct_sets(self, profiles: DataFrame) -> DataFrame:
        """Materialize the first profile of each distinct set that could have a match.

        Sets whose minimum required overlap is below ``subset_size`` are padded with shared dummy elements.
        """
        candidates = profiles.filter(F.size("prefix") > 0)
        representatives = candidates.groupBy(*_SET_KEY_COLUMNS).agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "node"))["node"].alias("node")
        )
        min_overlap = F.ceil(
            F.col("size") * self._ratio.numerator / self._ratio.denominator
        )
        padding_size = F.greatest(self.subset_size - min_overlap, F.lit(0)).cast("int")
        padding = F.slice(
            F.lit(list(range(self.subset_size))).cast("array<bigint>"), 1, padding_size
        )
        sets = candidates.join(
            representatives.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        return materialize(
            sets.withColumn("prefix", F.concat("prefix", padding)), "sets"
        )

    def _lists(self, sets: DataFrame) -> DataFrame:
        boundary = (
            choose_size_boundary(sets, self.subset_size)
            if self.boundary is None
            else self.boundary
        )
        with Scratch(sets.sparkSession, "postings") as scratch:
            postings = scratch.store(
                build_postings(sets, boundary, self._ratio, self.subset_size)
            )
            return materialize(shared_posting_lists(postings), "lists")

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ``(node, other)`` pairs that meet the threshold, with both sides' columns and ``similarity``."""
        pairs = materialize(candidates, "candidates")
        other_sets = sets.toDF(
            *("other" if name == "node" else f"other_{name}" for name in sets.columns)
        )
        hot_keys = find_hot_keys(
            pairs.select(F.explode(F.array("node", "other")).alias("node")), ["node"]
        )
        joined = lookup_join(
            lookup_join(pairs, sets, ["node"], hot=hot_keys),
            other_sets,
            ["other"],
            hot=hot_keys,
        )
        overlap = map_texts(
            partial(overlaps, length=self.shingle_words),
            "bigint",
            F.col("text"),
            F.col("other_text"),
        )
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        return (
            joined.withColumn("overlap", overlap)
            .filter(
                F.col("overlap") * self._ratio.denominator
                >= union_size * self._ratio.numerator
            )
            .withColumn("similarity", F.col("overlap") / union_size)
        )


def _join_sets(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Left join the profiles to ``sets`` on the set key."""
    return lookup_join(
        profiles.select(*DOC_KEY_COLUMNS, "id", *_SET_KEY_COLUMNS),
        sets,
        _SET_KEY_COLUMNS,
        "left",
    )


def _assign_groups(
    df: DataFrame,
    components: DataFrame,
    node_column: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Set ``group`` to the component of ``node_column``, falling back to the node id if it has no component."""
    joined = lookup_join(
        df, components.toDF(node_column, "component"), [node_column], "left", hot=hot
    )
    return joined.withColumn("group", F.coalesce("component", node_column)).drop(
        "component"
    )
