"""Size-aware candidate generation: find pairs of sets whose prefixes share enough elements.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018. A small
set has few subsets of the required size, so it is indexed by each of them and a single match is
enough. A large set has too many, so it is indexed by its individual elements and scans those posting
lists to count its matches with each candidate. Both kinds of posting list share one table:

``key``
    The posting list key: the hash of a subset or of a single element.
``node``, ``size``
    The set's id and size.
``reach``
    The maximum size of a similar set, given the key's position in this set.
``weight``
    The number of shared elements implied by a match on this key.
``scans``
    Whether the set probes this list. Small sets are indexed in the element lists but do not probe them.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.shingles import SKETCH_WORDS
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize

# Shuffling one posting costs about as much as scanning this many posting list entries in a join.
_POSTING_COST = 20
_SIZE_CLASSES_PER_DOUBLING = 3
_TILE_SETS = 4_096


def choose_size_boundary(sets: DataFrame, shared: int) -> int:
    """Estimate the set size at which scanning posting lists becomes cheaper overall than enumerating subsets.

    In both strategies, a set's cost depends on its number of postings and the length of their lists. The length
    is estimated from its first list: the number of sets in its size class with the same first element or subset.
    """
    size_class = F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias(
        "size_class"
    )

    def estimate_costs(subset_size: int) -> DataFrame:
        n_subsets = math.prod(
            (F.size("prefix") - i) / (i + 1) for i in range(subset_size)
        )
        grouped = sets.groupBy(
            size_class, F.xxhash64(F.slice("prefix", 1, subset_size))
        )
        return grouped.agg(
            (F.sum(n_subsets) * (F.count("*") + _POSTING_COST)).alias("cost")
        ).select("size_class", "cost")

    savings = estimate_costs(1).union(
        estimate_costs(shared).withColumn("cost", -F.col("cost"))
    )
    by_class = sorted(savings.groupBy("size_class").sum("cost").collect())
    upper_bounds = (
        math.ceil(2 ** ((class_id + 1) / _SIZE_CLASSES_PER_DOUBLING))
        for class_id, _ in by_class
    )
    return max(
        [(0.0, 0), *zip(accumulate(saving for _, saving in by_class), upper_bounds)]
    )[1]


def build_postings(
    sets: DataFrame, boundary: int, threshold: Fraction, shared: int
) -> DataFrame:
    """Build postings from each set's ``node``, ``size``, ``prefix`` and ``n_unique`` (omitted unique elements)."""
    is_large = F.col("size") >= boundary
    can_match_large = (
        F.col("size") * threshold.denominator >= boundary * threshold.numerator
    )
    postings = _explode_prefix_subsets(
        sets.filter(~is_large).withColumn("scans", F.lit(True)), shared
    ).unionByName(
        _explode_prefix_subsets(
            sets.filter(can_match_large).withColumn("scans", is_large), 1
        )
    )
    max_overlap = F.least(
        "size", F.col("size") - F.col("n_unique") - F.col("used") + shared
    )
    scaled_max_size_sum = max_overlap * (threshold.numerator + threshold.denominator)
    max_match_size = F.call_function(
        "div", scaled_max_size_sum, F.lit(threshold.numerator)
    ) - F.col("size")
    return postings.select(
        "key", "node", "size", max_match_size.alias("reach"), "weight", "scans"
    )


def _explode_prefix_subsets(sets: DataFrame, subset_size: int) -> DataFrame:
    """Emit one row per prefix subset of ``subset_size`` elements; ``used`` is its last element's 1-based position."""
    subsets = sets.withColumns(
        {"key": F.lit(0).cast("bigint"), "used": F.lit(0), "weight": F.lit(subset_size)}
    )
    for _ in range(subset_size):
        remaining_elements = F.slice("prefix", F.col("used") + 1, F.size("prefix"))
        subsets = (
            subsets.select(
                "*", F.posexplode(remaining_elements).alias("step", "element")
            )
            .withColumns(
                {
                    "key": F.xxhash64("key", "element"),
                    "used": F.col("used") + F.col("step") + 1,
                }
            )
            .drop("step", "element")
        )
    return subsets


def shared_posting_lists(postings: DataFrame) -> DataFrame:
    """Filter materialized postings to those that may match within their list, and add ``list_size`` and ``hub``.

    A list's hub is the set in which the key appears earliest, making it the most likely to be similar to the others.
    """
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("list_size"),
        F.max_by("node", F.col("reach") / F.col("size")).alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    joined = lookup_join(postings, list_stats.filter(F.col("list_size") > 1), ["key"])
    return joined.filter("reach >= least_size AND size <= most_reach").drop(
        "least_size", "most_reach"
    )


def hub_pairs(postings: DataFrame) -> DataFrame:
    """Return one likely candidate pair per set: its ``node`` and the hub of its longest posting list as ``other``."""
    non_hubs = postings.filter(F.col("node") != F.col("hub"))
    return non_hubs.groupBy("node").agg(F.max_by("hub", "list_size").alias("other"))


def cross_group_pairs(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    shared: int,
    tile_sets: int = _TILE_SETS,
) -> DataFrame:
    """Return all candidate pairs (``node``, ``other``) whose ``group`` differs in the materialized postings.

    Only sets outside a posting list's largest group probe it, so a list of already connected near
    duplicates adds no work. Long lists are joined in tiles of ``tile_sets`` by ``tile_sets``.
    A match counts only if the two sketches in ``sets`` are close enough to meet the threshold, so almost
    all false positives are pruned before the shuffle.
    """
    group_counts = postings.groupBy("key", "group").count()
    list_stats = group_counts.groupBy("key").agg(
        F.max(F.struct("count", "group"))["group"].alias("home"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    members = lookup_join(postings, list_stats.filter(F.col("outsiders") > 0), ["key"])
    members = materialize(
        members.join(sets.select("node", "sketch"), "node"), "mixed-lists"
    )
    n_rows, n_columns = (
        F.ceil(F.col(size) / tile_sets) for size in ("outsiders", "list_size")
    )
    in_largest_group = F.col("group") == F.col("home")
    posting = F.struct(
        "node",
        "group",
        "size",
        "reach",
        "weight",
        "scans",
        "sketch",
        in_largest_group.alias("is_home"),
    )

    def assign_tiles(
        df: DataFrame, alias: str, row: Column, column: Column
    ) -> DataFrame:
        return df.select(
            "key", row.alias("row"), column.alias("column"), posting.alias(alias)
        )

    probe_side = assign_tiles(
        members.filter(~in_largest_group),
        "a",
        _hash_bucket(n_rows),
        _explode_buckets(n_columns),
    )
    index_side = assign_tiles(
        members, "b", _explode_buckets(n_rows), _hash_bucket(n_columns)
    )
    matches = probe_side.join(index_side, ["key", "row", "column"]).filter(
        "a.group != b.group AND (b.is_home OR a.node < b.node) AND (a.scans OR b.scans)"
        " AND a.size <= b.reach AND b.size <= a.reach"
    )
    xor_words = (
        F.col("a.sketch")[word].bitwiseXOR(F.col("b.sketch")[word])
        for word in range(SKETCH_WORDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    hamming_distance = sum(map(F.bit_count, xor_words)).cast("bigint")
    size_sum = F.col("a.size") + F.col("b.size")
    matches = matches.filter(
        hamming_distance * max_diff_ratio.denominator
        <= size_sum * max_diff_ratio.numerator
    )
    pair = F.least("a.node", "b.node").alias("node"), F.greatest(
        "a.node", "b.node"
    ).alias("other")
    overlap_counts = matches.groupBy(*pair).agg(F.sum("a.weight").alias("common"))
    return overlap_counts.filter(F.col("common") >= shared).drop("common")


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))
