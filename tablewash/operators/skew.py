"""Joins and window operations that stay parallel when keys are heavily skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted
from tablewash.sources.scratch import materialize

SLICE = "_slice"

HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 10_000
_SALT = "_salt"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns from ``left_df``."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_condition = [
        column(key).eqNullSafe(column(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
    *,
    copies: Column | int = 1,
) -> HotKeys:
    """Find hot keys in one pass and return their salt bucket counts. Each row is weighted by ``copies``.

    Omitted keys have few rows or under 0.1% of the total, and are joined without salting.
    """
    key_counts_df = df.groupBy(_key_hash(df, keys)).agg(
        F.sum(F.lit(copies)).alias("count")
    )
    hot_counts = dict(
        key_counts_df.filter(F.col("count") > hot_key_rows)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    rows_per_salt = max(hot_key_rows, sum(hot_counts.values()) / _MAX_SALTS)
    return {
        key_hash: math.ceil(row_count / rows_per_salt)
        for key_hash, row_count in hot_counts.items()
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, salting hot keys. Supports inner joins and all left join types.

    Neither side is assumed to be small; Spark broadcasts the lookup table if its size allows. Rows
    with a ``hot`` key are spread across salt buckets and the lookup row is replicated to each, while
    all other keys join as usual. The salt is derived from the input partition ID, so it also splits
    identical rows and is stable across task retries.

    If ``hot`` is omitted, an extra pass finds the hot keys, so ``df`` should be materialized or cheap to compute.
    """
    hot_keys = find_hot_keys(df, keys) if hot is None else hot
    if not hot_keys:
        return null_safe_join(df, lookup_df, keys, how)
    salt_counts = F.create_map(
        *(F.lit(value).cast("bigint") for entry in hot_keys.items() for value in entry)
    )
    salt_count = F.coalesce(
        F.try_element_at(salt_counts, _key_hash(df, keys)), F.lit(1)
    )
    salted_df = df.withColumn(_SALT, F.spark_partition_id() % salt_count)
    replicated_lookup_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return null_safe_join(salted_df, replicated_lookup_df, [*keys, _SALT], how).drop(
        _SALT
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(column(key).try_cast(df.schema[key].dataType) for key in keys))


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition the rows by ``order_by`` and add the partition ID as ``SLICE``.

    A window partitioned by group and ``SLICE`` stays bounded regardless of group size. The result is
    materialized because range boundaries are sampled and every later pass must see the same ones.
    """
    partitioned_df = df.repartitionByRange(*map(quoted, order_by))
    return materialize(
        partitioned_df.withColumn(SLICE, F.spark_partition_id()), "slices"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the group, or null for the group's first row.

    Equivalent to ``lag`` without forcing each group into one task: each slice computes its own lag and
    passes only its last row to the next slice. ``order_by`` must be unique within each group.
    """
    row_struct = F.struct(*map(quoted, df.columns))
    key_cols = [quoted(key) for key in keys]
    sort_cols = [quoted(name) for name in order_by]
    sliced_df = with_range_slices(df, [*keys, *order_by])
    boundary_df = (
        sliced_df.groupBy(*key_cols, SLICE)
        .agg(F.max_by(row_struct, F.struct(*sort_cols)).alias("_last"))
        .select(
            *key_cols,
            SLICE,
            F.lag("_last")
            .over(Window.partitionBy(*key_cols).orderBy(SLICE))
            .alias("_handed_on"),
        )
    )
    lag_within_slice = F.lag(row_struct).over(
        Window.partitionBy(*key_cols, SLICE).orderBy(*sort_cols)
    )
    joined_df = null_safe_join(
        sliced_df.withColumn("previous", lag_within_slice), boundary_df, [*keys, SLICE]
    )
    return joined_df.withColumn("previous", F.coalesce("previous", "_handed_on")).drop(
        SLICE, "_handed_on"
    )
