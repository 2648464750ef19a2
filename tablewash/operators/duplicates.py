"""Duplicate detection and deduplication for rows and keys.

Rows are duplicates when all their columns match: null equals null, NaN equals NaN, and strings are
compared exactly. Duplicates are partially aggregated within each task before the shuffle, and key
joins are salted, so even a billion copies of one row are never sent to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablewash.functions.cells import column, quoted, row_digest
from tablewash.operators.frequencies import non_null_modes, value_counts
from tablewash.operators.skew import HotKeys, find_hot_keys, lookup_join
from tablewash.sources.scratch import materialize

# Below this fraction of retained columns, computing a digest is no slower than shuffling the other columns.
_NARROW_SHARE = 0.6


def aggregate_duplicates(
    df: DataFrame,
    subset: Sequence[str],
    keep: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Group rows that match on the ``subset`` columns, and return each group's ``keep`` columns and aggregates.

    If many of the ``subset`` columns are not retained, they are replaced by a SHA-256 digest of the row.
    This makes the shuffle several times smaller when only a few columns of a wide table are needed.
    """
    fields = [df.schema[name] for name in subset]
    if len(keep) < _NARROW_SHARE * len(fields) and all(
        isinstance(field.dataType, AtomicType) for field in fields
    ):
        group_keys = [row_digest(fields).alias("_digest"), *map(quoted, keep)]
    else:
        group_keys = map(quoted, subset)
    aggregated_df = df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(*map(quoted, [*keep, *aggregates]))


def count_duplicates(
    df: DataFrame, count_column: str = "copies", keep: Sequence[str] | None = None
) -> DataFrame:
    """Return each distinct row, or only its ``keep`` columns, with the occurrence count of the full row."""
    return aggregate_duplicates(
        df,
        df.columns,
        df.columns if keep is None else keep,
        {count_column: F.count("*")},
    )


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns, then select ``keep``. Rows that differ only in other columns are all retained."""
    return count_duplicates(df, "_copies", keep).drop("_copies")


def duplicate_histogram(df: DataFrame) -> DataFrame:
    """Return ``unique_rows_kept`` and ``duplicates_removed`` for each occurrence count (``copies``)."""
    return (
        count_duplicates(df, "_copies", keep=[])
        .groupBy(F.col("_copies").alias("copies"))
        .agg(
            F.count("*").alias("unique_rows_kept"),
            F.sum(F.col("_copies") - 1).alias("duplicates_removed"),
        )
    )


def count_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have duplicate rows, with their ``row_count``, ``distinct_rows`` and ``surplus_rows``."""
    return (
        count_duplicates(df, "_copies", keep=[key])
        .groupBy(quoted(key))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("surplus_rows", F.col("row_count") - F.col("distinct_rows"))
        .filter(F.col("surplus_rows") > 0)
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Find columns with conflicting values among rows that share a non-null key.

    Only rows with duplicate keys are unpivoted.

    Returns:
        The key, ``column_name``, the key's distinct row count as ``versions``, the column's count of
        non-null ``distinct_values`` in those rows, and ``has_null``.
    """
    keyed_df = df.filter(column(key).isNotNull())
    duplicate_keys, hot_keys = _find_duplicate_keys(keyed_df, key)
    versions = lookup_join(
        keyed_df, duplicate_keys, [key], "left_semi", hot=hot_keys
    ).distinct()
    return (
        value_counts(versions, [name for name in df.columns if name != key], by=[key])
        .groupBy(quoted(key), "column_name")
        .agg(
            F.sum("occurrences").alias("versions"),
            F.count("value").alias("distinct_values"),
            F.bool_or(F.isnull("value")).alias("has_null"),
        )
        .filter(F.col("distinct_values") + F.col("has_null").cast("int") > 1)
    )


def merge_versions(df: DataFrame, key: str) -> DataFrame:
    """Merge the distinct rows of each non-null key into one, using each column's most frequent non-null value.

    Ties resolve to the smallest value. Rows with a unique key pass through without being unpivoted.
    """
    keyed_df = df.filter(column(key).isNotNull())
    duplicate_keys, hot_keys = _find_duplicate_keys(keyed_df, key)
    versions = lookup_join(
        keyed_df, duplicate_keys, [key], "left_semi", hot=hot_keys
    ).distinct()
    merged_df = non_null_modes(
        versions, [name for name in df.columns if name != key], by=[key]
    )
    return lookup_join(
        keyed_df, duplicate_keys, [key], "left_anti", hot=hot_keys
    ).unionByName(merged_df)


def _find_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, HotKeys]:
    """Return the duplicate keys and the hot keys among them.

    The duplicate keys are materialized so that Spark can use their size to decide whether to broadcast them.
    """
    key_counts = count_duplicates(df.select(quoted(key)), "_copies")
    duplicate_keys = materialize(
        key_counts.filter(F.col("_copies") > 1), "repeated-keys"
    )
    return duplicate_keys.drop("_copies"), find_hot_keys(
        duplicate_keys, [key], copies=F.col("_copies")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls ranked lowest.

    This uses an aggregation, so hot keys are reduced in parallel.
    """
    non_key_struct = F.struct(
        *(quoted(name) for name in df.columns if name not in keys)
    )
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(non_key_struct, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )
