"""Exact single-pass value counts for multiple columns, and frequency rankings derived from them.

Null counts as a value throughout. To keep results deterministic, ties prefer non-null values,
then the smallest value in the column's native type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted, unpivot_columns


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values within the ``by`` groups. Supports streaming DataFrames.

    Counts are partially aggregated before the shuffle, so a hot value shuffles only one row per task.

    Returns:
        The ``by`` columns, ``column_name``, ``value``, ``value_text`` and ``occurrences``.
        ``value`` is a struct with one field per distinct column type, and preserves each column's
        sort order. ``value`` and ``value_text`` are null for a null input.
    """
    types = {name: df.schema[name].dataType for name in columns}
    slots = {
        data_type: f"_slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(types.values()))
    }
    null_slots = dict.fromkeys(slots.values(), F.lit(None))
    keys = [quoted(name) for name in by]
    long_df = df.select(
        *keys,
        unpivot_columns(
            columns, lambda name: null_slots | {slots[types[name]]: column(name)}
        ),
    )
    has_value = F.coalesce(
        *(F.when(F.isnotnull(slot), True) for slot in slots.values())
    )
    return (
        long_df.groupBy(*keys, "column_name", *slots.values())
        .count()
        .select(
            *keys,
            "column_name",
            F.when(has_value, F.struct(*slots.values())).alias("value"),
            F.coalesce(*(F.col(slot).cast("string") for slot in slots.values())).alias(
                "value_text"
            ),
            F.col("count").alias("occurrences"),
        )
    )


def at_most_frequent(expr: Column | str) -> Column:
    """Build an aggregate over value counts that returns ``expr`` for the most frequent value."""
    return F.min_by(expr, F.struct(-F.col("occurrences"), F.isnull("value"), "value"))


def occurrences_where(condition: Column) -> Column:
    """Build an aggregate over value counts that sums the occurrences of values matching ``condition``."""
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))


def modes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` and each group's mode as ``value_text``, which is null if the mode is null."""
    return counts.groupBy(*map(quoted, keys)).agg(
        at_most_frequent("value_text").alias("value_text")
    )


def non_null_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with each column's non-null mode, or null if all of its values are null."""
    counts = value_counts(df, columns, by)
    adjusted_counts = counts.withColumn(
        "occurrences", F.when(F.isnull("value"), 0).otherwise(F.col("occurrences"))
    )
    # Each group's map has one entry per requested column.
    mode_map = F.map_from_entries(
        F.collect_list(F.struct("column_name", "value_text"))
    ).alias("_modes")
    typed_modes = (
        F.col("_modes")[name].cast(df.schema[name].dataType.simpleString()).alias(name)
        for name in columns
    )
    keys = [quoted(name) for name in by]
    return (
        modes(adjusted_counts, [*by, "column_name"])
        .groupBy(*keys)
        .agg(mode_map)
        .select(*keys, *typed_modes)
    )


def top_values(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values with their rank (``place``), ``occurrences`` and ``share`` of rows.

    Spark also applies the limit on ``place`` before the window shuffle, so a column's task
    receives at most ``top_n`` values from each partition of the counts.
    """
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("occurrences"), F.asc_nulls_last("value")
    )
    share = F.col("occurrences") / df.agg(F.count("*")).scalar()
    return (
        value_counts(df, columns)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "column_name", "place", "value_text", "occurrences", share.alias("share")
        )
    )
