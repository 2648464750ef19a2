"""Impute missing values per group, and measure the impact of global imputation on group statistics.

The input is scanned more than once, so it should be materialized or cheap to recompute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import (
    column,
    finite_or_null,
    count_true,
    quoted,
    unpivot_columns,
    nan_to_null,
)
from tablewash.operators.fills import learn_fills
from tablewash.operators.frequencies import non_null_modes, value_counts
from tablewash.operators.medians import lower_medians
from tablewash.operators.nulls import all_not_null
from tablewash.operators.skew import lookup_join
from tablewash.rules import Rules


def fill_with_group_medians(
    df: DataFrame, target_column: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill a column's nulls and NaNs with the exact lower median at the first grouping level that has values.

    Args:
        levels: Mapping of label to grouping columns, in fallback order. Null is a valid group key.

    Returns:
        The input with a ``fill_level``: ``observed``, the label used, or ``none`` if the value is still missing.
    """
    field = df.schema[target_column]
    keys = list(dict.fromkeys(key for grouping in levels.values() for key in grouping))
    if not keys:
        raise ValueError("At least one level must group by a column")
    observed_df = df.filter(nan_to_null(field).isNotNull())
    missing_df = df.filter(nan_to_null(field).isNull())

    def build_key(level: int, grouping: Sequence[str]) -> Column:
        masked_keys = (
            F.when(F.lit(key in grouping), column(key)).alias(key) for key in keys
        )
        return F.struct(F.lit(level).alias("_level"), *masked_keys)

    group_key = F.explode(
        F.array(
            *(
                build_key(level, grouping)
                for level, grouping in enumerate(levels.values())
            )
        )
    )
    counts = (
        value_counts(observed_df, [target_column], by=keys)
        .withColumn("_group", group_key)
        .groupBy("_group", "value", "value_text")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    groups_to_fill = (
        missing_df.select(*map(quoted, keys)).distinct().withColumn("_group", group_key)
    )
    fills = (
        lookup_join(groups_to_fill, lower_medians(counts, ["_group"]), ["_group"])
        .groupBy(*map(quoted, keys))
        .agg(
            F.min("_group._level").alias("_level"),
            F.min_by("value_text", "_group._level").alias("_median"),
        )
    )
    label = F.coalesce(F.lit(list(levels))[F.col("_level")], F.lit("none"))
    filled_df = lookup_join(missing_df, fills, keys, "left").withColumns(
        {target_column: F.col("_median").cast(field.dataType), "fill_level": label}
    )
    return observed_df.withColumn("fill_level", F.lit("observed")).unionByName(
        filled_df.drop("_level", "_median")
    )


def fill_with_group_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill each column's nulls with the non-null mode of the row's group, breaking ties by smallest value.

    Rows with a null in ``by`` belong to no group. Only rows with missing values are joined. ``cells_filled``
    is the number of values filled in each row.
    """
    has_group = all_not_null(by)
    needs_fill = has_group & ~all_not_null(columns)
    aliases = {name: f"_mode_{name}" for name in columns}
    group_modes = non_null_modes(df.filter(has_group), columns, by).withColumnsRenamed(
        aliases
    )
    mode_exprs = {name: column(alias) for name, alias in aliases.items()}
    filled_df = lookup_join(df.filter(needs_fill), group_modes, by, "left").withColumns(
        {
            **{
                name: F.coalesce(quoted(name), mode)
                for name, mode in mode_exprs.items()
            },
            "cells_filled": count_true(
                [
                    column(name).isNull() & mode.isNotNull()
                    for name, mode in mode_exprs.items()
                ]
            ),
        }
    )
    return (
        df.filter(~needs_fill)
        .withColumn("cells_filled", F.lit(0))
        .unionByName(filled_df.drop(*aliases.values()))
    )


def median_fill_impact(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the mean and population stddev per group and column, before and after a global median fill.

    Nulls, NaNs and infinities count as ``gaps``. ``fill_value`` is the exact lower median of all finite values.
    """
    keys = [quoted(name) for name in by]
    finite_df = df.withColumns({name: finite_or_null(column(name)) for name in columns})
    fills = learn_fills(
        finite_df, Rules(medians=columns), exact_medians=True, complete_columns=True
    )
    medians = {fill.column: fill.value for fill in fills}

    def build_fields(name: str) -> dict[str, Column]:
        return {
            "_value": column(name),
            "fill_value": F.lit(medians.get(name)).cast("double"),
        }

    def stable_stddev(value: Column) -> Column:
        # Merging partial aggregates introduces floating-point error when all values are equal.
        return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))

    before = F.col("_value")
    after = F.coalesce("_value", "fill_value")
    return (
        finite_df.select(*keys, unpivot_columns(columns, build_fields))
        .groupBy(*keys, "column_name")
        .agg(
            F.count(before).alias("observed"),
            F.count_if(before.isNull()).alias("gaps"),
            F.max("fill_value").alias("fill_value"),
            F.avg(before).alias("mean_before"),
            F.avg(after).alias("mean_after"),
            stable_stddev(before).alias("stddev_before"),
            stable_stddev(after).alias("stddev_after"),
        )
    )
