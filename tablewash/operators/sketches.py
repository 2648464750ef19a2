"""Approximate profiling with fixed-size sketches: one scan over all columns, without shuffling raw values.

Sketches are merged in two stages so that no single task has to merge them all: first within
buckets of scan tasks, then across buckets for each column.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted, unpivot_columns, nan_to_null
from tablewash.sources.memory import create_small_df

# Each of the two stages adds a quantile rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000
TASKS_PER_BUCKET = 256

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def sketch_quantiles(
    rows: DataFrame, by: Sequence[str], names: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the count ``n`` and approximate ``quantiles`` for each group and ``column_name`` with numeric values.

    Quantiles are always observed values. Each bucket emits 1,000 evenly spaced quantiles, weighted by its value
    count. Equal quantiles are run-length encoded, so a small group emits no more values than it contains.
    """
    probabilities_csv = ",".join(
        str(step / SKETCH_ACCURACY) for step in range(1, SKETCH_ACCURACY + 1)
    )
    probability_grid = F.split(F.lit(probabilities_csv), ",").cast("array<double>")

    def build_aggs(name: str) -> dict[str, Column]:
        value = nan_to_null(rows.schema[name]).cast("double")
        return {
            "numbers": F.count(value),
            "grid": F.percentile_approx(value, probability_grid, SKETCH_ACCURACY),
        }

    def compute_quantile(step: Column) -> Column:
        def accumulate_weight(acc: Column, point: Column) -> Column:
            next_acc = F.struct(
                point["value"].alias("value"),
                (acc["weight"] + point["weight"]).alias("weight"),
            )
            return F.when(
                acc["weight"] < F.greatest(step * F.col("n"), F.lit(1)), next_acc
            ).otherwise(acc)

        initial_acc = F.struct(
            F.lit(0.0).alias("value"), F.lit(0).cast("bigint").alias("weight")
        )
        return F.aggregate("points", initial_acc, accumulate_weight)["value"]

    def to_weighted_point(run_end: Column, index: Column) -> Column:
        run_length = run_end - F.coalesce(F.get("run_ends", index - 1), F.lit(0))
        return F.struct(
            F.element_at("grid", run_end).alias("value"),
            (run_length * F.col("numbers")).alias("weight"),
        )

    grid_positions = F.sequence(F.lit(1), F.lit(SKETCH_ACCURACY))
    run_ends = F.filter(
        grid_positions,
        lambda pos: ~F.get("grid", pos).eqNullSafe(F.element_at("grid", pos)),
    )
    weighted_points = F.sort_array(
        F.flatten(F.collect_list(F.transform("run_ends", to_weighted_point)))
    )
    target_steps = F.lit([round(fraction * SKETCH_ACCURACY) for fraction in fractions])
    return (
        _bucket_sketches(rows, by, names, build_aggs)
        .filter(F.col("numbers") > 0)
        .withColumn("run_ends", run_ends)
        .groupBy(*map(quoted, by), "column_name")
        .agg(F.sum("numbers").alias("n"), weighted_points.alias("points"))
        .withColumn("quantiles", F.transform(target_steps, compute_quantile))
        .drop("points")
    )


def approx_quantiles(
    rows: DataFrame, by: Sequence[str], names: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the ``quantile`` (rank error at most 0.002) and count ``n`` per group, ``column_name`` and ``percent``."""
    quantiles_by_percent = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return (
        sketch_quantiles(rows, by, names, [percent / 100 for percent in percents])
        .select("*", F.explode(quantiles_by_percent).alias("percent", "quantile"))
        .select(*map(quoted, by), "column_name", "percent", "n", "quantile")
    )


def approx_distinct(rows: DataFrame) -> DataFrame:
    """Return the exact ``non_null`` count and a HyperLogLog ``distinct_estimate`` per ``column_name``."""

    def build_aggs(name: str) -> dict[str, Column]:
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        value = column(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_REGISTER_BITS
        )
        return {"non_null": F.count(value), "sketch": sketch}

    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("non_null")
    )
    estimates_df = (
        _bucket_sketches(rows, [], rows.columns, build_aggs)
        .groupBy("column_name")
        .agg(F.sum("non_null").alias("non_null"), estimate.alias("distinct_estimate"))
    )
    columns_df = create_small_df(
        rows.sparkSession, zip(rows.columns), "column_name string"
    )
    return columns_df.join(estimates_df, "column_name", "left").fillna(0)


def approx_frequent_values(
    rows: DataFrame, names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's frequent non-null values as ``value_text``, with ``count_estimate`` and ``row_count``.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half
    that threshold. The count error is less than ``min_support / 4`` times the row count.
    """
    # A frequent-items sketch with m slots has an error of at most 3.5 / m of the rows, regardless of merge order.
    max_items_tracked = F.lit(math.ceil(16 / min_support))
    num_candidates = F.lit(math.ceil(2 / min_support))
    row_count = F.count("*")

    def build_aggs(name: str) -> dict[str, Column]:
        sketch = F.call_function(
            "approx_top_k_accumulate", column(name).cast("string"), max_items_tracked
        )
        return {"sketch": sketch, "row_count": row_count}

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_candidates
    )
    return (
        _bucket_sketches(rows, [], names, build_aggs)
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("row_count").alias("row_count"))
        .select(
            "column_name",
            F.inline(top_items).alias("value_text", "count_estimate"),
            "row_count",
        )
        .filter(
            F.isnotnull("value_text")
            & (F.col("count_estimate") >= 0.75 * min_support * F.col("row_count"))
        )
    )


def _bucket_sketches(
    rows: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the aggregates from ``build_aggs(name)`` for each group, bucket and ``column_name``."""
    group_cols = [quoted(name) for name in by]
    bucketed_df = rows.withColumn(
        "_bucket", F.floor(F.spark_partition_id() / TASKS_PER_BUCKET)
    )
    return bucketed_df.groupBy(*group_cols, "_bucket").agg(
        unpivot_columns(names, build_aggs)
    )
