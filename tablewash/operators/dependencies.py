"""Profiling of functional dependencies between columns and their conflicts with mode imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted, unpivot_columns
from tablewash.operators.frequencies import modes, occurrences_where, value_counts
from tablewash.sources.memory import create_small_df

_PAIR_COLUMNS = ["source_column", "target_column"]
_COUNT_COLUMNS = ["compared", "source_values", "agreeing", "fillable", "mode_conflicts"]


def profile_dependencies(
    df: DataFrame, sources: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Measure how well each source column determines each target column other than itself.

    The implied value for a source value is its most frequent target value.

    All pairs are counted in one scan, with partial aggregation before the shuffle. A second scan over
    the target columns computes the modes, so the input should be materialized or cheap to recompute.

    Returns:
        One row per column pair, with ``compared`` (rows where both values are non-null), ``source_values``
        (distinct source values in those rows), ``agreeing`` (rows that match the implied value), ``strength``
        (``agreeing / compared``), ``fillable`` (null targets that have an implied value) and
        ``mode_conflicts`` (fillable rows whose implied value differs from the target's mode).
    """
    unpivoted_sources = unpivot_columns(
        sources, lambda name: {"_source": column(name).cast("string")}
    )
    long_df = df.select(*map(quoted, targets), unpivoted_sources).withColumnRenamed(
        "column_name", "source_column"
    )
    counts = value_counts(
        long_df.filter(F.isnotnull("_source")), targets, by=["source_column", "_source"]
    )
    has_target = F.isnotnull("value")
    by_source_value = counts.groupBy("source_column", "_source", "column_name").agg(
        occurrences_where(has_target).alias("compared"),
        occurrences_where(~has_target).alias("fillable"),
        F.max(F.when(has_target, F.col("occurrences"))).alias("agreeing"),
        F.min_by(
            "value_text", F.when(has_target, F.struct(-F.col("occurrences"), "value"))
        ).alias("implied"),
    )

    # The map has one entry per target column.
    mode_map = F.map_from_entries(F.collect_list(F.struct("column_name", "value_text")))
    target_mode = (
        modes(value_counts(df, targets), ["column_name"])
        .agg(mode_map)
        .scalar()[F.col("column_name")]
    )
    totals = (
        by_source_value.filter(F.col("compared") > 0)
        .withColumn(
            "mode_conflicts", F.when(F.col("implied") != target_mode, F.col("fillable"))
        )
        .withColumns({"target_column": F.col("column_name"), "source_values": F.lit(1)})
        .groupBy(*_PAIR_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    pairs = (
        (source, target) for source in sources for target in targets if source != target
    )
    pairs_df = create_small_df(
        df.sparkSession, pairs, "source_column string, target_column string"
    )
    strength = F.try_divide("agreeing", "compared").alias("strength")
    stats = pairs_df.join(totals, _PAIR_COLUMNS, "left").fillna(0)
    return stats.select(
        *_PAIR_COLUMNS,
        "compared",
        "source_values",
        "agreeing",
        strength,
        "fillable",
        "mode_conflicts"
    )
