"""Running aggregates over a change feed. Results are independent of arrival order and batch size.

These are standard aggregations: tasks partially aggregate before the shuffle, the state store holds
one small row per group, and the same functions work on batch DataFrames.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.functions.cells import column, count_true, quoted, nan_to_null
from tablewash.functions.dates import as_date
from tablewash.operators.frequencies import at_most_frequent, value_counts
from tablewash.sources.stored_table import StoredTable
from tablewash.streaming.sinks import AVAILABLE_NOW, Trigger, for_each_update


def daily_quality(
    feed_df: DataFrame,
    changed_at_column: str,
    loaded_at_column: str,
    null_counters: dict[str, str],
    date_columns: Sequence[str],
    late_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute data quality metrics per ``change_day``.

    The metrics are ``row_count``, ``late_rows``, the null counts, ``date_successes`` and ``date_errors``.
    Rows are grouped by change date, falling back to load date when the change timestamp is null.

    Args:
        null_counters: Mapping from metric name to the column whose nulls it counts.
    """
    changed_at = column(changed_at_column)
    loaded_at = column(loaded_at_column)
    non_null_count = F.sum(
        count_true([column(name).isNotNull() for name in date_columns])
    )
    parsed_count = F.sum(
        count_true([as_date(feed_df.schema[name]).isNotNull() for name in date_columns])
    )
    return feed_df.groupBy(
        F.coalesce(changed_at, loaded_at).cast("date").alias("change_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(loaded_at - changed_at > F.lit(late_threshold)).alias("late_rows"),
        *(
            F.count_if(column(name).isNull()).alias(counter)
            for counter, name in null_counters.items()
        ),
        parsed_count.alias("date_successes"),
        (non_null_count - parsed_count).alias("date_errors"),
    )


def last_known_values(
    feed_df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count (``deliveries``) and each column's latest non-null, non-NaN value per non-null key.

    Recency is determined by ``order_by``, so a late-arriving row can fill in a missing value but
    never overwrites a newer one.
    """

    def get_last_non_null(name: str) -> Column:
        value = nan_to_null(feed_df.schema[name])
        return F.max_by(
            value, F.when(value.isNotNull(), F.struct(*map(quoted, order_by)))
        ).alias(name)

    keyed_df = feed_df.filter(column(key).isNotNull())
    return keyed_df.groupBy(quoted(key)).agg(
        F.count("*").alias("deliveries"), *map(get_last_non_null, columns)
    )


def track_modes(
    df: DataFrame, columns: Sequence[str], path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a streaming query that saves each column's mode and null count after every micro-batch.

    Counts only increase, so the new mode is either the saved mode or a value updated in the batch.
    All other counts remain in the state store and are not read.
    """
    table = StoredTable(df.sparkSession, path)

    def update_modes(batch_df: DataFrame, _: int) -> None:
        candidates_df = batch_df.withColumn(
            "nulls", F.when(F.isnull("value"), F.col("occurrences")).otherwise(0)
        )
        if table.exists:
            candidates_df = candidates_df.unionByName(table.read())
        mode = at_most_frequent(F.struct("value", "value_text", "occurrences")).alias(
            "leader"
        )
        modes_df = candidates_df.groupBy("column_name").agg(
            mode, F.max("nulls").alias("nulls")
        )
        table.replace(modes_df.select("column_name", "leader.*", "nulls"))

    return for_each_update(value_counts(df, columns), update_modes, path, trigger)


def read_modes(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest :func:`track_modes` output: ``column_name``, ``mode_text``, ``mode_count`` and ``nulls``."""
    modes_df = StoredTable(spark, path).read().drop("value")
    return modes_df.withColumnsRenamed(
        {"value_text": "mode_text", "occurrences": "mode_count"}
    )
