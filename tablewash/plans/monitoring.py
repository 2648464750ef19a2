"""Monitor monthly loads for data quality drift from the baseline export and for changes in imputation values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted, unpivot_columns, nan_to_null
from tablewash.operators.columns import select_columns
from tablewash.operators.dates import parse_date_columns
from tablewash.operators.duplicates import aggregate_duplicates
from tablewash.operators.frequencies import at_most_frequent, value_counts
from tablewash.operators.medians import running_medians
from tablewash.operators.nulls import drop_null_rows
from tablewash.plans.deliveries import Feed
from tablewash.rules import Rules
from tablewash.sources.memory import create_small_df
from tablewash.sources.scratch import materialize_counted

_WHOLE_NUMBER = "decimal(15, 0)"


def detect_quality_drift(
    export: DataFrame, feed: Feed, date_columns: Sequence[str], tolerance: float = 0.1
) -> DataFrame:
    """Compute the share of nulls and unparseable dates per ``load_month`` and export column.

    A month has ``drifted`` if its ``share`` exceeds the export's ``baseline_share`` by more than the tolerance.
    """
    row_count = F.col("row_count")
    invalid_count = F.col("unusable")
    total = F.count("*")
    counts_df = (
        parse_date_columns(_union_with_export(export, feed), date_columns)
        .groupBy("load_month")
        .agg(
            unpivot_columns(
                export.columns,
                lambda name: {
                    "row_count": total,
                    "unusable": total - F.count(quoted(name)),
                },
            )
        )
    )

    def get_baseline(count: Column, default: int) -> Column:
        baseline = F.max(F.when(F.isnull("load_month"), count)).over(
            Window.partitionBy("column_name")
        )
        return F.coalesce(baseline, F.lit(default))

    baseline_rows = get_baseline(row_count, 1)
    baseline_invalid = get_baseline(invalid_count, 0)
    # Cross-multiply the integer counts to avoid rounding errors: in floating point, 0.4 - 0.3 > 0.1.
    excess = (
        invalid_count.cast(_WHOLE_NUMBER) * baseline_rows
        - baseline_invalid.cast(_WHOLE_NUMBER) * row_count
    )
    threshold = (
        row_count.cast(_WHOLE_NUMBER)
        * baseline_rows
        * F.lit(tolerance).cast("decimal(7, 6)")
    )
    return counts_df.select(
        "*",
        (invalid_count / row_count).alias("share"),
        (baseline_invalid / baseline_rows).alias("baseline_share"),
        (excess > threshold).alias("drifted"),
    ).filter(F.isnotnull("load_month"))


def fills_by_month(export: DataFrame, feed: Feed, rules: Rules) -> DataFrame:
    """Compute exact cumulative medians and modes of the export and the feed as of the end of each ``load_month``.

    The statistics cover the ``kept_rows``: distinct rows that have every required value. Rows are
    deduplicated once and tagged with their first-seen month, so the cost does not grow with the number of months.

    Returns:
        ``load_month``, ``kept_rows``, and a ``<name>_median`` or ``<name>_mode`` for each median or mode rule.
    """
    load_months = [
        month for (month,) in feed.rows.select(feed.load_month).distinct().collect()
    ]
    months = F.lit(load_months).cast("array<date>")
    first_seen_agg = {"since": F.min(F.coalesce("load_month", F.array_min(months)))}
    deduped_df = aggregate_duplicates(
        _union_with_export(export, feed), export.columns, rules.columns, first_seen_agg
    )
    valid_df = drop_null_rows(
        parse_date_columns(deduped_df, rules.dates, rules.date_layouts), rules.required
    )
    median_cols = {
        f"{name}_median": nan_to_null(valid_df.schema[name]) for name in rules.medians
    }
    mode_cols = {f"{name}_mode": column(name) for name in rules.modes}
    # Include a constant column, whose value count gives the number of rows.
    stat_cols = {"kept_rows": F.lit(0), **median_cols, **mode_cols}
    values_df = valid_df.withColumns(stat_cols)
    counts_df, num_values = materialize_counted(
        value_counts(values_df, list(stat_cols), by=["since"]), "arrivals"
    )

    is_median = F.col("column_name").isin(list(median_cols))
    stats_df = _running_modes(counts_df.filter(~is_median), months).unionByName(
        running_medians(
            counts_df.filter(is_median), ["column_name"], months, most_values=num_values
        ),
        allowMissingColumns=True,
    )

    def get_stat(name: str, field: str) -> Column:
        return F.max(F.when(F.col("column_name") == name, F.col(field)))

    monthly_stats_df = stats_df.groupBy(F.col("period").alias("load_month")).agg(
        get_stat("kept_rows", "occurrences").alias("kept_rows"),
        *(
            get_stat(name, "value_text")
            .cast(values_df.schema[name].dataType)
            .alias(name)
            for name in median_cols | mode_cols
        ),
    )
    months_df = create_small_df(
        export.sparkSession, [(month,) for month in load_months], "load_month date"
    )
    return months_df.join(monthly_stats_df, "load_month", "left").fillna(
        {"kept_rows": 0}
    )


def _running_modes(counts_df: DataFrame, months: Column) -> DataFrame:
    """Return each column's cumulative mode as of every month.

    Counts only increase, so only the value with the highest running count in each arrival month is a candidate.
    """
    mode = at_most_frequent(F.struct("value", "value_text", "occurrences")).alias(
        "leader"
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy("column_name", "value").orderBy("since")
    )
    return (
        counts_df.withColumn("occurrences", running_count)
        .groupBy("column_name", "since")
        .agg(mode)
        .select("column_name", "since", "leader.*", F.explode(months).alias("period"))
        .filter(F.col("since") <= F.col("period"))
        .groupBy("period", "column_name")
        .agg(mode)
        .select("period", "column_name", "leader.value_text", "leader.occurrences")
    )


def _union_with_export(export: DataFrame, feed: Feed) -> DataFrame:
    """Union the export with the feed, adding a ``load_month`` column that is null for export rows."""
    feed_df = select_columns(
        feed.rows.withColumn("load_month", feed.load_month),
        [*export.columns, "load_month"],
    )
    return export.unionByName(feed_df, allowMissingColumns=True)
