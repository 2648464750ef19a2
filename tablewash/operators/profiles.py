"""Exact table profiling to inform cleaning rules. Each profile covers all columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewash.functions.cells import column, unpivot_columns
from tablewash.functions.dates import parse_date
from tablewash.operators.frequencies import occurrences_where, value_counts


def columns_of_type(df: DataFrame, type_class: type) -> list[str]:
    """Return the names of the columns whose Spark type is an instance of ``type_class``."""
    return [field.name for field in df.schema if isinstance(field.dataType, type_class)]


def first_by_key(df: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by ``key``, nulls last. The other columns break ties deterministically."""
    sort_cols = [key, *(name for name in df.columns if name != key)]
    return df.orderBy(*(column(name).asc_nulls_last() for name in sort_cols)).limit(
        count
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the data type, distinct count, blank and padded string counts, and numeric range of each column."""
    column_name = F.col("column_name")
    is_text, is_number = (
        column_name.isin(columns_of_type(df, type_class))
        for type_class in (StringType, NumericType)
    )
    text = F.when(is_text, F.col("value_text"))
    number = F.nanvl(F.when(is_number, F.col("value_text")).cast("double"), F.lit(None))
    is_blank = F.trim(text) == ""
    stats_df = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            occurrences_where(F.isnotnull("value")).alias("non_null"),
            F.count("value").alias("distinct_values"),
            occurrences_where(is_blank).alias("blank_cells"),
            occurrences_where(~is_blank & (F.trim(text) != text)).alias("padded_cells"),
            F.max(F.length(text)).alias("max_length"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )
    return (
        _join_column_stats(df, stats_df)
        .fillna(0, ["non_null", "distinct_values", "blank_cells", "padded_cells"])
        .withColumns(
            {
                metric: F.when(is_text, F.col(metric))
                for metric in ("blank_cells", "padded_cells")
            }
        )
    )


def suggest_rules(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Suggest a ``rule_kind`` for every column, with the supporting counts.

    Key columns are required. Other columns are dropped if more than 80% null, or treated as dates
    if most non-null values parse as dates. Nulls in ``measures`` are imputed with the median; other
    nulls are imputed with the mode, or with a constant if null is the most frequent value.
    """
    column_name = F.col("column_name")
    null_count = F.col("nulls")
    non_null_count = F.col("present")
    is_date = (
        column_name.isin(columns_of_type(df, StringType))
        & parse_date(F.col("value_text")).isNotNull()
    )
    stats_df = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            occurrences_where(F.isnull("value")).alias("nulls"),
            occurrences_where(F.isnotnull("value")).alias("present"),
            occurrences_where(is_date).alias("date_values"),
            F.max(F.when(F.isnotnull("value"), F.col("occurrences"))).alias(
                "top_count"
            ),
        )
    )
    rule_kind = (
        F.when(column_name.isin(list(keys)), "drop_rows_if_null")
        .when(null_count > 4 * non_null_count, "cols_to_drop")
        .when(2 * F.col("date_values") > non_null_count, "date_cols")
        .when(null_count == 0, "none")
        .when(column_name.isin(list(measures)), "impute_with_median")
        .when(F.col("top_count") >= null_count, "impute_with_mode")
        .otherwise("impute_with_category")
    )
    counts_df = _join_column_stats(df, stats_df).fillna(0)
    return counts_df.select(
        "column_name", "nulls", "date_values", "top_count", rule_kind.alias("rule_kind")
    )


def _join_column_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left join each column's name and ``data_type`` to ``stats_df``, which has no rows for an empty table."""
    dtypes = dict(df.dtypes)
    column_types = unpivot_columns(
        df.columns, lambda name: {"data_type": F.lit(dtypes[name])}
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(column_types)
        .join(stats_df, "column_name", "left")
    )


def null_cooccurrence(df: DataFrame) -> DataFrame:
    """Return the column pairs that are null in the same rows, with null counts and Jaccard ``overlap``.

    Rows are first grouped into a small number of null patterns. These are summed into a
    co-occurrence matrix whose diagonal holds each column's null count.
    """
    null_flags = F.array(*(column(name).isNull() for name in df.columns))
    patterns_df = df.groupBy(null_flags.alias("is_null")).count()
    column_names = F.lit(df.columns)
    pair_counts = [
        F.sum(F.when(F.col("is_null")[index], F.col("count")))
        for index in range(len(df.columns))
    ]
    matrix_df = (
        patterns_df.select("*", F.posexplode("is_null").alias("place", "null_here"))
        .filter("null_here")
        .groupBy(column_names[F.col("place")].alias("column_a"))
        .agg(F.array(*pair_counts).alias("together"))
        .select(
            "column_a",
            F.explode(F.map_from_arrays(column_names, "together")).alias(
                "column_b", "both_null"
            ),
        )
    )
    diagonal = F.max(F.when(F.col("column_a") == F.col("column_b"), F.col("both_null")))
    return (
        matrix_df.select(
            "column_a",
            "column_b",
            diagonal.over(Window.partitionBy("column_a")).alias("nulls_a"),
            diagonal.over(Window.partitionBy("column_b")).alias("nulls_b"),
            "both_null",
        )
        .filter((F.col("column_a") < F.col("column_b")) & (F.col("both_null") > 0))
        .withColumn(
            "overlap",
            F.col("both_null")
            / (F.col("nulls_a") + F.col("nulls_b") - F.col("both_null")),
        )
    )
