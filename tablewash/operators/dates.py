"""Date column parsing and related data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column, quoted, text_shape
from tablewash.functions.dates import (
    DATE_FORMATS,
    as_date,
    matched_format_number,
    parse_date,
)
from tablewash.operators.frequencies import value_counts
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize

_MONTH_FIRST = ("%m/%d/%Y", "%m/%d/%y")
_DAY_FIRST = ("%d/%m/%Y", "%d/%m/%y")


def parse_date_columns(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Convert the given columns to dates. Unparseable values become null, and missing columns are skipped."""
    return df.withColumns(
        {
            name: as_date(df.schema[name], formats)
            for name in columns
            if name in df.columns
        }
    )


def count_date_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count the non-null values in each string column by matched date format.

    Returns:
        ``column_name``, the format number ``layout_no`` (0 if unparseable), the value count ``cells``,
        its ``share`` of the column, and the ``earliest`` and ``latest`` dates.
    """
    format_number = F.when(
        F.isnotnull("date"), matched_format_number(F.col("value_text"), formats)
    ).otherwise(0)
    share = F.col("cells") / F.sum("cells").over(Window.partitionBy("column_name"))
    return (
        _parse_distinct_texts(df, columns, formats)
        .groupBy("column_name", format_number.alias("layout_no"))
        .agg(
            F.sum("occurrences").alias("cells"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
        .select(
            "column_name",
            "layout_no",
            "cells",
            share.alias("share"),
            "earliest",
            "latest",
        )
    )


def error_shapes(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count unparseable values by ``column_name`` and ``shape``, with the minimum value as ``example``."""
    return (
        _parse_distinct_texts(df, columns, formats)
        .filter(F.isnull("date"))
        .groupBy("column_name", text_shape(F.col("value_text")).alias("shape"))
        .agg(
            F.sum("occurrences").alias("cells"),
            F.count("*").alias("distinct_texts"),
            F.min("value_text").alias("example"),
        )
    )


def _parse_distinct_texts(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    counts = value_counts(df, columns).filter(F.isnotnull("value_text"))
    return counts.withColumn("date", parse_date(F.col("value_text"), formats))


def day_month_evidence(df: DataFrame, key: str, date_strings: Column) -> DataFrame:
    """Infer per key whether the slash-separated dates in the ``date_strings`` array are day-first or month-first.

    Returns:
        The key, counts of values that parse as ``month_first_only`` or ``day_first_only``, counts of
        values that are ``ambiguous`` or the ``same_both_ways``, and the ``likely_order``.
    """
    month_first = F.col("month_first")
    day_first = F.col("day_first")
    diff = F.col("day_first_only") - F.col("month_first_only")
    return (
        _parse_slash_dates(df, date_strings)
        .groupBy(quoted(key))
        .agg(
            F.count_if(month_first.isNotNull() & day_first.isNull()).alias(
                "month_first_only"
            ),
            F.count_if(day_first.isNotNull() & month_first.isNull()).alias(
                "day_first_only"
            ),
            F.count_if(month_first != day_first).alias("ambiguous"),
            F.count_if(month_first == day_first).alias("same_both_ways"),
        )
        .filter(
            F.greatest(
                "month_first_only", "day_first_only", "ambiguous", "same_both_ways"
            )
            > 0
        )
        .withColumn(
            "likely_order",
            F.when(diff > 0, "day_first")
            .when(diff < 0, "month_first")
            .otherwise("unknown"),
        )
    )


def find_swapped_dates(df: DataFrame, key: str, date_strings: Column) -> DataFrame:
    """Find values whose day and month are swapped by month-first parsing, for keys that are likely day-first.

    Returns:
        The input columns, ``column_no``, the raw ``cell`` value, and its ``month_first`` and ``day_first`` dates.
    """
    evidence = day_month_evidence(df, key, date_strings)
    day_first_keys = materialize(
        evidence.filter(F.col("likely_order") == "day_first").select(quoted(key)),
        "day-first",
    )
    parsed_df = _parse_slash_dates(
        lookup_join(df, day_first_keys, [key], "left_semi"), date_strings
    )
    return parsed_df.filter(F.col("month_first") != F.col("day_first"))


def _parse_slash_dates(df: DataFrame, date_strings: Column) -> DataFrame:
    """Explode to one row per value containing a slash, and parse each as both month-first and day-first."""
    cell = F.col("cell")
    exploded_df = df.select(
        "*", F.posexplode(date_strings).alias("column_no", "cell")
    ).filter(cell.contains("/"))
    return exploded_df.withColumns(
        {
            "column_no": F.col("column_no") + 1,
            "month_first": parse_date(cell, _MONTH_FIRST),
            "day_first": parse_date(cell, _DAY_FIRST),
        }
    )


def find_out_of_order_dates(
    df: DataFrame, key: str, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per input row and column pair where the second date precedes the first, by ``days_back`` days."""
    checks = [
        F.struct(
            F.lit(first).alias("first_column"),
            F.lit(second).alias("second_column"),
            column(first).alias("first_date"),
            column(second).alias("second_date"),
            F.datediff(quoted(first), quoted(second)).alias("days_back"),
        )
        for first, second in column_pairs
    ]
    return df.select(quoted(key), F.inline(F.array(*checks))).filter(
        F.col("days_back") > 0
    )
