"""Missing-value counts and type inference for untyped CSV fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tablewash.functions.cells import quoted
from tablewash.functions.numbers import is_integer, is_number, try_cast_text

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def missing_counts(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count nulls and missing values (nulls plus ``markers``) in each column of an all-string DataFrame."""
    cell = F.col("cell")
    counts_df = (
        _explode_cells(df)
        .groupBy("place")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(cell.isNull()).alias("null_count"),
            F.count_if(cell.isNull() | cell.isin(list(markers))).alias("missing_count"),
        )
    )
    return _join_column_counts(df, counts_df)


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) for each column of an all-string DataFrame.

    A single value that does not fit widens the ``inferred_type``. The result includes the supporting counts,
    plus counts of ``booleans`` and of ``wide_integers`` that would lose precision as doubles.
    """
    cell = F.col("cell")
    int_value = F.col("integer")
    non_null_count = F.col("non_null")
    cells_df = (
        _explode_cells(df)
        .filter(cell.isNotNull())
        .withColumn("is_number", is_number(cell))
    )
    cells_df = cells_df.withColumn(
        "integer", F.when(F.col("is_number"), try_cast_text(cell, LongType()))
    )
    is_wide_integer = F.col("is_number") & F.coalesce(
        ~int_value.between(-(2**53), 2**53), is_integer(cell)
    )
    counts_df = cells_df.groupBy("place").agg(
        F.count("*").alias("non_null"),
        F.count(int_value).alias("integers"),
        F.count_if("is_number").alias("numbers"),
        F.count_if(int_value.between(-(2**31), 2**31 - 1)).alias("small_integers"),
        F.count_if(is_wide_integer).alias("wide_integers"),
        F.count_if(
            F.octet_length(cell).between(4, 5) & F.lower(cell).isin("true", "false")
        ).alias("booleans"),
    )
    inferred_type = (
        F.when((non_null_count == 0) | (F.col("numbers") < non_null_count), "string")
        .when(F.col("integers") < non_null_count, "double")
        .when(F.col("small_integers") < non_null_count, "bigint")
        .otherwise("int")
    )
    return (
        _join_column_counts(df, counts_df)
        .withColumn("inferred_type", inferred_type)
        .drop("small_integers")
    )


def inferred_schema(df: DataFrame, measures: Sequence[str] = ()) -> StructType:
    """Build a read schema from :func:`infer_types` that does not turn any value into null.

    Columns with only ``true`` and ``false`` are boolean. Columns that would lose precision as doubles stay strings,
    since long numeric IDs would collide. All-null columns are strings too, or doubles if listed in ``measures``.
    """
    dtypes = {}
    for stats in infer_types(df).collect() if df.columns else ():
        if not stats.non_null:
            dtypes[stats.raw_name] = (
                "double" if stats.raw_name in measures else "string"
            )
        elif stats.booleans == stats.non_null:
            dtypes[stats.raw_name] = "boolean"
        elif not (stats.inferred_type == "double" and stats.wide_integers):
            dtypes[stats.raw_name] = stats.inferred_type
    return df.select(
        *(F.col(quoted(name)).cast(dtype).alias(name) for name, dtype in dtypes.items())
    ).schema


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.select(F.posexplode(F.array("*")).alias("place", "cell"))


def _join_column_counts(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each column's ``column_no`` and ``raw_name`` to its counts by position, defaulting to zero."""
    header_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(df.columns)).alias("place", "raw_name")
    )
    joined_df = header_df.join(counts_df, "place", "left").fillna(0)
    return joined_df.select(
        (F.col("place") + 1).alias("column_no"), *joined_df.columns[1:]
    )
