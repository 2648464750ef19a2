"""Parsing and validation of raw CSV records stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.cells import column, quoted
from tablewash.sources.csv import DIALECT, typed_fields
from tablewash.sources.scratch import materialize

# A field is an optional quoted section followed by any text up to the next comma.
_FIELD_CONTENT = r'(?:"[^"]*+")++[^,]*+|[^,]++'


def split_fields(text: Column, columns: Sequence[str]) -> Column:
    """Return a single-row generator of the record's fields as strings, padded or truncated to match ``columns``."""
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    return _expand_struct_once(F.from_csv(text, schema, DIALECT))


def _expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns with a generator, since a downstream filter would re-evaluate a plain projection."""
    return F.inline(F.array(struct))


def field_count(text: Column) -> Column:
    """Count the fields in a record. Quoted commas are not delimiters, and a trailing comma adds a field."""
    return F.length(F.regexp_replace(text, _FIELD_CONTENT, "")) + 1


def parse_records(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Replace the raw text column with the record's typed fields, dropping rows with empty text."""
    text = column(text_column)
    parsed_df = (
        df.filter(text != "")
        .select("*", split_fields(text, schema.names))
        .drop(text_column)
    )
    return parsed_df.withColumns(typed_fields(schema))


def split_malformed_records(
    df: DataFrame, text_column: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Separate valid records from malformed ones that a permissive read would pad, truncate or null out.

    Each record is parsed once and materialized to scratch storage, which both outputs read from.

    Returns:
        The valid records with typed fields in place of their raw text, and the malformed records unchanged,
        with ``field_count``, ``reason`` and the ``column_name`` of the leftmost invalid number.
    """
    text = column(text_column)
    actual_count = F.col("_field_count")
    expected_count = len(schema)
    casts = typed_fields(schema)
    typed_struct = F.struct(
        *(value.alias(name) for name, value in casts.items())
    ).alias("_typed")
    parsed_df = (
        df.filter(text != "")
        .select(
            "*", _expand_struct_once(F.struct(field_count(text).alias("_field_count")))
        )
        .select(
            "*",
            split_fields(F.when(actual_count == expected_count, text), schema.names),
        )
        .select("*", _expand_struct_once(F.struct(typed_struct)))
    )
    typed_columns = {name: F.col("_typed")[name] for name in casts}
    cast_failures = (
        F.when(column(name).isNotNull() & value.isNull(), name)
        for name, value in typed_columns.items()
    )
    invalid_column = F.coalesce(*cast_failures, F.lit(None).cast("string"))
    reason = (
        F.when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
        .when(invalid_column.isNotNull(), "bad_number")
    )
    error_columns = {
        "_reason": reason,
        "_misfit": invalid_column,
        text_column: F.when(reason.isNotNull(), text),
    }
    classified_df = materialize(
        parsed_df.withColumns(typed_columns | error_columns).drop("_typed"), "triage"
    )
    valid_df = classified_df.filter(F.isnull("_reason")).drop(
        *error_columns, "_field_count"
    )
    malformed_df = classified_df.filter(F.isnotnull("_reason")).select(
        *map(quoted, df.columns),
        actual_count.alias("field_count"),
        F.col("_reason").alias("reason"),
        F.col("_misfit").alias("column_name"),
    )
    return valid_df, malformed_df


def first_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``row_no``.

    Spark applies the group limit within each partition before the shuffle, so skewed groups stay cheap.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(quoted(order_by))
    return df.withColumn("row_no", F.row_number().over(window)).filter(
        F.col("row_no") <= limit
    )
