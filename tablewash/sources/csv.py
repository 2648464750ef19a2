"""Read and write UTF-8 CSV files with a header, quoted commas and newlines, and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tablewash.functions.cells import column, quoted
from tablewash.functions.numbers import try_cast_text
from tablewash.operators.text_fields import inferred_schema
from tablewash.sources.files import check_replaceable, escape_glob, matching_paths
from tablewash.sources.large_csv import split_into_chunks, find_oversized_files

DIALECT = {
    "escape": '"',
    # The default for this option drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A record with more fields than this fails the job instead of being truncated.
    "maxColumns": "1000000",
}

# With enforceSchema off, a header mismatch fails the read instead of loading values into the wrong columns.
READ_OPTIONS = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
}

_WRITE_OPTIONS = {
    **DIALECT,
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# monotonically_increasing_id stores the row number within a partition in this many low-order bits.
_ROW_NUMBER_BITS = 33
_MAX_RECORDS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    text_columns: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Read a file, directory or glob of CSV files that share the same header.

    Empty fields become null, short records are padded and extra fields are ignored. A header mismatch
    fails the read. Blank or duplicate column names are suffixed with their index, as in ``_c0`` or ``Note3``.

    Args:
        schema: Column types, matched by name; other columns remain strings. Values that cannot be cast
            become null. If omitted, an extra pass infers which columns are entirely numeric or boolean.
            Dates and times remain strings, so that only date rules control how they are parsed.
        multiline: Whether fields may contain newlines. If so, very large files are first split into
            chunks in scratch space. Disable this to skip the copy for files without embedded newlines.
        text_columns: Columns to keep as strings during schema inference.
        measures: Columns to infer as numeric rather than string when all their values are null.
    """
    raw_df = _read_fields(spark, path, multiline)
    if schema is None:
        to_infer = (
            quoted(name)
            for name, dtype in raw_df.dtypes
            if dtype == "string" and name not in text_columns
        )
        schema = inferred_schema(raw_df.select(*to_infer), measures)
    return with_types(raw_df, schema)


def read_csv_text(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files with :func:`read_csv`, keeping every field as a string."""
    return read_csv(spark, path, StructType(), multiline=multiline)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one of the matching CSV files."""
    matching_paths(spark, path)
    return _reader(spark).csv(path).columns


def _read_fields(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read every field as a string. Oversized files are split into chunks first; the rest are read in place."""
    columns = read_header(spark, path)
    by_position = _check_numbered_header(spark, path, columns)
    reader = (
        _reader(spark, multiline)
        .option("enforceSchema", by_position)
        .schema(text_schema(columns))
    )
    if not (oversized_files := find_oversized_files(spark, path) if multiline else []):
        return reader.csv(path)
    unchunked_df = reader.csv(path).filter(
        ~F.col("_metadata.file_path").isin(oversized_files)
    )
    return unchunked_df.union(
        reader.csv(split_into_chunks(spark, path, oversized_files, columns))
    )


def _reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS).option("multiLine", multiline)


def _check_numbered_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> bool:
    """Return whether Spark added an index suffix to a blank or duplicate column name.

    In that case every file would fail Spark's own header validation, so the headers are compared
    here instead and a mismatch raises ``ValueError``.
    """
    if not any(name.endswith(str(index)) for index, name in enumerate(columns)):
        return False
    if list(_reader(spark).csv(path, header=False).first()) == list(columns):
        return False
    fields = [f"field_{index}" for index in range(len(columns) + 1)]
    has_multiline_header = any("\n" in name or "\r" in name for name in columns)
    first_splits_df = (
        _reader(spark, has_multiline_header)
        .csv(path, text_schema(fields), header=False)
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            F.array(*fields).alias("record"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    headers_df = first_splits_df.groupBy("file_path").agg(
        F.min_by("record", "place").alias("header")
    )
    if (
        len(examples := headers_df.groupBy("header").agg(F.min("file_path")).take(2))
        > 1
    ):
        raise ValueError(f"The headers of {examples[0][1]} and {examples[1][1]} differ")
    return True


def text_schema(columns: Sequence[str]) -> StructType:
    """Build an all-string schema from column names."""
    return StructType([StructField(name, StringType()) for name in columns])


def with_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of an all-string DataFrame to the types declared in ``schema``."""
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"The header lacks declared columns: {missing}")
    return df.withColumns(typed_fields(schema))


def typed_fields(schema: StructType) -> dict[str, Column]:
    """Map each non-string field in ``schema`` to an expression that casts the string column of the same name."""
    return {
        field.name: try_cast_text(column(field.name), field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV part files with headers, overwriting any previous output, and return a DataFrame that reads them.

    All values round-trip unchanged, except that empty strings become null.
    """
    spark = rows.sparkSession
    check_replaceable(spark, path)
    # Spark also rejects these types, but only after deleting the previous output.
    if nested_columns := [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]:
        raise ValueError(f"CSV cannot hold the columns {nested_columns}")
    # In a single-column table an unquoted null would be an empty line, which readers skip.
    null_value = '""' if len(rows.columns) == 1 else ""
    rows.write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite", nullValue=null_value
    )
    return with_types(
        _reader(spark).csv(escape_glob(path), text_schema(rows.columns)), rows.schema
    )


def land_records(df: DataFrame, text_column: str, header: str, path: str) -> None:
    """Write a column of raw CSV records to files, starting each file with the header.

    Records are written verbatim, without a shuffle. A multiline file is read by a single task, so
    output files are kept small enough to use every core, regardless of the original file sizes.
    """
    spark = df.sparkSession
    check_replaceable(spark, path)
    records_per_file = min(
        df.count() // spark.sparkContext.defaultParallelism + 1, _MAX_RECORDS_PER_FILE
    )
    # The extra blank line is not read as a record, but ensures that empty input still produces a file with a header.
    lines_df = df.select(column(text_column).alias("line")).union(
        spark.range(1, numPartitions=1).select(F.lit(""))
    )
    is_first_in_file = (
        F.monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)
        % records_per_file
        == 0
    )
    output_df = lines_df.select(
        F.concat_ws("\n", F.when(is_first_in_file, header), "line")
    )
    output_df.write.mode("overwrite").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)
