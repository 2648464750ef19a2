"""Streaming file sources. Micro-batch size is capped so that a backlog is processed incrementally."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewash.sources.csv import READ_OPTIONS, text_schema, with_types
from tablewash.sources.files import is_file

BATCH_LIMIT = MappingProxyType({"maxBytesPerTrigger": 256 * 2**30})

# By default Spark skips files whose timestamp is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    batch_limit: Mapping[str, object] = BATCH_LIMIT,
) -> DataFrame:
    """Stream existing and new Parquet files at a path. If omitted, the schema is inferred from existing files."""
    reader = _reader(spark, schema or spark.read.parquet(path).schema, batch_limit)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        directory, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{directory}{separator}{{{file_name}}}")
    return reader.parquet(path)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_limit: Mapping[str, object] = BATCH_LIMIT,
    *,
    check_header: bool = True,
) -> DataFrame:
    """Stream existing and new CSV files in a directory, casting fields the same way as the batch reader.

    The schema must list all columns in order. A file whose header does not match fails the
    query; disable ``check_header`` for headers with blank or duplicate names, which no schema can match.
    """
    reader = _reader(spark, text_schema(schema.names), batch_limit).options(
        **READ_OPTIONS
    )
    return with_types(reader.csv(path, enforceSchema=not check_header), schema)


def _reader(
    spark: SparkSession, schema: StructType, batch_limit: Mapping[str, object]
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **batch_limit
    )
