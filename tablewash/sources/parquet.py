"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.files import check_replaceable, escape_glob


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet part files, overwriting any previous output, and return a DataFrame that reads them."""
    check_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
