"""Data quality checks for date strings: format distribution, parse failures and misparsed dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.dates import (
    find_out_of_order_dates,
    day_month_evidence,
    error_shapes,
    count_date_formats,
    parse_date_columns,
    find_swapped_dates,
)
from tablewash.operators.duplicates import distinct_rows
from tablewash.permits import DATE_TEXT_COLUMNS, RECORD_ID
from tablewash.queries.inputs import read_distinct_records, read_permits
from tablewash.sources.parquet import read_table

# Permit lifecycle date columns, as (earlier, later) pairs.
PERMIT_STAGES = [
    ("filed_date", "approved_date"),
    ("filed_date", "issued_date"),
    ("approved_date", "issued_date"),
    ("issued_date", "completed_date"),
]


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per date column and format in the deduplicated permits, including values that match no format."""
    return count_date_formats(
        distinct_rows(read_permits(spark, data_dir), DATE_TEXT_COLUMNS),
        DATE_TEXT_COLUMNS,
    )


def date_error_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable date strings by character pattern to identify formats worth supporting."""
    return error_shapes(read_permits(spark, data_dir), DATE_TEXT_COLUMNS)


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the day/month order of slash-separated dates in each office file and count the ambiguous values."""
    return day_month_evidence(
        read_table(spark, data_dir, "source_rows"), "file_id", F.col("cells")
    )


def day_first_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells in likely day-first files that cleaning would misparse, with the parsed and corrected dates."""
    return find_swapped_dates(
        read_table(spark, data_dir, "source_rows"), "file_id", F.col("cells")
    ).drop("cells")


def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find permits with dates out of chronological order, which suggests a day/month swap or a wrong century."""
    date_columns = sorted({name for pair in PERMIT_STAGES for name in pair})
    records_df = read_distinct_records(spark, data_dir, RECORD_ID, *date_columns)
    return find_out_of_order_dates(
        parse_date_columns(records_df, date_columns), RECORD_ID, PERMIT_STAGES
    )
