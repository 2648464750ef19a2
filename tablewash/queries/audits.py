"""Audit queries for permit cleaning, from table-level metrics to cell-level changes."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.dates import parse_date_columns
from tablewash.operators.duplicates import duplicate_histogram, distinct_rows
from tablewash.operators.nulls import null_drop_counts
from tablewash.permits import RECORD_ID, RULES
from tablewash.plans.audits import (
    audit_by,
    changed_cells,
    count_dropped_values,
    removed_rows,
)
from tablewash.plans.cleaning import audit, clean
from tablewash.queries.inputs import output_path, read_permits
from tablewash.sources.parquet import write_parquet

CANDIDATE_REQUIRED_COLUMNS = [
    RECORD_ID,
    "permit_number",
    "filed_date",
    "issued_date",
    "revised_cost",
]


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per audit metric: dimensions, duplicates, dropped columns, date errors, null drops and fills."""
    return audit(read_permits(spark, data_dir), RULES).to_frame(spark)


def audit_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts before and after cleaning, and the percentage of rows retained."""
    dimension_rules = RULES.restricted_to([*RULES.drop, *RULES.required])
    return audit(read_permits(spark, data_dir), dimension_rules).dimensions_frame(spark)


def audit_dropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns dropped by the standard rules, in rule order, with their non-null counts."""
    return count_dropped_values(read_permits(spark, data_dir), RULES.drop)


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse successes and failures for each date column."""
    return audit(
        read_permits(spark, data_dir), RULES.restricted_to(RULES.dates)
    ).dates_frame(spark)


def audit_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method, exact fill value and null count for each imputed column."""
    fill_rules = RULES.restricted_to([*RULES.required, *RULES.filled])
    return audit(
        read_permits(spark, data_dir), fill_rules, exact_medians=True
    ).fills_frame(spark)


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of permit row occurrence counts, with the number of duplicates removed per bucket."""
    return duplicate_histogram(read_permits(spark, data_dir))


def audit_null_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows that a not-null rule on each candidate column would drop, applying the rules in order."""
    distinct_df = distinct_rows(
        read_permits(spark, data_dir), CANDIDATE_REQUIRED_COLUMNS
    )
    return null_drop_counts(
        parse_date_columns(distinct_df, RULES.dates), CANDIDATE_REQUIRED_COLUMNS
    )


def audit_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group audit metrics by city block to locate duplicates, invalid dates and missing values."""
    return audit_by(
        clean(read_permits(spark, data_dir), RULES, carry=["block"]), "block"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows removed by cleaning, with a rejection reason so that every removal is traceable."""
    return write_parquet(
        removed_rows(read_permits(spark, data_dir), RULES),
        output_path(spark, work_dir, "quarantine"),
    )


def cell_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell that cleaning imputed or set to null, so consumers can tell observed values from imputed ones."""
    return changed_cells(
        clean(read_permits(spark, data_dir), RULES, exact_medians=True, carry=()),
        RECORD_ID,
    )
