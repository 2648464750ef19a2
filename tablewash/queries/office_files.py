"""Queries over the small source files submitted by offices, each with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.names import base_name
from tablewash.permits import RULES
from tablewash.plans.cleaning import clean
from tablewash.plans.header_matching import propose_headers, apply_header_proposals
from tablewash.plans.headers import (
    header_changes,
    missing_columns,
    standardized_headers,
)
from tablewash.plans.jobs import publish
from tablewash.plans.mixed_files import clean_files, unify_files
from tablewash.queries.inputs import output_path
from tablewash.sources.parquet import read_table, write_parquet
from tablewash.sources.scratch import materialize, scratch_scope

# The permit columns that the offices report.
REPORTED_COLUMNS = [
    "record_id",
    "permit_number",
    "permit_type_definition",
    "filed_date",
    "issued_date",
    "completed_date",
    "current_status",
    "block",
    "lot",
    "street_name",
    "estimated_cost",
    "existing_use",
    "existing_units",
    "zipcode",
    "site_permit",
]

_FILES = "source_files"
_ROWS = "source_rows"
_RULES = "cleaning_rules"
_ORIGIN_COLUMNS = ["row_id", "file_id", "office"]
_NUMERIC_SCHEMA = (
    "record_id bigint, estimated_cost double, existing_units int, zipcode int"
)


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's headers to unique snake_case names, preserving Unicode and numbering collisions."""
    return standardized_headers(read_table(spark, data_dir, _FILES))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headers suffixed to resolve a name collision within their file. These map to no unified column."""
    headers = standardize_names(spark, data_dir).withColumn(
        "shared_name", base_name(F.col("raw_name"))
    )
    return headers.filter(F.col("clean_name") != F.col("shared_name"))


def column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before cleaning, the columns required by a file's rules but missing from its header."""
    return missing_columns(*_read_tables(spark, data_dir, _FILES, _RULES))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns added, removed or respelled between each office's consecutive files."""
    return header_changes(read_table(spark, data_dir, _FILES))


def match_unknown_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each column missing from a rejected file to the likeliest unrecognized header, by name and values."""
    return propose_headers(*_read_tables(spark, data_dir, _FILES, _ROWS, _RULES))


def unify_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rows of all files to one raw table, regardless of header spelling, order or count."""
    with scratch_scope():
        unified = unify_files(
            *_read_tables(spark, data_dir, _FILES, _ROWS), REPORTED_COLUMNS
        )
        return write_parquet(unified, output_path(spark, work_dir, "unified"))


def clean_unified_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Unify the office files, apply the standard rules and publish one typed table with its raw data and audit.

    Rows are deduplicated across files, keeping the first occurrence and its source file.
    """
    output_dir = output_path(spark, work_dir, "office_permits")
    raw = unify_sources(spark, data_dir, output_dir).drop("unmapped_cells")
    rules = RULES.restricted_to(REPORTED_COLUMNS)
    numeric_schema = StructType.fromDDL(_NUMERIC_SCHEMA)
    with scratch_scope():
        result = clean(
            raw,
            rules,
            exact_medians=True,
            origin=_ORIGIN_COLUMNS,
            numbers=numeric_schema,
        )
        published = publish(
            result, "parquet", f"{output_dir}/clean", f"{output_dir}/clean.report.json"
        )
    return published.select(*_ORIGIN_COLUMNS, *published.drop(*_ORIGIN_COLUMNS).columns)


def clean_source_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean all files together using per-office rules and per-file statistics, and write the cleaned cells."""
    with scratch_scope():
        result = clean_files(*_read_tables(spark, data_dir, _FILES, _ROWS, _RULES))
        return write_parquet(
            result.cells(), output_path(spark, work_dir, "clean_cells")
        )


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per file with its status (rejected or cleaned) and its removal and imputation counts."""
    return clean_files(*_read_tables(spark, data_dir, _FILES, _ROWS, _RULES)).audit()


def audit_repaired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rejected files with the proposed headers applied, to show how much data would be recovered."""
    files, rows, rules = _read_tables(spark, data_dir, _FILES, _ROWS, _RULES)
    repaired = materialize(
        apply_header_proposals(files, propose_headers(files, rows, rules)),
        "repaired-files",
    )
    return clean_files(repaired, rows, rules).audit()


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
