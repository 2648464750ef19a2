"""Queries that read, profile, clean and write the permit CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.operators.columns import standardize_columns
from tablewash.operators.csv_records import (
    first_rows_per_group,
    parse_records,
    split_malformed_records,
)
from tablewash.operators.text_fields import infer_types
from tablewash.permits import EXPORT_RULES, EXPORT_SCHEMA, SCHEMA
from tablewash.plans.cleaning import audit
from tablewash.plans.jobs import explore_csv, run_job
from tablewash.plans.report import read_reports, summarize_reports
from tablewash.queries.inputs import land_export, output_path, read_permits
from tablewash.rules import JobConfig
from tablewash.sources.csv import read_csv, text_schema, write_csv
from tablewash.sources.files import escape_glob, write_json
from tablewash.sources.parquet import read_table, write_parquet
from tablewash.sources.rule_file import read_rule_file
from tablewash.sources.scratch import scratch_scope


def clean_csv_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the main job: clean the export using a rule file, write the CSV and audit, and read the output back."""
    return _run_rule_file(
        spark, data_dir, EXPORT_SCHEMA, output_path(spark, work_dir, "clean_export")
    )


def clean_csv_inferred(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the main job with schema inference, for exports that have no declared schema."""
    return _run_rule_file(
        spark, data_dir, None, output_path(spark, work_dir, "inferred_export")
    )


def _run_rule_file(
    spark: SparkSession, data_dir: str, schema: StructType | None, folder: str
) -> DataFrame:
    with scratch_scope():
        export_path = land_export(spark, data_dir)
        rules_path = f"{folder}/rules.json"
        write_json(
            spark,
            JobConfig(export_path, f"{folder}/permits", EXPORT_RULES).to_document(),
            rules_path,
        )
        return run_job(spark, read_rule_file(spark, rules_path), schema=schema).rows


def report_json_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the CSV export's cleaning audit as a nested JSON report, then read it back and return its totals."""
    report_path = output_path(spark, work_dir, "report.json")
    with scratch_scope():
        audit(
            read_csv(spark, land_export(spark, data_dir), EXPORT_SCHEMA), EXPORT_RULES
        ).save(spark, report_path)
    return summarize_reports(read_reports(spark, escape_glob(report_path)))


def explore_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print five records from the CSV export and return the missing value count for each column."""
    return explore_csv(spark, land_export(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export with its declared schema and standardize the column names."""
    return standardize_columns(
        read_csv(spark, land_export(spark, data_dir), EXPORT_SCHEMA)
    )


def parquet_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the CSV export to Parquet so that downstream jobs can skip parsing, and read the output back."""
    with scratch_scope():
        return write_parquet(
            csv_scan(spark, data_dir), output_path(spark, work_dir, "typed_export")
        )


def csv_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the permits to CSV and read them back. The round trip is lossless except that empty strings become null."""
    return write_csv(
        read_permits(spark, data_dir), output_path(spark, work_dir, "permits_csv")
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values and return it with the supporting counts."""
    records_df = read_table(spark, data_dir, "permit_csv").select("csv_text")
    parsed_df = parse_records(records_df, "csv_text", text_schema(EXPORT_SCHEMA.names))
    return infer_types(parsed_df).drop("wide_integers", "booleans")


def csv_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid CSV records to a typed table, then quarantine and return malformed ones with a rejection reason."""
    folder = output_path(spark, work_dir, "triage")
    with scratch_scope():
        valid_df, malformed_df = split_malformed_records(
            read_table(spark, data_dir, "permit_csv"), "csv_text", SCHEMA
        )
        write_parquet(valid_df, f"{folder}/sound")
        return write_parquet(malformed_df, f"{folder}/quarantine")


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each export file, typed but not cleaned. Only those records are parsed."""
    records_df = read_table(spark, data_dir, "permit_csv").filter(
        F.col("csv_text") != ""
    )
    preview_df = first_rows_per_group(records_df, ["file_name"], "line_id").select(
        "file_name", "row_no", "line_id", "csv_text"
    )
    return parse_records(preview_df, "csv_text", SCHEMA)
