"""File-based jobs: clean a raw export and publish it with its audit report, or profile it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.functions.names import standardize_names
from tablewash.operators.columns import bind_rules
from tablewash.operators.text_fields import missing_counts
from tablewash.plans.cleaning import Cleaning, clean
from tablewash.plans.report import CleaningReport
from tablewash.rules import JobConfig
from tablewash.sources.csv import read_csv, read_csv_text, read_header, write_csv
from tablewash.sources.files import (
    check_no_overlap,
    check_replaceable,
    is_file,
    is_subpath,
    write_json,
)
from tablewash.sources.parquet import write_parquet
from tablewash.sources.scratch import scratch_scope

WRITERS = {"csv": write_csv, "parquet": write_parquet}
UNFINISHED_REPORT = {"status": "unfinished"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The cleaned rows as read back from the output, the run's audit report, and the report's path."""

    rows: DataFrame
    report: CleaningReport
    report_path: str


def run_job(
    spark: SparkSession,
    config: JobConfig,
    *,
    input_format: str = "csv",
    output_format: str = "csv",
    schema: StructType | None = None,
    multiline: bool = True,
    exact_medians: bool = False,
    report_path: str | None = None,
) -> JobResult:
    """Read the raw table, clean it, and write the cleaned table and its JSON report.

    Paths, rules and columns are validated before anything is written. An existing report is marked as
    unfinished before the table is modified, and the new one is saved last, so a report always describes
    a fully written table. A rerun overwrites both, even after an interruption. Scratch files are removed.

    Without a schema, a column with any non-numeric value is inferred as a string, and a median rule on
    it is an error. To read such values as nulls, declare the column's type.

    Args:
        input_format: ``csv`` or ``parquet``.
        output_format: ``csv`` or ``parquet``.
        schema: The column types of a CSV input, by header name. Inferred if omitted.
        multiline: Whether the fields of a CSV input may contain line breaks.
        exact_medians: Impute with exact medians, so that the output is deterministic.
        report_path: Where to save the report. Defaults to the output path with a ``.report.json`` suffix.
    """
    if unknown_formats := {input_format, output_format} - WRITERS.keys():
        raise ValueError(
            f"Unknown formats {sorted(unknown_formats)}; choose from {list(WRITERS)}"
        )
    report_path = report_path or config.output_path.rstrip("/") + ".report.json"
    check_no_overlap(spark, config.input_path, config.output_path)
    check_no_overlap(spark, config.input_path, report_path)
    check_replaceable(spark, config.output_path)
    if is_subpath(spark, report_path, config.output_path):
        raise ValueError(
            f"The report {report_path} would be read as part of the table {config.output_path}"
        )

    _log.info("Cleaning %s", config.input_path)
    with scratch_scope():
        if input_format == "csv":
            raw_df = _read_checked_csv(spark, config, schema, multiline)
        else:
            raw_df = spark.read.parquet(config.input_path)
        result = clean(raw_df, config.rules, exact_medians=exact_medians)
        output_df = publish(result, output_format, config.output_path, report_path)
    return JobResult(output_df, result.report, report_path)


def publish(
    result: Cleaning, output_format: str, path: str, report_path: str
) -> DataFrame:
    """Write the cleaned rows and then the report, overwriting existing output, and return the rows as stored."""
    spark = result.rows.sparkSession
    report = result.report
    if is_file(spark, report_path):
        write_json(spark, UNFINISHED_REPORT, report_path)
    output_df = WRITERS[output_format](result.rows, path)
    report.save(spark, report_path)
    _log.info("Wrote %d of %d rows to %s", report.final_rows, report.initial_rows, path)
    return output_df


def _read_checked_csv(
    spark: SparkSession, config: JobConfig, schema: StructType | None, multiline: bool
) -> DataFrame:
    """Read the CSV after validating the rules against its header, so a mismatch fails without scanning the data."""
    header = read_header(spark, config.input_path)
    bound_rules = bind_rules(config.rules, header)
    raw_rules = bound_rules.renamed(
        {name: [raw_name] for raw_name, name in zip(header, standardize_names(header))}
    )
    return read_csv(
        spark,
        config.input_path,
        schema,
        multiline=multiline,
        text_columns=raw_rules.dates,
        measures=raw_rules.medians,
    )


def explore_csv(
    spark: SparkSession, path: str, *, preview_rows: int = 5, multiline: bool = True
) -> DataFrame:
    """Print the first records of raw CSV files and return the missing-value counts per column."""
    raw_df = read_csv_text(spark, path, multiline=multiline)
    raw_df.show(preview_rows)
    return missing_counts(raw_df)
