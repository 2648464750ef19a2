"""Queries that run the full cleaning pipeline, or a single step of it, on a loaded table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import columns, nulls
from tablewash.operators.dates import parse_date_columns
from tablewash.operators.duplicates import count_duplicates
from tablewash.operators.spellings import standardize_spellings
from tablewash.permits import RECORD_ID, RULES
from tablewash.plans.audits import count_dropped_values
from tablewash.plans.cleaning import clean
from tablewash.plans.jobs import run_job
from tablewash.queries.inputs import output_path, read_permits
from tablewash.rules import JobConfig, Rules
from tablewash.sources.parquet import read_table, table_path, write_parquet

LINEITEM_RULES = Rules(
    drop=["l_tax"],
    dates=["l_shipdate"],
    required=["l_partkey", "l_shipdate"],
    constants={"l_returnflag": "Unknown"},
    medians=["l_quantity", "l_extendedprice", "l_discount"],
    modes=["l_linestatus", "l_suppkey"],
)

# The standard drop list, plus a column that is only present in some exports.
UNWANTED_COLUMNS = [*RULES.drop, "inspector"]

CATEGORY_COLUMNS = [
    "permit_type_definition",
    "street_name",
    "street_suffix",
    "current_status",
    "existing_use",
    "proposed_use",
    "existing_occupancy",
    "proposed_occupancy",
]


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard permit rules: deduplicate, drop sparse columns and null-ID rows, parse dates and impute."""
    return clean(read_permits(spark, data_dir), RULES).rows


def clean_parquet_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the cleaned permits to Parquet with an audit report. Exact medians keep the output deterministic."""
    config = JobConfig(
        table_path(data_dir, "permits"),
        output_path(spark, work_dir, "clean_permits"),
        RULES,
    )
    return run_job(
        spark,
        config,
        input_format="parquet",
        output_format="parquet",
        exact_medians=True,
    ).rows


def clean_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``lineitem`` using the same pipeline with its own rules. Its date columns are already typed."""
    return clean(
        read_table(spark, data_dir, "lineitem"), LINEITEM_RULES, exact_medians=True
    ).rows


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct permit row with its occurrence count."""
    return count_duplicates(read_permits(spark, data_dir))


def drop_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the permits without the unwanted columns and return the non-null count of each dropped column."""
    permits_df = read_permits(spark, data_dir)
    projected_df = columns.order_columns(
        columns.drop_columns(permits_df, UNWANTED_COLUMNS)
    )
    output_df = write_parquet(
        projected_df, output_path(spark, work_dir, "narrowed_permits")
    )
    dimensions = {
        "rows_kept": output_df.agg(F.count("*")).scalar(),
        "columns_kept": F.lit(len(output_df.columns)),
    }
    return count_dropped_values(permits_df, UNWANTED_COLUMNS).withColumns(dimensions)


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the permit columns by name so that column order is consistent across exports."""
    return columns.order_columns(read_permits(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five main permit date columns. Values that match none of the 13 supported formats become null."""
    return parse_date_columns(
        read_permits(spark, data_dir).select(RECORD_ID, *RULES.dates), RULES.dates
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop permit rows with a null record ID, permit number, filing date or revised cost."""
    required_columns = [RECORD_ID, "permit_number", "filed_date", "revised_cost"]
    return nulls.drop_null_rows(read_permits(spark, data_dir), required_columns)


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize free-text category spellings and convert placeholders to null so that null rules apply to them."""
    return standardize_spellings(
        read_permits(spark, data_dir).select(RECORD_ID, *CATEGORY_COLUMNS),
        CATEGORY_COLUMNS,
    )
