"""Entity resolution for permit records that full-row deduplication cannot resolve, plus a summary report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.cells import finite_or_null
from tablewash.operators.duplicates import (
    find_key_conflicts,
    merge_versions,
    count_duplicates_by_key,
)
from tablewash.operators.frequencies import value_counts
from tablewash.operators.id_recovery import recover_ids
from tablewash.operators.linking import link_cases
from tablewash.operators.medians import lower_medians
from tablewash.operators.skew import null_safe_join
from tablewash.permits import RECORD_ID, RULES
from tablewash.plans.cleaning import clean
from tablewash.queries.inputs import read_permits


def residual_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates left after cleaning, whose raw rows differed only in dropped columns, date format or nulls."""
    duplicates = count_duplicates_by_key(
        clean(read_permits(spark, data_dir), RULES, exact_medians=True).rows, RECORD_ID
    )
    return duplicates.withColumnRenamed("row_count", "clean_rows")


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values among raw rows that share a record id."""
    return find_key_conflicts(read_permits(spark, data_dir), RECORD_ID)


def merge_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge versions into one raw row per record id, resolving each column by majority vote."""
    return merge_versions(read_permits(spark, data_dir), RECORD_ID)


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into cases linked by shared permit numbers and refilings, ignoring blank permit numbers."""
    nonblank_number = F.when(F.trim("permit_number") != "", F.col("permit_number"))
    permits = read_permits(spark, data_dir).withColumn("permit_number", nonblank_number)
    return link_cases(permits, RECORD_ID, "permit_number").withColumnRenamed(
        "case_links", "case_permits"
    )


def recover_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match null-id rows to identified records differing in at most two columns, and flag unmatched rows as lost."""
    matched = recover_ids(read_permits(spark, data_dir), RECORD_ID)
    return matched.withColumnRenamed("recovered_id", "recovered_record_id")


def permit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned permits by district and filing year: counts, total cost and median days to issue."""
    rules = RULES.restricted_to(
        [
            RECORD_ID,
            "supervisor_district",
            "filed_date",
            "issued_date",
            "completed_date",
            "estimated_cost",
        ]
    )
    days_to_issue = F.datediff("issued_date", "filed_date")
    permits = clean(
        read_permits(spark, data_dir),
        rules,
        exact_medians=True,
        carry=["permit_number"],
    ).rows.withColumns(
        {
            "filed_year": F.year("filed_date"),
            "days_to_issue": F.when(days_to_issue >= 0, days_to_issue),
        }
    )
    group_keys = ["supervisor_district", "filed_year"]
    totals = permits.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        F.count_distinct("permit_number").alias("permit_numbers"),
        F.count_if(F.col("completed_date") == RULES.constants["completed_date"]).alias(
            "ongoing"
        ),
        F.sum(finite_or_null(F.col("estimated_cost"))).alias("total_estimated_cost"),
    )
    medians = lower_medians(
        value_counts(permits, ["days_to_issue"], by=group_keys), group_keys
    )
    median_days = F.col("value_text").cast("int").alias("median_days_to_issue")
    return null_safe_join(
        totals, medians.select(*group_keys, median_days), group_keys, "left"
    )
