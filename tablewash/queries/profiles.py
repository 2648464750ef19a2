"""Profiling queries on the raw permits, to review before writing or changing cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType

from tablewash.operators import frequencies, profiles, sketches
from tablewash.operators.dependencies import profile_dependencies
from tablewash.operators.outliers import find_amount_outliers
from tablewash.permits import MEASURES, RECORD_ID, RULES
from tablewash.plans.audits import nulls_before_and_after
from tablewash.queries.inputs import read_permits, materialize_distinct_records

COST_COLUMNS = ["estimated_cost", "revised_cost"]
DETERMINANT_COLUMNS = [
    *RULES.modes,
    "permit_type",
    "block",
    "street_name",
    "neighborhoods_analysis_boundaries",
    "existing_construction_type",
    "proposed_construction_type",
]


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five raw permit rows with the lowest record ids."""
    return profiles.first_by_key(read_permits(spark, data_dir), RECORD_ID)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning, to show where the rules remove, leave or introduce them."""
    return nulls_before_and_after(read_permits(spark, data_dir), RULES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, cardinality and range, plus the blank and padded values that null rules miss."""
    return profiles.column_profile(read_permits(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each non-cost column, to assess mode imputation."""
    permits = read_permits(spark, data_dir)
    cost_columns = profiles.columns_of_type(permits, DoubleType)
    return frequencies.top_values(
        permits, [name for name in permits.columns if name not in cost_columns]
    )


def null_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often pairs of columns are null in the same row."""
    return profiles.null_cooccurrence(read_permits(spark, data_dir))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule for each column: require it, drop it as too sparse, parse it as a date or impute it."""
    return profiles.suggest_rules(
        read_permits(spark, data_dir), keys=[RECORD_ID], measures=MEASURES
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of costs and unit counts per permit type, to check whether a global median is suitable."""
    return sketches.approx_quantiles(
        read_permits(spark, data_dir), ["permit_type"], MEASURES, [5, 25, 50, 75, 95]
    )


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, as a cheap way to distinguish keys from categorical columns."""
    return sketches.approx_distinct(read_permits(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values making up about 1% or more of a string column: mode candidates, placeholders and hot keys."""
    permits = read_permits(spark, data_dir)
    return sketches.approx_frequent_values(
        permits, profiles.columns_of_type(permits, StringType)
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile functional dependencies of mode-imputed columns and how often a global mode would violate them."""
    return profile_dependencies(
        materialize_distinct_records(spark, data_dir, *DETERMINANT_COLUMNS),
        DETERMINANT_COLUMNS,
        RULES.modes,
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that are invalid or outliers for their permit type, which null rules do not catch."""
    records = materialize_distinct_records(
        spark, data_dir, RECORD_ID, "permit_type", *COST_COLUMNS
    )
    return find_amount_outliers(
        records, COST_COLUMNS, by=["permit_type"], carry=[RECORD_ID]
    ).withColumnRenamed("amount", "cost")
