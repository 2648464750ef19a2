"""Imputation queries for the permits, from constant fills to per-column models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.cells import finite_or_null, count_true, nan_to_null
from tablewash.operators.chained_fills import fill_chained
from tablewash.operators.dates import parse_date_columns
from tablewash.operators.fills import apply_fills, fill_constants, learn_fills
from tablewash.operators.group_fills import (
    fill_with_group_medians,
    fill_with_group_modes,
    median_fill_impact,
)
from tablewash.operators.learned_fills import (
    FILL,
    ROLE_COLUMN,
    predict_amount,
    predict_label,
    assign_split_roles,
)
from tablewash.operators.nulls import apply_null_policy
from tablewash.permits import MEASURES, RECORD_ID, RULES
from tablewash.queries.inputs import read_permits, materialize_distinct_records
from tablewash.rules import Rules
from tablewash.sources.scratch import materialize

# These rules overlap intentionally: later fills act as fallbacks. The inspector column only exists in some exports.
FALLBACK_POLICY = Rules(
    dates=["filed_date", "issued_date"],
    required=[RECORD_ID, "filed_date"],
    constants={"existing_use": "Unknown", "plansets": "0"},
    medians=["plansets", "existing_units"],
    modes=[
        "existing_use",
        "existing_units",
        "zipcode",
        "issued_date",
        "site_permit",
        "inspector",
    ],
)
POLICY_COLUMNS = [
    RECORD_ID,
    "filed_date",
    "issued_date",
    "existing_use",
    "plansets",
    "existing_units",
    "zipcode",
    "site_permit",
]

LOCATION_COLUMNS = [
    "zipcode",
    "supervisor_district",
    "neighborhoods_analysis_boundaries",
]
_BUILDING_SIZES = ["number_of_existing_stories", "existing_units"]


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill meaningful nulls with constants: ``Ongoing`` for completion dates and ``Unknown`` for locations."""
    return fill_constants(
        read_permits(spark, data_dir).select(RECORD_ID, *RULES.constants),
        RULES.constants,
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs and unit counts with their exact lower medians for deterministic results."""
    measures_df = read_permits(spark, data_dir).select(RECORD_ID, *MEASURES)
    return apply_null_policy(measures_df, Rules(medians=MEASURES), exact_medians=True)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs and unit counts with single-pass approximate medians and count the imputed cells per row."""
    measures_df = read_permits(spark, data_dir).select(RECORD_ID, *MEASURES)
    fills = learn_fills(measures_df, Rules(medians=MEASURES))
    missing_count = count_true(
        [nan_to_null(measures_df.schema[fill.column]).isNull() for fill in fills]
    )
    return apply_fills(measures_df.withColumn("cells_filled", missing_count), fills)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute 12 categorical columns with their modes, skipping columns where null is the most frequent value."""
    return apply_null_policy(
        read_permits(spark, data_dir).select(RECORD_ID, *RULES.modes),
        Rules(modes=RULES.modes),
    )


def impute_mode_null_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the categorical columns with their non-null modes, even where null is the most frequent value."""
    categories_df = read_permits(spark, data_dir).select(RECORD_ID, *RULES.modes)
    return apply_null_policy(
        categories_df, Rules(modes=RULES.modes), null_competes=False
    )


def null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a full null policy: drop rows with no ID or filing date, then impute by constant, median or mode."""
    parsed_df = parse_date_columns(
        read_permits(spark, data_dir).select(*POLICY_COLUMNS), FALLBACK_POLICY.dates
    )
    return apply_null_policy(
        materialize(parsed_df, "parsed"), FALLBACK_POLICY, exact_medians=True
    )


def impute_median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs with the median by permit type and district, falling back to the type and then the global median."""
    records_df = materialize_distinct_records(
        spark,
        data_dir,
        RECORD_ID,
        "permit_type",
        "supervisor_district",
        "estimated_cost",
    )
    grouping_levels = {
        "type_district": ["permit_type", "supervisor_district"],
        "type": ["permit_type"],
        "all": [],
    }
    return fill_with_group_medians(records_df, "estimated_cost", grouping_levels)


def impute_mode_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes, districts and neighbourhoods with the mode for the same block."""
    records_df = materialize_distinct_records(
        spark, data_dir, RECORD_ID, "block", *LOCATION_COLUMNS
    )
    return fill_with_group_modes(records_df, LOCATION_COLUMNS, by=["block"])


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean and standard deviation by permit type, before and after global median imputation."""
    return median_fill_impact(
        materialize_distinct_records(spark, data_dir, "permit_type", *MEASURES),
        MEASURES,
        by=["permit_type"],
    )


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply chained imputation to costs and unit counts, preserving correlations that per-column medians would lose."""
    return fill_chained(
        materialize_distinct_records(spark, data_dir, RECORD_ID, *MEASURES), MEASURES
    )


def impute_cost_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and placeholder costs (1 or less) from permit and building features."""
    categorical_columns = ["permit_type", "existing_use", "proposed_use", "plansets"]
    records_df = materialize_distinct_records(
        spark,
        data_dir,
        RECORD_ID,
        "estimated_cost",
        *categorical_columns,
        *_BUILDING_SIZES,
    )
    split_df = assign_split_roles(
        records_df, finite_or_null(F.col("estimated_cost")) > 1, RECORD_ID
    )
    predictions_df = predict_amount(
        split_df, "estimated_cost", categorical_columns, _BUILDING_SIZES
    )
    return _filled(predictions_df, "estimated_cost", "cost")


def impute_use_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing ``existing_use`` values from the work description, construction type and building size."""
    categorical_columns = ["existing_construction_type"]
    records_df = materialize_distinct_records(
        spark,
        data_dir,
        RECORD_ID,
        "existing_use",
        "description",
        *categorical_columns,
        *_BUILDING_SIZES,
    )
    split_df = assign_split_roles(records_df, F.isnotnull("existing_use"), RECORD_ID)
    predictions_df = predict_label(
        split_df, "existing_use", "description", categorical_columns, _BUILDING_SIZES
    )
    return _filled(predictions_df, "existing_use", "use")


def _filled(predictions_df: DataFrame, target: str, suffix: str) -> DataFrame:
    imputed = F.when(F.col(ROLE_COLUMN) == FILL, F.col("prediction")).otherwise(
        F.col(target)
    )
    return predictions_df.select(
        RECORD_ID,
        target,
        ROLE_COLUMN,
        F.col("prediction").alias(f"predicted_{suffix}"),
        imputed.alias(f"filled_{suffix}"),
    )
