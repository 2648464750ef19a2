"""Schema and default cleaning rules for the building-permit export."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewash.functions.names import standardize_names
from tablewash.operators.columns import bind_rules
from tablewash.rules import Rules

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()

# The export's raw column names, in header order. Dates arrive as free text.
_EXPORT_COLUMNS = {
    "Permit Number": _TEXT,
    "Permit Type": _INT,
    "Permit Type Definition": _TEXT,
    "Permit Creation Date": _TEXT,
    "Block": _TEXT,
    "Lot": _TEXT,
    "Street Number": _INT,
    "Street Number Suffix": _TEXT,
    "Street Name": _TEXT,
    "Street Suffix": _TEXT,
    "Unit": _INT,
    "Unit Suffix": _TEXT,
    "Description": _TEXT,
    "Current Status": _TEXT,
    "Current Status Date": _TEXT,
    "Filed Date": _TEXT,
    "Issued Date": _TEXT,
    "Completed Date": _TEXT,
    "First Construction Document Date": _TEXT,
    "approved_date": _TEXT,
    "Structural Notification": _TEXT,
    "Number of Existing Stories": _INT,
    "Number of Proposed Stories": _INT,
    "Voluntary Soft-Story Retrofit": _TEXT,
    "Fire Only Permit": _TEXT,
    "Permit Expiration Date": _TEXT,
    "Estimated Cost": _DOUBLE,
    "Revised Cost": _DOUBLE,
    "Existing Use": _TEXT,
    "Existing Units": _INT,
    "Proposed Use": _TEXT,
    "Proposed Units": _INT,
    "Plansets": _INT,
    "TIDF Compliance": _TEXT,
    "Existing Occupancy": _TEXT,
    "Proposed Occupancy": _TEXT,
    "Existing Construction Type": _INT,
    "Existing Construction Type Description": _TEXT,
    "Proposed Construction Type": _INT,
    "Proposed Construction Type Description": _TEXT,
    "Site Permit": _TEXT,
    "Application Submission Method": _TEXT,
    "supervisor_district": _INT,
    "neighborhoods_analysis_boundaries": _TEXT,
    "Zipcode": _INT,
    "Location": _TEXT,
    "point_source": _TEXT,
    "Record ID": _BIGINT,
}

# Default rules for the export, using raw column names.
EXPORT_RULES = Rules(
    drop=[
        "Street Number Suffix",
        "Unit Suffix",
        "Site Permit",
        "Unit",
        "First Construction Document Date",
        "Structural Notification",
        "Voluntary Soft-Story Retrofit",
        "Fire Only Permit",
        "TIDF Compliance",
    ],
    dates=[
        "Permit Creation Date",
        "Current Status Date",
        "Issued Date",
        "Filed Date",
        "approved_date",
    ],
    required=["Record ID"],
    constants={
        "Completed Date": "Ongoing",
        "Application Submission Method": "Unknown",
        "neighborhoods_analysis_boundaries": "Unknown",
        "Location": "Unknown",
        "point_source": "Unknown",
    },
    medians=["Estimated Cost", "Revised Cost", "Existing Units", "Proposed Units"],
    modes=[
        "Permit Type Definition",
        "Street Suffix",
        "Existing Construction Type Description",
        "Proposed Construction Type Description",
        "supervisor_district",
        "Zipcode",
        "Existing Use",
        "Proposed Use",
        "Existing Occupancy",
        "Proposed Occupancy",
        "Number of Existing Stories",
        "Number of Proposed Stories",
    ],
)

EXPORT_HEADER = ",".join(_EXPORT_COLUMNS)
EXPORT_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _EXPORT_COLUMNS.items()]
)

# The same schema and rules with the standardized column names used by loaded tables.
COLUMNS = standardize_names(EXPORT_SCHEMA.names)
SCHEMA = StructType(
    [StructField(name, field.dataType) for name, field in zip(COLUMNS, EXPORT_SCHEMA)]
)
RULES = bind_rules(EXPORT_RULES, EXPORT_SCHEMA.names)

RECORD_ID = "record_id"
DATE_TEXT_COLUMNS = [name for name in COLUMNS if name.endswith("_date")]
MEASURES = ["estimated_cost", "revised_cost", "existing_units", "proposed_units"]
