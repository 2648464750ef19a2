"""Batch processing of the change feed: cleaning, incremental appends, upserts and drift monitoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.dates import parse_date_columns
from tablewash.operators.nulls import drop_null_rows
from tablewash.permits import COLUMNS, DATE_TEXT_COLUMNS, RECORD_ID, RULES
from tablewash.plans.cleaning import clean_with_fills
from tablewash.plans.deliveries import (
    append_history,
    append_unseen_rows,
    merge_changes,
    start_distinct_table,
    start_keyed_table,
)
from tablewash.plans.monitoring import fills_by_month, detect_quality_drift
from tablewash.queries.inputs import (
    output_path,
    read_permits,
    read_updates,
    load_or_fit_fills,
)
from tablewash.rules import Rules
from tablewash.sources.stored_table import KeyedTable, StoredTable

# Columns of the current permits table, in tie-break order for export rows that share a record ID.
STATUS_COLUMNS = [
    "current_status_date",
    "issued_date",
    "current_status",
    "permit_number",
    "block",
    "revised_cost",
]

MONITORED_FILL_RULES = Rules(
    required=[RECORD_ID],
    medians=["estimated_cost", "revised_cost"],
    modes=["existing_use", "zipcode"],
)


def clean_updates_saved_fills(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the updates with fill values saved from the main export, so old and new rows are imputed consistently."""
    fills = load_or_fit_fills(
        spark, data_dir, output_path(spark, work_dir, "fills.json")
    )
    deduplicated_df = (
        read_updates(spark, data_dir)
        .rows.groupBy(*COLUMNS)
        .agg(F.min("update_id").alias("update_id"))
    )
    cleaned_df = clean_with_fills(deduplicated_df, RULES, fills)
    return cleaned_df.select(
        "update_id", *(name for name in cleaned_df.columns if name != "update_id")
    )


def append_new_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append monthly batches to a deduplicated raw table and report the number of new rows in each batch."""
    table = StoredTable(spark, output_path(spark, work_dir, "raw_permits"))
    start_distinct_table(table, read_permits(spark, data_dir))
    append_unseen_rows(table, read_updates(spark, data_dir))
    return append_history(table)


def upsert_permits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed, keeping the latest row per record. Late-arriving rows never overwrite newer ones."""

    def prepare_statuses(df: DataFrame) -> DataFrame:
        return parse_date_columns(
            drop_null_rows(df, [RECORD_ID]), ["current_status_date", "issued_date"]
        )

    feed = read_updates(spark, data_dir)
    version_order = [F.isnotnull("update_id"), "changed_at", "update_id"]
    table = KeyedTable(
        spark,
        output_path(spark, work_dir, "current_permits"),
        [RECORD_ID],
        version_order,
    )
    null_metadata = {
        name: F.lit(None).cast(feed.rows.schema[name].dataType)
        for name in ("update_id", "changed_at")
    }
    snapshot_df = prepare_statuses(
        read_permits(spark, data_dir).select(RECORD_ID, *STATUS_COLUMNS)
    )
    start_keyed_table(table, snapshot_df.withColumns(null_metadata), STATUS_COLUMNS)
    merge_changes(table, replace(feed, rows=prepare_statuses(feed.rows)))
    return table.read().drop("changed_at")


def fill_values_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative table-wide medians and modes by load month to detect stale saved fill values."""
    return fills_by_month(
        read_permits(spark, data_dir),
        read_updates(spark, data_dir),
        MONITORED_FILL_RULES,
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load months where a column's rate of missing or unparseable values is well above the export baseline."""
    return detect_quality_drift(
        read_permits(spark, data_dir), read_updates(spark, data_dir), DATE_TEXT_COLUMNS
    )
