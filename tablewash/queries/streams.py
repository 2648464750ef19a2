"""Streaming jobs. Each processes all available input, writes to a sink table and returns that table."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.dates import parse_date_columns
from tablewash.operators.nulls import drop_null_rows
from tablewash.permits import COLUMNS, EXPORT_RULES, EXPORT_SCHEMA, RECORD_ID, RULES
from tablewash.queries.inputs import land_new_records, output_path, load_or_fit_fills
from tablewash.sources.files import escape_glob
from tablewash.sources.parquet import table_path
from tablewash.sources.stored_table import StoredTable
from tablewash.streaming.aggregates import (
    daily_quality,
    last_known_values,
    read_modes,
    track_modes,
)
from tablewash.streaming.cleaning import clean_stream, deduplicate_stream
from tablewash.streaming.sinks import append_to_parquet, read_upserted, upsert_to_table
from tablewash.streaming.sources import stream_csv, stream_parquet


def stream_clean_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean incoming CSV files using fill values fitted on the main export, and append the rows to a table."""
    output_dir = output_path(spark, work_dir, "live_export")
    fills = load_or_fit_fills(spark, data_dir, f"{output_dir}/fills.json")
    land_new_records(
        spark,
        data_dir,
        f"{output_dir}/inbox",
        StoredTable(spark, f"{output_dir}/landed"),
    )
    raw_stream = stream_csv(spark, f"{escape_glob(output_dir)}/inbox/*", EXPORT_SCHEMA)
    return _append_and_read(
        clean_stream(raw_stream, EXPORT_RULES, fills), f"{output_dir}/permits"
    )


def stream_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the change feed, emitting each change once no matter how late a duplicate arrives."""
    changes = deduplicate_stream(
        _stream_updates(spark, data_dir).select("changed_at", *COLUMNS)
    )
    return _append_and_read(changes, output_path(spark, work_dir, "changes"))


def stream_daily_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain data quality metrics per change date. Late rows update their own date, with no lateness limit."""
    null_counters = {"null_ids": RECORD_ID, "cost_gaps": "estimated_cost"}
    metrics = daily_quality(
        _stream_updates(spark, data_dir),
        "changed_at",
        "loaded_at",
        null_counters,
        RULES.dates,
    )
    return _upsert_and_read(
        metrics, "change_day", output_path(spark, work_dir, "daily_audit")
    )


def stream_current_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each record's current state, forward-filling missing values from its earlier versions."""
    tracked_columns = ["current_status", "issued_date", "revised_cost", "zipcode"]
    updates = parse_date_columns(_stream_updates(spark, data_dir), ["issued_date"])
    current_state = last_known_values(
        updates, RECORD_ID, ["changed_at", "update_id"], ["update_id", *tracked_columns]
    )
    upserted = _upsert_and_read(
        current_state, RECORD_ID, output_path(spark, work_dir, "current_records")
    )
    return upserted.select(RECORD_ID, "update_id", "deliveries", *tracked_columns)


def stream_fill_values(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the mode of each categorical column from the change feed, for use in imputation."""
    path = output_path(spark, work_dir, "modes")
    track_modes(
        drop_null_rows(_stream_updates(spark, data_dir), [RECORD_ID]), RULES.modes, path
    ).awaitTermination()
    return read_modes(spark, path)


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "permit_updates"))


def _append_and_read(rows: DataFrame, path: str) -> DataFrame:
    append_to_parquet(rows, path).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _upsert_and_read(rows: DataFrame, key: str, path: str) -> DataFrame:
    upsert_to_table(rows, [key], path).awaitTermination()
    return read_upserted(rows.sparkSession, [key], path)
