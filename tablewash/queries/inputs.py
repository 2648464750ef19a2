"""Input readers and helpers shared by several queries."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.duplicates import distinct_rows
from tablewash.operators.fills import Fill
from tablewash.operators.nulls import drop_null_rows
from tablewash.permits import EXPORT_HEADER, RECORD_ID, RULES
from tablewash.plans.cleaning import fit_fills, load_fills, save_fills
from tablewash.plans.deliveries import Feed
from tablewash.sources.csv import land_records
from tablewash.sources.files import is_file
from tablewash.sources.parquet import read_table
from tablewash.sources.scratch import Scratch, materialize
from tablewash.sources.stored_table import StoredTable


def read_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw permit export."""
    return read_table(spark, data_dir, "permits")


def read_updates(spark: SparkSession, data_dir: str) -> Feed:
    """Read the change feed, in which each row is a full new version of a permit record."""
    return Feed(
        read_table(spark, data_dir, "permit_updates"),
        id_column="update_id",
        loaded_column="loaded_at",
    )


def read_distinct_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the given columns of the deduplicated permit rows with a non-null record id."""
    return distinct_rows(
        drop_null_rows(read_permits(spark, data_dir), [RECORD_ID]), columns
    )


def materialize_distinct_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize :func:`read_distinct_records` so that multiple passes deduplicate only once."""
    return materialize(read_distinct_records(spark, data_dir, *columns), "records")


def load_or_fit_fills(spark: SparkSession, data_dir: str, path: str) -> list[Fill]:
    """Load fill values from ``path``, first fitting them on the export and saving them if the file is missing."""
    if not is_file(spark, path):
        save_fills(spark, fit_fills(read_permits(spark, data_dir), RULES), path)
    return load_fills(spark, path)


def land_export(spark: SparkSession, data_dir: str) -> str:
    """Write ``permit_csv`` to scratch space as CSV files with headers and return their directory."""
    path = Scratch(spark, "export").path("csv")
    land_records(
        read_table(spark, data_dir, "permit_csv"), "csv_text", EXPORT_HEADER, path
    )
    return path


def land_new_records(
    spark: SparkSession, data_dir: str, landing_dir: str, landed_ids: StoredTable
) -> None:
    """Write new ``permit_csv`` records to a new subdirectory of ``landing_dir``, then commit their ids.

    Records already in ``landed_ids`` are skipped. Delivery is at-least-once: a failure between the write and
    the commit lands the same records again, so downstream readers must deduplicate.
    """
    records = read_table(spark, data_dir, "permit_csv")
    new_ids = records.select("line_id")
    with Scratch(spark, "arrivals") as scratch:
        if landed_ids.exists:
            new_ids, new_count = scratch.store_counted(
                new_ids.join(landed_ids.read(), "line_id", "left_anti")
            )
            if not new_count:
                return
            records = records.join(new_ids, "line_id", "left_semi")
        land_records(records, "csv_text", EXPORT_HEADER, f"{landing_dir}/{uuid4().hex}")
        landed_ids.commit(
            [*landed_ids.folders, landed_ids.write_folder(new_ids)], new_ids.schema
        )


def output_path(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the path of the named output under ``work_dir``, or in new scratch space if it is None."""
    return (
        Scratch(spark, "job", scoped=False).path(name)
        if work_dir is None
        else f"{work_dir}/{name}"
    )
