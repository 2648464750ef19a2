"""Incrementally load stored tables from a feed, with one batch per load month.

Each batch is committed separately, oldest first, and recorded in the table's metadata. Later runs
skip committed batches, so reruns are idempotent and an interrupted run resumes where it left off.
Pending batches are computed together, so backfilling a year reads the feed and the table once
instead of twelve times.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablewash.functions.cells import column, quoted, row_digest
from tablewash.operators.columns import select_columns
from tablewash.operators.duplicates import latest_per_key
from tablewash.sources.files import escape_glob
from tablewash.sources.memory import create_small_df
from tablewash.sources.stored_table import KeyedTable, StoredTable

DIGEST = "_digest"
_BATCH_NO = "_batch_no"


@dataclass(frozen=True)
class Feed:
    """Incoming rows, with the names of their unique ID and load timestamp columns."""

    rows: DataFrame
    id_column: str
    loaded_column: str

    @property
    def load_month(self) -> Column:
        """The first day of the month in which a row was loaded."""
        return F.trunc(column(self.loaded_column).cast("date"), "month").alias(
            "load_month"
        )


@dataclass(frozen=True, order=True)
class _Batch:
    """One month of the feed. The row count and checksum distinguish a replay from a month with late-arriving rows."""

    month: str
    delivered: int
    checksum: int


def start_distinct_table(table: StoredTable, df: DataFrame) -> None:
    """Initialize a deduplicated table with the distinct rows of ``df``, unless it already exists.

    Each row is stored with its ``DIGEST``, the only column that later appends read.
    """
    if not table.exists:
        table.replace(df.distinct().withColumn(DIGEST, row_digest(df.schema.fields)))


def append_unseen_rows(table: StoredTable, feed: Feed) -> None:
    """Deduplicate the feed and append the rows not already in the table, one batch at a time."""
    if batches := _get_pending_batches(table, feed):
        existing_df = table.read()
        fields = [field for field in existing_df.schema if field.name != DIGEST]
        incoming_df = _select_batch_rows(batches, feed, fields).withColumn(
            DIGEST, row_digest(fields)
        )
        deduped_df = latest_per_key(incoming_df, [DIGEST], [-F.col(_BATCH_NO)])
        _commit_batches(
            table,
            batches,
            deduped_df.join(existing_df.select(DIGEST), DIGEST, "left_anti"),
        )


def append_history(table: StoredTable) -> DataFrame:
    """Return a deduplicated table's ``delivered``, ``appended``, ``skipped`` and running row counts per batch.

    A month that was reprocessed because of late-arriving rows still has one row, with its latest
    delivered count and its total appended count.
    """
    delivered, appended = {}, Counter()
    for entry in table.batches:
        appended[entry["month"]] += entry["stored"]
        # Appended rows count as delivered even if the feed no longer retains them.
        delivered[entry["month"]] = max(entry["delivered"], appended[entry["month"]])
    table_rows = table.read().count() - appended.total()
    history = []
    for month, row_count in sorted(delivered.items()):
        table_rows += appended[month]
        history.append(
            (
                date.fromisoformat(month),
                row_count,
                appended[month],
                row_count - appended[month],
                table_rows,
            )
        )
    schema = "load_month date, delivered bigint, appended bigint, skipped bigint, table_rows bigint"
    return create_small_df(table.spark, history, schema)


def start_keyed_table(
    table: KeyedTable, df: DataFrame, order_by: Sequence[Column | str]
) -> None:
    """Initialize the table with the latest row per key according to ``order_by``, unless it already exists."""
    if not table.exists:
        table.replace(latest_per_key(df, table.keys, order_by))


def merge_changes(table: KeyedTable, feed: Feed) -> None:
    """Upsert the feed batch by batch. Key conflicts are resolved by the table's ordering, not by arrival order."""
    if batches := _get_pending_batches(table, feed):
        changes_df = _select_batch_rows(batches, feed, table.schema.fields)
        _commit_batches(
            table,
            batches,
            latest_per_key(changes_df, [*table.keys, _BATCH_NO], table.order),
        )
    table.compact()


def _get_pending_batches(table: StoredTable, feed: Feed) -> list[_Batch]:
    """Return the feed's uncommitted batches, oldest first. Collects one row per month to the driver."""
    checksum = F.bit_xor(F.xxhash64(quoted(feed.id_column)))
    monthly_stats = (
        feed.rows.groupBy(feed.load_month.cast("string"))
        .agg(F.count("*"), checksum)
        .collect()
    )
    if any(month is None for month, *_ in monthly_stats):
        raise ValueError(f"Every delivery needs a value in {feed.loaded_column}")
    committed = {
        _Batch(entry["month"], entry["delivered"], entry["checksum"])
        for entry in table.batches
    }
    return sorted({_Batch(*row) for row in monthly_stats} - committed)


def _select_batch_rows(
    batches: Sequence[_Batch], feed: Feed, fields: Sequence[StructField]
) -> DataFrame:
    """Project the batches onto the table's schema. Reject type mismatches, which would make the table unreadable."""
    table_types = {field.name: field.dataType.simpleString() for field in fields}
    feed_types = dict(feed.rows.dtypes)
    if mismatched := {
        name: dtype
        for name, dtype in table_types.items()
        if feed_types.get(name) != dtype
    }:
        raise ValueError(f"The deliveries do not have the table's columns {mismatched}")
    batch_no = F.array_position(
        F.lit([batch.month for batch in batches]), feed.load_month.cast("string")
    )
    return select_columns(
        feed.rows.withColumn(_BATCH_NO, batch_no), [*table_types, _BATCH_NO]
    ).filter(F.col(_BATCH_NO) > 0)


def _commit_batches(
    table: StoredTable, batches: Sequence[_Batch], df: DataFrame
) -> None:
    """Write the rows partitioned by batch, then commit the partitions to the table one at a time."""
    parent_dir = table.write_folder(df, partition_by=_BATCH_NO)
    written_df = table.spark.read.schema(df.schema).parquet(
        escape_glob(f"{table.path}/{parent_dir}")
    )
    row_counts = dict(written_df.groupBy(_BATCH_NO).count().collect())
    for batch_no, batch in enumerate(batches, 1):
        new_dirs = (
            [f"{parent_dir}/{_BATCH_NO}={batch_no}"] if batch_no in row_counts else []
        )
        table.commit(
            [*table.folders, *new_dirs],
            table.schema,
            {**asdict(batch), "stored": row_counts.get(batch_no, 0)},
        )
