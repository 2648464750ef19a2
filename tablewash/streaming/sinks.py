"""Streaming sinks that write to stored tables.

Each query stores its checkpoint and state in the table directory, so restarting it on the same
path resumes without losing or duplicating rows. By default a query processes all available data
and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewash.session import session_settings
from tablewash.sources.stored_table import KeyedTable

Trigger = Mapping[str, object]

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_BATCH_ID = "_batch_id"

# These jobs accept arbitrarily late data, so no watermark evicts their state. RocksDB keeps state
# on disk instead of the heap, and changelog checkpointing uploads only each micro-batch's changes.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_parquet(
    df: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each row exactly once to a directory readable with ``spark.read.parquet``."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        path,
        trigger,
    )


def for_each_update(
    agg_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call ``write_batch`` with the aggregates updated by each micro-batch. A batch may be replayed."""
    return _start_query(
        agg_df.sparkSession,
        agg_df.writeStream.outputMode("update").foreachBatch(write_batch),
        path,
        trigger,
    )


def upsert_to_table(
    agg_df: DataFrame, keys: Sequence[str], path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert an aggregation grouped by ``keys`` into a table, writing only the rows each micro-batch updated.

    Rows hold full aggregate values rather than deltas, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(agg_df.sparkSession, path, keys, [_BATCH_ID])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.withColumn(_BATCH_ID, F.lit(batch_id).cast("bigint")))

    return for_each_update(agg_df, upsert_batch, path, trigger)


def read_upserted(spark: SparkSession, keys: Sequence[str], path: str) -> DataFrame:
    """Read the current rows of a table written by :func:`upsert_to_table`, even while the stream is running."""
    return KeyedTable(spark, path, keys, [_BATCH_ID]).read().drop(_BATCH_ID)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Trigger
) -> StreamingQuery:
    """Start the query with RocksDB state unless the session overrides it, then restore the session config."""
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
