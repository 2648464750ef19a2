"""Versioned Parquet tables with atomic batch commits, so they stay readable after an interrupted write.

Each batch is written to a new directory under ``data``. It becomes visible only when listed in the
next manifest under ``versions``, which also records the batches applied so far.
Files are never modified in place or deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.cells import quoted
from tablewash.operators.duplicates import latest_per_key
from tablewash.sources.files import (
    is_file,
    list_names,
    escape_glob,
    publish_json,
    read_json,
    size_in_bytes,
)

_MAX_CHANGE_FOLDERS = 16
_COMPACTION_THRESHOLD = 0.25


class StoredTable:
    """A snapshot of a table's latest committed version, as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        latest_version = self._last_version_number()
        self._version = (
            read_json(spark, self._version_path(latest_version))
            if latest_version
            else {"number": 0}
        )

    @property
    def exists(self) -> bool:
        """Whether at least one version has been committed."""
        return self._version["number"] > 0

    @property
    def folders(self) -> list[str]:
        """The data directories in this version, relative to the table path, oldest first."""
        return self._version.get("folders", [])

    @property
    def batches(self) -> list[dict[str, Any]]:
        """The metadata recorded by the writer for each applied batch, oldest first."""
        return self._version.get("batches", [])

    @property
    def schema(self) -> StructType:
        """The table schema."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return StructType.fromJson(json.loads(self._version["schema"]))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read_folders(self.folders)

    def write_folder(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Stage rows in a new data directory, which readers ignore until it is committed."""
        folder = f"data/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def commit(
        self,
        folders: Sequence[str],
        schema: StructType,
        batch_metadata: dict[str, Any] | None = None,
    ) -> None:
        """Atomically commit a new version consisting of ``folders``, recording the batch metadata if given."""
        manifest = {
            "number": self._version["number"] + 1,
            "folders": list(folders),
            "batches": (
                [*self.batches, batch_metadata] if batch_metadata else self.batches
            ),
            "schema": schema.json(),
        }
        publish_json(self.spark, manifest, self._version_path(manifest["number"]))
        self._version = manifest

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self.commit([self.write_folder(rows)], rows.schema)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned data paths, for a retention job to delete once no reader needs them."""
        used = {folder.split("/")[1] for folder in self.folders}
        return [
            f"{self.path}/data/{name}"
            for name in list_names(self.spark, f"{self.path}/data")
            if name not in used
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010}.json"

    def _last_version_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""

        def is_missing(number: int) -> bool:
            return not is_file(self.spark, self._version_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(f"{self.path}/{folder}") for folder in folders)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one current row per key: the latest by ``order``.

    The first directory is the base and each later one holds a batch of changed rows, so the cost
    of an upsert scales with the batch rather than the table. Changes are resolved at read time
    and compacted as they accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[Column | str],
    ) -> None:
        super().__init__(spark, path)
        self.keys, self.order = keys, order

    def read(self) -> DataFrame:
        """Read the current rows, scanning the base once in a full outer join with the latest change per key."""
        base_df = self._read_folders(self.folders[:1])
        if len(self.folders) == 1:
            return base_df
        changes_df = latest_per_key(
            self._read_folders(self.folders[1:]), self.keys, self.order
        )
        key = F.struct(*map(quoted, self.keys)).alias("key")
        record = F.struct(
            F.struct(*self.order).alias("order"), F.struct("*").alias("row")
        )
        df = base_df.select(key, record.alias("old")).join(
            changes_df.select(key, record.alias("new")), "key", "full"
        )
        keep_old = F.isnull("new") | (F.col("old.order") > F.col("new.order"))
        return df.select(
            F.when(keep_old, F.col("old.row")).otherwise(F.col("new.row")).alias("row")
        ).select("row.*")

    def merge(self, changes_df: DataFrame) -> None:
        """Idempotently upsert a batch, which must have at most one row per key."""
        self.commit([*self.folders, self.write_folder(changes_df)], changes_df.schema)
        self.compact()

    def compact(self, max_change_folders: int = _MAX_CHANGE_FOLDERS) -> None:
        """Compact the change directories once there are more than ``max_change_folders``.

        They are merged into the base if they are large relative to it, and otherwise into a single directory.
        """
        base_folder, *change_folders = self.folders
        if len(change_folders) <= max_change_folders:
            return
        base_bytes, *change_bytes = (
            size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in self.folders
        )
        if sum(change_bytes) >= _COMPACTION_THRESHOLD * base_bytes:
            self.replace(self.read())
        else:
            compacted_df = latest_per_key(
                self._read_folders(change_folders), self.keys, self.order
            )
            self.commit(
                [base_folder, self.write_folder(compacted_df)], compacted_df.schema
            )
