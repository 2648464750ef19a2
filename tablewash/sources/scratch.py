"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result reused across several passes is written once as Parquet. Unlike a cache, it survives
executor loss, lets later passes prune columns, and gives Spark accurate size statistics for
choosing a join strategy.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.session import session_settings
from tablewash.sources.files import escape_glob, locate

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are not reused once a table is materialized. By default they remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list["Scratch"] | None] = ContextVar("scratch_scope", default=None)


class Scratch:
    """A uniquely named temporary directory, deleted when its ``with`` block or the application exits.

    If ``scoped`` is true, it is also deleted when the enclosing :func:`scratch_scope` exits.
    """

    def __init__(self, spark: SparkSession, label: str, *, scoped: bool = True) -> None:
        self._folder = (
            f"{_shared_root(spark).rstrip('/')}/tablewash-{label}-{uuid4().hex}"
        )
        self._file_system, self._location = locate(spark, self._folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self._stored: dict[DataFrame, str] = {}
        if scoped and (scope := _scope.get()) is not None:
            scope.append(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory."""
        return f"{self._folder}/{name}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Eagerly write the rows to the scratch directory and return a DataFrame that reads them."""
        path = self.path(uuid4().hex)
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(path)
        )
        self._stored[stored_df] = path
        return stored_df

    def store_observed(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call :meth:`store` and also return the named aggregate metrics, computed in the same pass."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Call :meth:`store` and also return the row count."""
        stored_df, metrics = self.store_observed(rows, count=F.count("*"))
        return stored_df, metrics["count"]

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files backing superseded DataFrames returned by :meth:`store`."""
        for df in dfs:
            self._file_system.delete(
                locate(df.sparkSession, self._stored.pop(df))[1], True
            )

    def release(self) -> None:
        """Delete the scratch directory. DataFrames stored in it can no longer be read."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scoped scratch directories created in the block on exit. Write out results before it exits."""
    scratch_dirs: list[Scratch] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch in scratch_dirs:
            scratch.release()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once and truncate their lineage. Valid until the enclosing scope or application exits."""
    return Scratch(rows.sparkSession, label).store(rows)


def materialize_counted(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    return Scratch(rows.sparkSession, label).store_counted(rows)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewash-"))
    return sc.getCheckpointDir()
