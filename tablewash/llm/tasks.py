"""Utilities for running this package's NumPy code on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path
from typing import Iterator, Tuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.files import write_bytes
from tablewash.sources.scratch import Scratch

SLICE_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = Scratch(spark, "code", scoped=False).path(f"{_PACKAGE.name}-tasks.zip")
    spark.sparkContext.addPyFile(write_bytes(spark, buffer.getvalue(), path))
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
) -> Column:
    """Apply ``func(texts, *other_columns)`` as an Arrow UDF to slices of about ``SLICE_BYTES`` of text.

    A text longer than that is not split. The UDF is marked non-deterministic only to prevent Spark
    from evaluating it a second time when the result is used in a filter.
    """

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in text_slices(arrays[0]):
                yield func(*(array[start:end] for array in arrays))

    ship_package(SparkSession.active())
    return F.arrow_udf(run, return_type).asNondeterministic()(text, *other_columns)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return index ranges that each cover about ``SLICE_BYTES`` of text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size, excluding the last item, is below ``limit``."""
    _, starts = np.unique(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // limit, return_index=True
    )
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that all rows for a key are in the same table."""
    pending = None
    for batch in batches:
        table = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:]
    if pending:
        yield pending
