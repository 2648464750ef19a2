"""Compute lower medians: the value at rank ceil(n/2) of n ascending values, without interpolation.

Spark's exact percentile functions buffer all of a group's values in one task's memory. This module
computes medians from value counts instead, and each task sorts only a bounded share of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField

from tablewash.functions.cells import quoted, nan_to_null
from tablewash.operators.sketches import SKETCH_ACCURACY
from tablewash.operators.skew import SLICE, null_safe_join, with_range_slices
from tablewash.sources.scratch import materialize, materialize_counted

_MARGIN = 4 / SKETCH_ACCURACY
MIDDLE_FRACTIONS = (0.5 - _MARGIN, 0.5, 0.5 + _MARGIN)
_MAX_VALUES_PER_TASK = 200_000
_RANK = "_rank"


def lower_medians(
    counts: DataFrame, keys: Sequence[str], *, most_values: float | None = None
) -> DataFrame:
    """Return each group's lower median, using :func:`lower_quantiles` at 0.5."""
    return lower_quantiles(counts, keys, 0.5, most_values=most_values)


def lower_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantile: Column | float,
    *,
    most_values: float | None = None,
) -> DataFrame:
    """Return the ``keys`` and the ``value_text`` at rank ``ceil(quantile * n)`` of each group's ``n`` non-null values.

    If a group may be too large for one task, the counts are range-partitioned into slices. The
    per-slice totals identify the slice containing the target rank, and only that slice is ranked.

    Args:
        counts: DataFrame with the ``keys``, a sortable ``value``, its ``value_text`` and ``occurrences``.
        quantile: A number, or an expression over the keys.
        most_values: A guaranteed upper bound on rows per group. If omitted, ``counts`` is materialized and counted.
    """
    counts = counts.filter(F.isnotnull("value"))
    if most_values is None:
        counts, most_values = materialize_counted(counts, "value-counts")
    if most_values <= _MAX_VALUES_PER_TASK:
        candidates = _with_target_rank(counts, keys, quantile)
    else:
        sliced = with_range_slices(counts, [*keys, "value"])
        candidates = null_safe_join(
            sliced, _find_quantile_slices(sliced, keys, quantile), [*keys, SLICE]
        )
    return _select_row_at_rank(candidates, keys, "value").select(
        *map(quoted, keys), "value_text"
    )


def running_medians(
    counts: DataFrame, keys: Sequence[str], periods: Column, *, most_values: float
) -> DataFrame:
    """Compute :func:`lower_medians` as of each ``period`` in an array, over counts with ``since <= period``.

    For high-cardinality input, only the per-slice totals are replicated across periods. Individual
    values are replicated only for the slice that contains a period's median.
    """
    counts = counts.filter(F.isnotnull("value"))
    period_keys = ["period", *keys]
    in_window = F.col("since") <= F.col("period")
    if most_values <= _MAX_VALUES_PER_TASK:
        candidates = _with_target_rank(
            counts.withColumn("period", F.explode(periods)).filter(in_window),
            period_keys,
        )
    else:
        sliced = with_range_slices(counts, [*keys, "value"])
        totals = (
            _sum_occurrences(sliced, [*keys, SLICE, "since"])
            .withColumn("period", F.explode(periods))
            .filter(in_window)
        )
        candidates = null_safe_join(
            sliced, _find_quantile_slices(totals, period_keys), [*keys, SLICE]
        ).filter(in_window)
    return _select_row_at_rank(candidates, period_keys, "value").select(
        *map(quoted, period_keys), "value_text"
    )


def _sum_occurrences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*map(quoted, keys)).agg(
        F.sum("occurrences").alias("occurrences")
    )


def _with_target_rank(
    counts: DataFrame, keys: Sequence[str], quantile: Column | float = 0.5
) -> DataFrame:
    group_size = F.sum("occurrences").over(Window.partitionBy(*map(quoted, keys)))
    return counts.withColumn(_RANK, F.ceil(group_size * quantile))


def _find_quantile_slices(
    sliced: DataFrame, keys: Sequence[str], quantile: Column | float = 0.5
) -> DataFrame:
    """Return the slice containing each group's quantile, and the quantile's rank within that slice.

    The result is materialized so that Spark knows its size and, if it is small, can join it without
    reshuffling the counts.
    """
    totals = _with_target_rank(_sum_occurrences(sliced, [*keys, SLICE]), keys, quantile)
    return materialize(
        _select_row_at_rank(totals, keys, SLICE).drop("occurrences"), "middle-slices"
    )


def _select_row_at_rank(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Select each group's row whose occurrences span the target rank, and make the rank relative to that row."""
    window = (
        Window.partitionBy(*map(quoted, keys))
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_offset = F.sum("occurrences").over(window) - F.col("occurrences")
    return counts.withColumn(_RANK, F.col(_RANK) - rank_offset).filter(
        F.col(_RANK).between(1, F.col("occurrences"))
    )


@dataclass(frozen=True)
class MedianSketch:
    """A column's approximate median and its bounds, from a single-pass quantile sketch.

    ``estimate`` is an observed value close in rank to the true median, which always lies in ``[low, high]``.
    """

    field: StructField
    observed: int
    low: float
    estimate: float
    high: float

    @property
    def is_usable(self) -> bool:
        """Whether the sketch values are lossless. It stores doubles, which lose precision for wider types."""
        if isinstance(self.field.dataType, LongType):
            return max(abs(self.low), abs(self.high)) < 2**53
        return not isinstance(self.field.dataType, DecimalType)

    def narrowed(self) -> Column:
        """Clamp the column to ``[low, high]``, preserving the median with about 1% of the distinct values."""
        value = nan_to_null(self.field)
        if not self.is_usable:
            return value
        low, high = (
            F.lit(bound).cast(self.field.dataType) for bound in (self.low, self.high)
        )
        return F.when(value < low, low).when(value > high, high).otherwise(value)

    @property
    def most_values(self) -> float:
        """Upper bound on the cardinality of :meth:`narrowed`."""
        return (
            2 * (_MARGIN + 2 / SKETCH_ACCURACY) * self.observed + 2
            if self.is_usable
            else self.observed
        )
