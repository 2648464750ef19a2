"""Impute missing values with a single value per column: a constant, the median or the mode.

Learning and applying fill values are separate steps, so the audit reports exactly the values
that were used, and they can be saved for later batches and for streams.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from tablewash.functions.cells import is_floating, quoted, nan_to_null
from tablewash.operators.frequencies import modes, value_counts
from tablewash.operators.medians import MIDDLE_FRACTIONS, MedianSketch, lower_medians
from tablewash.operators.sketches import sketch_quantiles
from tablewash.rules import RuleError, Rules

CONSTANT = "category"
MEDIAN = "median"
MODE = "mode"

FillValue = str | int | float | bool


@dataclass(frozen=True)
class Fill:
    """A column's fill value and its null count in the data the value was learned from.

    The value is JSON-serializable. Dates, timestamps, decimals and infinities are stored as strings.
    """

    column: str
    method: str
    value: FillValue
    nulls: int


def check_fill_rules(df: DataFrame, rules: Rules) -> None:
    """Raise a :class:`RuleError` listing every fill rule incompatible with its column's type. Reads no data."""
    types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} has no median"
        for name in rules.medians
        if not isinstance(types[name], NumericType)
    ]
    errors += [
        f"{name} has no mode"
        for name in rules.modes
        if not isinstance(types[name], AtomicType)
        or isinstance(types[name], BinaryType)
    ]
    if to_cast := {
        name: text
        for name, text in rules.constants.items()
        if not isinstance(types[name], StringType)
    }:
        cast_checks = [
            F.lit(text).try_cast(types[name]).isNull() for name, text in to_cast.items()
        ]
        failures = df.sparkSession.sql("VALUES (1)").select(*cast_checks).first()
        errors += [
            f"{name} cannot hold {text!r}"
            for (name, text), failed in zip(to_cast.items(), failures)
            if failed
        ]
    if errors:
        raise RuleError("Fill rules do not suit the column types: " + "; ".join(errors))


def learn_fills(
    df: DataFrame,
    rules: Rules,
    *,
    exact_medians: bool = False,
    complete_columns: bool = False,
    null_competes: bool = True,
    nulls: Mapping[str, int] | None = None,
) -> list[Fill]:
    """Compute all fill values in at most three column-pruned scans, collecting only one value per column.

    The order of precedence is constant, median, then mode. A column gets no fill if it has no
    numeric values for a median, or if its mode is null. Rules for missing columns are skipped.

    Args:
        exact_medians: Use the exact lower median instead of an observed value within a rank error of 0.001.
        complete_columns: Also compute fill values for columns without nulls, for use on other data.
        null_competes: Whether null can be the mode. If false, the most frequent non-null value is used.
        nulls: Precomputed null counts by column. These are not recomputed.
    """
    rules = rules.restricted_to(df.columns)
    check_fill_rules(df, rules)
    nulls = dict(nulls or {})

    def may_need_fill(name: str) -> bool:
        return complete_columns or nulls.get(name) != 0

    sketch_columns = [
        name
        for name in rules.medians
        if may_need_fill(name) and name not in rules.constants
    ]
    counts, sketches = _compute_column_stats(
        df, [name for name in rules.filled if name not in nulls], sketch_columns
    )
    nulls |= counts
    fill_columns = [name for name in rules.filled if may_need_fill(name)]
    sketches = {name: sketches[name] for name in fill_columns if name in sketches}
    sketches_to_refine = [
        sketch for sketch in sketches.values() if exact_medians or not sketch.is_usable
    ]
    mode_columns = [
        name
        for name in rules.modes
        if name in fill_columns and name not in {*rules.constants, *sketches}
    ]
    stats = {name: sketch.estimate for name, sketch in sketches.items()}
    stats |= _compute_medians_and_modes(
        df, sketches_to_refine, mode_columns, null_competes
    )

    fills = []
    for name in fill_columns:
        if name in rules.constants:
            fills.append(Fill(name, CONSTANT, rules.constants[name], nulls[name]))
        elif stats.get(name) is not None:
            value = _to_fill_value(stats[name], df.schema[name].dataType)
            fills.append(
                Fill(name, MEDIAN if name in sketches else MODE, value, nulls[name])
            )
    return fills


def apply_fills(df: DataFrame, fills: Iterable[Fill]) -> DataFrame:
    """Replace missing values with learned or saved fill values."""
    return fill_constants(df, {fill.column: fill.value for fill in fills})


def fill_constants(df: DataFrame, values: Mapping[str, FillValue]) -> DataFrame:
    """Replace nulls and NaNs in the given columns, preserving their types. Supports streaming DataFrames."""
    fill_exprs = {}
    for name, value in values.items():
        field = df.schema[name]
        fill_exprs[name] = F.coalesce(
            nan_to_null(field), F.lit(value).cast(field.dataType.simpleString())
        )
    return df.withColumns(fill_exprs)


def _compute_column_stats(
    df: DataFrame, count_columns: Sequence[str], sketch_columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, MedianSketch]]:
    """Return null counts, and a sketch for each median column with at least one numeric value."""
    null_counts, sketches = {}, {}
    if count_columns:
        row_count, *non_null_counts = df.agg(
            F.count("*"), *(F.count(quoted(name)) for name in count_columns)
        ).first()
        null_counts = {
            name: row_count - count
            for name, count in zip(count_columns, non_null_counts)
        }
    if sketch_columns:
        sketch_rows = sketch_quantiles(
            df, [], sketch_columns, MIDDLE_FRACTIONS
        ).collect()
        sketches = {
            name: MedianSketch(df.schema[name], n, *quantiles)
            for name, n, quantiles in sketch_rows
        }
    return null_counts, sketches


def _compute_medians_and_modes(
    df: DataFrame,
    sketches: Sequence[MedianSketch],
    mode_columns: Sequence[str],
    null_competes: bool,
) -> Mapping[str, str | None]:
    """Compute exact medians and modes from value counts and return them as strings."""
    results = []
    if sketches:
        clamped = df.select(
            *(sketch.narrowed().alias(sketch.field.name) for sketch in sketches)
        )
        bound = max(sketch.most_values for sketch in sketches)
        results.append(
            lower_medians(
                value_counts(clamped, clamped.columns),
                ["column_name"],
                most_values=bound,
            )
        )
    if mode_columns:
        counts = value_counts(df, mode_columns)
        results.append(
            modes(
                counts if null_competes else counts.filter(F.isnotnull("value")),
                ["column_name"],
            )
        )
    return dict(reduce(DataFrame.union, results).collect()) if results else {}


def _to_fill_value(value: str | float, data_type: DataType) -> FillValue:
    if isinstance(data_type, IntegralType):
        return int(value)
    if isinstance(data_type, BooleanType):
        return value == "true"
    if is_floating(data_type) and math.isfinite(float(value)):
        return float(value)
    return str(value)
