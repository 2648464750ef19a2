"""Detect invalid amounts and per-group outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, finite_or_null, quoted, unpivot_columns
from tablewash.operators.frequencies import value_counts
from tablewash.operators.medians import lower_quantiles
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize

_QUARTILES = {"lower_quartile": 0.25, "upper_quartile": 0.75}
_ROUNDING_TOLERANCE = 1e-9


def find_amount_outliers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    carry: Sequence[str],
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return one row per outlier or invalid value in columns of positive, long-tailed amounts. Nulls are ignored.

    The thresholds are Tukey's fences on a log scale, based on the exact quartiles of each group's finite,
    positive amounts. The input is scanned more than once, so it should be materialized.

    Returns:
        The ``carry`` and ``by`` columns, ``column_name``, the ``amount``, the ``reason`` (``not_finite``,
        ``not_positive``, ``low`` or ``high``), and the group's ``lower_quartile`` and ``upper_quartile``.
    """
    valid_df = df.withColumns(
        {
            name: F.when(column(name) > 0, finite_or_null(column(name)))
            for name in columns
        }
    )
    counts = value_counts(valid_df, columns, by).withColumn(
        "_share", F.explode(F.lit(list(_QUARTILES.values())))
    )
    keys = [*by, "column_name"]
    quantile = F.col("_share")
    value = F.col("value_text").cast("double")
    pivot_exprs = (
        F.max(F.when(quantile == target, value)).alias(name)
        for name, target in _QUARTILES.items()
    )
    quartiles = (
        lower_quantiles(counts, [*keys, "_share"], quantile)
        .groupBy(*map(quoted, keys))
        .agg(*pivot_exprs)
    )

    long_df = df.select(
        *map(quoted, [*carry, *by]),
        unpivot_columns(columns, lambda name: {"amount": column(name)})
    )
    amount, q1, q3 = map(F.col, ["amount", *_QUARTILES])
    fence_factor = (q3 / q1) ** iqr_multiplier
    reason = (
        F.when(finite_or_null(amount).isNull(), "not_finite")
        .when(amount <= 0, "not_positive")
        .when(amount < q1 / fence_factor * (1 - _ROUNDING_TOLERANCE), "low")
        .when(amount > q3 * fence_factor * (1 + _ROUNDING_TOLERANCE), "high")
    )
    joined = lookup_join(
        long_df.filter(amount.isNotNull()),
        materialize(quartiles, "quartiles"),
        keys,
        "left",
    )
    return joined.select(
        *map(quoted, long_df.columns), reason.alias("reason"), *_QUARTILES
    ).filter(F.isnotnull("reason"))
