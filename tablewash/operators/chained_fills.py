"""Iterative imputation of non-negative measures using chained least-squares regressions.

Regressions are fitted on ``z = ln(1 + x)``. For each fit, Spark aggregates the rows into a small Gram
matrix, and only that matrix is collected. Complete rows never change and are aggregated once; the
iterations read only the distinct rows with missing values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, finite_or_null, count_true
from tablewash.operators.duplicates import count_duplicates
from tablewash.operators.nulls import all_not_null
from tablewash.sources.scratch import materialize

_MIN_NONZERO_FILL = 0.01
_WEIGHT = "_weight"


@dataclass(frozen=True)
class _Measure:
    """Temporary columns for one measure. Both hold z centered on its observed ``mean`` for numerical stability."""

    name: str
    mean: float

    @property
    def observed(self) -> str:
        return f"_observed_{self.name}"

    @property
    def current(self) -> str:
        return f"_current_{self.name}"


def fill_chained(df: DataFrame, columns: Sequence[str], sweeps: int = 5) -> DataFrame:
    """Impute null, NaN, infinite and negative values in ``columns``, and count them per row in ``gaps``.

    Missing values are initialized to their column's mean z. Each sweep regresses every column in turn on
    the current values of the others, using the rows where it was observed, and replaces its missing
    values with the predictions, clipped at zero. Observed values are returned unchanged, as doubles.

    The input is scanned more than once, so it should be materialized or cheap to recompute.
    """
    means = df.agg(
        *(F.avg(F.log1p(_non_negative_or_null(name))) for name in columns)
    ).first()
    measures = [_Measure(name, mean or 0.0) for name, mean in zip(columns, means)]
    observed = [measure.observed for measure in measures]
    df = df.withColumns(
        {
            measure.observed: F.log1p(_non_negative_or_null(measure.name))
            - measure.mean
            for measure in measures
        }
    )
    initial = {
        measure.current: F.coalesce(column(measure.observed), F.lit(0.0))
        for measure in measures
    }

    sums = _cross_product_sums(measures)
    complete_gram = _collect_gram_matrix(
        df.filter(all_not_null(observed)).withColumns({**initial, _WEIGHT: F.lit(1)}),
        sums,
    )
    incomplete_df = count_duplicates(
        df.filter(~all_not_null(observed)).select(*map(column, observed)), _WEIGHT
    )
    state_df = materialize(incomplete_df, "gaps").withColumns(initial)
    df = df.withColumns(initial)
    for target in measures * sweeps:
        gram = complete_gram + _collect_gram_matrix(
            state_df.filter(column(target.observed).isNotNull()), sums
        )
        imputed = F.coalesce(
            column(target.observed), _predict_least_squares(gram, target, measures)
        )
        state_df = state_df.withColumn(target.current, imputed)
        df = df.withColumn(target.current, imputed)

    results = {
        measure.name: F.coalesce(
            _non_negative_or_null(measure.name), _inverse_transform(measure)
        )
        for measure in measures
    }
    missing_count = count_true([column(name).isNull() for name in observed])
    return df.withColumns({**results, "gaps": missing_count}).drop(*observed, *initial)


def _non_negative_or_null(name: str) -> Column:
    value = finite_or_null(column(name))
    return F.when(value >= 0, value)


def _inverse_transform(measure: _Measure) -> Column:
    value = F.expm1(column(measure.current) + measure.mean)
    return F.when(value < _MIN_NONZERO_FILL, 0.0).otherwise(value)


def _cross_product_sums(measures: Sequence[_Measure]) -> Column:
    """Build the aggregate for the lower triangle of the weighted Gram matrix of the intercept and current values."""
    terms = [F.lit(1.0), *(column(measure.current) for measure in measures)]
    weighted = [term * F.col(_WEIGHT) for term in terms]
    return F.array(
        *(
            F.array(*(F.sum(left * right) for right in terms[: i + 1]))
            for i, left in enumerate(weighted)
        )
    )


def _collect_gram_matrix(df: DataFrame, sums: Column) -> np.ndarray:
    [(lower_triangle,)] = df.agg(sums).collect()
    matrix = np.zeros((len(lower_triangle), len(lower_triangle)))
    for i, row in enumerate(lower_triangle):
        matrix[i, : i + 1] = matrix[: i + 1, i] = [value or 0.0 for value in row]
    return matrix


def _predict_least_squares(
    gram: np.ndarray, target: _Measure, measures: Sequence[_Measure]
) -> Column:
    """Predict the target from the other measures by least squares, using the minimum-norm solution if not unique."""
    target_index = measures.index(target) + 1
    features = [i for i in range(len(gram)) if i != target_index]
    intercept, *slopes = np.linalg.lstsq(
        gram[np.ix_(features, features)], gram[features, target_index]
    )[0].tolist()
    predictors = [column(measure.current) for measure in measures if measure != target]
    prediction = sum(
        (predictor * slope for predictor, slope in zip(predictors, slopes)),
        F.lit(intercept),
    )
    return F.greatest(prediction, F.lit(-target.mean))
