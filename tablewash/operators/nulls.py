"""Not-null checks for required columns, and the null policy that combines them with the fill rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, unpivot_columns
from tablewash.operators.fills import apply_fills, learn_fills
from tablewash.rules import Rules


def all_not_null(required: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null. NaN and blank strings count as non-null."""
    return reduce(and_, (column(name).isNotNull() for name in required), F.lit(True))


def first_null_column(required: Sequence[str]) -> Column:
    """Return the name of the first required column that is null, or null if there is none."""
    return F.coalesce(
        *(F.when(column(name).isNull(), name) for name in required),
        F.lit(None).cast("string")
    )


def drop_null_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Columns missing from the schema are skipped."""
    return df.filter(all_not_null([name for name in required if name in df.columns]))


def apply_null_policy(
    df: DataFrame,
    rules: Rules,
    *,
    exact_medians: bool = False,
    null_competes: bool = True
) -> DataFrame:
    """Drop rows missing a required value, then impute the remaining rows from their own statistics."""
    valid_df = drop_null_rows(df, rules.required)
    return apply_fills(
        valid_df,
        learn_fills(
            valid_df, rules, exact_medians=exact_medians, null_competes=null_competes
        ),
    )


def null_drop_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count dropped rows per required column, attributing each row to the first rule it violates.

    Returns:
        One row per column with at least one drop: ``column_name``, ``rule_no``, ``rows_dropped``, and
        the ``rows_left`` after this rule and all preceding ones.
    """

    def build_rule_metrics(name: str) -> dict[str, Column]:
        preceding_columns = required[: required.index(name)]
        remaining_count = F.count_if(all_not_null([*preceding_columns, name]))
        return {
            "rule_no": F.lit(len(preceding_columns) + 1),
            "rows_dropped": F.count_if(all_not_null(preceding_columns))
            - remaining_count,
            "rows_left": remaining_count,
        }

    return df.agg(unpivot_columns(required, build_rule_metrics)).filter(
        F.col("rows_dropped") > 0
    )
