"""Group-, row- and cell-level audits that supplement the cleaning report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablewash.functions.cells import (
    column,
    count_true,
    is_floating,
    quoted,
    safe_divide,
    row_digest,
    unpivot_columns,
    nan_to_null,
)
from tablewash.functions.dates import as_date
from tablewash.operators.columns import bind_rules, standardize_columns
from tablewash.operators.dates import parse_date_columns
from tablewash.operators.duplicates import count_duplicates
from tablewash.operators.fills import MEDIAN, Fill, check_fill_rules
from tablewash.operators.nulls import drop_null_rows, all_not_null
from tablewash.plans.cleaning import COPIES, Cleaning, unparsed_column_name
from tablewash.rules import Rules
from tablewash.sources.memory import create_small_df

_CELL_STATES = "_states"
# Cell states: null in the input, failed date parse, NaN or valid. Mode columns also tally null and non-null votes.
_NULL, _LOST, _NAN, _VALUE, _NULL_VOTE, _VOTE = "nlxv01"


def audit_by(result: Cleaning, key: str) -> DataFrame:
    """Return audit counts grouped by the value of ``key`` before imputation. They sum to the report totals."""
    is_retained = all_not_null(result.rules.required)
    date_errors = count_true(
        [column(unparsed_column_name(name)).isNotNull() for name in result.rules.dates]
    )
    null_count = count_true(
        [column(fill.column).isNull() for fill in result.report.fills]
    )
    counts_df = result.trace.groupBy(quoted(key)).agg(
        F.sum(COPIES).alias("initial_rows"),
        F.sum(F.col(COPIES) - 1).alias("duplicates_removed"),
        F.sum(date_errors).alias("date_errors"),
        F.count_if(~is_retained).alias("null_drops"),
        F.count_if(is_retained).alias("final_rows"),
        F.sum(F.when(is_retained, null_count).otherwise(0)).alias("cells_filled"),
    )
    return counts_df.withColumn(
        "retention_rate", 100 * F.col("final_rows") / F.col("initial_rows")
    )


def changed_cells(result: Cleaning, key: str) -> DataFrame:
    """Return one row per date parse failure or imputed cell in the retained rows.

    Returns:
        The key, ``column_name``, the ``action`` (``date_error`` or the fill method), the unparsed
        ``old_text``, and the constant or mode as ``new_text`` or the median as ``new_number``.
    """

    def build_change(
        condition: Column, name: str, action: str, **values: Column
    ) -> Column:
        dtypes = {"old_text": "string", "new_text": "string", "new_number": "double"}
        details = (
            values.get(field, F.lit(None)).cast(dtype).alias(field)
            for field, dtype in dtypes.items()
        )
        return F.when(
            condition,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(action).alias("action"),
                *details,
            ),
        )

    def date_change(name: str) -> Column:
        return build_change(
            column(unparsed_column_name(name)).isNotNull(),
            name,
            "date_error",
            old_text=column(unparsed_column_name(name)),
        )

    def fill_change(fill: Fill) -> Column:
        new_value = {
            "new_number" if fill.method == MEDIAN else "new_text": F.lit(fill.value)
        }
        return build_change(
            nan_to_null(result.trace.schema[fill.column]).isNull(),
            fill.column,
            fill.method,
            **new_value,
        )

    changes = [
        *map(date_change, result.rules.dates),
        *map(fill_change, result.report.fills),
    ] or [build_change(F.lit(False), "", "")]
    retained_df = drop_null_rows(result.trace, result.rules.required)
    return retained_df.select(quoted(key), F.inline(F.array(*changes))).filter(
        F.isnotnull("action")
    )


def removed_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the raw rows that cleaning removes, each with a ``reason`` and a ``rows_removed`` count.

    Duplicates have the reason ``duplicate``. If the deduplicated row is missing a required value,
    its reason is ``null_`` followed by the name of the first such column.
    """
    bound_rules = bind_rules(rules, df.columns)
    deduped_df = count_duplicates(standardize_columns(df), COPIES)

    def build_null_reason(name: str) -> Column:
        value = (
            as_date(deduped_df.schema[name], bound_rules.date_layouts)
            if name in bound_rules.dates
            else column(name)
        )
        return F.when(value.isNull(), f"null_{name}")

    required_cols = [
        name for name in bound_rules.required if name not in bound_rules.drop
    ]
    null_reason = F.coalesce(
        *map(build_null_reason, required_cols), F.lit(None).cast("string")
    )
    removals = F.stack(
        F.lit(2),
        F.lit("duplicate"),
        F.col(COPIES) - 1,
        null_reason,
        F.lit(1).cast("bigint"),
    )
    return (
        deduped_df.select("*", removals.alias("_reason", "_removed"))
        .filter(F.isnotnull("_reason") & (F.col("_removed") > 0))
        .drop(COPIES)
        .toDF(*df.columns, "reason", "rows_removed")
    )


def nulls_before_and_after(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each column's null count and rate before and after cleaning. Dropped columns have null clean metrics.

    Scans the table once without cleaning it, since only the existence of a fill matters, not its value.
    Each distinct row is reduced to a one-character state code per column, plus its mode-imputed columns.
    """
    bound_rules, df = bind_rules(rules, df.columns), standardize_columns(df)
    active_rules = bound_rules.restricted_to(
        name for name in df.columns if name not in bound_rules.drop
    )
    counts_df = _state_and_mode_counts(df, active_rules)

    is_state_row = F.col("column_name") == _CELL_STATES
    is_retained = F.col("kept")
    text = F.col("text")
    cell_states = F.arrays_zip(
        F.lit(df.columns).alias("column_name"), F.split(text, "").alias("state")
    )
    mode_vote = F.array(
        F.struct(
            "column_name",
            F.when(text.isNull(), _NULL_VOTE).otherwise(_VOTE).alias("state"),
        )
    )
    cells_df = counts_df.select(
        "kept",
        "raw",
        "distinct",
        F.inline(F.when(is_state_row, cell_states).otherwise(mode_vote)),
    )

    def count_in_states(states: str, count_col: str = "distinct") -> Column:
        return F.when(
            F.col("state").isin(*states) & (is_retained | (count_col == "raw")),
            F.col(count_col),
        ).otherwise(0)

    all_states = _NULL + _LOST + _NAN + _VALUE
    totals_df = cells_df.groupBy("column_name").agg(
        F.sum(count_in_states(all_states, "raw")).alias("raw_rows"),
        F.sum(count_in_states(_NULL, "raw")).alias("raw_nulls"),
        F.sum(count_in_states(all_states)).alias("kept_rows"),
        F.sum(count_in_states(_NULL + _LOST)).alias("gaps"),
        F.sum(count_in_states(_VALUE)).alias("values"),
        F.max(count_in_states(_VOTE)).alias("most_votes"),
    )
    name = F.col("column_name")
    is_filled = (
        name.isin(list(active_rules.constants))
        | name.isin(list(active_rules.medians)) & (F.col("values") > 0)
        | name.isin(list(active_rules.modes)) & (F.col("most_votes") >= F.col("gaps"))
    )
    is_dropped = name.isin(list(bound_rules.drop))
    clean_nulls = F.when(is_filled, 0).otherwise(F.col("gaps"))
    columns_df = create_small_df(df.sparkSession, zip(df.columns), "column_name string")
    return (
        columns_df.join(totals_df, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "raw_nulls",
            safe_divide("raw_nulls", "raw_rows").alias("raw_share"),
            F.when(~is_dropped, clean_nulls).alias("clean_nulls"),
            F.when(~is_dropped, safe_divide(clean_nulls, "kept_rows")).alias(
                "clean_share"
            ),
        )
    )


def _state_and_mode_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """Count ``raw`` and ``distinct`` rows by ``text`` and ``kept`` for ``_CELL_STATES`` and each mode column."""
    raw_null_flags = {
        unparsed_column_name(name): column(name).isNull() for name in rules.dates
    }
    flagged_df = df.withColumns(
        {**raw_null_flags, "_digest": row_digest(df.schema.fields)}
    )
    parsed_df = parse_date_columns(flagged_df, rules.dates, rules.date_layouts)
    check_fill_rules(parsed_df, rules)

    def encode_state(field: StructField) -> Column:
        value = column(field.name)
        if field.name in rules.dates:
            return (
                F.when(column(unparsed_column_name(field.name)), _NULL)
                .when(value.isNull(), _LOST)
                .otherwise(_VALUE)
            )
        is_nan = F.isnan(value) if is_floating(field.dataType) else F.lit(False)
        return F.when(value.isNull(), _NULL).when(is_nan, _NAN).otherwise(_VALUE)

    states = F.concat(*map(encode_state, df.schema)).alias(_CELL_STATES)
    is_retained = all_not_null(rules.required).alias("_kept")
    deduped_df = parsed_df.groupBy(
        "_digest", states, is_retained, *map(quoted, rules.modes)
    ).agg(F.count("*").alias(COPIES))
    unpivoted = unpivot_columns(
        [_CELL_STATES, *rules.modes], lambda name: {"text": column(name).cast("string")}
    )
    return (
        deduped_df.select(COPIES, F.col("_kept").alias("kept"), unpivoted)
        .groupBy("column_name", "text", "kept")
        .agg(F.sum(COPIES).alias("raw"), F.count("*").alias("distinct"))
    )


def count_dropped_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the 1-based list position (``rule_no``) and non-null count (``values_lost``) of ``columns`` in ``df``."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "rule_no": F.lit(columns.index(name) + 1),
            "values_lost": F.count(quoted(name)),
        }

    if existing_cols := [name for name in columns if name in df.columns]:
        return df.agg(unpivot_columns(existing_cols, build_aggs))
    return create_small_df(
        df.sparkSession, [], "column_name string, rule_no int, values_lost bigint"
    )
