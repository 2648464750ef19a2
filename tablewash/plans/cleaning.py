"""Rule-driven cleaning of a single table.

The steps are: standardize column names, deduplicate, drop columns, parse dates, drop rows missing
a required value, impute nulls, and sort the columns by name. Deduplication compares the raw values
of all columns, so rows that only become identical after cleaning are retained.

The input is read and shuffled once, regardless of the number of rules. That pass materializes the
distinct rows and collects audit metrics; fill values are computed from only the columns that need them.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tablewash.functions.cells import column, quoted, total
from tablewash.functions.numbers import is_number, try_cast_text
from tablewash.operators.columns import (
    bind_rules,
    drop_columns,
    order_columns,
    select_columns,
    standardize_columns,
)
from tablewash.operators.dates import parse_date_columns
from tablewash.operators.duplicates import aggregate_duplicates, distinct_rows
from tablewash.operators.fills import Fill, apply_fills, check_fill_rules, learn_fills
from tablewash.operators.nulls import drop_null_rows, first_null_column
from tablewash.plans.report import CleaningReport, DateCounts
from tablewash.rules import Rules
from tablewash.sources.files import read_json, write_json
from tablewash.sources.scratch import Scratch

# No standardized name starts with an underscore, so these cannot collide with the input columns.
COPIES = "_copies"
_MISSING_REQUIRED = "_lacking"

_log = logging.getLogger(__name__)


def unparsed_column_name(name: str) -> str:
    """Return the name of the trace column holding the raw text of dates or numbers that failed to parse."""
    return f"_unparsed_{name}"


@dataclass(frozen=True)
class Cleaning:
    """The result of :func:`clean`.

    Its DataFrames are backed by the shared checkpoint directory until the application ends. Use it
    as a context manager to release that storage sooner.

    Attributes:
        rows: The cleaned table.
        report: The audit report, including the fill values actually applied to ``rows``.
        trace: The deduplicated rows with dates parsed, before null handling. Also includes
            ``COPIES`` and one :func:`unparsed_column_name` column per date column.
        rules: The rules that apply to the trace, using standardized column names.
    """

    rows: DataFrame
    report: CleaningReport
    trace: DataFrame
    rules: Rules
    _scratch: Scratch

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._scratch.release()


def clean(
    df: DataFrame,
    rules: Rules,
    *,
    exact_medians: bool = False,
    carry: Sequence[str] | None = None,
    origin: Sequence[str] = (),
    numbers: Iterable[StructField] = (),
) -> Cleaning:
    """Apply the cleaning rules to a table and audit the run.

    Args:
        df: Any batch DataFrame, with its raw column names.
        rules: The cleaning rules, using raw or standardized column names.
        exact_medians: Impute with exact lower medians, which are deterministic across runs.
        carry: Standardized names of the columns without a rule to pass through; all by default.
            Deduplication still compares every column, and the report is unaffected.
        origin: Standardized names of row lineage columns. They are ignored when comparing rows,
            and the duplicate with the lowest value in the first of them is retained.
        numbers: Numeric types to cast string columns to after deduplication, by standardized name.
            Values that fail to cast become null and are counted in the report.

    Raises:
        RuleError: Before any data is read, if a rule references a missing column or one of an incompatible type.
    """
    bound_rules = bind_rules(rules, df.columns)
    numeric_types = {field.name: field.dataType for field in numbers}
    trace_df, output_cols, active_rules = _deduplicate_and_parse(
        df, bound_rules, carry, origin, numeric_types
    )
    scratch = Scratch(df.sparkSession, "clean")
    # Observe the metrics in the final stage of the write, where Spark counts a retried task only once.
    cast_error_counts = {
        unparsed_column_name(name): F.count(quoted(unparsed_column_name(name)))
        for name in numeric_types
    }
    trace_df, metrics = scratch.store_observed(
        trace_df, **_audit_counts(active_rules), **cast_error_counts
    )
    non_numbers = {name: metrics[unparsed_column_name(name)] for name in numeric_types}
    report = replace(
        _build_report(df, bound_rules, active_rules, metrics), non_numbers=non_numbers
    )

    retained_df = drop_null_rows(trace_df, active_rules.required)
    null_counts = {name: metrics[f"gaps {name}"] for name in active_rules.filled}
    fills = learn_fills(
        retained_df, active_rules, exact_medians=exact_medians, nulls=null_counts
    )
    for fill in fills:
        _log.info(
            "Filling %d nulls of %s with %r (%s)",
            fill.nulls,
            fill.column,
            fill.value,
            fill.method,
        )
    cleaned_df = select_columns(apply_fills(retained_df, fills), sorted(output_cols))
    return Cleaning(
        cleaned_df,
        replace(report, fills=fills),
        trace_df.drop(_MISSING_REQUIRED),
        active_rules,
        scratch,
    )


def _deduplicate_and_parse(
    df: DataFrame,
    bound_rules: Rules,
    carry: Sequence[str] | None,
    origin: Sequence[str],
    numbers: Mapping[str, DataType],
) -> tuple[DataFrame, list[str], Rules]:
    """Return the deduplicated and parsed rows, the output column names, and the rules for those columns."""
    df = standardize_columns(df)
    output_cols = [name for name in df.columns if name not in bound_rules.drop]
    active_rules = bound_rules.restricted_to(output_cols)
    if carry is not None:
        output_cols = [
            name
            for name in output_cols
            if name in {*carry, *active_rules.columns, *origin, *numbers}
        ]
    dedup_cols, keep_cols = (
        [name for name in cols if name not in origin]
        for cols in (df.columns, output_cols)
    )
    origin_aggs = {name: F.min_by(quoted(name), quoted(origin[0])) for name in origin}
    deduped_df = aggregate_duplicates(
        df, dedup_cols, keep_cols, {COPIES: F.count("*"), **origin_aggs}
    )
    trace_df = _with_parsed_text(deduped_df, active_rules, numbers)
    check_fill_rules(trace_df, active_rules)
    return (
        trace_df.withColumn(
            _MISSING_REQUIRED, first_null_column(active_rules.required)
        ),
        output_cols,
        active_rules,
    )


def _with_parsed_text(
    df: DataFrame, rules: Rules, numbers: Mapping[str, DataType]
) -> DataFrame:
    columns = [*rules.dates, *numbers]
    raw_text_df = df.withColumns(
        {unparsed_column_name(name): column(name).cast("string") for name in columns}
    )
    cast_df = raw_text_df.withColumns(
        {
            name: F.when(is_number(column(name)), try_cast_text(column(name), dtype))
            for name, dtype in numbers.items()
        }
    )
    return parse_date_columns(cast_df, rules.dates, rules.date_layouts).withColumns(
        {
            unparsed_column_name(name): F.when(
                column(name).isNull(), column(unparsed_column_name(name))
            )
            for name in columns
        }
    )


def _audit_counts(rules: Rules) -> dict[str, Column]:
    missing_required = F.col(_MISSING_REQUIRED)
    return {
        "initial rows": total(COPIES),
        "unique rows": F.count("*"),
        **{f"parsed {name}": F.count(quoted(name)) for name in rules.dates},
        **{
            f"unparsed {name}": F.count(quoted(unparsed_column_name(name)))
            for name in rules.dates
        },
        **{
            f"lacking {name}": F.count_if(missing_required == name)
            for name in rules.required
        },
        **{
            f"gaps {name}": F.count_if(
                missing_required.isNull() & column(name).isNull()
            )
            for name in rules.filled
        },
    }


def _build_report(
    df: DataFrame, bound_rules: Rules, active_rules: Rules, metrics: Mapping[str, int]
) -> CleaningReport:
    """Build and log the audit report for all steps before imputation."""
    report = CleaningReport(
        initial_rows=metrics["initial rows"],
        unique_rows=metrics["unique rows"],
        initial_columns=len(df.columns),
        columns_dropped=bound_rules.drop,
        dates={
            name: DateCounts(metrics[f"parsed {name}"], metrics[f"unparsed {name}"])
            for name in active_rules.dates
        },
        null_drops={
            name: drop_count
            for name in active_rules.required
            if (drop_count := metrics[f"lacking {name}"])
        },
        fills=[],
    )
    _log.info(
        "Read %d rows and removed %d repeats",
        report.initial_rows,
        report.duplicates_removed,
    )
    _log.info(
        "Dropped %d of %d columns", len(report.columns_dropped), report.initial_columns
    )
    for name, date_counts in report.dates.items():
        _log.info(
            "Parsed %d dates of %s, and failed on %d",
            date_counts.successes,
            name,
            date_counts.errors,
        )
    for name, drop_count in report.null_drops.items():
        _log.info("Dropped %d rows without %s", drop_count, name)
    return report


def audit(
    df: DataFrame, rules: Rules, *, exact_medians: bool = False
) -> CleaningReport:
    """Return the :func:`clean` report without the cleaned rows.

    Only columns with rules are materialized. Without fill rules, one aggregation is enough and nothing is written.
    """
    if rules.filled:
        with clean(df, rules, exact_medians=exact_medians, carry=()) as result:
            return result.report
    bound_rules = bind_rules(rules, df.columns)
    trace_df, _, active_rules = _deduplicate_and_parse(
        df, bound_rules, carry=(), origin=(), numbers={}
    )
    metrics = trace_df.agg(
        *(expr.alias(name) for name, expr in _audit_counts(active_rules).items())
    ).first()
    return _build_report(df, bound_rules, active_rules, metrics.asDict())


def fit_fills(df: DataFrame, rules: Rules) -> list[Fill]:
    """Compute fill values (constants, exact medians and modes) from the retained rows, for reuse on new data."""
    bound_rules = bind_rules(rules, df.columns)
    fit_rules = bound_rules.restricted_to(
        name
        for name in [*bound_rules.required, *bound_rules.filled]
        if name not in bound_rules.drop
    )
    if not fit_rules.filled:
        return []
    parsed_df = parse_date_columns(
        distinct_rows(standardize_columns(df), fit_rules.columns),
        fit_rules.dates,
        fit_rules.date_layouts,
    )
    check_fill_rules(parsed_df, fit_rules)
    with Scratch(df.sparkSession, "fit") as scratch:
        retained_df = drop_null_rows(scratch.store(parsed_df), fit_rules.required)
        return learn_fills(
            retained_df, fit_rules, exact_medians=True, complete_columns=True
        )


def save_fills(spark: SparkSession, fills: Iterable[Fill], path: str) -> None:
    """Write fill values as a single JSON document, overwriting any existing one."""
    write_json(spark, [asdict(fill) for fill in fills], path)


def load_fills(spark: SparkSession, path: str) -> list[Fill]:
    """Read the fill values written by :func:`save_fills`."""
    return [Fill(**entry) for entry in read_json(spark, path)]


def clean_with_fills(df: DataFrame, rules: Rules, fills: Iterable[Fill]) -> DataFrame:
    """Apply every step of :func:`clean` except deduplication, using precomputed fill values.

    Rows are processed independently, so this needs no shuffle and works on streaming DataFrames.
    """
    bound_rules = bind_rules(rules, df.columns)
    pruned_df = drop_columns(standardize_columns(df), bound_rules.drop)
    parsed_df = parse_date_columns(
        pruned_df, bound_rules.dates, bound_rules.date_layouts
    )
    check_fill_rules(parsed_df, bound_rules.restricted_to(parsed_df.columns))
    return order_columns(
        apply_fills(drop_null_rows(parsed_df, bound_rules.required), fills)
    )
