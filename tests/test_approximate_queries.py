"""Check that approximate queries stay within their stated error bounds, using exact results from DuckDB."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tablewash import JobConfig, RuleError, run_job
from tablewash.permits import COLUMNS, MEASURES, RULES
from tablewash.queries import audits, audits_sql, cleaning, csv_exports, fills, profiles
from tablewash.queries.inputs import land_export
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    CSV_PERMITS,
    cleaning_ctes,
    filled,
    not_nan,
)
from tests.helpers import assert_matches_sql, assert_near_rank, assert_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "empty"], indirect=True
)


def query_columns(data_dir, sql):
    relation = run_sql(data_dir, sql)
    rows = relation.fetchall()
    return {name: [row[i] for row in rows] for i, name in enumerate(relation.columns)}


def drop_nulls_and_nans(values):
    return [value for value in values if value is not None and not math.isnan(value)]


def validated_medians_sql(result_df, input_values):
    """Check that each measure's imputed value is close to its median and return the values as a SQL select list."""
    rows = result_df.select(*MEASURES).collect()
    select_exprs = []
    for name, dtype in result_df.select(*MEASURES).dtypes:
        imputed_values = list(
            Counter(drop_nulls_and_nans(row[name] for row in rows))
            - Counter(drop_nulls_and_nans(input_values[name]))
        )
        assert len(imputed_values) == (
            None in input_values[name] and bool(drop_nulls_and_nans(input_values[name]))
        )
        for value in imputed_values:
            assert_near_rank(value, input_values[name], 50)
        select_exprs.append(
            f"{repr(str(imputed_values[0])) if imputed_values else 'NULL'}::{dtype} AS {name}"
        )
    return ", ".join(select_exprs)


@parametrize_datasets
@pytest.mark.parametrize(
    "query, table",
    [(cleaning.clean_table, "permits"), (csv_exports.clean_csv_job, CSV_PERMITS)],
    ids=["table", "csv"],
)
def test_cleaning_is_exact_except_for_approximate_medians(
    spark, data_dir, query, table
):
    result_df = query(spark, data_dir)
    ctes = f"WITH {cleaning_ctes(table)}"
    medians_sql = validated_medians_sql(
        result_df, query_columns(data_dir, f"{ctes} FROM kept")
    )
    imputed_sql = filled("kept", CLEAN_COLUMNS, RULES, "used")
    assert_matches_sql(
        result_df,
        data_dir,
        f"{ctes}, used AS (SELECT * REPLACE ({medians_sql}) FROM fills) {imputed_sql}",
    )


def test_inferred_schema_produces_same_cleaned_values(spark, sample_dir):
    columns = ["record_id", "description", *RULES.dates, *RULES.constants, *RULES.modes]
    expected_sql = (
        f"WITH {cleaning_ctes(CSV_PERMITS)} SELECT {', '.join(columns)} FROM clean"
    )
    assert_matches_sql(
        csv_exports.clean_csv_inferred(spark, sample_dir).select(*columns),
        sample_dir,
        expected_sql,
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_schema_inference_does_not_drop_records(spark, data_dir, tmp_path):
    rules = replace(
        RULES, medians=[name for name in RULES.medians if name != "estimated_cost"]
    )
    result = run_job(
        spark, JobConfig(land_export(spark, data_dir), str(tmp_path / "clean"), rules)
    )
    ids_df = result.rows.selectExpr("bigint(record_id)").distinct()
    assert_matches_sql(
        ids_df,
        data_dir,
        f"SELECT DISTINCT record_id FROM {CSV_PERMITS} WHERE record_id IS NOT NULL",
    )


def test_inferred_cost_column_allows_empty_input_but_rejects_non_numeric_values(
    spark, empty_dir, awkward_dir
):
    assert csv_exports.clean_csv_inferred(spark, empty_dir).count() == 0
    with pytest.raises(RuleError, match="estimated_cost has no median"):
        csv_exports.clean_csv_inferred(spark, awkward_dir)


@parametrize_datasets
def test_approximate_median_imputation(spark, data_dir):
    result_df = fills.impute_median_approx(spark, data_dir)
    medians_sql = validated_medians_sql(
        result_df, query_columns(data_dir, "FROM permits")
    )
    cells_filled_sql = " + ".join(
        f"({not_nan(f'p.{name}')} IS NULL AND used.{name} IS NOT NULL)::INT"
        for name in MEASURES
    )
    imputed_sql = filled(
        f"(SELECT p.*, {cells_filled_sql} AS cells_filled FROM permits p, used)",
        result_df.columns,
        RULES,
        "used",
    )
    assert result_df.columns == ["record_id", *MEASURES, "cells_filled"]
    assert_matches_sql(
        result_df, data_dir, f"WITH used AS (SELECT {medians_sql}) {imputed_sql}"
    )


@parametrize_datasets
def test_cleaning_report(spark, data_dir):
    [(initial_count, final_count, *_)] = run_sql(
        data_dir, audits_sql.DIMENSIONS
    ).fetchall()
    unique_count = len(run_sql(data_dir, "SELECT DISTINCT * FROM permits"))
    imputations = run_sql(data_dir, audits_sql.IMPUTATIONS).fetchall()
    counts = [
        ("data_dimensions", "", "initial_rows", initial_count),
        ("data_dimensions", "", "final_rows", final_count),
        ("data_dimensions", "", "initial_columns", 48),
        ("data_dimensions", "", "final_columns", 39),
        ("duplicate_handling", "", "duplicates_removed", initial_count - unique_count),
        ("duplicate_handling", "", "unique_rows_kept", unique_count),
        ("column_dropping", "", "total_columns_dropped", 9),
        *(("column_dropping", name, "dropped", 1) for name in RULES.drop),
        ("null_handling", "", "total_rows_dropped", unique_count - final_count),
        ("null_handling", "", "total_imputations", sum(row[2] for row in imputations)),
    ]
    counts += (
        [
            (
                "null_handling",
                "record_id",
                "rows_dropped_by_null",
                unique_count - final_count,
            )
        ]
        if unique_count > final_count
        else []
    )
    for name, successes, errors in run_sql(
        data_dir, audits_sql.DATE_OUTCOMES
    ).fetchall():
        counts += [
            ("date_conversion", name, "successes", successes),
            ("date_conversion", name, "errors", errors),
        ]

    report_df = audits.cleaning_report(spark, data_dir)
    assert report_df.columns == [
        "section",
        "column_name",
        "metric",
        "n",
        "fill_text",
        "fill_number",
    ]
    expected = [(*count, None) for count in counts] + [
        ("null_handling", *row[:4]) for row in imputations
    ]
    assert_rows(report_df.drop("fill_number"), expected)
    valid_permits = query_columns(
        data_dir, "SELECT DISTINCT * FROM permits WHERE record_id IS NOT NULL"
    )
    for row in report_df.collect():
        if row.metric == "median":
            assert_near_rank(row.fill_number, valid_permits[row.column_name], 50)
        else:
            assert row.fill_number is None


@parametrize_datasets
def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    permits = query_columns(data_dir, "FROM permits")
    groups = defaultdict(list)
    for name in MEASURES:
        for permit_type, value in zip(permits["permit_type"], permits[name]):
            groups[permit_type, name] += drop_nulls_and_nans([value])
    result_df = profiles.approx_quantiles(spark, data_dir)
    group_sizes = [
        (*group, percent, len(values))
        for group, values in groups.items()
        for percent in (5, 25, 50, 75, 95)
    ]
    assert_rows(result_df.drop("quantile"), [row for row in group_sizes if row[-1]])
    previous_quantiles = {}
    for permit_type, name, percent, _, quantile in result_df.orderBy(
        "percent"
    ).collect():
        assert_near_rank(quantile, groups[permit_type, name], percent)
        assert quantile >= previous_quantiles.get((permit_type, name), -math.inf)
        previous_quantiles[permit_type, name] = quantile


@parametrize_datasets
def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    permits = query_columns(data_dir, "FROM permits")
    result = profiles.approx_distinct(spark, data_dir).collect()
    assert [row.column_name for row in result] == COLUMNS
    for name, non_null_count, estimate in result:
        values = [repr(value) for value in permits[name] if value is not None]
        assert non_null_count == len(values) >= estimate >= min(len(values), 1)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


@parametrize_datasets
def test_reports_frequent_values_and_excludes_rare_values(spark, data_dir):
    permits = query_columns(data_dir, "FROM permits")
    total = len(permits["record_id"])
    counts = Counter(
        (name, value)
        for name, values in permits.items()
        for value in values
        if isinstance(value, str)
    )
    result = profiles.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.01 * total
    }
    for name, value, estimate, row_count in result:
        assert row_count == total
        assert (
            counts[name, value] >= 0.005 * total >= abs(estimate - counts[name, value])
        )
