"""Tests for physical plan properties that matter for performance on large tables."""

import re
from unittest.mock import Mock

import pytest

from tablewash.queries import (
    audits,
    cleaning,
    csv_exports,
    fills,
    office_files,
    profiles,
)
from tests.helpers import get_physical_plan


@pytest.fixture
def no_scratch(monkeypatch):
    monkeypatch.setattr(
        "tablewash.sources.scratch.Scratch.store", Mock(side_effect=AssertionError)
    )


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_table,
        cleaning.parse_dates,
        cleaning.drop_null_rows,
        csv_exports.csv_scan,
        fills.impute_constant,
        fills.impute_mode,
        office_files.standardize_names,
    ],
)
def test_row_level_queries_have_no_shuffle_or_python_udf(spark, awkward_dir, query):
    assert set(get_plan_operators(query(spark, awkward_dir))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_not_null_filters_are_pushed_down(spark, awkward_dir):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*",
        get_physical_plan(cleaning.drop_null_rows(spark, awkward_dir)),
    )
    assert pushed_filters.count("IsNotNull") == 4


def test_parse_dates_prunes_columns_and_runs_one_regex_per_date(spark, awkward_dir):
    plan = get_physical_plan(cleaning.parse_dates(spark, awkward_dir))
    assert "description" not in plan
    assert plan.count("regexp_replace") == 5


def test_dedupe_partially_aggregates_before_single_shuffle(spark, awkward_dir):
    operators = get_plan_operators(cleaning.dedupe_rows(spark, awkward_dir))
    assert operators.count("Exchange") == 1
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_duplicate_audit_shuffles_hashes_instead_of_full_rows(spark, awkward_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\(.*",
        get_physical_plan(audits.audit_duplicates(spark, awkward_dir)),
    )
    assert [keys.count("#") for keys in shuffle_keys] == [1, 1]


@pytest.mark.parametrize("query", [csv_exports.preview_files, profiles.top_values])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(query(spark, awkward_dir))
    )


def test_null_profile_scans_permits_once(spark, awkward_dir, no_scratch):
    assert (
        get_plan_operators(profiles.null_profile(spark, awkward_dir)).count("Scan") == 1
    )


@pytest.mark.parametrize("query", [audits.audit_dimensions, audits.audit_dates])
def test_count_only_audits_do_not_write_to_scratch(
    spark, awkward_dir, no_scratch, query
):
    assert query(spark, awkward_dir).count() > 0


def test_column_contract_scans_source_files_once(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "tablewash.operators.skew.find_hot_keys", Mock(side_effect=AssertionError)
    )
    assert (
        get_physical_plan(office_files.column_contract(spark, awkward_dir)).count(
            "source_files.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        profiles.approx_distinct,
        profiles.approx_frequent_values,
        profiles.approx_quantiles,
    ],
)
def test_sketches_preserve_scan_parallelism_and_merge_by_bucket(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    assert "Coalesce" not in get_plan_operators(result_df)
    assert re.search(r"hashpartitioning\(.*_bucket", get_physical_plan(result_df))
