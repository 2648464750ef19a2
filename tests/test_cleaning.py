import json
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash import RuleError, Rules, audit, clean
from tablewash.plans.audits import audit_by, changed_cells, removed_rows
from tablewash.plans.cleaning import clean_with_fills, fit_fills
from tablewash.plans.report import DateCounts, read_reports, summarize_reports
from tablewash.sources.scratch import materialize_counted
from tests.helpers import assert_rows

ORDER_RULES = Rules(
    drop=["Scratch Note!"],
    dates=["Shipped.On"],
    required=["Order #"],
    constants={"Región": "Región"},
    medians=["Net Weight"],
    modes=["Carrier", "Scratch Note!"],
)

EXPECTED_ORDER_REPORT = {
    "data_dimensions": {
        "initial_rows": 8,
        "final_rows": 5,
        "initial_columns": 6,
        "final_columns": 5,
    },
    "column_dropping": {
        "columns_dropped": ["scratch_note"],
        "total_columns_dropped": 1,
    },
    "null_handling": {
        "rows_dropped_by_null": {"order": 1},
        "imputation_summary": {
            "región": {
                "method": "category",
                "imputation_value": "Región",
                "nulls_found": 2,
            },
            "net_weight": {
                "method": "median",
                "imputation_value": 2.5,
                "nulls_found": 1,
            },
        },
        "total_rows_dropped": 1,
        "total_imputations": 3,
    },
    "duplicate_handling": {"duplicates_removed": 2, "unique_rows_kept": 6},
    "date_conversion": {
        "columns_converted": ["shipped_on"],
        "details": {"shipped_on": {"successes": 3, "errors": 2}},
    },
}


@pytest.fixture(scope="module")
def orders(spark):
    data = [(1, "2024-03-05", "north", 2.5, "van", "x")] * 3 + [
        (1, "03/05/2024", "north", 2.5, "van", "y"),
        (2, "25/12/23", None, 8.0, "rail", None),
        (3, "next week", None, None, "van", None),
        (4, None, "", 9.0, "rail", None),
        (None, "never", "south", 99.0, None, None),
    ]
    return spark.createDataFrame(
        data,
        ["Order #", "Shipped.On", "Región", "Net Weight", "Carrier", "Scratch Note!"],
    )


@pytest.fixture(scope="module")
def cleaning(orders):
    with clean(orders, ORDER_RULES) as result:
        yield result


def test_keeps_rows_that_become_duplicates_after_cleaning(cleaning):
    assert cleaning.rows.columns == [
        "carrier",
        "net_weight",
        "order",
        "región",
        "shipped_on",
    ]
    expected = [("van", 2.5, 1, "north", date(2024, 3, 5))] * 2 + [
        ("rail", 8.0, 2, "Región", date(2023, 12, 25)),
        ("van", 2.5, 3, "Región", None),
        ("rail", 9.0, 4, "", None),
    ]
    assert_rows(cleaning.rows, expected)


def test_report(cleaning):
    assert cleaning.report.to_document() == EXPECTED_ORDER_REPORT
    assert (cleaning.report.rows_removed, cleaning.report.retention_rate) == (3, 62.5)


def test_separate_audit_run_matches_cleaning_report(orders, cleaning):
    assert audit(orders, ORDER_RULES) == cleaning.report


def test_report_is_saved_as_single_json_document_and_overwritten_on_rerun(
    spark, cleaning, tmp_path
):
    path = tmp_path / "new" / "report.json"
    for _ in range(2):
        cleaning.report.save(spark, str(path))
    assert json.loads(path.read_text("utf-8")) == EXPECTED_ORDER_REPORT
    assert "Región" in path.read_text("utf-8")
    summary_df = summarize_reports(read_reports(spark, str(path)))
    assert_rows(
        summary_df,
        [(8, 5, 6, 5, "scratch_note", 1, 2, 6, 1, 3, "net_weight,región", 3, 2, 62.5)],
    )


def test_detailed_audits_match_report(cleaning):
    count_columns = [
        "initial_rows",
        "duplicates_removed",
        "date_errors",
        "null_drops",
        "final_rows",
        "cells_filled",
    ]
    assert_rows(
        audit_by(cleaning, "carrier").agg(*map(F.sum, count_columns)),
        [(8, 2, 2, 1, 5, 3)],
    )
    expected = [
        (2, "región", "category", None, "Región", None),
        (3, "región", "category", None, "Región", None),
        (3, "net_weight", "median", None, None, 2.5),
        (3, "shipped_on", "date_error", "next week", None, None),
    ]
    assert_rows(changed_cells(cleaning, "order"), expected)


def test_drops_rows_with_unparseable_required_date(orders):
    rules = Rules(dates=["Shipped.On"], required=["Order #", "Shipped.On"])
    assert audit(orders, rules).null_drops == {"order": 1, "shipped_on": 2}
    reasons_df = removed_rows(orders, rules).select("Order #", "reason", "rows_removed")
    expected = [
        (1, "duplicate", 2),
        (None, "null_order", 1),
        (3, "null_shipped_on", 1),
        (4, "null_shipped_on", 1),
    ]
    assert_rows(reasons_df, expected)


def test_empty_rules_only_deduplicate_and_normalize_column_names_and_order(orders):
    with clean(orders, Rules()) as result:
        assert (result.rows.count(), len(result.rows.columns)) == (6, 6)
        assert changed_cells(result, "order").count() == 0
    assert_rows(
        removed_rows(orders, Rules()).select("reason", "rows_removed"),
        [("duplicate", 2)],
    )


def test_empty_table(orders):
    with clean(orders.limit(0), ORDER_RULES) as result:
        assert (
            result.rows.count(),
            result.report.retention_rate,
            result.report.fills,
        ) == (0, 0.0, [])


def test_fitted_fill_values_cover_columns_without_nulls_and_apply_to_new_rows(
    spark, orders
):
    new_orders_df = spark.createDataFrame(
        [(7, "1-2-24", None, float("nan"), None, "z"), (None,) * 6], orders.schema
    )
    cleaned_df = clean_with_fills(
        new_orders_df, ORDER_RULES, fit_fills(orders, ORDER_RULES)
    )
    assert_rows(cleaned_df, [("van", 2.5, 7, "Región", date(2024, 2, 1))])


@pytest.mark.parametrize(
    "rules",
    [Rules(drop=["absent"]), Rules(dates=["day"], constants={"day": "Ongoing"})],
)
def test_invalid_rules_fail_before_any_row_is_read(spark, rules):
    unreadable_df = spark.range(1).select(
        F.raise_error("was read").cast("string").alias("day")
    )
    with pytest.raises(RuleError):
        clean(unreadable_df, rules)


def test_audit_counts_injected_data_quality_issues(spark, sample_dir):
    # The data quality issues are synthetic and derived from each order key, so their counts are known.
    clean_df = spark.read.parquet(f"{sample_dir}/orders.parquet").withColumnRenamed(
        "o_orderkey", "k"
    )
    date_formats = ["yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yy", "yyyy.MM.dd"]
    date_exprs = ", ".join(f"date_format(o_orderdate, '{fmt}')" for fmt in date_formats)
    dirty_df = clean_df.union(clean_df.filter("k % 10 = 3")).selectExpr(
        "if(k % 50 = 0, NULL, k) AS ID",
        "o_custkey AS `Customer #`",
        f"array({date_exprs}, 'not a date', NULL)[int(k % 7)] AS Day",
        "if(k % 11 = 0, NULL, o_orderstatus) AS Status",
        "if(k % 13 = 0, NULL, o_totalprice) AS Cost",
        "if(k % 17 = 0, NULL, o_orderpriority) AS Priority",
    )
    rules = Rules(
        dates=["Day"],
        required=["ID"],
        constants={"Status": "?"},
        medians=["Cost"],
        modes=["Priority"],
    )
    report = audit(dirty_df, rules, exact_medians=True)
    assert (report.initial_rows, report.unique_rows, report.final_rows) == (
        16_500,
        15_000,
        14_700,
    )
    assert report.dates == {"day": DateCounts(successes=10_715, errors=2_143)}
    fills = [(fill.value, fill.nulls) for fill in report.fills]
    assert fills == [("?", 1_336), (251_899.95, 1_130), ("4-NOT SPECIFIED", 865)]


def test_task_retry_does_not_double_count_rows(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 60 AS id")
    flaky_df = df.mapInArrow(fail_once, df.schema)
    report = audit(flaky_df, Rules())
    materialized_df, row_count = materialize_counted(flaky_df, "flaky")
    assert (
        report.initial_rows,
        report.final_rows,
        materialized_df.count(),
        row_count,
    ) == (100, 60, 100, 100)


def test_input_is_read_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr(
        "id", "nullif(id % 7, 0) AS size", "nullif(id % 3, 0) AS kind"
    )
    with clean(
        df.mapInArrow(count_rows, df.schema), Rules(medians=["size"], modes=["kind"])
    ) as result:
        assert (
            result.rows.count() == len(result.rows.collect()) == rows_read.value == 100
        )


def test_numbers_are_parsed_after_deduplication_and_failures_are_reported(spark):
    rows = [
        (3, "late", "$5"),
        (1, "early", "$5"),
        (2, "early", "TBD"),
        (4, "late", "7"),
        (5, "late", "Infinity"),
    ]
    df = spark.createDataFrame(rows, "line int, file string, cost string")
    result = clean(
        df,
        Rules(medians=["cost"]),
        origin=["line", "file"],
        numbers=StructType.fromDDL("cost double"),
    )
    assert_rows(
        result.rows,
        [(7.0, "early", 1), (7.0, "early", 2), (7.0, "late", 4), (7.0, "late", 5)],
    )
    assert result.report.duplicates_removed == 1
    assert result.report.to_document()["number_conversion"]["non_numbers"] == {
        "cost": 3
    }
