"""Compare each exact-result query with its reference SQL on the sample, edge-case and empty datasets."""

import pytest

from tablewash.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    csv_exports,
    csv_exports_sql,
    dates,
    dates_sql,
    deliveries,
    deliveries_sql,
    fills,
    fills_sql,
    office_files,
    office_files_sql,
    profiles,
    profiles_sql,
    records,
    records_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

EXPECTED_SQL = {
    csv_exports.report_json_job: csv_exports_sql.REPORT_TOTALS,
    csv_exports.explore_csv_job: csv_exports_sql.MISSING_FIELDS,
    csv_exports.csv_scan: csv_exports_sql.TYPED_EXPORT,
    csv_exports.parquet_sink: csv_exports_sql.TYPED_EXPORT,
    csv_exports.csv_sink: csv_exports_sql.PERMITS_READ_BACK,
    csv_exports.csv_infer_schema: csv_exports_sql.INFERRED_TYPES,
    csv_exports.csv_quarantine: csv_exports_sql.MALFORMED_RECORDS,
    csv_exports.preview_files: csv_exports_sql.FIRST_RECORDS,
    cleaning.clean_parquet_job: cleaning_sql.CLEAN_PERMITS,
    cleaning.clean_lineitem: cleaning_sql.CLEAN_LINEITEM,
    cleaning.dedupe_rows: cleaning_sql.ROWS_WITH_COPIES,
    cleaning.drop_columns: cleaning_sql.DROPPED_VALUES,
    cleaning.order_columns: cleaning_sql.COLUMNS_IN_NAME_ORDER,
    cleaning.parse_dates: cleaning_sql.PARSED_DATES,
    cleaning.drop_null_rows: cleaning_sql.ROWS_WITH_REQUIRED_VALUES,
    cleaning.standardize_values: cleaning_sql.STANDARD_SPELLINGS,
    fills.impute_constant: fills_sql.CONSTANT_FILLS,
    fills.impute_median: fills_sql.MEDIAN_FILLS,
    fills.impute_mode: fills_sql.MODE_FILLS,
    fills.impute_mode_null_majority: fills_sql.NON_NULL_MODE_FILLS,
    fills.null_policy: fills_sql.POLICY_FILLS,
    fills.impute_median_by_group: fills_sql.GROUP_MEDIAN_FILLS,
    fills.impute_mode_by_block: fills_sql.BLOCK_MODE_FILLS,
    fills.imputation_impact: fills_sql.MEDIAN_FILL_IMPACT,
    audits.audit_dimensions: audits_sql.DIMENSIONS,
    audits.audit_dropped_columns: audits_sql.DROPPED_COLUMNS,
    audits.audit_dates: audits_sql.DATE_OUTCOMES,
    audits.audit_imputations: audits_sql.IMPUTATIONS,
    audits.audit_duplicates: audits_sql.COPIES_HISTOGRAM,
    audits.audit_null_drops: audits_sql.NULL_DROP_COUNTS,
    audits.audit_by_block: audits_sql.COUNTS_BY_BLOCK,
    audits.rejected_rows: audits_sql.REMOVED_ROWS,
    audits.cell_change_log: audits_sql.CHANGED_CELLS,
    records.residual_duplicates: records_sql.RESIDUAL_DUPLICATES,
    records.record_conflicts: records_sql.RECORD_CONFLICTS,
    records.merge_record_versions: records_sql.MERGED_VERSIONS,
    records.link_records: records_sql.CASES,
    records.recover_record_ids: records_sql.NEAREST_IDENTIFIED_ROWS,
    records.permit_summary: records_sql.SUMMARY_BY_DISTRICT_AND_YEAR,
    profiles.preview: profiles_sql.FIRST_ROWS,
    profiles.null_profile: profiles_sql.NULLS_BEFORE_AND_AFTER,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.top_values: profiles_sql.TOP_VALUES,
    profiles.null_cooccurrence: profiles_sql.NULL_PAIRS,
    profiles.suggest_rules: profiles_sql.SUGGESTED_RULES,
    profiles.column_dependencies: profiles_sql.COLUMN_DEPENDENCIES,
    profiles.cost_outliers: profiles_sql.COST_OUTLIERS,
    dates.date_format_census: dates_sql.DATE_LAYOUT_COUNTS,
    dates.date_error_shapes: dates_sql.DATE_ERROR_PATTERNS,
    dates.ambiguous_dates: dates_sql.DAY_MONTH_EVIDENCE,
    dates.day_first_corrections: dates_sql.SWAPPED_DATES,
    dates.date_order_check: dates_sql.OUT_OF_ORDER_DATES,
    office_files.standardize_names: office_files_sql.STANDARD_NAMES,
    office_files.name_collisions: office_files_sql.NAME_COLLISIONS,
    office_files.column_contract: office_files_sql.MISSING_COLUMNS,
    office_files.header_drift: office_files_sql.HEADER_CHANGES,
    office_files.unify_sources: office_files_sql.UNIFIED_ROWS,
    office_files.clean_unified_job: office_files_sql.CLEAN_UNIFIED_ROWS,
    office_files.clean_source_files: office_files_sql.CLEAN_CELLS,
    office_files.audit_source_files: office_files_sql.FILE_AUDIT,
    deliveries.clean_updates_saved_fills: deliveries_sql.CLEAN_UPDATES,
    deliveries.append_new_rows: deliveries_sql.APPEND_HISTORY,
    deliveries.upsert_permits: deliveries_sql.CURRENT_PERMITS,
    deliveries.fill_values_by_month: deliveries_sql.FILLS_BY_MONTH,
    deliveries.delivery_drift: deliveries_sql.QUALITY_DRIFT,
    streams.stream_clean_csv: streams_sql.CLEAN_ARRIVALS,
    streams.stream_dedupe: streams_sql.DISTINCT_CHANGES,
    streams.stream_daily_audit: streams_sql.DAILY_QUALITY,
    streams.stream_current_records: streams_sql.LAST_KNOWN_VALUES,
    streams.stream_fill_values: streams_sql.CURRENT_MODES,
}


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        deliveries.append_new_rows,
        deliveries.upsert_permits,
        streams.stream_clean_csv,
        streams.stream_daily_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_rerun_in_same_work_dir_is_idempotent(spark, query, awkward_dir, tmp_path):
    query(spark, awkward_dir, str(tmp_path))
    assert any(tmp_path.iterdir())
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, EXPECTED_SQL[query]
    )
