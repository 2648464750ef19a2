import random
import re

from tablewash.plans.header_matching import propose_headers
from tablewash.queries.office_files import (
    audit_repaired_files,
    column_contract,
    match_unknown_headers,
)
from tablewash.queries.office_files_sql import FILE_AUDIT, MISSING_COLUMNS
from tests.helpers import assert_matches_sql, assert_rows, run_sql

STANDARD_HEADERS = ["Record ID", "Filed Date", "Use", "Memo"]


def test_headers_are_matched_by_name_or_cell_values_alone(spark):
    rng = random.Random(0)

    def generate_cells():
        filed_date = f"{rng.randint(1, 12):02}/{rng.randint(1, 28):02}/2024"
        return [
            str(rng.randrange(10**8, 10**9)),
            filed_date,
            rng.choice(["shop", "flats", None]),
            "shop",
        ]

    headers_by_file = {file_id: STANDARD_HEADERS for file_id in range(10)} | {
        20: ["列一", None, "Z", "Memo"],
        21: ["RecordID", "filed date*", "Use", "Memo"],
        22: ["Record ID", "Filed Date", "Memo"],
        23: ["Record ID", "Filed Date", "Fee"],
        24: [*STANDARD_HEADERS, "RecordID"],
        25: [*STANDARD_HEADERS, "RecordID"],
    }
    files = [(file_id, "east", names) for file_id, names in headers_by_file.items()]
    rows = [
        (file_id, generate_cells())
        for file_id in [*range(10), 20, 22]
        for _ in range(6)
    ]
    rows += [(23, [*generate_cells()[:2], "$4.50"]), (23, []), (99, generate_cells())]
    proposals_df = propose_headers(
        spark.createDataFrame(files, ["file_id", "office", "headers"]),
        spark.createDataFrame(rows, "file_id bigint, cells array<string>"),
        spark.createDataFrame(
            [
                (rule_id, "east", "drop_rows_if_null", name, None)
                for rule_id, name in enumerate(STANDARD_HEADERS[:3])
            ],
            "rule_id int, office string, rule_kind string, raw_name string, fill_value string",
        ),
    )
    value_matches = [(20, "Record ID", 1), (20, "Filed Date", 2), (20, "Use", 3)]
    name_matches = [(21, "Record ID", 1), (21, "Filed Date", 2)]
    unmatched = [(22, "Use", None), (23, "Use", None)]
    assert_rows(
        proposals_df.select("file_id", "raw_name", "column_no"),
        value_matches + name_matches + unmatched,
    )


def test_header_variants_are_matched_and_absent_columns_stay_unmatched(
    spark, sample_dir
):
    def normalize(name):
        return re.sub(r"[\W_]", "", name or "").lower()

    headers_by_file = dict(
        run_sql(sample_dir, "SELECT file_id, headers FROM source_files").fetchall()
    )
    proposals = match_unknown_headers(spark, sample_dir).collect()
    assert any(row.proposed_header for row in proposals)
    for row in proposals:
        variants = [
            header
            for header in headers_by_file[row.file_id]
            if normalize(header) == normalize(row.raw_name)
        ]
        assert row.proposed_header in (variants or [None])


def test_repaired_files_are_cleaned_like_files_with_correct_headers(spark, sample_dir):
    build_normalize_expr = "regexp_replace(lower({}), '[^a-z0-9]', '', 'g')".format
    corrected_headers_sql = f"""
        SELECT file_id, f.office, list(coalesce(raw_name, header) ORDER BY place) AS headers
        FROM main.source_files f CROSS JOIN unnest(headers) WITH ORDINALITY names(header, place)
        LEFT JOIN (SELECT file_id AS lacking, raw_name FROM ({MISSING_COLUMNS})) m
            ON lacking = file_id AND {build_normalize_expr("raw_name")} = {build_normalize_expr("header")}
        GROUP BY file_id, f.office HAVING count(raw_name) > 0
    """
    expected_sql = f"WITH repaired AS ({corrected_headers_sql}), source_files AS (FROM repaired) FROM ({FILE_AUDIT})"
    audit_df = audit_repaired_files(spark, sample_dir)
    assert_matches_sql(audit_df, sample_dir, expected_sql)
    assert audit_df.filter("status = 'cleaned' AND final_rows > 0").count() > 0


def test_returns_one_row_per_missing_column(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        missing_df = column_contract(spark, data_dir).select("file_id", "raw_name")
        assert_rows(
            match_unknown_headers(spark, data_dir).select("file_id", "raw_name"),
            missing_df.collect(),
        )
