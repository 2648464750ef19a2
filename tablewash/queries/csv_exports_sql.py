"""Reference SQL for the expected results of :mod:`tablewash.queries.csv_exports`."""

from pyspark.sql.types import StringType

from tablewash.operators.text_fields import MISSING_MARKERS
from tablewash.permits import COLUMNS, EXPORT_SCHEMA, RULES, SCHEMA
from tablewash.queries.audits_sql import DATE_COUNTS, FILLS_MADE
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    CSV_PERMITS,
    CSV_RECORDS,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TYPED_FIELDS,
    cleaning_ctes,
    render_each,
    typed_field,
)

_TEXT_COLUMNS = [field.name for field in SCHEMA if field.dataType == StringType()]
_NUMBER_COLUMNS = [name for name in COLUMNS if name not in _TEXT_COLUMNS]

_CELLS = f"""(
    SELECT column_no::INT AS column_no, raw_name, line_id, fields[column_no] AS cell
    FROM unnest({EXPORT_SCHEMA.names}) WITH ORDINALITY header(raw_name, column_no) LEFT JOIN {CSV_RECORDS} ON true
)"""

TYPED_EXPORT = f"FROM {CSV_PERMITS}"

PERMITS_READ_BACK = f"""
    SELECT * REPLACE ({render_each(_TEXT_COLUMNS, lambda name: f"nullif({name}, '') AS {name}")}) FROM permits
"""

REPORT_TOTALS = f"""
    WITH {cleaning_ctes(CSV_PERMITS)}, fills_made AS ({FILLS_MADE}), date_counts AS ({DATE_COUNTS})
    SELECT coalesce(sum(copies), 0)::BIGINT AS initial_rows,
        count(record_id) AS final_rows,
        {len(COLUMNS)}::BIGINT AS initial_columns,
        {len(CLEAN_COLUMNS)}::BIGINT AS final_columns,
        '{",".join(sorted(RULES.drop))}' AS columns_dropped,
        initial_columns - final_columns AS total_columns_dropped,
        initial_rows - count(*) AS duplicates_removed,
        count(*) AS unique_rows_kept,
        count(*) - final_rows AS total_rows_dropped,
        (SELECT coalesce(sum(nulls_found), 0)::BIGINT FROM fills_made) AS total_imputations,
        (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM fills_made) AS columns_filled,
        (SELECT sum(successes)::BIGINT FROM date_counts) AS date_successes,
        (SELECT sum(errors)::BIGINT FROM date_counts) AS date_errors,
        coalesce(100 * final_rows / nullif(initial_rows, 0), 0) AS retention_rate
    FROM parsed
"""

MISSING_FIELDS = f"""
    SELECT column_no, raw_name, count(line_id) AS row_count, count(line_id) - count(cell) AS null_count,
        null_count + count(*) FILTER (cell IN {MISSING_MARKERS}) AS missing_count
    FROM {_CELLS} GROUP BY column_no, raw_name
"""

INFERRED_TYPES = f"""
    SELECT column_no, raw_name, count(cell) AS non_null,
        count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '{INTEGER_PATTERN}')) AS integers,
        count(*) FILTER (regexp_full_match(cell, '{NUMBER_PATTERN}')) AS numbers,
        CASE WHEN non_null = 0 THEN 'string'
            WHEN integers = non_null AND count(try_cast(cell AS INT)) = non_null THEN 'int'
            WHEN integers = non_null THEN 'bigint'
            WHEN numbers = non_null THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM {_CELLS} GROUP BY column_no, raw_name
"""


def _type_mismatch_clause(name: str) -> str:
    return f"WHEN fields[{COLUMNS.index(name) + 1}] IS NOT NULL AND {typed_field(name)} IS NULL THEN '{name}'"


MALFORMED_RECORDS = f"""
    WITH judged AS (
        SELECT *, len(fields)::INT AS field_count,
            CASE WHEN field_count <> {len(COLUMNS)} THEN NULL
                {render_each(_NUMBER_COLUMNS, _type_mismatch_clause, " ")} END AS column_name,
            CASE WHEN field_count < {len(COLUMNS)} THEN 'too_few_fields'
                WHEN field_count > {len(COLUMNS)} THEN 'too_many_fields'
                WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
        FROM {CSV_RECORDS}
    )
    SELECT line_id, file_name, csv_text, field_count, reason, column_name FROM judged WHERE reason IS NOT NULL
"""

FIRST_RECORDS = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id)::INT AS row_no, line_id,
        {TYPED_FIELDS}
    FROM {CSV_RECORDS} QUALIFY row_no <= 5
"""
