"""Reference SQL for the expected results of :mod:`tablewash.queries.dates`."""

from tablewash.permits import DATE_TEXT_COLUMNS
from tablewash.queries.dates import PERMIT_STAGES
from tablewash.queries.shared_sql import (
    DISTINCT_RECORDS,
    date_parse_attempts,
    parsed_date,
    union,
    with_dates,
)

_PARSE_ATTEMPTS = date_parse_attempts("cell")


def _date_cells(table: str) -> str:
    select_sql = f"SELECT {', '.join(DATE_TEXT_COLUMNS)} FROM {table}"
    return f"(UNPIVOT ({select_sql}) ON COLUMNS(*) INTO NAME column_name VALUE cell)"


DATE_LAYOUT_COUNTS = f"""
    WITH tried AS (
        SELECT column_name, [{", ".join(_PARSE_ATTEMPTS)}] AS dates FROM {_date_cells("(SELECT DISTINCT * FROM permits)")}
    ),
    won AS (
        SELECT *, coalesce(list_position(list_transform(dates, lambda day: day IS NOT NULL), true), 0) AS layout_no
        FROM tried
    )
    SELECT column_name, layout_no, count(*) AS cells, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
        min(dates[layout_no]) AS earliest, max(dates[layout_no]) AS latest
    FROM won GROUP BY column_name, layout_no
"""

DATE_ERROR_PATTERNS = f"""
    SELECT column_name, regexp_replace(regexp_replace(cell, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
        count(*) AS cells, count(DISTINCT cell) AS distinct_texts, min(cell) AS example
    FROM {_date_cells("permits")} WHERE {parsed_date("cell")} IS NULL GROUP BY ALL
"""

_DATE_CANDIDATES = f"""(
    SELECT row_id, file_id, column_no::INT AS column_no, cell,
        coalesce({", ".join(_PARSE_ATTEMPTS[5:7])}) AS month_first, coalesce({", ".join(_PARSE_ATTEMPTS[7:9])}) AS day_first
    FROM source_rows, unnest(cells) WITH ORDINALITY fields(cell, column_no)
)"""

DAY_MONTH_EVIDENCE = f"""
    SELECT file_id, count(*) - count(day_first) AS month_first_only, count(*) - count(month_first) AS day_first_only,
        count(*) FILTER (month_first <> day_first) AS ambiguous,
        count(*) FILTER (month_first = day_first) AS same_both_ways,
        ['month_first', 'unknown', 'day_first'][2 + sign(day_first_only - month_first_only)] AS likely_order
    FROM {_DATE_CANDIDATES} WHERE coalesce(month_first, day_first) IS NOT NULL GROUP BY file_id
"""

SWAPPED_DATES = f"""
    FROM {_DATE_CANDIDATES}
    WHERE month_first <> day_first
        AND file_id IN (SELECT file_id FROM ({DAY_MONTH_EVIDENCE}) WHERE likely_order = 'day_first')
"""

_STAGES = ["filed_date", "approved_date", "issued_date", "completed_date"]

OUT_OF_ORDER_DATES = f"WITH parsed AS MATERIALIZED {with_dates(DISTINCT_RECORDS, _STAGES)} " + union(
    PERMIT_STAGES,
    lambda pair: f"""
        SELECT record_id, '{pair[0]}' AS first_column, '{pair[1]}' AS second_column,
            {pair[0]} AS first_date, {pair[1]} AS second_date, (first_date - second_date)::INT AS days_back
        FROM parsed WHERE second_date < first_date
    """,
)
