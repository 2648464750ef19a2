"""Reference SQL for the expected results of :mod:`tablewash.queries.records`."""

from tablewash.permits import COLUMNS, RECORD_ID
from tablewash.queries.shared_sql import (
    DISTINCT_RECORDS,
    cleaning_ctes,
    render_each,
    lower_median,
    mode_of,
    union,
)

RESIDUAL_DUPLICATES = f"""
    WITH {cleaning_ctes("permits")}
    SELECT record_id, sum(copies)::BIGINT AS clean_rows, count(*) AS distinct_rows,
        clean_rows - distinct_rows AS surplus_rows
    FROM (SELECT *, count(*) AS copies FROM clean GROUP BY ALL) GROUP BY record_id HAVING surplus_rows > 0
"""

RECORD_CONFLICTS = f"WITH records AS MATERIALIZED {DISTINCT_RECORDS} " + union(
    [name for name in COLUMNS if name != RECORD_ID],
    lambda name: f"""
        SELECT record_id, '{name}' AS column_name, count(*) AS versions, count(DISTINCT {name}) AS distinct_values,
            count({name}) < count(*) AS has_null
        FROM records GROUP BY record_id HAVING distinct_values + has_null::INT > 1
    """,
)


def _majority_value(name: str) -> str:
    versions = f"(FROM records WHERE record_id = r.record_id AND {name} IS NOT NULL)"
    return f"{mode_of(name, versions)} AS {name}"


MERGED_VERSIONS = f"""
    WITH records AS MATERIALIZED {DISTINCT_RECORDS}
    SELECT {render_each(COLUMNS, _majority_value)} FROM (SELECT DISTINCT record_id FROM records) r
"""

CASES = """
    WITH RECURSIVE filings AS (
        SELECT DISTINCT record_id, CASE WHEN trim(permit_number, ' ') <> '' THEN permit_number END AS number
        FROM permits WHERE record_id IS NOT NULL
    ),
    links AS (SELECT a.record_id AS source, b.record_id AS target FROM filings a JOIN filings b USING (number)),
    reached(record_id, other) AS (
        SELECT record_id, record_id FROM filings
        UNION
        SELECT record_id, target FROM reached JOIN links ON other = source
    ),
    members AS (SELECT record_id, min(other) AS case_id FROM reached GROUP BY record_id),
    cases AS (
        SELECT case_id, count(DISTINCT record_id) AS case_records, count(DISTINCT number) AS case_permits
        FROM members JOIN filings USING (record_id) GROUP BY case_id
    )
    SELECT record_id, case_id, case_records, case_permits FROM members JOIN cases USING (case_id)
"""

SUMMARY_BY_DISTRICT_AND_YEAR = f"""
    WITH {cleaning_ctes("permits")}
    SELECT supervisor_district, year(filed_date)::INT AS filed_year, count(*) AS records,
        count(DISTINCT permit_number) AS permit_numbers, count(*) FILTER (completed_date = 'Ongoing') AS ongoing,
        sum(estimated_cost) FILTER (isfinite(estimated_cost)) AS total_estimated_cost,
        {lower_median("CASE WHEN issued_date >= filed_date THEN issued_date - filed_date END")}::INT
            AS median_days_to_issue
    FROM clean GROUP BY ALL
"""

_VALUE_COLUMNS = [name for name in COLUMNS if name != RECORD_ID]

NEAREST_IDENTIFIED_ROWS = f"""
    WITH orphans AS MATERIALIZED (
        SELECT *, row_number() OVER () AS orphan FROM (SELECT DISTINCT * FROM permits WHERE record_id IS NULL)
    ),
    nearest AS (
        SELECT orphan, r.record_id AS id, {render_each(_VALUE_COLUMNS, "(o.{0} IS DISTINCT FROM r.{0})::INT".format, " + ")} AS cells
        FROM orphans o, {DISTINCT_RECORDS} r WHERE cells <= 2 QUALIFY cells = min(cells) OVER (PARTITION BY orphan)
    )
    SELECT {", ".join(_VALUE_COLUMNS)}, differing_cells, coalesce(ids, 0) AS candidates,
        CASE candidates WHEN 0 THEN 'lost' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS verdict,
        CASE WHEN ids = 1 THEN id END AS recovered_record_id
    FROM orphans LEFT JOIN (
        SELECT orphan, min(cells) AS differing_cells, count(DISTINCT id) AS ids, min(id) AS id FROM nearest GROUP BY 1
    ) USING (orphan)
"""
