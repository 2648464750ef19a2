"""Reference SQL for the expected results of :mod:`tablewash.queries.audits`."""

from tablewash.permits import COLUMNS, RULES
from tablewash.queries.audits import CANDIDATE_REQUIRED_COLUMNS
from tablewash.queries.cleaning_sql import DROPPED_VALUES
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    cleaning_ctes,
    render_each,
    not_nan,
    union,
    with_dates,
)

_CLEANING_CTES = f"WITH {cleaning_ctes('permits')}"


def _fill_method(name: str) -> str:
    return (
        "category"
        if name in RULES.constants
        else "median" if name in RULES.medians else "mode"
    )


def _fill_value_columns(name: str, text_alias: str, number_alias: str) -> str:
    fill_expr = f"(SELECT f.{name} FROM fills f)"
    text_expr, number_expr = (
        ("NULL", fill_expr) if name in RULES.medians else (fill_expr, "NULL")
    )
    return (
        f"{text_expr}::VARCHAR AS {text_alias}, {number_expr}::DOUBLE AS {number_alias}"
    )


def _has_fill_value(name: str) -> str:
    return f"(SELECT f.{name} IS NOT NULL FROM fills f)"


DATE_COUNTS = union(
    RULES.dates,
    lambda name: f"""
        SELECT '{name}' AS column_name, count({name}) AS successes, count(raw_{name}) - count({name}) AS errors
        FROM parsed
    """,
)

FILLS_MADE = union(
    RULES.filled,
    lambda name: f"""
        SELECT '{name}' AS column_name, '{_fill_method(name)}' AS method,
            (SELECT count(*) - count({name}) FROM kept) AS nulls_found, {_fill_value_columns(name, "fill_text", "fill_number")}
        WHERE {_has_fill_value(name)}
    """,
)

DIMENSIONS = f"""
    SELECT (SELECT count(*) FROM permits) AS initial_rows, count(record_id) AS final_rows,
        (SELECT count(*) FROM permits) - final_rows AS rows_removed,
        {len(COLUMNS)}::BIGINT AS initial_columns, {len(CLEAN_COLUMNS)}::BIGINT AS final_columns,
        initial_columns - final_columns AS columns_removed,
        coalesce(100 * final_rows / (SELECT nullif(count(*), 0) FROM permits), 0) AS retention_rate
    FROM (SELECT DISTINCT * FROM permits)
"""

DROPPED_COLUMNS = f"SELECT column_name, rule_no, values_lost FROM ({DROPPED_VALUES})"

DATE_OUTCOMES = f"{_CLEANING_CTES} {DATE_COUNTS}"

IMPUTATIONS = f"{_CLEANING_CTES} {FILLS_MADE}"

COPIES_HISTOGRAM = """
    SELECT copies, count(*) AS unique_rows_kept, (copies - 1) * count(*) AS duplicates_removed
    FROM (SELECT *, count(*) AS copies FROM permits GROUP BY ALL) GROUP BY copies
"""

NULL_DROP_COUNTS = f"""
    WITH charged AS (
        SELECT list_position([{render_each(CANDIDATE_REQUIRED_COLUMNS, lambda name: f"{name} IS NULL")}], true) AS rule_no
        FROM {with_dates("(SELECT DISTINCT * FROM permits)", ["filed_date", "issued_date"])}
    )
    SELECT {CANDIDATE_REQUIRED_COLUMNS}[rule_no] AS column_name, rule_no, count(*) AS rows_dropped,
        ((SELECT count(*) FROM charged) - sum(count(*)) OVER (ORDER BY rule_no))::BIGINT AS rows_left
    FROM charged WHERE rule_no IS NOT NULL GROUP BY rule_no
"""

_DATE_ERRORS = render_each(
    RULES.dates, lambda name: f"count(raw_{name}) - count({name})", " + "
)
_CELLS_FILLED = render_each(
    RULES.filled,
    lambda name: f"count(record_id) FILTER ({name} IS NULL) * {_has_fill_value(name)}::INT",
    " + ",
)

COUNTS_BY_BLOCK = f"""
    {_CLEANING_CTES}
    SELECT block, sum(copies)::BIGINT AS initial_rows, initial_rows - count(*) AS duplicates_removed,
        {_DATE_ERRORS} AS date_errors, count(*) - count(record_id) AS null_drops, count(record_id) AS final_rows,
        {_CELLS_FILLED} AS cells_filled, 100 * final_rows / initial_rows AS retention_rate
    FROM parsed GROUP BY block
"""

REMOVED_ROWS = """
    WITH counted AS (SELECT *, count(*) AS copies FROM permits GROUP BY ALL)
    SELECT * EXCLUDE (copies), 'duplicate' AS reason, copies - 1 AS rows_removed FROM counted WHERE copies > 1
    UNION ALL
    SELECT * EXCLUDE (copies), 'null_record_id', 1 FROM counted WHERE record_id IS NULL
"""

_UNPARSED_DATES = union(
    RULES.dates,
    lambda name: f"""
        SELECT record_id, '{name}' AS column_name, 'date_error' AS action, raw_{name} AS old_text,
            NULL::VARCHAR AS new_text, NULL::DOUBLE AS new_number
        FROM kept WHERE {name} IS NULL AND raw_{name} IS NOT NULL
    """,
)
_FILLED_CELLS = union(
    RULES.filled,
    lambda name: f"""
        SELECT record_id, '{name}', '{_fill_method(name)}', NULL, {_fill_value_columns(name, "new_text", "new_number")}
        FROM kept
        WHERE {_has_fill_value(name)} AND {not_nan(name) if name in RULES.medians else name} IS NULL
    """,
)

CHANGED_CELLS = f"{_CLEANING_CTES} {_UNPARSED_DATES} UNION ALL {_FILLED_CELLS}"
