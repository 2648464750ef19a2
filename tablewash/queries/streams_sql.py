"""Reference SQL for the expected results of :mod:`tablewash.queries.streams` after all input is processed."""

from tablewash.permits import RULES
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    CSV_PERMITS,
    PERMIT_COLUMNS,
    cleaning_ctes,
    render_each,
    filled,
    not_nan,
    parsed_date,
    union,
    with_dates,
)

CLEAN_ARRIVALS = f"""
    WITH {cleaning_ctes("permits")}, arrived AS (SELECT DISTINCT * FROM {CSV_PERMITS} WHERE record_id IS NOT NULL)
    {filled(with_dates("arrived", RULES.dates), CLEAN_COLUMNS, RULES, "saved_fills")}
"""

DISTINCT_CHANGES = f"SELECT DISTINCT changed_at, {PERMIT_COLUMNS} FROM permit_updates"

DAILY_QUALITY = f"""
    SELECT coalesce(changed_at, loaded_at)::DATE AS change_day, count(*) AS row_count,
        count(*) FILTER (loaded_at > changed_at + INTERVAL 24 HOUR) AS late_rows,
        count(*) - count(record_id) AS null_ids, count(*) - count(estimated_cost) AS cost_gaps,
        {render_each(RULES.dates, lambda name: f"count({parsed_date(name)})", " + ")} AS date_successes,
        {render_each(RULES.dates, lambda name: f"count({name})", " + ")} - date_successes AS date_errors
    FROM permit_updates GROUP BY change_day
"""


def _last_non_null(expr: str) -> str:
    return f"last({expr} ORDER BY changed_at NULLS FIRST, update_id) FILTER ({expr} IS NOT NULL)"


LAST_KNOWN_VALUES = f"""
    SELECT record_id, {_last_non_null("update_id")} AS update_id, count(*) AS deliveries,
        {_last_non_null("current_status")} AS current_status, {_last_non_null("issued_date")} AS issued_date,
        {_last_non_null(not_nan("revised_cost"))} AS revised_cost, {_last_non_null("zipcode")} AS zipcode
    FROM {with_dates("permit_updates", ["issued_date"])} WHERE record_id IS NOT NULL GROUP BY record_id
"""

CURRENT_MODES = union(
    RULES.modes,
    lambda name: f"""
        SELECT '{name}' AS column_name, {name}::VARCHAR AS mode_text, count(*) AS mode_count,
            sum(count(*) - count({name})) OVER ()::BIGINT AS nulls
        FROM permit_updates WHERE record_id IS NOT NULL
        GROUP BY {name} ORDER BY mode_count DESC, {name} NULLS LAST LIMIT 1
    """,
)
