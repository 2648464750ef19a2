"""Reference SQL for the expected results of :mod:`tablewash.queries.deliveries`."""

from tablewash.permits import COLUMNS, DATE_TEXT_COLUMNS, RULES
from tablewash.queries.deliveries import STATUS_COLUMNS
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    PERMIT_COLUMNS,
    cleaning_ctes,
    render_each,
    filled,
    lower_median,
    mode_of,
    union,
    with_dates,
)

_UPDATES = (
    "(SELECT *, date_trunc('month', loaded_at)::DATE AS load_month FROM permit_updates)"
)

# For each load month, the distinct rows from the export and all updates up to and including that month.
_CUMULATIVE_ROWS = f"""
    months AS (SELECT load_month, count(*) AS delivered FROM {_UPDATES} GROUP BY load_month),
    so_far AS MATERIALIZED (
        SELECT load_month, {PERMIT_COLUMNS} FROM months, permits
        UNION
        SELECT months.load_month, {PERMIT_COLUMNS} FROM months JOIN {_UPDATES} u ON u.load_month <= months.load_month
    )
"""

_DEDUPLICATED_UPDATES = f"""(
    SELECT {PERMIT_COLUMNS}, min(update_id) AS update_id FROM permit_updates WHERE record_id IS NOT NULL GROUP BY ALL
)"""

CLEAN_UPDATES = f"""
    WITH {cleaning_ctes("permits")}
    {filled(with_dates(_DEDUPLICATED_UPDATES, RULES.dates), ["update_id", *CLEAN_COLUMNS], RULES, "saved_fills")}
"""

APPEND_HISTORY = f"""
    WITH {_CUMULATIVE_ROWS},
    sizes AS (SELECT load_month, count(*) AS table_rows FROM so_far GROUP BY load_month),
    steps AS (
        SELECT *, table_rows - coalesce(
            lag(table_rows) OVER (ORDER BY load_month), (SELECT count(*) FROM (SELECT DISTINCT * FROM permits))
        ) AS appended
        FROM months JOIN sizes USING (load_month)
    )
    SELECT load_month, delivered, appended, delivered - appended AS skipped, table_rows FROM steps
"""

CURRENT_PERMITS = f"""
    SELECT record_id, {", ".join(STATUS_COLUMNS)}, update_id
    FROM {with_dates("(FROM permits UNION ALL BY NAME FROM permit_updates)", ["current_status_date", "issued_date"])}
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY update_id IS NULL,
            {render_each(["changed_at", "update_id", *STATUS_COLUMNS], lambda name: f"{name} DESC NULLS LAST")}
    ) = 1
"""

_MONTH_ROWS = "(FROM kept WHERE load_month = months.load_month)"

FILLS_BY_MONTH = f"""
    WITH {_CUMULATIVE_ROWS}, kept AS (FROM so_far WHERE record_id IS NOT NULL)
    SELECT load_month, (SELECT count(*) FROM {_MONTH_ROWS}) AS kept_rows,
        (SELECT {lower_median("estimated_cost")} FROM {_MONTH_ROWS}) AS estimated_cost_median,
        (SELECT {lower_median("revised_cost")} FROM {_MONTH_ROWS}) AS revised_cost_median,
        {mode_of("existing_use", _MONTH_ROWS)} AS existing_use_mode,
        {mode_of("zipcode", _MONTH_ROWS)} AS zipcode_mode
    FROM months
"""

_INVALID_COUNTS = union(
    COLUMNS,
    lambda name: f"""
        SELECT load_month, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS unusable
        FROM parsed GROUP BY load_month
    """,
)

QUALITY_DRIFT = f"""
    WITH parsed AS MATERIALIZED {with_dates(f"(FROM permits UNION ALL BY NAME FROM {_UPDATES})", DATE_TEXT_COLUMNS)},
    counts AS MATERIALIZED ({_INVALID_COUNTS})
    SELECT m.*, m.unusable / m.row_count AS share, coalesce(b.unusable / b.row_count, 0) AS baseline_share,
        10 * m.unusable * coalesce(b.row_count, 1) > coalesce(10 * b.unusable + b.row_count, 1) * m.row_count AS drifted
    FROM counts m LEFT JOIN counts b ON b.column_name = m.column_name AND b.load_month IS NULL
    WHERE m.load_month IS NOT NULL
"""
