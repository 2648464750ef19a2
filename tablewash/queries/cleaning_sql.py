"""Reference SQL for the expected results of :mod:`tablewash.queries.cleaning`."""

from tablewash.permits import COLUMNS, RULES
from tablewash.queries.cleaning import CATEGORY_COLUMNS, LINEITEM_RULES
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    cleaning_ctes,
    render_each,
    fill_values,
    filled,
    union,
    with_dates,
)

CLEAN_PERMITS = f"WITH {cleaning_ctes('permits')} FROM clean"

_LINEITEM_COLUMNS = sorted(
    ["l_orderkey", "l_linenumber", *LINEITEM_RULES.required, *LINEITEM_RULES.filled]
)

CLEAN_LINEITEM = f"""
    WITH kept AS (
        SELECT * REPLACE (l_shipdate::DATE AS l_shipdate) FROM (SELECT DISTINCT * FROM lineitem)
        WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
    ),
    fills AS MATERIALIZED {fill_values(LINEITEM_RULES, "kept")}
    {filled("kept", _LINEITEM_COLUMNS, LINEITEM_RULES, "fills")}
"""

ROWS_WITH_COPIES = "SELECT *, count(*) AS copies FROM permits GROUP BY ALL"

DROPPED_VALUES = union(
    RULES.drop,
    lambda name: f"""
        SELECT '{name}' AS column_name, {RULES.drop.index(name) + 1} AS rule_no, count({name}) AS values_lost,
            count(*) AS rows_kept, {len(CLEAN_COLUMNS)} AS columns_kept
        FROM permits
    """,
)

COLUMNS_IN_NAME_ORDER = f"SELECT {', '.join(sorted(COLUMNS))} FROM permits"

PARSED_DATES = f"SELECT record_id, {', '.join(RULES.dates)} FROM {with_dates('permits', RULES.dates)}"

ROWS_WITH_REQUIRED_VALUES = """
    SELECT * FROM permits
    WHERE record_id IS NOT NULL AND permit_number IS NOT NULL AND filed_date IS NOT NULL AND revised_cost IS NOT NULL
"""


def _most_common_spelling(name: str) -> str:
    normalize_whitespace = (
        r"trim(regexp_replace({}, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')".format
    )
    return f"""(
        SELECT {normalize_whitespace(name)} AS tidy FROM permits
        WHERE lower(tidy) = lower({normalize_whitespace(f"raw.{name}")})
            AND lower(tidy) NOT IN ('', 'na', 'n/a', 'nan', 'none', 'null', '-', '?')
        GROUP BY tidy ORDER BY count(*) DESC, tidy LIMIT 1
    ) AS new_{name}"""


STANDARD_SPELLINGS = f"""
    SELECT record_id, {render_each(CATEGORY_COLUMNS, "new_{0} AS {0}".format)},
        {render_each(CATEGORY_COLUMNS, "(old.{0} IS NOT NULL AND new_{0} IS NULL)::INT".format, " + ")} AS cells_nulled,
        {render_each(CATEGORY_COLUMNS, "coalesce(old.{0} <> new_{0}, false)::INT".format, " + ")} AS cells_respelled
    FROM (SELECT *, {render_each(CATEGORY_COLUMNS, _most_common_spelling)} FROM permits raw) old
"""
