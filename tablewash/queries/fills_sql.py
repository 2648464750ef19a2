"""Reference SQL for the expected results of :mod:`tablewash.queries.fills`."""

from tablewash.permits import MEASURES, RULES
from tablewash.queries.fills import FALLBACK_POLICY, LOCATION_COLUMNS, POLICY_COLUMNS
from tablewash.queries.shared_sql import (
    DISTINCT_RECORDS,
    render_each,
    fill_values,
    filled,
    lower_median,
    mode_of,
    not_nan,
    union,
    with_dates,
)
from tablewash.rules import Rules


def _filled_permits(rules: Rules) -> str:
    select_sql = filled("permits", ["record_id", *rules.filled], rules, "fills")
    return f"WITH fills AS MATERIALIZED {fill_values(rules, 'permits')} {select_sql}"


def _with_non_null_mode(name: str) -> str:
    return f"coalesce({name}, {mode_of(name, f'(FROM permits WHERE {name} IS NOT NULL)')}) AS {name}"


def _block_mode(name: str) -> str:
    block_subquery = (
        f"(FROM records o WHERE o.block = r.block AND o.{name} IS NOT NULL)"
    )
    return f"CASE WHEN r.{name} IS NULL THEN {mode_of(name, block_subquery)} END AS new_{name}"


CONSTANT_FILLS = _filled_permits(Rules(constants=RULES.constants))
MEDIAN_FILLS = _filled_permits(Rules(medians=RULES.medians))
MODE_FILLS = _filled_permits(Rules(modes=RULES.modes))
NON_NULL_MODE_FILLS = (
    f"SELECT record_id, {render_each(RULES.modes, _with_non_null_mode)} FROM permits"
)

_POLICY = FALLBACK_POLICY.restricted_to(POLICY_COLUMNS)

POLICY_FILLS = f"""
    WITH kept AS MATERIALIZED (
        FROM {with_dates("permits", _POLICY.dates)} WHERE record_id IS NOT NULL AND filed_date IS NOT NULL
    ),
    fills AS MATERIALIZED {fill_values(_POLICY, "kept")}
    {filled("kept", POLICY_COLUMNS, _POLICY, "fills")}
"""

GROUP_MEDIAN_FILLS = f"""
    WITH records AS (SELECT *, {not_nan("estimated_cost")} AS cost FROM {DISTINCT_RECORDS}),
    candidates AS (
        SELECT *, [
            cost,
            quantile_disc(cost, 0.5) OVER (PARTITION BY permit_type, supervisor_district),
            quantile_disc(cost, 0.5) OVER (PARTITION BY permit_type),
            quantile_disc(cost, 0.5) OVER ()
        ] AS costs, list_position(list_transform(costs, lambda value: value IS NOT NULL), true) AS level
        FROM records
    )
    SELECT record_id, permit_type, supervisor_district, costs[level] AS estimated_cost,
        coalesce(['observed', 'type_district', 'type', 'all'][level], 'none') AS fill_level
    FROM candidates
"""

BLOCK_MODE_FILLS = f"""
    WITH records AS MATERIALIZED {DISTINCT_RECORDS}
    SELECT record_id, block, {render_each(LOCATION_COLUMNS, lambda name: f"coalesce({name}, new_{name}) AS {name}")},
        {render_each(LOCATION_COLUMNS, lambda name: f"(new_{name} IS NOT NULL)::INT", " + ")} AS cells_filled
    FROM (SELECT *, {render_each(LOCATION_COLUMNS, _block_mode)} FROM records r)
"""

_MEASURE_CELLS = union(
    MEASURES,
    lambda name: f"""
        SELECT permit_type, '{name}' AS column_name, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS value
        FROM {DISTINCT_RECORDS}
    """,
)

MEDIAN_FILL_IMPACT = f"""
    WITH cells AS ({_MEASURE_CELLS}),
    medians AS (SELECT column_name, {lower_median("value")} AS fill_value FROM cells GROUP BY column_name)
    SELECT permit_type, column_name, count(value) AS observed, count(*) - count(value) AS gaps, fill_value,
        avg(value) AS mean_before, avg(coalesce(value, fill_value)) AS mean_after,
        stddev_pop(value) AS stddev_before, stddev_pop(coalesce(value, fill_value)) AS stddev_after
    FROM cells JOIN medians USING (column_name) GROUP BY permit_type, column_name, fill_value
"""
