"""Reference SQL for the expected results of :mod:`tablewash.queries.profiles`."""

from tablewash.permits import COLUMNS, RULES, SCHEMA
from tablewash.queries.profiles import COST_COLUMNS, DETERMINANT_COLUMNS
from tablewash.queries.shared_sql import (
    CLEAN_COLUMNS,
    DISTINCT_RECORDS,
    cleaning_ctes,
    render_each,
    mode_of,
    not_nan,
    parsed_date,
    union,
)

_TYPES = {field.name: field.dataType.simpleString() for field in SCHEMA}


def _null_stats(table: str, columns: list[str], prefix: str) -> str:
    return union(
        columns,
        lambda name: f"""
            SELECT '{name}' AS column_name, count(*) - count({name}) AS {prefix}_nulls,
                coalesce({prefix}_nulls / nullif(count(*), 0), 0) AS {prefix}_share
            FROM {table}
        """,
    )


def _profile_column(name: str) -> str:
    text_expr, numeric_expr = (
        (name, "NULL::DOUBLE")
        if _TYPES[name] == "string"
        else ("NULL::VARCHAR", f"{name}::DOUBLE")
    )
    text_mask = "1" if _TYPES[name] == "string" else "NULL"
    return f"""
        SELECT '{name}' AS column_name, '{_TYPES[name]}' AS data_type,
            count({name}) AS non_null, count(DISTINCT {name}) AS distinct_values,
            {text_mask} * count(*) FILTER (regexp_full_match({text_expr}, ' *')) AS blank_cells,
            {text_mask} * count(*) FILTER (regexp_matches({text_expr}, '^ | $') AND NOT regexp_full_match({text_expr}, ' *'))
                AS padded_cells,
            max(length({text_expr}))::INT AS max_length,
            min({not_nan(numeric_expr)}) AS min_number, max({not_nan(numeric_expr)}) AS max_number
        FROM permits
    """


FIRST_ROWS = "FROM permits ORDER BY record_id NULLS LAST, COLUMNS(*) NULLS LAST LIMIT 5"

NULLS_BEFORE_AND_AFTER = f"""
    WITH {cleaning_ctes("permits")}, result AS MATERIALIZED (FROM clean)
    FROM ({_null_stats("permits", COLUMNS, "raw")})
    LEFT JOIN ({_null_stats("result", CLEAN_COLUMNS, "clean")}) USING (column_name)
"""

COLUMN_PROFILE = union(COLUMNS, _profile_column)

TOP_VALUES = union(
    [name for name in COLUMNS if not name.endswith("_cost")],
    lambda name: f"""
        SELECT '{name}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST)::INT AS place,
            {name}::VARCHAR AS value_text, count(*) AS occurrences, count(*) / (SELECT count(*) FROM permits) AS share
        FROM permits GROUP BY {name} QUALIFY place <= 10
    """,
)

NULL_PAIRS = f"""
    WITH gaps AS (
        SELECT row_no, unnest([{render_each(COLUMNS, lambda name: f"CASE WHEN {name} IS NULL THEN '{name}' END")}]) AS name
        FROM (SELECT *, row_number() OVER () AS row_no FROM permits)
    ),
    counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY name) AS nulls FROM gaps WHERE name IS NOT NULL)
    SELECT a.name AS column_a, b.name AS column_b, a.nulls AS nulls_a, b.nulls AS nulls_b, count(*) AS both_null,
        both_null / (nulls_a + nulls_b - both_null) AS overlap
    FROM counted a JOIN counted b ON a.row_no = b.row_no AND a.name < b.name GROUP BY 1, 2, 3, 4
"""

_VALUE_COUNTS = union(
    COLUMNS,
    lambda name: f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n FROM permits GROUP BY 2",
)

SUGGESTED_RULES = f"""
    SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
        coalesce(sum(n) FILTER ({parsed_date("value")} IS NOT NULL), 0)::BIGINT AS date_values,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        CASE WHEN column_name = 'record_id' THEN 'drop_rows_if_null'
            WHEN 5 * nulls > 4 * sum(n) THEN 'cols_to_drop'
            WHEN 2 * date_values > sum(n) - nulls THEN 'date_cols'
            WHEN nulls = 0 THEN 'none'
            WHEN regexp_matches(column_name, '_(cost|units)$') THEN 'impute_with_median'
            WHEN top_count >= nulls THEN 'impute_with_mode'
            ELSE 'impute_with_category' END AS rule_kind
    FROM unnest({COLUMNS}) header(column_name) LEFT JOIN ({_VALUE_COUNTS}) USING (column_name) GROUP BY column_name
"""


def _dependencies_of(target: str) -> str:
    return f"""
        SELECT source_column, '{target}' AS target_column, coalesce(sum(known), 0)::BIGINT AS compared,
            count(known) AS source_values, coalesce(sum(most), 0)::BIGINT AS agreeing,
            sum(most) / sum(known) AS strength, coalesce(sum(gaps), 0)::BIGINT AS fillable,
            coalesce(sum(gaps) FILTER (implied <> {mode_of(target, "records")}), 0)::BIGINT AS mode_conflicts
        FROM (SELECT unnest({DETERMINANT_COLUMNS}) AS source_column) LEFT JOIN (
            SELECT source_column, sum(n) AS known, max(n) AS most, sum(nulls) AS gaps,
                first({target} ORDER BY n DESC, {target}) AS implied
            FROM (
                SELECT source_column, source, {target}, count({target}) AS n, count(*) - n AS nulls
                FROM cells WHERE source IS NOT NULL GROUP BY 1, 2, 3
            )
            GROUP BY source_column, source HAVING known > 0
        ) USING (source_column)
        WHERE source_column <> '{target}' GROUP BY source_column
    """


COLUMN_DEPENDENCIES = f"""
    WITH records AS MATERIALIZED {DISTINCT_RECORDS},
    cells AS MATERIALIZED (
        {union(DETERMINANT_COLUMNS, "SELECT *, '{0}' AS source_column, {0}::VARCHAR AS source FROM records".format)}
    )
    {union(RULES.modes, _dependencies_of)}
"""

COST_OUTLIERS = f"""
    WITH records AS MATERIALIZED {DISTINCT_RECORDS},
    cells AS ({union(COST_COLUMNS, "SELECT record_id, permit_type, '{0}' AS column_name, {0} AS cost FROM records".format)}),
    groups AS (
        SELECT permit_type, column_name, list(cost ORDER BY cost)[(count(*) + 3) // 4] AS lower_quartile,
            list(cost ORDER BY cost)[(3 * count(*) + 3) // 4] AS upper_quartile
        FROM cells WHERE isfinite(cost) AND cost > 0 GROUP BY ALL
    )
    SELECT cells.*, CASE WHEN NOT isfinite(cost) THEN 'not_finite' WHEN cost <= 0 THEN 'not_positive'
            WHEN cost < lower_quartile / (upper_quartile / lower_quartile) ^ 1.5 * (1 - 1e-9) THEN 'low'
            WHEN cost > upper_quartile * (upper_quartile / lower_quartile) ^ 1.5 * (1 + 1e-9) THEN 'high'
        END AS reason, lower_quartile, upper_quartile
    FROM cells LEFT JOIN groups
        ON cells.permit_type IS NOT DISTINCT FROM groups.permit_type AND cells.column_name = groups.column_name
    WHERE reason IS NOT NULL
"""
