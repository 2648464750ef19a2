"""Reference SQL for the expected results of :mod:`tablewash.queries.office_files`."""

from tablewash.permits import RULES
from tablewash.queries.office_files import REPORTED_COLUMNS
from tablewash.queries.shared_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    render_each,
    fill_values,
    filled,
    parsed_date,
    with_dates,
)

_NAME_CTES = r"""
    bases AS MATERIALIZED (
        SELECT file_id, column_no::INT AS column_no, raw_name, coalesce(
            nullif(trim(regexp_replace(lower(raw_name), '[^\pL\pN_]+', '_', 'g'), '_'), ''), 'invalid_col_name'
        ) AS base
        FROM source_files, unnest(headers) WITH ORDINALITY header(raw_name, column_no)
    ),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY file_id, base) AS sharers,
            row_number() OVER (PARTITION BY file_id, base ORDER BY coalesce(raw_name, ''), column_no) AS place,
            list(base) OVER (PARTITION BY file_id) AS taken
        FROM bases
    ),
    names AS MATERIALIZED (
        SELECT file_id, column_no, raw_name, base, sharers, CASE WHEN sharers = 1 THEN base
            ELSE [base || '_' || n FOR n IN range(2 * len(taken)) IF NOT list_contains(taken, base || '_' || n)][place]
            END AS clean_name
        FROM ranked
    )
"""

STANDARD_NAMES = (
    f"WITH {_NAME_CTES} SELECT file_id, column_no, raw_name, clean_name FROM names"
)

NAME_COLLISIONS = f"""
    WITH {_NAME_CTES} SELECT file_id, column_no, raw_name, clean_name, base AS shared_name FROM names WHERE sharers > 1
"""

MISSING_COLUMNS = """
    SELECT file_id, raw_name, office, count(*) AS rule_count
    FROM source_files JOIN cleaning_rules USING (office) WHERE NOT list_contains(headers, raw_name) GROUP BY ALL
"""

HEADER_CHANGES = f"""
    WITH {_NAME_CTES},
    pairs AS (
        SELECT file_id, lag(file_id) OVER (PARTITION BY office ORDER BY received_at, file_id) AS previous_file_id
        FROM source_files QUALIFY previous_file_id IS NOT NULL
    ),
    earlier AS (
        SELECT pairs.*, clean_name, coalesce(raw_name, '') AS old_header
        FROM pairs JOIN names ON names.file_id = previous_file_id
    ),
    later AS (SELECT pairs.*, clean_name, coalesce(raw_name, '') AS new_header FROM pairs JOIN names USING (file_id))
    SELECT file_id, clean_name, previous_file_id,
        CASE WHEN old_header IS NULL THEN 'added' WHEN new_header IS NULL THEN 'removed' ELSE 'respelled' END
            AS change_kind,
        old_header, new_header
    FROM earlier FULL JOIN later USING (file_id, previous_file_id, clean_name)
    WHERE old_header IS DISTINCT FROM new_header
"""

UNIFIED_ROWS = f"""
    WITH {_NAME_CTES}
    SELECT row_id, file_id, office,
        {render_each(REPORTED_COLUMNS, lambda name: f"max(cells[column_no]) FILTER (clean_name = '{name}') AS {name}")},
        (any_value(list_count(cells)) - count(cells[column_no]) FILTER (clean_name IN {REPORTED_COLUMNS}))::INT
            AS unmapped_cells
    FROM source_rows JOIN source_files USING (file_id) LEFT JOIN names USING (file_id)
    GROUP BY row_id, file_id, office
"""

_FILE_CLEANING_CTES = rf"""
    {_NAME_CTES},
    accepted AS (FROM source_files WHERE file_id NOT IN (SELECT file_id FROM ({MISSING_COLUMNS}))),
    kept_columns AS MATERIALIZED (
        SELECT file_id, column_no, clean_name, list(coalesce(rule_kind, '')) AS kinds,
            arg_min(fill_value, rule_id) FILTER (rule_kind = 'impute_with_category') AS constant
        FROM accepted JOIN names USING (file_id) LEFT JOIN cleaning_rules USING (office, raw_name)
        GROUP BY ALL HAVING NOT list_contains(kinds, 'cols_to_drop')
    ),
    distinct_rows AS MATERIALIZED (
        SELECT file_id, list_resize(cells, len(headers)) AS padded, min(row_id) AS row_id
        FROM source_rows JOIN accepted USING (file_id) GROUP BY ALL
    ),
    parsed AS MATERIALIZED (
        SELECT * EXCLUDE (padded), padded[column_no] AS raw,
            CASE WHEN list_contains(kinds, 'date_cols') THEN {parsed_date("raw")}::VARCHAR ELSE raw END AS cell
        FROM distinct_rows JOIN kept_columns USING (file_id)
    ),
    dropped AS (SELECT DISTINCT file_id, row_id FROM parsed WHERE cell IS NULL AND 'drop_rows_if_null' IN kinds),
    kept AS MATERIALIZED (FROM parsed ANTI JOIN dropped USING (row_id)),
    medians AS (
        SELECT file_id, column_no, list(cell ORDER BY cell::DECIMAL(38, 10), cell)[(count(*) + 1) // 2] AS median
        FROM kept WHERE 'impute_with_median' IN kinds AND regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
        GROUP BY file_id, column_no
    ),
    modes AS (
        SELECT file_id, column_no, cell AS mode FROM kept WHERE 'impute_with_mode' IN kinds GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY file_id, column_no ORDER BY count(*) DESC, cell NULLS LAST) = 1
    ),
    clean AS (
        SELECT *, coalesce(cell, constant, median, mode) AS result
        FROM kept LEFT JOIN medians USING (file_id, column_no) LEFT JOIN modes USING (file_id, column_no)
    )
"""

CLEAN_CELLS = f"WITH {_FILE_CLEANING_CTES} SELECT row_id, clean_name AS column_name, file_id, result AS cell FROM clean"

FILE_AUDIT = f"""
    WITH {_FILE_CLEANING_CTES},
    sizes AS (
        SELECT file_id, office, (SELECT count(*) FROM source_rows WHERE file_id = f.file_id) AS initial_rows,
            len(headers)::INT AS initial_columns
        FROM source_files f
    ),
    counts AS (
        SELECT file_id, 'cleaned' AS status,
            (SELECT count(*) FROM distinct_rows WHERE file_id = f.file_id) AS unique_rows,
            (SELECT count(raw) - count(cell) FROM parsed WHERE file_id = f.file_id) AS date_errors,
            (SELECT count(*) FROM dropped WHERE file_id = f.file_id) AS null_drops,
            (SELECT count(result) - count(cell) FROM clean WHERE file_id = f.file_id) AS cells_filled,
            (SELECT count(*)::INT FROM kept_columns WHERE file_id = f.file_id) AS final_columns
        FROM accepted f
    )
    SELECT sizes.*, coalesce(status, 'rejected') AS status, initial_rows - unique_rows AS duplicates_removed,
        date_errors, null_drops, cells_filled, unique_rows - null_drops AS final_rows, final_columns,
        100 * final_rows / greatest(initial_rows, 1) AS retention_rate
    FROM sizes LEFT JOIN counts USING (file_id)
"""

_UNIFIED_RULES = RULES.restricted_to(REPORTED_COLUMNS)
_NUMERIC_TYPES = {
    "record_id": "BIGINT",
    "existing_units": "INT",
    "zipcode": "INT",
    "estimated_cost": "DOUBLE",
}
_CLEAN_UNIFIED_COLUMNS = [
    "row_id",
    "file_id",
    "office",
    *sorted(set(REPORTED_COLUMNS) - {"site_permit"}),
]


def _as_number(name: str) -> str:
    pattern = NUMBER_PATTERN if _NUMERIC_TYPES[name] == "DOUBLE" else INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN try_cast({name} AS {_NUMERIC_TYPES[name]}) END AS {name}"


CLEAN_UNIFIED_ROWS = f"""
    WITH first_copies AS (
        FROM ({UNIFIED_ROWS}) QUALIFY row_id = min(row_id) OVER (PARTITION BY {", ".join(REPORTED_COLUMNS)})
    ),
    typed AS (SELECT * REPLACE ({render_each(_NUMERIC_TYPES, _as_number)}) FROM {with_dates("first_copies", _UNIFIED_RULES.dates)}),
    kept AS MATERIALIZED (FROM typed WHERE record_id IS NOT NULL),
    fills AS MATERIALIZED {fill_values(_UNIFIED_RULES, "kept")}
    {filled("kept", _CLEAN_UNIFIED_COLUMNS, _UNIFIED_RULES, "fills")}
"""
