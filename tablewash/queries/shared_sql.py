"""DuckDB SQL fragments shared by the reference queries.

The SQL favors clarity over scalability and shares no logic with the Spark code
that it validates.
"""

from collections.abc import Callable, Iterable, Sequence

from tablewash.permits import COLUMNS, RULES, SCHEMA
from tablewash.rules import Rules

PERMIT_COLUMNS = ", ".join(COLUMNS)
CLEAN_COLUMNS = sorted(name for name in COLUMNS if name not in RULES.drop)
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM permits WHERE record_id IS NOT NULL)"

_Y4 = r"(\d{4})"
_Y2 = r"(\d\d)"
_M = r"(\d\d?)"
_D = r"(\d\d?| \d)"
_TIME_24 = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_TIME_12 = r"(?:0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d[[:space:]]+[AP]M"

# Date formats as (regex, order of the year, month and day capture groups).
_LAYOUTS = [
    (f"{_Y4}-{_M}-{_D}", "ymd"),
    (f"{_Y4}/{_M}/{_D}", "ymd"),
    (f"{_Y4}-{_M}-{_D}T{_TIME_24}", "ymd"),
    (f"{_Y4}/{_M}/{_D}T{_TIME_24}", "ymd"),
    (f"{_Y4}/{_M}/{_D}[[:space:]]+{_TIME_12}", "ymd"),
    (f"{_M}/{_D}/{_Y4}", "mdy"),
    (f"{_M}/{_D}/{_Y2}", "mdy"),
    (f"{_D}/{_M}/{_Y4}", "dmy"),
    (f"{_D}/{_M}/{_Y2}", "dmy"),
    (f"{_D}-{_M}-{_Y4}", "dmy"),
    (f"{_D}-{_M}-{_Y2}", "dmy"),
    (f"{_Y4}[.]{_M}[.]{_D}", "ymd"),
    (f"{_Y4}[.]{_M}[.]{_D}[[:space:]]+{_TIME_24}", "ymd"),
]


def render_each(
    items: Iterable, template: Callable[..., str], separator: str = ", "
) -> str:
    """Render the template for each item and join the results with ``separator``."""
    return separator.join(map(template, items))


def union(items: Iterable, template: Callable[..., str]) -> str:
    """Render one query per item and combine them with UNION ALL."""
    return render_each(items, lambda item: f"({template(item)})", " UNION ALL ")


def date_parse_attempts(text_expr: str) -> list[str]:
    """Build one parsing expression per date format, each evaluating to null if parsing fails."""

    def build_parse_expr(pattern: str, order: str) -> str:
        year, month, day = (
            f"regexp_extract({text_expr}, '(?i)^{pattern}$', {order.index(part) + 1})"
            for part in "ymd"
        )
        century = (
            f"CASE WHEN {year} < '69' THEN '20' ELSE '19' END"
            if _Y2 in pattern
            else "''"
        )
        return f"try_cast({century} || nullif({year}, '0000') || '-' || {month} || '-' || trim({day}) AS DATE)"

    return [build_parse_expr(*date_format) for date_format in _LAYOUTS]


def parsed_date(text_expr: str) -> str:
    """Build an expression that parses a date using the first format that succeeds."""
    return f"coalesce({', '.join(date_parse_attempts(text_expr))})"


def with_dates(table: str, columns: Iterable[str]) -> str:
    """Build a subquery over ``table`` with the given columns parsed as dates."""
    return f"(SELECT * REPLACE ({render_each(columns, lambda name: f'{parsed_date(name)} AS {name}')}) FROM {table})"


def not_nan(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr} END"


def lower_median(expr: str) -> str:
    """Build an aggregate expression for the lower median, ignoring NaN."""
    nan_filter = f"FILTER (NOT isnan(({expr})::DOUBLE))"
    return f"(list({expr} ORDER BY {expr}) {nan_filter})[(count({expr}) {nan_filter} + 1) // 2]"


def mode_of(name: str, table: str) -> str:
    """Build a subquery for a column's mode, counting null as a value."""
    return f"(SELECT {name} FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 1)"


def fill_values(rules: Rules, table: str, *, only_with_nulls: bool = True) -> str:
    """Build a single-row subquery of each imputed column's fill value, or null where no fill applies."""

    def build_fill_value_expr(name: str) -> str:
        candidates = [f"'{rules.constants[name]}'"] if name in rules.constants else []
        candidates += (
            [f"(SELECT {lower_median(name)} FROM {table})"]
            if name in rules.medians
            else []
        )
        candidates += [mode_of(name, table)] if name in rules.modes else []
        condition = (
            f"EXISTS (FROM {table} WHERE {name} IS NULL)" if only_with_nulls else "true"
        )
        return f"CASE WHEN {condition} THEN coalesce({', '.join(candidates)}) END AS {name}"

    return f"(SELECT {render_each(rules.filled, build_fill_value_expr)})"


def filled(table: str, columns: Sequence[str], rules: Rules, fills_table: str) -> str:
    """Build a query that selects ``columns``, imputing missing values from the single-row ``fills_table``."""

    def build_column_expr(name: str) -> str:
        if name not in rules.filled:
            return name
        observed = not_nan(name) if name in rules.medians else name
        return f"coalesce({observed}, (SELECT f.{name} FROM {fills_table} f), {name}) AS {name}"

    return f"SELECT {render_each(columns, build_column_expr)} FROM {table}"


def cleaning_ctes(table: str) -> str:
    """Build the CTEs that apply the standard rules with exact medians. The final CTE is ``clean``."""
    raw_dates = render_each(RULES.dates, lambda name: f"{name} AS raw_{name}")
    return f"""
        counted AS (SELECT *, {raw_dates}, count(*) AS copies FROM {table} GROUP BY ALL),
        parsed AS MATERIALIZED {with_dates("counted", RULES.dates)},
        kept AS (FROM parsed WHERE record_id IS NOT NULL),
        fills AS MATERIALIZED {fill_values(RULES, "kept")},
        saved_fills AS MATERIALIZED {fill_values(RULES, "kept", only_with_nulls=False)},
        clean AS ({filled("kept", CLEAN_COLUMNS, RULES, "fills")})
    """


INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Every CSV record with the list of its unquoted ``fields``.
CSV_RECORDS = r"""(
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM permit_csv WHERE csv_text <> ''
)"""


def typed_field(name: str) -> str:
    """Build an expression that extracts a permit column from ``fields`` and casts it to its schema type."""
    text_expr = f"fields[{COLUMNS.index(name) + 1}]"
    data_type = SCHEMA[name].dataType.simpleString()
    if data_type == "string":
        return text_expr
    pattern = (
        f"-?Infinity|{NUMBER_PATTERN}" if data_type == "double" else INTEGER_PATTERN
    )
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_cast({text_expr} AS {data_type}) END"


TYPED_FIELDS = render_each(COLUMNS, lambda name: f"{typed_field(name)} AS {name}")
CSV_PERMITS = f"(SELECT {TYPED_FIELDS} FROM {CSV_RECORDS})"
